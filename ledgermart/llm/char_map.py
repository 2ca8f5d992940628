"""SentencePiece normalization that tracks the source offset of each output byte."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from ledgermart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

SPACE_SYMBOL = "▁"
_SPACE = 0x20
_WORD_THEN_SPACE = re.compile(f"[^ {SPACE_SYMBOL}][ {SPACE_SYMBOL}]")

# Protobuf field numbers and enum values for ModelProto, SentencePiece, TrainerSpec and
# NormalizerSpec, in that order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 2, 24, 35
_CHAR_MAP, _ADD_DUMMY_SPACE, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


def without_normalization(model: bytes) -> bytes:
    """Disable normalization for pre-normalized text. Appended protobuf fields override earlier ones."""
    spec = bytes(
        [_CHAR_MAP << 3 | 2, 0, _ADD_DUMMY_SPACE << 3, 0, _COLLAPSE_SPACES << 3, 0]
    )
    return model + bytes([_NORMALIZER << 3 | 2, len(spec)]) + spec


def encodes_words_independently(model: bytes) -> bool:
    """Check for a BPE model with byte fallback, escaped spaces and no piece with a space after a word.

    Merges in such a model never cross a word boundary, so a word's tokens are independent of context.
    """
    fields = list(_fields(model))
    trainer_spec = _parse_nested_message(fields, _TRAINER)
    pieces = (
        dict(_fields(value))[_PIECE_TEXT]
        for field_number, value in fields
        if field_number == _PIECE
    )
    return (
        trainer_spec.get(_MODEL_TYPE) == _BPE
        and bool(trainer_spec.get(_BYTE_FALLBACK))
        and bool(_parse_nested_message(fields, _NORMALIZER).get(_ESCAPE_SPACES, True))
        and not any(_WORD_THEN_SPACE.search(piece.decode()) for piece in pieces)
    )


@dataclass(frozen=True)
class Aligned:
    """Flattened texts with the source offset of each byte and the end offset of each source text."""

    data: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return a copy without the bytes at ``positions``, which must be in ascending order."""
        offsets = self.bounds - np.searchsorted(positions, self.bounds)
        data = np.delete(self.data, positions)
        source_offsets = np.delete(self.sources, positions)
        return Aligned(data, offsets, source_offsets, self.source_ends)

    def with_spaces(
        self, mask: np.ndarray, positions: np.ndarray, source_offsets: np.ndarray
    ) -> "Aligned":
        """Insert a space into each text selected by ``mask``, given per-text positions and source offsets."""
        data = np.insert(self.data, positions[mask], _SPACE)
        source_offsets = np.insert(self.sources, positions[mask], source_offsets[mask])
        return Aligned(
            data,
            self.bounds + lengths_to_offsets(mask),
            source_offsets,
            self.source_ends,
        )


class Normalizer:
    """Applies a model's character map by longest-prefix match, followed by its whitespace rules.

    Spaces are left unescaped. If the model escapes them, ``SPACE_SYMBOL`` also becomes a space.
    """

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        trainer_spec = _parse_nested_message(fields, _TRAINER)
        normalizer_spec = _parse_nested_message(fields, _NORMALIZER)
        pieces = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        )
        self._protected = [
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._space_as_suffix = trainer_spec.get(_SPACE_AS_SUFFIX, False)
        self._add_dummy_space = normalizer_spec.get(_ADD_DUMMY_SPACE, True)
        self._collapse_spaces = normalizer_spec.get(_COLLAPSE_SPACES, True)
        self.escapes_spaces = normalizer_spec.get(_ESCAPE_SPACES, True)
        # Character map layout: trie size, double-array trie, NUL-terminated replacement strings.
        char_map = normalizer_spec.get(_CHAR_MAP, b"")
        trie_end = 4 + int.from_bytes(char_map[:4], "little")
        self._units = np.frombuffer(char_map[4:trie_end], "<u4").astype(np.int64)
        self._replacements = np.frombuffer(char_map[trie_end:], np.uint8)

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Normalize flattened UTF-8 texts, aligning each output byte to the start of its source prefix."""
        texts, is_blank = self._rewrite(data, offsets)
        source_starts = offsets[:-1]
        if self._collapse_spaces:
            texts = texts.without(_extra_spaces(texts))
            non_blank_positions = np.append(np.flatnonzero(~is_blank), len(data))
            source_starts = non_blank_positions[
                np.searchsorted(non_blank_positions, source_starts)
            ]
        if self.escapes_spaces:
            symbol_starts = _find_occurrences(texts.data, SPACE_SYMBOL.encode())
            texts.data[symbol_starts] = _SPACE
            texts = texts.without(
                concat_ranges(symbol_starts + 1, np.full(len(symbol_starts), 2))
            )

        needs_dummy_space = (source_starts < offsets[1:]) & bool(self._add_dummy_space)
        if not self._space_as_suffix:
            texts = texts.with_spaces(
                needs_dummy_space, texts.bounds[:-1], source_starts
            )
        if self._collapse_spaces:
            texts = _strip_trailing_spaces(texts)
        if self._space_as_suffix:
            texts = texts.with_spaces(
                needs_dummy_space, texts.bounds[1:], texts.source_ends
            )
        return texts

    def _rewrite(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[Aligned, np.ndarray]:
        """Return the mapped texts and a mask of source bytes whose prefix maps to a single space."""
        is_char_start = (data & 0xC0) != 0x80
        if not len(self._units) and not self._protected:
            source_offsets = np.maximum.accumulate(np.arange(len(data)) * is_char_start)
            return (
                Aligned(data.copy(), offsets, source_offsets, offsets[1:]),
                data == _SPACE,
            )
        starts = np.flatnonzero(is_char_start)
        text_ends = offsets[1:][parent_indices(np.searchsorted(starts, offsets))]
        match_lengths, buffer_starts, output_lengths = self._longest_prefixes(
            data, starts, text_ends
        )
        # Skip matches that start inside a multi-character match, unless that match was itself skipped.
        selected = np.ones(len(starts), bool)
        next_char_idx = 0
        multi_char = np.flatnonzero(starts[:-1] + match_lengths[:-1] > starts[1:])
        for char_idx, end_idx in zip(
            multi_char, np.searchsorted(starts, (starts + match_lengths)[multi_char])
        ):
            if char_idx >= next_char_idx:
                selected[char_idx + 1 : end_idx], next_char_idx = False, end_idx
        starts, match_lengths, buffer_starts, output_lengths = (
            arr[selected]
            for arr in (starts, match_lengths, buffer_starts, output_lengths)
        )
        buffer = np.concatenate([data, self._replacements])
        output_offsets = lengths_to_offsets(output_lengths)[
            np.searchsorted(starts, offsets)
        ]
        texts = Aligned(
            buffer[concat_ranges(buffer_starts, output_lengths)],
            output_offsets,
            np.repeat(starts, output_lengths),
            offsets[1:],
        )
        return texts, np.repeat(
            (output_lengths == 1) & (buffer[buffer_starts] == _SPACE), match_lengths
        )

    def _longest_prefixes(
        self, data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> tuple:
        """Return each character's longest match length and its replacement's offset and length, in bytes.

        Offsets index into ``data`` concatenated with the replacements. All trie traversals advance
        together, one byte per iteration; most end after the first byte.
        """
        match_lengths = np.diff(starts, append=len(data))
        buffer_starts = starts.copy()
        output_lengths = match_lengths.copy()
        units = self._units
        terminators = np.flatnonzero(self._replacements == 0)
        active = np.arange(len(starts) if len(units) else 0)
        depth = 0
        nodes = np.repeat(_child_offsets(units[:1]), len(active))
        while len(active):
            labels = data[starts[active] + depth]
            has_child = units[nodes ^ labels] & 0x800000FF == labels
            active = active[has_child]
            nodes = (nodes ^ labels)[has_child]
            depth = depth + 1
            is_match = units[nodes] & 0x100 > 0
            nodes = nodes ^ _child_offsets(units[nodes])
            matched = active[is_match]
            replacement_starts = units[nodes[is_match]] & 0x7FFFFFFF
            match_lengths[matched], buffer_starts[matched] = (
                depth,
                len(data) + replacement_starts,
            )
            output_lengths[matched] = (
                terminators[np.searchsorted(terminators, replacement_starts)]
                - replacement_starts
            )
            has_next_byte = starts[active] + depth < text_ends[active]
            active = active[has_next_byte]
            nodes = nodes[has_next_byte]
        for symbol in sorted(self._protected, key=len):
            indices = np.searchsorted(starts, _find_occurrences(data, symbol))
            indices = indices[starts[indices] + len(symbol) <= text_ends[indices]]
            match_lengths[indices], buffer_starts[indices], output_lengths[indices] = (
                len(symbol),
                starts[indices],
                len(symbol),
            )
        return match_lengths, buffer_starts, output_lengths


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _extra_spaces(texts: Aligned) -> np.ndarray:
    """Return the positions of leading spaces in replacements that start a text or follow a space."""
    spaces = np.flatnonzero(texts.data == _SPACE)
    starts = np.searchsorted(texts.sources, texts.sources[spaces])
    is_leading = (
        np.arange(len(spaces)) - np.searchsorted(spaces, starts) == spaces - starts
    )
    return spaces[
        is_leading
        & (np.isin(starts, texts.bounds) | (texts.data[starts - 1] == _SPACE))
    ]


def _strip_trailing_spaces(texts: Aligned) -> Aligned:
    non_space_ends = np.append(0, np.flatnonzero(texts.data != _SPACE) + 1)
    last_non_space_ends = non_space_ends[
        np.searchsorted(non_space_ends, texts.bounds[1:], "right") - 1
    ]
    ends = np.maximum(last_non_space_ends, texts.bounds[:-1])
    trailing_counts = texts.bounds[1:] - ends
    source_ends = texts.source_ends.copy()
    source_ends[trailing_counts > 0] = texts.sources[ends[trailing_counts > 0]]
    return replace(texts, source_ends=source_ends).without(
        concat_ranges(ends, trailing_counts)
    )


def _find_occurrences(data: np.ndarray, pattern: bytes) -> np.ndarray:
    positions = np.flatnonzero(
        data[: max(len(data) - len(pattern) + 1, 0)] == pattern[0]
    )
    for offset, byte in enumerate(pattern):
        positions = positions[data[positions + offset] == byte]
    return positions


def _parse_nested_message(
    fields: list[tuple], field_number: int
) -> dict[int, int | bytes]:
    """Parse a nested protobuf message, merging all occurrences of its field."""
    return dict(
        _fields(b"".join(value for number, value in fields if number == field_number))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an integer for varints, otherwise raw bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
