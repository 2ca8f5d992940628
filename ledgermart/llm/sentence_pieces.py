"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

This module normalises text with the model's precompiled character map to track the source offset
of every normalised byte. The sentencepiece library then only performs segmentation. Cumulative
piece lengths give offsets in the normalised text, and the alignment maps them back to the original
bytes. If the model allows it, each distinct word is segmented only once. Neither encoding nor
decoding requires a shuffle.
"""

import itertools
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgermart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    to_struct_array,
)
from ledgermart.llm.char_map import (
    SPACE_SYMBOL,
    Normalizer,
    encodes_words_independently,
    without_normalization,
)
from ledgermart.llm.groups import unpack_row
from ledgermart.llm.tasks import map_chunks, broadcast_model, limit_arrow_batch_size
from ledgermart.llm.tokenization import WordCache

_WORDS_PER_CALL = 32


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    *,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``ids`` matching the library's output, and UTF-8 byte offsets ``starts`` and ``ends``.

    Spans never overlap. When one character produces several pieces, the last gets its span and the
    others get an empty span before it. BOS and EOS tokens have empty spans at the start and end of
    the text. Null text is encoded as an empty string. Each row is encoded independently, including
    duplicates, and empty input returns no rows.

    ``round_trip`` adds the ``decoded`` text of the ids. Prefer it to ``decode_pieces`` in the same
    query, which would chain a second Python worker after the first in every task.
    """
    get_model = _load(docs.sparkSession, model_path)
    output_types = dict.fromkeys(["ids", "starts", "ends"], "array<int>")
    if round_trip:
        output_types["decoded"] = "string"
    pieces = map_chunks(
        F.make_valid_utf8(text_column),
        lambda texts: get_model().encode(texts, add_bos, add_eos, round_trip),
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items()),
    )
    encoded = docs.select(F.struct("*").alias("row"), pieces.alias("pieces"))
    return unpack_row(encoded, **{name: f"pieces.{name}" for name in output_types})


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode an ``array<int>`` of ids, skipping null ids. A null array yields an empty string."""
    get_model = _load(spark, model_path)
    return map_chunks(ids, lambda id_lists: get_model().decode(id_lists), "string")


def _load(spark: SparkSession, model_path: str) -> Callable[[], "PieceModel"]:
    limit_arrow_batch_size(spark)
    return broadcast_model(spark, Path(model_path).read_bytes(), PieceModel)


class PieceModel:
    """Batch encoder and decoder built from a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._normalizer = Normalizer(model_proto)
        self._decoder = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=without_normalization(model_proto)
        )
        vocab_ids = range(self._segmenter.get_piece_size())
        self._sizes = self._sizes_of(
            vocab_ids, map(self._segmenter.id_to_piece, vocab_ids)
        )
        self._cache = (
            WordCache(self._encode_words)
            if encodes_words_independently(model_proto)
            else None
        )

    def encode(
        self, texts: pa.Array, add_bos: bool, add_eos: bool, round_trip: bool = False
    ) -> pa.Array:
        """Encode each text into a struct of the columns that ``encode_pieces`` adds."""
        data, text_offsets = flatten_bytes(texts)
        aligned = self._normalizer.normalize(data, text_offsets)
        ids, sizes, offsets = self._segment(aligned.data, aligned.bounds)

        piece_counts = np.diff(offsets)
        starts = aligned.sources[lengths_to_offsets(sizes)[:-1]]
        ends = np.roll(starts, -1)
        ends[offsets[1:][piece_counts > 0] - 1] = aligned.source_ends[piece_counts > 0]
        text_starts = np.repeat(text_offsets[:-1], piece_counts)
        pieces = np.array([ids, starts - text_starts, ends - text_starts], np.int32)

        text_lengths = np.diff(text_offsets)
        offset_shifts = np.arange(len(offsets))
        if add_eos:
            special_tokens = [
                np.full_like(text_lengths, self._decoder.eos_id()),
                text_lengths,
                text_lengths,
            ]
            pieces, offsets = (
                np.insert(pieces, offsets[1:], special_tokens, axis=1),
                offsets + offset_shifts,
            )
        if add_bos:
            special_tokens = [[self._decoder.bos_id()], [0], [0]]
            pieces, offsets = (
                np.insert(pieces, offsets[:-1], special_tokens, axis=1),
                offsets + offset_shifts,
            )
        ids, starts, ends = (to_list_array(column, offsets) for column in pieces)
        decoded = {"decoded": self.decode(ids)} if round_trip else {}
        return to_struct_array(ids=ids, starts=starts, ends=ends, **decoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        non_null_ids = (
            ids.values.drop_null() if ids.is_valid else [] for ids in id_lists
        )
        texts = [
            self._decoder.decode(np.asarray(ids).tolist()) or "" for ids in non_null_ids
        ]
        return pa.array(texts, pa.string())

    def _segment(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Segment normalised texts into flattened ids, their byte sizes and per-text offsets."""
        if self._cache:
            id_bytes, offsets = self._cache.encode(data, text_offsets, _word_ends(data))
            ids = id_bytes.view(np.int32)
            return ids, self._sizes[ids], offsets // ids.itemsize
        texts = to_binary_array(data, text_offsets).view(pa.string()).to_pylist()
        ids, offsets = self._encode_whole(texts)
        if self._segmenter.unk_id() not in ids:
            return ids, self._sizes[ids], offsets
        # The length of an unknown piece can only be recovered from its surface string.
        piece_strings = (self._segmenter.encode(text, out_type=str) for text in texts)
        return (
            ids,
            self._sizes_of(ids.tolist(), itertools.chain.from_iterable(piece_strings)),
            offsets,
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call to stay on the task's thread and avoid the library's thread pool.
        id_lists = list(map(self._segmenter.encode, texts))
        offsets = lengths_to_offsets(list(map(len, id_lists)))
        return (
            np.fromiter(itertools.chain.from_iterable(id_lists), np.int32, offsets[-1]),
            offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where boundaries are preserved to cut call overhead."""
        data, offsets = flatten_bytes(words)
        can_concatenate = np.isin(offsets, _word_ends(data), kind="table")
        can_concatenate[::_WORDS_PER_CALL] = False
        word_batches = to_binary_array(data, offsets[~can_concatenate]).view(
            pa.string()
        )
        ids, _ = self._encode_whole(word_batches.to_pylist())
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        )

    def _sizes_of(self, ids, pieces) -> np.ndarray:
        space = " " if self._normalizer.escapes_spaces else SPACE_SYMBOL
        is_byte = self._segmenter.is_byte
        sizes = (
            1 if is_byte(piece_id) else len(piece.replace(SPACE_SYMBOL, space).encode())
            for piece_id, piece in zip(ids, pieces, strict=True)
        )
        return np.fromiter(sizes, np.int32)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets in normalised text where a space follows a non-space byte."""
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
