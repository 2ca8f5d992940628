"""Tokenize text with a ``tokenizers`` file, caching token ids per distinct word.

Token ids are stored as binary values of little-endian unsigned integers, which are much cheaper for
Spark to transfer and store than arrays.
"""

import itertools
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgermart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_pairs,
    is_space,
    to_list_array,
)
from ledgermart.llm.tasks import map_chunks, broadcast_model, limit_arrow_batch_size

# The cache uses 64 MB per worker. Each slot holds a word and its token ids, each with a length byte prefix.
_CACHE_SLOTS = 2**20
_WORD_BYTES, _CODE_BYTES = 24, 40
_WORDS_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Encodes texts word by word, keeping short words in a fixed-size, direct-mapped cache.

    A word's hash selects its slot, evicting any previous entry. Slots store the full word as the
    key, so a collision causes a cache miss but never returns incorrect token ids.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._slots = np.zeros(_CACHE_SLOTS, f"V{_WORD_BYTES + _CODE_BYTES}")

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into words at ``split_points`` and return the encoded bytes and text offsets."""
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[split_points] = is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = to_binary_array(data, split_points).dictionary_encode()
        encoded_bytes, word_offsets = flatten_bytes(
            self._codes(words.dictionary).take(words.indices)
        )
        return encoded_bytes, word_offsets[np.searchsorted(split_points, offsets)]

    def _codes(self, words: pa.Array) -> pa.Array:
        """Return the encoded bytes of distinct words, caching any misses that fit in a slot."""
        padded_words = _to_fixed_width(words, _WORD_BYTES)
        keys = padded_words.view(np.uint64)
        is_short = padded_words[:, 0] > 0
        slot_indices = reduce(hash_pairs, keys.T) % np.uint64(len(self._slots))
        cached_words, cached_codes = np.hsplit(
            self._slots[slot_indices, None].view(np.uint8), [_WORD_BYTES]
        )
        is_hit = is_short & (cached_words.view(np.uint64) == keys).all(axis=1)

        miss_indices = np.flatnonzero(~is_hit)
        new_codes = self._encode_words(words.take(miss_indices))
        entries = np.hstack(
            [padded_words[miss_indices], _to_fixed_width(new_codes, _CODE_BYTES)]
        )
        is_cacheable = is_short[miss_indices] & (entries[:, _WORD_BYTES] > 0)
        self._slots[slot_indices[miss_indices[is_cacheable]]] = (
            entries[is_cacheable].view(self._slots.dtype).ravel()
        )

        codes = pa.concat_arrays([new_codes, _from_fixed_width(cached_codes[is_hit])])
        order = (
            np.where(is_hit, len(miss_indices) + np.cumsum(is_hit), np.cumsum(~is_hit))
            - 1
        )
        return codes.cast(pa.large_binary()).take(order)


@dataclass(frozen=True)
class Encoding:
    """Tokenizer configuration: a ``tokenizers`` file, the end-of-document id and the token id dtype.

    ``end_id`` is the only special token added. With ``escape_special``, special token strings in the
    input are encoded as ordinary text. ``<u2`` supports up to 65,536 ids; ``<u4`` fits any vocabulary.
    """

    path: str
    end_id: int
    dtype: str = "<u4"
    escape_special: bool = True

    def encoder(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return an executor-side function mapping texts to flat ids and offsets. Nulls count as empty."""
        tokenizer_json = Path(self.path).read_text(encoding="utf-8")
        max_token_id = max(
            self.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        if self.end_id < 0 or max_token_id > np.iinfo(self.dtype).max:
            raise ValueError(f"Not every id fits the type {self.dtype}.")
        limit_arrow_batch_size(spark)
        get_encoder = broadcast_model(
            spark, tokenizer_json, lambda source: _Encoder(source, self)
        )
        return lambda texts: get_encoder().encode(texts)

    def id_lists(self, ids: Column) -> Column:
        """Convert binary token ids to an ``array<int>``. Null becomes an empty array."""
        dtype = np.dtype(self.dtype)

        def unpack_ids(values: pa.Array) -> pa.Array:
            encoded_bytes, offsets = flatten_bytes(values)
            return to_list_array(
                encoded_bytes.view(dtype).astype(np.int32), offsets // dtype.itemsize
            )

        return map_chunks(ids, unpack_ids, "array<int>")


class _Encoder:
    def __init__(self, tokenizer_json: str, encoding: Encoding):
        # By default, tokenizers uses every core rather than just the one allocated to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = encoding.escape_special
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = None
        if _words_are_independent(json.loads(tokenizer_json)):
            self._cache = WordCache(self._encode_words)
            # In a byte-level vocabulary, each character of a token represents one byte.
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
                self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        if self._cache:
            encoded_bytes, offsets = self._cache.encode(data, offsets, _word_ends(data))
            ids = encoded_bytes.view(self._encoding.dtype)
            offsets //= ids.itemsize
        else:
            ids, offsets = self._encode_whole(data, offsets)
        return np.insert(ids, offsets[1:], self._encoding.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [
            text.decode(errors="replace")
            for text in to_binary_array(data, offsets).to_pylist()
        ]
        encoded_texts = self._tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )
        id_lists = [encoded.ids for encoded in encoded_texts]
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), self._encoding.dtype)
        return ids, lengths_to_offsets(list(map(len, id_lists)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those whose tokens cannot merge to reduce per-call overhead."""
        data, offsets = flatten_bytes(_decode_utf8_lossy(words))
        can_concatenate = np.isin(offsets, _word_ends(data), kind="table")
        can_concatenate[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(data, offsets[~can_concatenate])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, id_offsets)


def _to_fixed_width(values: pa.Array, width: int) -> np.ndarray:
    """Encode values as length-prefixed, zero-padded rows of ``width`` bytes (all zeros if too long)."""
    data, offsets = flatten_bytes(values)
    lengths = np.diff(offsets)
    lengths = np.where(lengths < width, lengths, 0).astype(np.uint8)
    fields = np.lib.stride_tricks.sliding_window_view(np.pad(data, (1, width)), width)[
        offsets[:-1]
    ]
    fields *= np.arange(width, dtype=np.uint8) <= lengths[:, None]
    fields[:, 0] = lengths
    return fields


def _from_fixed_width(fields: np.ndarray) -> pa.Array:
    is_payload = np.arange(1, fields.shape[1], dtype=np.uint8) <= fields[:, :1]
    return to_binary_array(fields[:, 1:][is_payload], lengths_to_offsets(fields[:, 0]))


def _decode_utf8_lossy(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])


def _words_are_independent(tokenizer_config: dict) -> bool:
    """Return True for plain byte-level tokenizers, whose tokens never extend from a word into whitespace."""
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and "merges" in model
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in tokenizer_config.get("added_tokens", [])
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets where ASCII whitespace follows a character that is definitely not whitespace."""
    split_points = np.flatnonzero(is_space(data[1:]) & (data[:-1] > 0x20)) + 1
    after_wide_space = (data[split_points - 1] >= 0x80) & np.isin(
        data[split_points - 2], _WIDE_SPACE_BYTES
    )
    return split_points[~after_wide_space]
