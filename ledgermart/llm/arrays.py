"""Vectorized NumPy and Arrow helpers for processing a batch of texts without per-word loops.

Ragged data is stored as a flat array plus offsets: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_ODD_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_by_item(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` within each item."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each item."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def factorize(values) -> np.ndarray:
    """Encode values as zero-based integer codes, one code per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def number_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply ``factorize`` to pairs of integers below 2^31."""
    return factorize(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a well-mixed 64-bit hash of each ordered pair of 64-bit values."""
    mixed = left * _ODD_MULTIPLIERS[0] + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, using log(width) doubling passes.

    ``combine`` merges the results of two equal-width windows, which may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start position and item index of each window that fits within one item."""
    counts = np.maximum(np.diff(offsets) - (width - 1), 0)
    return concat_ranges(offsets[:-1], counts), parent_indices(
        lengths_to_offsets(counts)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split ``texts`` into words, lowercasing ASCII letters first if ``lower`` is set."""
        data, text_offsets = flatten_bytes(texts)
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        in_word = np.pad(~is_space(data), 1)
        same_word = in_word[:-1] & in_word[1:]
        same_word[text_offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~same_word)
        ends = np.flatnonzero(in_word[:-1] & ~same_word)
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and the vocabulary index of each word occurrence."""
        words = to_binary_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, deterministic across tasks."""
    items = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))
