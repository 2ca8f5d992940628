"""Word shingling, one-permutation MinHash signatures and exact set overlaps."""

import hashlib
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgermart.llm.arrays import (
    Words,
    lengths_to_offsets,
    run_start_mask,
    hash_pairs,
    hash_values,
    to_list_array,
    number_pairs,
    concat_ranges,
    sliding_reduce,
    to_struct_array,
    window_starts,
)

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 16


@dataclass(frozen=True)
class Shingles:
    """The distinct word shingles of each text in a batch, after ASCII lowercasing.

    A text shorter than the shingle width yields one shingle, or none if it has no words. ``ids``
    uniquely identify shingles within the batch; ``hashes`` are deterministic across tasks.
    """

    docs: np.ndarray
    ids: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        words = Words.of(texts, lower=True)
        vocabulary, word_ids = words.vocabulary()
        word_counts = np.diff(words.bounds)
        # Pad short texts with an out-of-vocabulary id, which cannot collide with a real word.
        offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, width), 0)
        )
        padded_ids = np.full(offsets[-1], len(vocabulary))
        padded_ids[concat_ranges(offsets[:-1], word_counts)] = word_ids
        word_hashes = np.append(hash_values(vocabulary), np.uint64(1))[padded_ids]

        starts, doc_idx = window_starts(offsets, width)
        shingle_ids = sliding_reduce(padded_ids, width, number_pairs)[starts]
        is_first = run_start_mask(
            np.maximum.accumulate(number_pairs(doc_idx, shingle_ids))
        )
        hashes = sliding_reduce(word_hashes, width, hash_pairs)[starts[is_first]]
        return cls(
            doc_idx[is_first],
            shingle_ids[is_first],
            hashes,
            np.bincount(doc_idx[is_first], minlength=len(texts)),
        )

    def hash_lists(self) -> pa.Array:
        """Return the list of shingle hashes for each text."""
        return to_list_array(self.hashes.view(np.int64), lengths_to_offsets(self.sizes))

    def signatures(self, num_bins: int) -> np.ndarray:
        """Compute a MinHash signature per text; the fraction of matching bins estimates Jaccard similarity.

        Uses one-permutation hashing (Li, Owen and Zhang, 2012): a single hash gives a shingle's bin
        and value. Each empty bin is filled from the first non-empty bin in its own random probe
        sequence, known as optimal densification (Shrivastava, 2017).
        """
        min_hashes = np.full((len(self.sizes), num_bins), _EMPTY)
        np.minimum.at(
            min_hashes.ravel(),
            self.docs * num_bins + _bin(self.hashes, num_bins),
            self.hashes,
        )
        densified = min_hashes.copy()
        doc_idx, empty_bins = np.nonzero(
            (min_hashes == _EMPTY) & (self.sizes > 0)[:, None]
        )
        seeds = hash_pairs(
            np.arange(num_bins, dtype=np.uint64)[:, None], np.uint64(num_bins)
        )
        for first_probe in itertools.count(step=_PROBE_BATCH_SIZE):
            if not len(doc_idx):
                return densified
            probes = np.arange(
                first_probe, first_probe + _PROBE_BATCH_SIZE, dtype=np.uint64
            )
            candidates = min_hashes[
                doc_idx[:, None], _bin(hash_pairs(seeds, probes), num_bins)[empty_bins]
            ]
            fill_values = candidates[
                np.arange(len(doc_idx)), (candidates != _EMPTY).argmax(axis=1)
            ]
            densified[doc_idx, empty_bins] = fill_values
            doc_idx = doc_idx[fill_values == _EMPTY]
            empty_bins = empty_bins[fill_values == _EMPTY]


def compute_sketches(
    texts: pa.Array, width: int, num_bands: int, rows_per_band: int
) -> pa.Array:
    """Return each text's shingle set ``size``, normalized text ``digest`` and one LSH bucket per band."""
    shingles = Shingles.of(texts, width)
    signatures = shingles.signatures(num_bands * rows_per_band).reshape(
        len(texts), num_bands, rows_per_band
    )
    buckets = np.arange(num_bands, dtype=np.uint64)
    for row in range(rows_per_band):
        buckets = hash_pairs(buckets, signatures[:, :, row])
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return to_struct_array(
        size=shingles.sizes,
        digest=[
            hashlib.sha256(b" ".join(text.lower().split())).digest()
            for text in text_bytes
        ],
        buckets=to_list_array(
            buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * num_bands
        ),
    )


def compute_overlaps(pairs: pa.StructArray, width: int) -> pa.Array:
    """Return the exact intersection (``shared``) and ``union`` sizes of each text pair's shingle sets."""
    shingles = Shingles.of(pa.concat_arrays(pairs.flatten()), width)
    pair_idx = shingles.docs % len(pairs)
    union_sizes = np.bincount(
        pair_idx[
            run_start_mask(np.maximum.accumulate(number_pairs(pair_idx, shingles.ids)))
        ],
        minlength=len(pairs),
    )
    return to_struct_array(
        shared=shingles.sizes.reshape(2, -1).sum(axis=0) - union_sizes,
        union=union_sizes,
    )


def _bin(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return (hashes % np.uint64(num_bins)).astype(np.int64)
