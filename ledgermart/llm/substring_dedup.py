"""Exact substring deduplication over sliding word windows, using super-k-mers to reduce the shuffle.

A window's minimiser is the minimum hash of its word n-grams. Identical windows always share a
minimiser, and adjacent windows usually do. Consecutive windows with the same minimiser form a
super-k-mer, which is shuffled to that minimiser's bucket as a single packed string. Each word is
therefore shuffled about three times instead of once per window. Within a bucket, windows are sorted
and compared word for word.

The corpus is scanned three times:

1. Find the most frequent words, which are dictionary-encoded in the packed strings, and the hot
   minimisers that would skew a bucket. Neither affects the result.
2. Emit the super-k-mers. Duplicates detected within a task are flagged map-side and their payload
   is shuffled once. Windows of a hot minimiser are spread across all buckets by window hash.
3. Remove the duplicate windows from the texts.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    count_by_item,
    range_mask,
    flatten_bytes,
    hash_pairs,
    hash_values,
    to_list_array,
    factorize,
    parent_indices,
    concat_ranges,
    sliding_reduce,
    to_struct_array,
    window_starts,
)
from ledgermart.llm.groups import KEY_TYPE, document_key, unpack_row
from ledgermart.llm.tasks import (
    CHUNK_BYTES,
    split_batches,
    map_chunks,
    broadcast_model,
    limit_arrow_batch_size,
)
from ledgermart.session import get_shuffle_partitions
from ledgermart.sources.scratch import materialize

# Bytes >= 0xF5 never occur in UTF-8, so they can terminate packed words losslessly: 0xFF ends a
# literal word, and the others end a dictionary code of one to three bytes.
_FIRST_END, _SPELLED_END = 0xF5, b"\xff"
_MAX_DICTIONARY_WORDS = 2**17
_WINDOWS_PER_BUCKET = 2**16
# A minimiser is hot if its window count exceeds both the bucket size and this share of all windows.
# The share caps the list of hot minimisers at 64 MB (eight bytes each).
_HOT_MINIMISER_SHARE = 2**-23
# Minimiser loads are estimated by sampling one in this many windows, so most minimisers emit no row.
_LOAD_STEP = 2**10
# Maximum number of already emitted duplicate super-k-mers cached per task.
_CACHE_SIZE = 2**14
_EMPTY_SENT_CACHE = pa.array([], pa.binary())
# Maximum windows per super-k-mer. Only repetitive text keeps the same minimiser for longer.
_MAX_RUN_LENGTH = 256

_FREQUENCY_SCHEMA = pa.schema(
    [("word", pa.binary()), ("minimiser", pa.int64()), ("count", pa.int64())]
)
_SPAN_SCHEMA = f"key {KEY_TYPE}, first int, end int"
_SUPER_K_MER_SCHEMA = f"{_SPAN_SCHEMA}, packed binary, repeated boolean, bucket bigint"
_REMOVAL_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    window_words: int = 35,
    minimiser_words: int = 5,
) -> DataFrame:
    """Remove every word covered by a window that is duplicated within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. Words are matched
    exactly, ignoring the whitespace between them. Each row is returned with its deduplicated text
    plus ``n_words``, ``n_removed`` and ``removed_spans`` (the removed UTF-8 byte ranges). Whitespace
    around a removed span is preserved. Null or empty text has zero words and is left unchanged.
    Duplicate rows match each other regardless of their ids. Empty input returns no rows.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError(
            "A minimiser must have between one word and as many as a window."
        )
    limit_arrow_batch_size(docs.sparkSession)
    windows = _Windows(window_words, minimiser_words)
    keyed_df = docs.select(
        document_key(id_column, text_column), F.struct("*").alias("row")
    )
    text = F.col("row")[text_column].alias("text")
    repeated_spans_df = _find_repeated_spans(keyed_df.select("key", text), windows)

    joined_df = keyed_df.join(repeated_spans_df, "key", "left")
    deduped_df = joined_df.withColumn(
        "cut",
        map_chunks(F.struct(text, "spans"), _remove_spans, _REMOVAL_RESULT_SCHEMA),
    )
    return unpack_row(
        deduped_df,
        **{text_column: F.coalesce("cut.text", text)},
        n_words="cut.n_words",
        n_removed="cut.n_removed",
        removed_spans="cut.spans",
    )


def _find_repeated_spans(texts: DataFrame, windows: "_Windows") -> DataFrame:
    """Return ``(key, spans)`` rows with the word ranges covered by duplicate windows per document."""
    get_routing = broadcast_model(
        texts.sparkSession, _collect_frequency_stats(texts, windows), _Routing.build
    )

    def emit_super_k_mers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sent = _EMPTY_SENT_CACHE
        for chunk in split_batches(batches, "text"):
            rows = _mark_duplicate_super_k_mers(
                windows.super_k_mers(chunk, get_routing()), sent
            )
            repeated_payloads = rows["packed"].filter(rows["repeated"]).drop_null()
            sent = pa.concat_arrays([repeated_payloads, sent])[:_CACHE_SIZE]
            yield get_routing().address(rows)

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            span_batch
            for rows in _rebatch_by_bucket(batches)
            for span_batch in windows.repeats(rows)
        )

    bucketed_df = texts.mapInArrow(emit_super_k_mers, _SUPER_K_MER_SCHEMA).repartition(
        "bucket"
    )
    spans_df = bucketed_df.sortWithinPartitions("bucket").mapInArrow(
        find_bucket_duplicates, _SPAN_SCHEMA
    )
    doc_spans_df = spans_df.groupBy("key").agg(
        F.collect_set(F.struct("first", "end")).alias("spans")
    )
    return materialize(doc_spans_df, "repeats", release_shuffles=True)


def _collect_frequency_stats(
    texts: DataFrame, windows: "_Windows"
) -> tuple[list[bytes], np.ndarray, int]:
    """Return the most frequent words, the hot minimisers and the number of buckets."""
    counts_df = texts.select("text").mapInArrow(
        lambda batches: map(windows.census, split_batches(batches, "text")),
        "word binary, minimiser bigint, count bigint",
    )
    totals_df = counts_df.groupBy("word", "minimiser").agg(
        F.sum("count").alias("total")
    )
    totals_df = materialize(totals_df, "census", release_shuffles=True)
    total_row = totals_df.filter("word IS NULL AND minimiser IS NULL").first()
    window_count = total_row.total if total_row else 0
    hot_threshold = max(_WINDOWS_PER_BUCKET, _HOT_MINIMISER_SHARE * window_count)
    hot_minimisers_df = totals_df.filter(
        F.col("minimiser").isNotNull() & (F.col("total") > hot_threshold)
    )
    top_words_df = (
        totals_df.filter("word IS NOT NULL")
        .orderBy(F.desc("total"))
        .limit(_MAX_DICTIONARY_WORDS)
    )
    return (
        top_words_df.toArrow()["word"].to_pylist(),
        hot_minimisers_df.select("minimiser").toArrow()[0].to_numpy(),
        max(
            window_count // _WINDOWS_PER_BUCKET,
            16 * get_shuffle_partitions(texts.sparkSession),
        ),
    )


@dataclass(frozen=True)
class _Routing:
    """Word dictionary and bucket assignment shared by all tasks."""

    codes: dict[bytes, bytes]
    overfull: np.ndarray
    buckets: int

    @staticmethod
    def build(frequency_stats: tuple[list[bytes], np.ndarray, int]) -> "_Routing":
        words, hot_minimisers, bucket_count = frequency_stats
        digits = range(_FIRST_END)
        terminators = range(_FIRST_END, _SPELLED_END[0])
        codes = (
            code
            for n in range(3)
            for code in itertools.product(*[digits] * n, terminators)
        )
        sorted_minimisers = np.sort(hot_minimisers.view(np.uint64))
        return _Routing(
            dict(zip(words, map(bytes, codes))), sorted_minimisers, bucket_count
        )

    def is_overfull(self, minimisers: np.ndarray) -> np.ndarray:
        upper_bounds = np.searchsorted(self.overfull, minimisers, "right")
        return upper_bounds > np.searchsorted(self.overfull, minimisers)

    def pack(self, vocabulary: pa.Array) -> pa.Array:
        words = vocabulary.to_numpy(zero_copy_only=False)
        get_code = self.codes.get
        return pa.array(
            [get_code(word) or word + _SPELLED_END for word in words], pa.binary()
        )

    def address(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Replace ``route`` with ``bucket``. Rows with no payload pass through, so any bucket works."""
        routes = rows["route"].to_numpy()
        keys = (
            field.fill_null(0).to_numpy().view(np.uint64)
            for field in rows["key"].flatten()
        )
        routes = np.where(
            rows["packed"].is_valid(), routes, hash_pairs(hash_pairs(*keys), routes)
        )
        buckets = pa.array(routes % np.uint64(self.buckets), pa.int64())
        return rows.drop_columns("route").append_column("bucket", buckets)


@dataclass(frozen=True)
class _Windows:
    """Executor-side operations on sliding windows of ``width`` words."""

    width: int
    minimiser_width: int

    def census(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Count a chunk's repeated words and total windows; estimate distinct windows per minimiser."""
        words = Words.of(chunk["text"])
        vocabulary, word_ids = words.vocabulary()
        word_hashes, (starts, _) = hash_values(vocabulary)[word_ids], window_starts(
            words.bounds, self.width
        )
        window_hashes = sliding_reduce(word_hashes, self.width, hash_pairs)[starts]
        # Salt the sampling hash per chunk so that the summed estimates are unbiased.
        is_sampled = (
            hash_pairs(window_hashes, word_hashes.sum()) % np.uint64(_LOAD_STEP) == 0
        )
        _, distinct_indices = np.unique(window_hashes[is_sampled], return_index=True)
        sampled_minimisers = self._minimisers(word_hashes)[
            starts[is_sampled][distinct_indices]
        ].view(np.int64)
        word_counts = np.bincount(word_ids)
        tables = [
            _FREQUENCY_SCHEMA.empty_table(),
            pa.table(
                {
                    "word": vocabulary.filter(word_counts > 1),
                    "count": word_counts[word_counts > 1],
                }
            ),
            pa.table(
                {
                    "minimiser": sampled_minimisers,
                    "count": np.full(len(sampled_minimisers), _LOAD_STEP),
                }
            ),
            pa.table({"count": [len(starts)]}),
        ]
        return (
            pa.concat_tables(tables, promote_options="default")
            .combine_chunks()
            .to_batches()[0]
        )

    def super_k_mers(self, chunk: pa.RecordBatch, routing: _Routing) -> pa.RecordBatch:
        """Return one row per super-k-mer (per window for hot minimisers), with its ``route`` hash."""
        words = Words.of(chunk["text"])
        vocabulary, word_ids = words.vocabulary()
        word_hashes = hash_values(vocabulary)[word_ids]
        codes = routing.pack(vocabulary)
        starts, doc_indices = window_starts(words.bounds, self.width)
        positions = starts - words.bounds[doc_indices]
        minimisers = self._minimisers(word_hashes)[starts]

        def pack_runs(run_starts, run_lengths, routes, is_repeated) -> pa.RecordBatch:
            word_counts = run_lengths + (self.width - 1)
            data, word_offsets = flatten_bytes(
                codes.take(word_ids[concat_ranges(starts[run_starts], word_counts)])
            )
            return pa.record_batch(
                {
                    "key": chunk["key"].take(doc_indices[run_starts]),
                    "first": positions[run_starts].astype(np.int32),
                    "end": (positions[run_starts] + word_counts).astype(np.int32),
                    "packed": to_binary_array(
                        data, word_offsets[lengths_to_offsets(word_counts)]
                    ),
                    "repeated": is_repeated,
                    "route": routes,
                }
            )

        run_starts = np.flatnonzero(
            run_start_mask(doc_indices, minimisers, positions // _MAX_RUN_LENGTH)
        )
        run_lengths = np.diff(run_starts, append=len(starts))
        rows = pack_runs(
            run_starts,
            run_lengths,
            minimisers[run_starts],
            np.zeros(len(run_starts), bool),
        )
        if not (needs_split := routing.is_overfull(minimisers[run_starts])).any():
            return rows
        rows = _mark_duplicate_super_k_mers(rows)
        needs_split &= np.asarray(rows["packed"].is_valid())
        window_indices = concat_ranges(
            run_starts[needs_split], run_lengths[needs_split]
        )
        routes = sliding_reduce(word_hashes, self.width, hash_pairs)[
            starts[window_indices]
        ]
        is_repeated = np.repeat(
            np.asarray(rows["repeated"])[needs_split], run_lengths[needs_split]
        )
        window_rows = pack_runs(
            window_indices, np.ones_like(window_indices), routes, is_repeated
        )
        return pa.concat_batches([rows.filter(~needs_split), window_rows])

    def repeats(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the spans of duplicate windows. ``rows`` must hold complete buckets of super-k-mers."""
        yield rows.select(["key", "first", "end"]).filter(rows["repeated"])
        data, row_offsets = flatten_bytes(rows["packed"])
        word_offsets = np.append(0, np.flatnonzero(data >= _FIRST_END) + 1)
        word_ids = factorize(to_binary_array(data, word_offsets))
        row_offsets = np.searchsorted(word_offsets, row_offsets)
        starts, row_indices = window_starts(row_offsets, self.width)
        already_emitted = rows["repeated"].to_numpy(zero_copy_only=False)
        is_new_duplicate = (
            self._occur_again(word_ids, starts) & ~already_emitted[row_indices]
        )

        starts = starts[is_new_duplicate]
        row_indices = row_indices[is_new_duplicate]
        run_starts = np.flatnonzero(
            run_start_mask(row_indices, starts - np.arange(len(starts)))
        )
        first = (
            rows["first"].to_numpy()[row_indices] + starts - row_offsets[row_indices]
        )[run_starts]
        end = first + np.diff(run_starts, append=len(starts)) + (self.width - 1)
        spans = {"first": first.astype(np.int32), "end": end.astype(np.int32)}
        yield pa.record_batch(
            {"key": rows["key"].take(row_indices[run_starts])} | spans
        )

    def _occur_again(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of duplicate windows, finding candidates by hash and verifying their words."""
        window_hashes = sliding_reduce(
            word_ids.view(np.uint64), self.width, hash_pairs
        )[starts]
        order = np.argsort(window_hashes)
        matches_previous = ~run_start_mask(window_hashes[order])
        candidates = order[matches_previous | np.roll(matches_previous, -1)]
        is_duplicate = np.zeros(len(starts), bool)
        if len(candidates):
            windows = np.lib.stride_tricks.sliding_window_view(
                word_ids.astype(np.int32), self.width
            )
            window_bytes = (
                windows[starts[candidates]].view(f"V{4 * self.width}").ravel()
            )
            _, group_ids, counts = np.unique(
                window_bytes, return_inverse=True, return_counts=True
            )
            is_duplicate[candidates] = counts[group_ids] > 1
        return is_duplicate

    def _minimisers(self, word_hashes: np.ndarray) -> np.ndarray:
        ngram_hashes = sliding_reduce(word_hashes, self.minimiser_width, hash_pairs)
        return sliding_reduce(
            ngram_hashes, self.width - self.minimiser_width + 1, np.minimum
        )


def _mark_duplicate_super_k_mers(
    rows: pa.RecordBatch, sent: pa.Array = _EMPTY_SENT_CACHE
) -> pa.RecordBatch:
    """Flag identical super-k-mers as repeated and null out redundant payloads. The first occurrence
    keeps its payload so other rows' windows can match it, unless it is already in ``sent``.
    """
    group_ids = factorize(pa.concat_arrays([sent, rows["packed"].fill_null(b"")]))
    is_redundant = ~run_start_mask(np.maximum.accumulate(group_ids))[len(sent) :]
    updated_columns = {
        "packed": rows["packed"].take(
            pa.array(np.arange(len(rows)), mask=is_redundant)
        ),
        "repeated": (np.bincount(group_ids)[group_ids[len(sent) :]] > 1)
        | np.asarray(rows["repeated"]),
    }
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | updated_columns)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches, keeping each bucket's payloads together.

    Duplicates without a payload are yielded immediately, so they cannot exhaust memory.
    """
    buffer = []
    buffered_bytes = 0
    current_bucket = None
    for batch in map(_mark_duplicate_super_k_mers, batches):
        yield batch.filter(batch["packed"].is_null())
        batch = batch.filter(batch["packed"].is_valid())
        buckets = batch["bucket"].to_numpy()
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(run_start_mask(buckets)), len(buckets)]
        ):
            if buckets[start] != current_bucket and buffered_bytes >= CHUNK_BYTES // 4:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:stop])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_bucket = buckets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    """Remove word ranges from texts. Unchanged texts are returned as null to avoid transferring them."""
    texts, spans = rows.flatten()
    words = Words.of(texts)
    base_offsets = words.bounds[
        parent_indices(
            lengths_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
        )
    ]
    first, end = (
        base_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    is_removed = range_mask(len(words.starts), first, end)

    doc_indices = parent_indices(words.bounds)
    is_run_start = run_start_mask(doc_indices, is_removed)
    starts, ends = (
        words.starts[is_removed & is_run_start],
        words.ends[is_removed & np.roll(is_run_start, -1)],
    )
    span_doc_indices = doc_indices[is_removed & is_run_start]
    span_offsets = np.searchsorted(span_doc_indices, np.arange(len(texts) + 1))
    retained_bytes = np.delete(words.data, concat_ranges(starts, ends - starts))
    deduped_texts = to_binary_array(
        retained_bytes,
        words.text_bounds - lengths_to_offsets(ends - starts)[span_offsets],
    )
    changed_indices = pa.array(np.arange(len(texts)), mask=np.diff(span_offsets) == 0)
    starts, ends = (
        (offsets - words.text_bounds[span_doc_indices]).astype(np.int32)
        for offsets in (starts, ends)
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_removed=count_by_item(is_removed, words.bounds),
        spans=to_list_array(to_struct_array(start=starts, end=ends), span_offsets),
        text=deduped_texts.take(changed_indices).view(pa.string()),
    )
