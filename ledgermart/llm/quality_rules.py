"""Document quality filters based on word counts, repetition and compression ratio.

The compression ratio of prose falls in a narrow band that depends on its length. Repetitive or
templated text falls far below the band, and encoded data or noise above it. Fixed-size chunks are
checked as well as the full text, because a mix of both can average out to the ratio of prose.

Each document is evaluated independently, in a single scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    Words,
    count_by_item,
    range_mask,
    is_space,
    number_pairs,
    sliding_reduce,
    to_struct_array,
    window_starts,
)
from ledgermart.llm.groups import unpack_row
from ledgermart.llm.tasks import map_chunks, limit_arrow_batch_size

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 3
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "compression_ratio": "double",
    "lowest_ratio": "double",
    "highest_ratio": "double",
    "n_chunks": "bigint",
    "n_odd_chunks": "bigint",
}


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-uncompressed size ratios for a text of ``length`` bytes."""

    length: int
    lowest: float
    highest: float


# Calibrated for prose in alphabetic scripts at zstd level 3. Lower bounds are about half the
# typical ratio; from 1 KiB up, upper bounds are just below the ratio of base64.
PROSE_BANDS = (
    CompressionBand(16, 0.50, 2.00),
    CompressionBand(128, 0.38, 1.10),
    CompressionBand(256, 0.32, 0.98),
    CompressionBand(512, 0.28, 0.86),
    CompressionBand(1024, 0.24, 0.78),
    CompressionBand(4096, 0.19, 0.73),
    CompressionBand(16384, 0.15, 0.70),
    CompressionBand(65536, 0.12, 0.68),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Ratio limits are interpolated between ``bands`` on log length. The last band applies to all
    longer texts; texts shorter than the first band skip the ratio check.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 30
    compression_level: int = 3

    def limits(self, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratios for the given text lengths."""
        band_lengths, min_ratios, max_ratios = np.array(sorted(self.bands), float).T
        log_lengths = np.log(np.maximum(lengths, 1))
        band_lengths = np.log(band_lengths)
        return np.interp(log_lengths, band_lengths, min_ratios, left=0), np.interp(
            log_lengths, band_lengths, max_ratios, left=np.inf
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics and the ``base_failed``, ``band_failed``, ``reason`` and ``kept`` columns.

    ``word_chars`` counts the code points in words; ``n_symbols`` the characters ``#*$%&|<>``;
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line; ``n_repeat_words`` the words
    in repeated trigrams. ``base_failed`` flags too few words or too many repeated words.
    ``n_odd_chunks`` counts the outliers among the ``n_chunks`` full chunks, whose compression ratio
    is outside the band. ``band_failed`` flags too many outlier chunks or an out-of-range ratio for
    the full text. ``reason`` names the first failed check.

    A null or empty text has zero counts and a null ratio, so it fails the minimum word count.
    Duplicate rows get the same result, and empty input returns no rows.
    """
    output_columns = [*_METRIC_TYPES, "base_failed", "band_failed", "reason", "kept"]
    return unpack_row(
        _with_quality_columns(docs, rules, text_column),
        **{name: name for name in output_columns},
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    return (
        _with_quality_columns(docs, rules, text_column).filter("kept").select("row.*")
    )


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    *,
    below: float = 0.5,
    above: float = 1.4,
    min_documents: int = 20,
) -> QualityRules:
    """Return a copy of ``rules`` with compression bands fitted to ``docs``.

    Documents that pass the word count checks are bucketed by length in powers of two. Each bucket
    with at least ``min_documents`` gets a band from ``below`` to ``above`` times its median ratio.
    If no bucket qualifies, the rules are returned unchanged.
    """
    length_bucket = F.round(F.log2(F.octet_length(F.col("row")[text_column]))).cast(
        "int"
    )
    valid_docs = _with_quality_columns(docs, rules, text_column).filter(
        "n_words > 0 AND NOT base_failed"
    )
    median_ratio = F.percentile_approx("compression_ratio", 0.5)
    bucket_stats = valid_docs.groupBy(length_bucket).agg(median_ratio, F.count("*"))
    bands = [
        CompressionBand(2**exponent, below * median, above * median)
        for exponent, median, doc_count in bucket_stats.collect()
        if doc_count >= min_documents
    ]
    return replace(rules, bands=sorted(bands) or rules.bands)


def _with_quality_columns(
    docs: DataFrame, rules: QualityRules, text_column: str
) -> DataFrame:
    def compute_metrics(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return to_struct_array(
            **_count_words(texts, raw_texts), **_compression_metrics(raw_texts, rules)
        )

    limit_arrow_batch_size(docs.sparkSession)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    metrics = map_chunks(F.col(text_column), compute_metrics, schema).alias("measures")
    docs_with_metrics = docs.select(F.struct("*").alias("row"), metrics).select(
        "row", "measures.*"
    )

    too_few_words = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    too_many_outliers = 100 * F.col(
        "n_odd_chunks"
    ) > rules.max_odd_chunk_percent * F.col("n_chunks")
    base_reason = F.when(too_few_words, "too_few_words").when(
        too_many_repeats, "repeated_words"
    )
    band_reason = (
        F.when(F.col("compression_ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("compression_ratio") > F.col("highest_ratio"), "incompressible")
        .when(too_many_outliers, "odd_chunks")
    )
    reason = F.coalesce(base_reason, band_reason)
    failure_flags = {
        "base_failed": base_reason.isNotNull(),
        "band_failed": band_reason.isNotNull(),
    }
    return docs_with_metrics.withColumns(
        failure_flags | {"reason": reason, "kept": reason.isNull()}
    )


def _count_words(texts: pa.Array, raw_texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    ngram_starts, doc_indices = window_starts(words.bounds, _REPEAT_WORDS)
    _, word_ids = words.vocabulary()
    ngram_ids = number_pairs(
        doc_indices, sliding_reduce(word_ids, _REPEAT_WORDS, number_pairs)[ngram_starts]
    )
    repeat_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    repeat_mask = range_mask(
        len(words.starts), repeat_starts, repeat_starts + _REPEAT_WORDS
    )
    char_start_mask = ((words.data & 0xC0) != 0x80) & ~is_space(words.data)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": count_by_item(char_start_mask, words.text_bounds),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": count_by_item(repeat_mask, words.bounds),
    }


def _compression_metrics(
    raw_texts: list[bytes], rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    compress = zstandard.ZstdCompressor(
        rules.compression_level, write_content_size=False
    ).compress
    chunk_size, (min_chunk_ratio, max_chunk_ratio) = rules.chunk_bytes, rules.limits(
        rules.chunk_bytes
    )

    def count_outlier_chunks(text: bytes) -> int:
        chunks = (
            text[end - chunk_size : end]
            for end in range(chunk_size, len(text) + 1, chunk_size)
        )
        return sum(
            not min_chunk_ratio <= len(compress(chunk)) / chunk_size <= max_chunk_ratio
            for chunk in chunks
        )

    lengths = np.array([len(text) for text in raw_texts])
    ratios = [len(compress(text)) / len(text) if text else None for text in raw_texts]
    min_ratios, max_ratios = rules.limits(lengths)
    return {
        "compression_ratio": pa.array(ratios, pa.float64()),
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "n_chunks": lengths // chunk_size,
        "n_odd_chunks": np.array([count_outlier_chunks(text) for text in raw_texts]),
    }
