"""Test quality metrics against a Python reference, and filtering on synthetic high- and low-quality texts."""

import base64
import random
from collections import Counter

import pytest

from ledgermart.llm import quality_rules
from ledgermart.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from ledgermart.llm.queries import read_documents
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents, generate_text, split_words
from tests.support import get_sample_dir

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    word_chars = sum(map(len, words))
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_random_text(num_words):
    rng = random.Random(num_words)
    return " ".join(
        base64.b85encode(rng.randbytes(32)).decode() for _ in range(num_words)
    )


def generate_repetitive_text(num_words):
    return " ".join(f"{'=' * 40}{number}" for number in range(num_words))


def test_counts_match_python_reference(spark):
    rows = corpora.make_edge_case_documents()
    rows += [
        (30, "a b c x a b c"),
        (31, "a a a a"),
        (32, "a b\n\n \na b\n a b\na b\r\n \na b"),
    ]
    rows += [(33, "c x a"), (34, generate_text(1, 49)), (35, generate_text(1, 50))]
    rows += [
        (
            36 + n,
            f"{generate_text(2, 25)} {generate_text(3, 50 - n)} {generate_text(2, 25)}",
        )
        for n in range(2)
    ]
    evaluated_df = evaluate_quality(documents(spark, rows, 1))
    assert to_multiset(evaluated_df.select("doc_id", *COUNTS)) == to_multiset(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    reasons = dict(
        evaluated_df.filter("doc_id BETWEEN 34 AND 37")
        .select("doc_id", "reason")
        .collect()
    )
    assert reasons == {34: "too_few_words", 35: None, 36: None, 37: "repeated_words"}


def test_compression_rules_reject_low_quality_texts_that_pass_base_rules(spark):
    expected = [
        (quality_rules.__doc__, None),
        (generate_text(1, 60), None),
        (generate_text(2, 30_000), None),
        (generate_text(3, 3000) + " " + generate_random_text(60), None),
        (generate_repetitive_text(300), "repetitive"),
        (generate_random_text(60), "incompressible"),
        (generate_random_text(200) + " " + generate_repetitive_text(200), "odd_chunks"),
    ]
    evaluated_df = evaluate_quality(
        documents(spark, enumerate(text for text, _ in expected))
    )
    actual = (
        evaluated_df.orderBy("doc_id").select("base_failed", "reason", "kept").collect()
    )
    assert actual == [(False, reason, reason is None) for _, reason in expected]


def test_compression_limits_are_interpolated_by_length():
    rules = QualityRules(
        bands=[CompressionBand(100, 0.5, 1.0), CompressionBand(10_000, 0.1, 0.6)]
    )
    lower_bounds, upper_bounds = rules.limits([0, 99, 100, 1000, 10**9])
    assert list(lower_bounds) == pytest.approx([0, 0, 0.5, 0.3, 0.1])
    assert list(upper_bounds) == pytest.approx([float("inf")] * 2 + [1.0, 0.8, 0.6])


def test_bands_fitted_on_tabular_text_accept_it_and_reject_prose(spark):
    tabular_texts = [
        generate_repetitive_text(num_words) for num_words in range(100, 400)
    ]
    docs = documents(spark, enumerate([generate_text(1, 2000), None, *tabular_texts]))
    evaluated_df = evaluate_quality(
        docs, quality_rules.fit_bands(docs, QualityRules(chunk_bytes=4096))
    )
    rejected_df = evaluated_df.filter("NOT kept").select("doc_id", "reason")
    assert to_multiset(rejected_df) == to_multiset(
        [(0, "incompressible"), (1, "too_few_words")]
    )
    assert quality_rules.fit_bands(documents(spark, [])) == QualityRules()


def test_bands_alone_accept_good_documents_and_reject_repetitive_ones(spark):
    labels_df = spark.read.parquet(f"{get_sample_dir('sf0.1')}/labels.parquet")
    evaluated_df = evaluate_quality(read_documents(spark, get_sample_dir("sf0.1")))
    assert "Exchange" not in corpora.get_physical_plan(evaluated_df)
    high_quality_df = evaluated_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND NOT base_failed"
    )
    assert set(to_multiset(high_quality_df.select("kept"))) == {(True,)}
    band_failed_counts = to_multiset(
        evaluated_df.filter("reason = 'repeated_words'").select("band_failed")
    )
    assert band_failed_counts[True,] > 0.9 * band_failed_counts.total()


def test_drop_low_quality_leaves_passing_rows_unchanged(spark):
    text = generate_text(1, 80)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, generate_repetitive_text(80)),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "false AS kept"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text", "kept")) == to_multiset(
        (*row, False) for row in rows[:3]
    )
    corpora.assert_conflicting_columns_preserved(evaluate_quality(docs))
    assert drop_low_quality(documents(spark, [])).collect() == []
