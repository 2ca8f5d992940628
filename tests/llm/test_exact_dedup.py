"""Test exact deduplication against a pure Python group-by."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgermart.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from ledgermart.llm.groups import document_key, filter_documents_by_keys
from ledgermart.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import LARGE_DATA_CONF, measured, new_session


def expected_dedup_rows(rows, choose):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[corpora.lowercase_ascii(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


@pytest.mark.parametrize(
    ("choose", "shape"),
    [
        (max, {}),
        (min, {"fan_in": 2, "levels": 4, "run_length": 3}),
        (max, {"levels": 1}),
    ],
)
def test_marked_duplicates_match_reference_for_any_tree_shape(spark, choose, shape):
    rows = corpora.make_edge_case_documents() + [
        (100 + n, f"Text {min(n % 90, 60)}") for n in range(900)
    ]
    marked_df = mark_exact_duplicates(
        documents(spark, rows, 19), keep_largest=choose is max, **shape
    )
    assert marked_df.columns == [
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]
    assert to_multiset(marked_df) == to_multiset(expected_dedup_rows(rows, choose))


def test_only_ascii_letters_are_lowercased(spark):
    rows = [(1, "Straße É"), (2, "STRAßE É"), (3, "straße é"), (4, "straße É ")]
    marked_df = mark_exact_duplicates(documents(spark, rows), keep_largest=True)
    assert to_multiset(marked_df.select("doc_id", "keep_id")) == to_multiset(
        [(1, 2), (2, 2), (3, 3), (4, 4)]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.lit("00" * 32))
    marked_df = mark_exact_duplicates(
        documents(spark, [(1, "ab"), (2, "ba"), (3, "AB"), (4, "a")])
    )
    assert to_multiset(marked_df.select("doc_id", "keep_id")) == to_multiset(
        [(1, 1), (2, 2), (3, 1), (4, 4)]
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "A"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(1, "a"), (1, "b"), (None, "c"), (3, None)]
    )
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_null_id_duplicates_are_reduced_before_single_shuffle(spark):
    distinct_rows = [(None, "copy"), *((n, f"text {n}") for n in range(100))]
    input_df = documents(
        new_session(spark, LARGE_DATA_CONF), distinct_rows + [(None, "copy")] * 5000
    )
    docs = materialize(input_df, "docs")
    keys_df = materialize(
        docs.select(document_key("doc_id", "text")).distinct(), "keys"
    )
    with measured(spark) as metrics:
        assert to_multiset(
            filter_documents_by_keys(docs, keys_df, "doc_id", "text")
        ) == to_multiset(distinct_rows)
    assert metrics["shuffled"] < 2.5 * len(distinct_rows)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
