"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from ledgermart.llm import substring_dedup
from ledgermart.llm.groups import document_key
from ledgermart.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents, generate_text, split_words
from tests.support import new_session


def expected_dedup_rows(rows, width=35):
    """Yield the expected ``(doc_id, n_words, n_removed, deduplicated text)`` for each row."""
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [" ".join(t[i : i + width]) for i in range(len(t) - width + 1)]
        for t in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_indices = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(width)
        }
        remaining_words = (
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


def collect_dedup_rows(result_df):
    rows = result_df.collect()
    return to_multiset(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


def test_dedup_matches_brute_force_reference(spark):
    rows = corpora.make_edge_case_documents()
    for doc_id, length in enumerate((34, 34, 35, 35, 120, 120, 120), start=100):
        rows.append(
            (
                doc_id,
                f"a{doc_id} {generate_text(length, length)} z{doc_id} {generate_text(doc_id, 40)}",
            )
        )
    rows += [
        (110, f"{generate_text(8, 40)} between {generate_text(8, 40)}"),
        (111, "la " * 2000 + "end"),
    ]
    rows += [
        (112, "do " * 35),
        (113, "re " * 36),
        (114, generate_text(120, 120).upper()),
    ]
    actual = collect_dedup_rows(remove_repeated_passages(documents(spark, rows)))
    assert actual == to_multiset(expected_dedup_rows(rows))
    removed_counts = {doc_id: n_removed for doc_id, _, n_removed, _ in actual}
    assert [removed_counts[n] for n in (100, 102, 110, 111, 112, 113, 114)] == [
        0,
        35,
        80,
        2000,
        0,
        36,
        0,
    ]


@pytest.mark.parametrize(("width", "minimiser"), [(1, 1), (9, 2), (11, 11)])
def test_small_vocabulary_matches_reference_across_window_sizes(
    spark, width, minimiser
):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(60)]
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_passages(
        docs_df, window_words=width, minimiser_words=minimiser
    )
    assert collect_dedup_rows(deduped_df) == to_multiset(
        expected_dedup_rows(rows, width)
    )


def test_skewed_minimiser_is_distributed_across_buckets(spark):
    # A four-word vocabulary has only 16 bigrams, so most windows share the same minimiser.
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("abcd", k=200))) for n in range(900)]
    rows += [(1000 + n, rows[n][1][100:300]) for n in range(20)]
    docs_df = documents(spark, rows)
    assert collect_dedup_rows(
        remove_repeated_passages(docs_df, minimiser_words=2)
    ) == to_multiset(expected_dedup_rows(rows))

    windows = substring_dedup._Windows(35, 2)
    texts_df = docs_df.select(document_key(*docs_df.columns), "text")
    routing = substring_dedup._Routing.build(
        substring_dedup._collect_frequency_stats(texts_df, windows)
    )
    super_k_mers = windows.super_k_mers(
        pa.concat_batches(texts_df.toArrow().to_batches()), routing
    )
    assert (
        max(Counter(routing.address(super_k_mers)["bucket"].to_pylist()).values())
        < len(super_k_mers) / 20
    )


def test_deduplicates_many_exact_and_near_duplicates_across_batches(spark):
    original = generate_text(1, 120)
    rows = [
        (n, original if n % 3 else corpora.replace_random_words(original, n, 2))
        for n in range(6000)
    ]
    rows += [
        (6000, f"{generate_text(2, 50)} {' '.join(split_words(original)[7:43])}"),
        (6001, "ha " * 400_000),
    ]
    session = new_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    )
    assert collect_dedup_rows(
        remove_repeated_passages(documents(session, rows))
    ) == to_multiset(expected_dedup_rows(rows))


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, " é\tone two\nthree  rest\n"),
        (2, "one  two three"),
        (3, "a\n\nb "),
        (4, None),
    ]
    docs_df = corpora.with_conflicting_columns(documents(spark, rows))
    deduped_df = remove_repeated_passages(docs_df, window_words=3, minimiser_words=2)
    assert deduped_df.columns == [
        *docs_df.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert deduped_df.orderBy("doc_id").select("text", "removed_spans").collect() == [
        (" é\t  rest\n", [(4, 17)]),
        ("", [(0, 14)]),
        ("a\n\nb ", []),
        (None, []),
    ]
    corpora.assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_empty_input_or_null_text(spark, rows):
    assert collect_dedup_rows(
        remove_repeated_passages(documents(spark, rows))
    ) == to_multiset(expected_dedup_rows(rows))
