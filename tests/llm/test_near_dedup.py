"""Test near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm import near_dedup
from ledgermart.llm.minhash import Shingles
from ledgermart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm import corpora
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
)


def shingles(text, width=5):
    words = corpora.split_words(corpora.lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_marks(rows, width=5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components):
        min_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of distinct candidate pairs in each round of exact Jaccard verification."""
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(candidates_df, *args):
        pair_counts.append(candidates_df.select("node", "centre").distinct().count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return pair_counts


def test_components_match_brute_force_for_edge_cases_chains_and_threshold(spark):
    rows = corpora.make_edge_case_documents()
    rows += [(100 + n, make_numbered_words(10 * n, 10 * n + 100)) for n in range(12)]
    rows += [
        (200 + n, replace_random_words(generate_text(9, 200), n, n % 9))
        for n in range(30)
    ]
    # Sharing 75 of 100 shingles exactly meets the Jaccard threshold; 74 falls below it.
    rows += [
        (300, make_numbered_words(1000, 1104)),
        (301, make_numbered_words(1000, 1079)),
    ]
    rows += [
        (302, make_numbered_words(1026, 1104)),
        (303, "TWO words"),
        (304, "two words too"),
    ]
    actual = to_multiset(mark_near_duplicates(documents(spark, rows)))
    assert actual == to_multiset(expected_marks(rows))
    assert {(111, 96, 100, False), (301, 75, 300, False), (302, 74, 302, True)} <= set(
        actual
    )
    assert {(303, 1, 4, False), (0, 0, 0, True), (1, 0, 1, True)} <= set(actual)


def test_finds_edges_missed_by_initial_star_graphs(spark, compared_pairs):
    # Sets drawn from a small vocabulary share LSH buckets, though few pairs are near-duplicates.
    rng = random.Random(5)
    vocabulary = make_numbered_words(0, 40).split()
    rows = [(n, " ".join(rng.sample(vocabulary, 28))) for n in range(150)]
    expected = to_multiset(expected_marks(rows, width=1))
    assert 10 < len({component for _, _, component, _ in expected}) < 140
    config = SimilarityConfig(shingle_words=1, bands=16, rows=1)
    assert to_multiset(mark_near_duplicates(documents(spark, rows), config)) == expected
    assert len(compared_pairs) > 1


def test_large_clusters_and_shared_passages_produce_few_candidate_pairs(
    spark, compared_pairs
):
    original = generate_text(10, 150)
    passage = generate_text(11, 100)
    rows = [(n, original) for n in range(400)]
    rows += [
        (1000 + n, replace_random_words(original, n, 1 + n % 3)) for n in range(400)
    ]
    rows += [
        (2000 + n, f"{passage} {generate_text(100 + n, 10 + n % 60)}")
        for n in range(400)
    ]
    assert to_multiset(mark_near_duplicates(documents(spark, rows))) == to_multiset(
        expected_marks(rows)
    )
    assert sum(compared_pairs) < 5 * len(rows)


def test_heavily_edited_copies_without_original_avoid_all_pairs_comparison(
    spark, compared_pairs
):
    rows = [
        (n, replace_random_words(generate_text(10, 150), n, 1 + n % 5))
        for n in range(1000)
    ]
    assert to_multiset(mark_near_duplicates(documents(spark, rows))) == to_multiset(
        expected_marks(rows)
    )
    assert sum(compared_pairs) < 20 * len(rows)


def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins():
    for size in (8, 40, 2000):
        pairs = [(10_000 * n, 10_000 * n + size // 4) for n in range(150)]
        texts = [
            make_numbered_words(start, start + size) for pair in pairs for start in pair
        ]
        signatures = Shingles.of(pa.array(texts), 1).signatures(128)
        assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
            0.6, abs=0.02
        )


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text(12, 80)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (2, "other"),
        (4, None),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, [*rows, (5, None)]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [(2, text), (2, "other"), (4, None), (5, None)]
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []
