"""Tests that the audit sample is exact even though only the IDs with the lowest hashes are ranked."""

from hashlib import md5

from ledgermart.analytics.monitoring import audit_sample
from ledgermart.sources.tables import create_small_table
from tests.support import measured, collect_sorted_rows

POSTING_EXPRS = [
    "id AS transaction_id",
    "DATE '1995-01-01' AS transaction_date",
    "'X' AS operation_code",
]


def sort_by_hash(ids):
    return sorted(
        ids, key=lambda transaction_id: md5(str(transaction_id).encode()).hexdigest()
    )


def expected_sample(ids, sample_size):
    ranked_ids = enumerate(sort_by_hash(ids)[:sample_size], 1)
    return sorted(
        (1995, "X", transaction_id, rank, len(ids), len(ids) / sample_size)
        for rank, transaction_id in ranked_ids
    )


def test_samples_large_stratum_without_shuffling_all_ids(spark):
    postings_df = (
        spark.range(50_000).union(spark.range(1_000)).selectExpr(POSTING_EXPRS)
    )
    with measured(spark) as metrics:
        assert collect_sorted_rows(audit_sample(postings_df)) == expected_sample(
            range(50_000), 100
        )
    assert metrics["shuffled"] < 5_000


def test_stratum_with_few_low_hashes_returns_full_sample(spark):
    sorted_ids = sort_by_hash(range(5_000))
    ids = sorted_ids[:2] + sorted_ids[-500:]
    postings_df = create_small_table(spark, zip(ids), "id bigint").selectExpr(
        POSTING_EXPRS
    )
    assert collect_sorted_rows(audit_sample(postings_df, 5)) == expected_sample(ids, 5)
