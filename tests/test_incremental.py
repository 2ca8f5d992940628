"""Test that incremental merges are idempotent and independent of batching and order."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.catalog import QUERIES
from ledgermart.concurrency import map_concurrently
from ledgermart.incremental import accounts, transactions
from ledgermart.marts.facts import FOREIGN_KEYS
from ledgermart.marts.star import (
    FACT_TABLE,
    Models,
    store_missing_marts,
    read_mart,
    read_marts,
)
from ledgermart.sources.warehouse import MARTS, Warehouse
from ledgermart.sql_specs import SqlSpecs
from tests import banks
from tests.support import measured, collect_sorted_rows, get_sample_dir

SPECS = SqlSpecs()


def test_merge_repair_and_upsert_are_order_independent(spark, write_bank, tmp_path):
    tables = banks.make_clean_bank()
    tables["raw_account"] += [
        banks.make_account_row(None),
        banks.make_account_row(5),
        banks.make_account_row(5, date=940101),
    ]
    tables["raw_trans"] += [banks.make_trans_row(4, account_id=7)]
    trans_updates = [
        banks.make_trans_row(2, amount=5),
        banks.make_trans_row(6, account_id=7),
        banks.make_trans_row(7, account_id=8),
    ]
    account_updates = [
        banks.make_account_row(7, district_id=69),
        banks.make_account_row(1, district_id=69, date=950505),
    ]
    tables["trans_feed"] = [
        banks.make_feed_message(n, n, row) for n, row in enumerate(trans_updates)
    ]
    tables["account_feed"] = [
        banks.make_feed_message(n, n, row) for n, row in enumerate(account_updates)
    ]
    tables_dir = write_bank(tables)

    def run_jobs(jobs):
        warehouse = Warehouse(spark, str(tmp_path / "-".join(jobs)))
        QUERIES["build_marts"](spark, tables_dir, warehouse.root)
        for job in jobs * 2:
            options = {"batches": 1} if job == "fact_incremental_merge" else {}
            QUERIES[job](spark, tables_dir, warehouse.root, **options)
        marts = read_marts(warehouse)
        join_condition = F.expr("branch_district_key = district_key")
        joined_df = marts[FACT_TABLE].join(
            marts["dim_district"], join_condition, "left"
        )
        return (
            collect_sorted_rows(
                joined_df.select("transaction_id", "amount", "district_id")
            ),
            collect_sorted_rows(
                marts["dim_account"].select("account_id", "account_open_year")
            ),
        )

    jobs = ("fact_incremental_merge", "late_account_repair", "dim_account_upsert")
    for fact_rows, account_rows in map_concurrently(
        spark, run_jobs, itertools.permutations(jobs)
    ).values():
        assert fact_rows[:3] == [(1, 100, 1), (2, 5, 1), (3, 7, 69)]
        assert fact_rows[3:] == [(4, 100, 69), (6, 100, 69), (7, 100, None)]
        assert account_rows == [(1, 1995), (2, 1993), (5, None), (7, 1993)]


def test_small_batch_avoids_full_fact_scan_and_rewrite(spark, warehouse, write_bank):
    bank = Bank.open(spark, get_sample_dir("sf0.01"))
    store_missing_marts(warehouse, Models(bank, keyed=True))
    for amount in (1, 2):
        feed = [
            banks.make_feed_message(
                n, amount, banks.make_trans_row(4000 * n, amount=amount)
            )
            for n in range(10)
        ]
        batch_df = Bank.open(spark, write_bank({"trans_feed": feed})).table(
            "trans_feed"
        )
        with measured(spark) as metrics:
            assert (
                transactions.merge_transactions(warehouse, batch_df, bank.codes) == 10
            )
        assert metrics["read"] < 1000 < warehouse.row_count(MARTS, FACT_TABLE) / 40
        assert metrics["written"] < 20


def test_fact_without_merge_metadata_is_rejected_and_unchanged(
    spark, warehouse, clean_dir
):
    warehouse.write(
        MARTS, FACT_TABLE, QUERIES["fact_transaction"](spark, clean_dir).limit(1)
    )
    with pytest.raises(ValueError, match="lacks account_id"):
        QUERIES["fact_incremental_merge"](spark, clean_dir, warehouse.root)
    assert read_mart(warehouse, FACT_TABLE).count() == 1


def test_only_restated_month_partitions_are_rewritten(spark, warehouse, write_bank):
    def get_files_by_month():
        paths = Path(warehouse.location(MARTS, transactions.LEDGER)).glob("*/*.parquet")
        return {
            path.parent.name.removeprefix("month_key="): path.name for path in paths
        }

    def restate(*updates):
        feed = [banks.make_feed_message(n, n, row) for n, row in enumerate(updates)]
        trans_rows = [
            banks.make_trans_row(month, date=950001 + 100 * month)
            for month in (1, 2, 3)
        ]
        tables_dir = write_bank({"raw_trans": trans_rows, "trans_feed": feed})
        report_df = QUERIES["fact_month_restatement"](spark, tables_dir, warehouse.root)
        return collect_sorted_rows(
            report_df.select("month_key", "rows_after", "restated")
        )

    restate()
    before = get_files_by_month()
    moved_row = banks.make_trans_row(1, date=950220)
    reformatted_row = banks.make_trans_row("03", date=950301, amount="1e2")
    assert restate(moved_row, reformatted_row) == [
        (199501, 0, True),
        (199502, 2, True),
        (199503, 1, False),
    ]
    after = get_files_by_month()
    assert after["199503"] == before["199503"] and after["199502"] != before["199502"]
    assert restate(moved_row, reformatted_row) == [
        (199502, 2, False),
        (199503, 1, False),
    ]
    assert get_files_by_month() == after


def test_late_account_repair_only_backfills_missing_keys(spark, warehouse, write_bank):
    tables = banks.make_clean_bank()
    tables["raw_trans"] += [
        banks.make_trans_row(4, account_id=7),
        banks.make_trans_row(5, account_id=8),
    ]
    tables["account_feed"] = [
        banks.make_feed_message(1, 0, banks.make_account_row("07")),
        banks.make_feed_message(2, 0, banks.make_account_row(1, district_id=69)),
    ]
    tables_dir = write_bank(tables)
    original_df = QUERIES["fact_transaction"](spark, tables_dir)
    for _ in range(2):
        repaired_df = QUERIES["late_account_repair"](spark, tables_dir, warehouse.root)
        key_status_df = repaired_df.select(
            "transaction_id", F.isnotnull("branch_district_key")
        )
        assert collect_sorted_rows(key_status_df) == [(4, True)]

    stored_df = warehouse.table(MARTS, FACT_TABLE).select(original_df.columns)
    assert stored_df.count() == 5
    is_unaffected = F.col("transaction_id") != 4
    assert collect_sorted_rows(stored_df.filter(is_unaffected)) == collect_sorted_rows(
        original_df.filter(is_unaffected)
    )
    assert collect_sorted_rows(
        accounts.read_dim_account(warehouse).select("account_id")
    ) == [(1,), (2,), (7,)]
