"""Tests for builds with quality gates: persisted output, failure handling and recovery."""

import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermart.bank import POSTINGS, Bank
from ledgermart.catalog import QUERIES
from ledgermart.marts.star import FACT_TABLE, MART_KEYS, read_marts
from ledgermart.operators.calendar import Calendar
from ledgermart.plans import ingest
from ledgermart.plans.daily import DailyBuild
from ledgermart.plans.layers import Layers
from ledgermart.plans.runs import ALERTS, BUILD_STEPS
from ledgermart.quality import screening, suites
from ledgermart.quality.data_tests import run_tests
from ledgermart.sources.warehouse import AUDIT, MARTS, SEEDS, Warehouse
from ledgermart.staging.models import MODELLED_TABLES
from ledgermart.staging.scope import BuildSettings
from tests import banks
from tests.support import write_delivery, measured, collect_sorted_rows, get_sample_dir


class SimulatedCrash(BaseException):
    """Simulates a process crash."""


class FaultInjectingWarehouse(Warehouse):
    """Raises the given errors, one per attempt, after a partial write of the fact table."""

    def __init__(self, warehouse: Warehouse, errors: list[BaseException]):
        super().__init__(warehouse.spark, warehouse.root)
        self.errors = errors
        self.written = []

    def write(self, layer, name, df, partition_by=None):
        self.written.append((layer, name))
        if name == FACT_TABLE and self.errors:
            df.limit(1).write.mode("append").parquet(self.next_location(layer, name))
            raise self.errors.pop(0)
        super().write(layer, name, df, partition_by)


def make_bank_with_rows(**extra_rows):
    bank = banks.make_clean_bank()
    return bank | {name: bank[name] + rows for name, rows in extra_rows.items()}


def get_step_statuses(report_df):
    return [row.status for row in report_df.orderBy("step_no").collect()]


def test_suites_contain_45_tests():
    assert [len(suite) for suite in suites.SUITES.values()] == [6, 11, 28]


def test_failed_run_is_audited_and_preserves_last_good_marts(
    spark, warehouse, tmp_path
):
    success_report_df = DailyBuild(
        warehouse, write_delivery(spark, tmp_path / "good", banks.make_clean_bank())
    ).run()
    assert collect_sorted_rows(success_report_df) == [
        (1, "load_raw_data", "success", 0, 8),
        (2, "test_raw_data", "success", 0, None),
        (3, "load_reference_seeds", "success", 0, 20),
        (4, "build_staging", "success", 0, 7),
        (5, "test_staging", "success", 0, None),
        (6, "build_warehouse", "success", 0, 2191 + 2 + 2 + 2 + 3),
        (7, "test_warehouse", "success", 0, None),
    ]
    marts = {
        name: collect_sorted_rows(mart) for name, mart in read_marts(warehouse).items()
    }
    net_flows = QUERIES["net_flow_by_year"](spark, warehouse.root).collect()
    assert net_flows == [(1993, 1, 100), (1995, 1, Decimal("-30.50")), (1998, 1, 7)]

    invalid_tables = make_bank_with_rows(
        raw_trans=[banks.make_trans_row(4, amount="1,5", date=930230)]
    )
    failure_report_df = DailyBuild(
        warehouse, write_delivery(spark, tmp_path / "bad", invalid_tables)
    ).run()
    assert (
        get_step_statuses(failure_report_df)
        == ["success"] * 3 + ["failed"] + ["skipped"] * 3
    )
    assert {
        name: collect_sorted_rows(mart) for name, mart in read_marts(warehouse).items()
    } == marts

    audit_rows = (
        warehouse.table(AUDIT, BUILD_STEPS).orderBy("run_no", "step_no").collect()
    )
    assert [(step.run_no, step.fact_rows_after) for step in audit_rows] == [
        (1, 3)
    ] * 7 + [(2, 3)] * 7
    start_times = [step.started_at for step in audit_rows]
    assert (
        start_times[:11] == sorted(start_times[:11]) and start_times[11:] == [None] * 3
    )
    (alert,) = warehouse.table(AUDIT, ALERTS).collect()
    assert (alert.run_no, alert.step, alert.failures) == (2, "build_staging", 2)
    assert "raw_trans.amount" in alert.detail


@pytest.mark.parametrize(
    ("added", "failed_step"),
    [
        ({"raw_trans": [banks.make_trans_row(1)]}, 2),
        ({"raw_trans": [banks.make_trans_row("01")]}, 5),
        ({"raw_trans": [banks.make_trans_row(4, account_id=404)]}, 7),
    ],
)
def test_invalid_data_stops_build_at_expected_quality_gate(
    spark, warehouse, tmp_path, added, failed_step
):
    report_df = DailyBuild(
        warehouse,
        write_delivery(spark, tmp_path / "files", make_bank_with_rows(**added)),
    ).run()
    expected = (
        ["success"] * (failed_step - 1) + ["failed"] + ["skipped"] * (7 - failed_step)
    )
    assert get_step_statuses(report_df) == expected
    assert Path(warehouse.root, SEEDS).exists() == (failed_step > 3)
    assert Path(warehouse.root, MARTS).exists() == (failed_step > 6)


def test_crashed_build_resumes_at_incomplete_step(spark, warehouse, tmp_path):
    invalid_tables = make_bank_with_rows(
        raw_trans=[
            banks.make_trans_row(1, date=930101),
            banks.make_trans_row(4, account_id=404),
        ]
    )
    delivery = write_delivery(spark, tmp_path / "files", invalid_tables)
    with pytest.raises(SimulatedCrash):
        DailyBuild(
            FaultInjectingWarehouse(warehouse, [SimulatedCrash()]),
            delivery,
            screen=True,
        ).run()
    assert warehouse.exists(MARTS, "dim_account") and not warehouse.exists(
        MARTS, FACT_TABLE
    )

    failing_warehouse = FaultInjectingWarehouse(warehouse, [OSError("no space")] * 4)
    with pytest.raises(OSError, match="no space"):
        DailyBuild(failing_warehouse, delivery, screen=True).run(resume=True)
    assert failing_warehouse.written.count((MARTS, FACT_TABLE)) == 3

    flaky_warehouse = FaultInjectingWarehouse(warehouse, [OSError("no space")])
    assert (
        get_step_statuses(DailyBuild(flaky_warehouse, delivery, screen=True).run(True))
        == ["success"] * 7
    )
    assert set(flaky_warehouse.written) == {(MARTS, name) for name in MART_KEYS}
    assert collect_sorted_rows(
        warehouse.table(MARTS, FACT_TABLE).select("transaction_id")
    ) == [(1,), (2,), (3,)]

    assert Layers.as_built(warehouse)["raw_trans"].count() == 3
    ingest.load_table(warehouse, delivery, "trans")
    assert Layers.as_built(warehouse)["raw_trans"].count() == 5


def test_resume_restarts_build_if_files_or_tables_changed(spark, warehouse, tmp_path):
    def resume_until_fact_write():
        crashing_warehouse = FaultInjectingWarehouse(warehouse, [SimulatedCrash()])
        with pytest.raises(SimulatedCrash):
            DailyBuild(crashing_warehouse, delivery).run(resume=True)
        return {layer for layer, _ in crashing_warehouse.written}

    delivery = write_delivery(spark, tmp_path / "files", banks.make_clean_bank())
    resume_until_fact_write()
    # Correct a value without changing the row count or the file size.
    ledger_path = tmp_path / "files" / "trans.csv"
    ledger_path.write_bytes(ledger_path.read_bytes().replace(b"30.50", b"31.50"))
    os.utime(ledger_path, (0, 0))
    assert resume_until_fact_write() == {"raw", SEEDS, MARTS}
    assert ("31.50",) in collect_sorted_rows(
        warehouse.table("raw", "trans").select("amount")
    )
    ingest.load_lookups(warehouse, delivery)
    assert resume_until_fact_write() == {SEEDS, MARTS}


def test_run_is_not_resumed_after_quality_gate_failure(spark, warehouse, tmp_path):
    delivery = write_delivery(
        spark,
        tmp_path / "files",
        make_bank_with_rows(raw_trans=[banks.make_trans_row(1)]),
    )
    DailyBuild(warehouse, delivery).run()
    spy_warehouse = FaultInjectingWarehouse(warehouse, [])
    assert get_step_statuses(DailyBuild(spy_warehouse, delivery).run(resume=True))[
        :2
    ] == ["success", "failed"]
    assert ("raw", "trans") in spy_warehouse.written


def test_queries_use_rows_settings_and_marts_from_latest_build(
    spark, warehouse, tmp_path
):
    def run_query(name):
        return QUERIES[name](spark, warehouse.root)

    extra_rows = [
        banks.make_trans_row(4, account_id=404, amount=5000),
        banks.make_trans_row(5, date=991231, amount=1),
    ]
    tables = make_bank_with_rows(
        raw_trans=extra_rows, raw_district=[banks.make_district_row(77, a15="?")]
    )
    settings = BuildSettings(Calendar(date(1993, 1, 1), date(1999, 12, 31)), (69, 77))
    delivery = write_delivery(spark, tmp_path / "files", tables)
    report_df = DailyBuild(warehouse, delivery, screen=True, settings=settings).run()
    assert get_step_statuses(report_df) == ["success"] * 7

    assert collect_sorted_rows(run_query("net_flow_total")) == [(4, Decimal("77.50"))]
    assert collect_sorted_rows(
        run_query("fact_posting").agg(F.sum("signed_amount"))
    ) == [(Decimal("77.50"),)]
    assert (
        run_query("average_daily_balance")
        .agg(F.max("month_start_date"))
        .first()[0]
        .year
        == 1999
    )
    for name in ("test_raw_layer", "test_staging_layer", "test_mart_layer"):
        assert run_query(name).filter("status = 'FAIL'").isEmpty()
    assert (
        run_query("check_row_count_match").isEmpty()
        and run_query("check_nulls_only_for").isEmpty()
    )
    assert collect_sorted_rows(
        run_query("check_relationships").select("missing_id")
    ) == [(404,)]

    incomplete_fact_df = warehouse.table(MARTS, FACT_TABLE).filter("transaction_id > 1")
    warehouse.write(
        MARTS,
        FACT_TABLE,
        incomplete_fact_df.withColumn("account_key", F.lit(None).cast("string")),
    )
    failures_df = (
        run_query("test_mart_layer")
        .filter("status = 'FAIL'")
        .select("test_name", "failures")
    )
    assert collect_sorted_rows(failures_df) == [("not_null", 3), ("row_count_match", 1)]
    failures_df = (
        run_query("verify_warehouse").filter("status = 'FAIL'").select("check_name")
    )
    assert collect_sorted_rows(failures_df) == [
        ("fact_rows",),
        ("missing_keys",),
        ("profile_rows",),
    ]
    assert (
        collect_sorted_rows(run_query("check_not_null").select("column_name"))
        == [("account_key",)] * 3
    )


def test_screened_build_scans_ledger_at_most_14_times(spark):
    tables_dir = get_sample_dir("sf0.01")
    with measured(spark) as metrics:
        QUERIES["warehouse_build_screened"](spark, tables_dir).collect()
    assert (
        10 < metrics["read"] / Bank.open(spark, tables_dir).raw("trans").count() <= 14
    )


def test_table_missing_from_manifest_stops_build(spark, warehouse, tmp_path):
    delivery = write_delivery(spark, tmp_path / "files", banks.make_clean_bank())
    (tmp_path / "files" / "manifest.json").write_text('{"account": {"rows": 2}}')
    assert (
        get_step_statuses(DailyBuild(warehouse, delivery).run())
        == ["failed"] + ["skipped"] * 6
    )


def test_mart_build_is_idempotent(spark, warehouse, odd_dir):
    def build_and_collect_marts():
        QUERIES["build_marts"](spark, odd_dir, warehouse.root)
        return {
            name: collect_sorted_rows(mart)
            for name, mart in read_marts(warehouse).items()
        }

    assert build_and_collect_marts() == build_and_collect_marts()


def test_reports_use_materialized_postings_until_next_load(spark, warehouse, tmp_path):
    def get_postings_state():
        postings_df = Bank.open(spark, warehouse.root).postings
        return postings_df.count(), all(
            POSTINGS in path for path in postings_df.inputFiles()
        )

    first_delivery = write_delivery(spark, tmp_path / "first", banks.make_clean_bank())
    ingest.load_table(warehouse, first_delivery, "trans")
    ingest.load_lookups(warehouse, first_delivery)
    assert get_postings_state() == (3, False)
    QUERIES["fact_posting"](spark, warehouse.root, warehouse.root)
    assert get_postings_state() == (3, True)
    second_delivery = write_delivery(
        spark,
        tmp_path / "second",
        make_bank_with_rows(raw_trans=[banks.make_trans_row(4)]),
    )
    ingest.load_table(warehouse, second_delivery, "trans")
    assert get_postings_state() == (4, False)


def test_failure_skips_only_downstream_models(spark, warehouse, write_bank):
    tables_dir = write_bank(
        make_bank_with_rows(raw_district=[banks.make_district_row(5, a15="?")])
    )
    report_rows = QUERIES["warehouse_build_by_lineage"](
        spark, tables_dir, warehouse.root
    ).collect()
    unsuccessful_nodes = {
        row.node: row.status for row in report_rows if row.status != "success"
    }
    assert unsuccessful_nodes == {
        "stg_district": "failed",
        "dim_district": "skipped",
        FACT_TABLE: "skipped",
    }
    written_marts = sorted(path.name for path in Path(warehouse.root, MARTS).iterdir())
    assert written_marts == ["dim_account", "dim_date", "dim_transaction_profile"]


def test_orphaned_fact_rows_fail_referential_integrity_check(
    spark, warehouse, clean_dir
):
    QUERIES["build_marts"](spark, clean_dir, warehouse.root)
    tables = read_marts(warehouse) | Bank.open(spark, clean_dir).raw_tables()
    tables["dim_account"] = tables["dim_account"].filter("account_id <> 1")
    failures_df = run_tests(suites.MART_TESTS, tables).filter("status = 'FAIL'")
    assert collect_sorted_rows(failures_df) == [
        (FACT_TABLE, "account_key", "relationships", 2, "FAIL")
    ]


def test_screening_stores_every_row_once_and_unchanged(spark, warehouse, odd_dir):
    QUERIES["screen_delivery"](spark, odd_dir, warehouse.root)
    for name in MODELLED_TABLES:
        quarantined_df = screening.read_quarantined_rows(warehouse, name)
        assert {row.outcome for row in quarantined_df.collect()} <= set(
            screening.QUARANTINE_REASONS
        )
        stored_df = screening.read_accepted_rows(warehouse, name).union(
            quarantined_df.drop("outcome")
        )
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            Bank.open(spark, odd_dir).raw(name)
        )


def test_statement_lines_are_numbered_in_ledger_order(spark, warehouse, write_bank):
    dates_by_id = {3: 950101, 2: 950115, 1: 950115, 4: 950201}
    ledger = [
        banks.make_trans_row(transaction_id, date=day)
        for transaction_id, day in dates_by_id.items()
    ]
    tables_dir = write_bank(
        {"raw_account": [banks.make_account_row(1)], "raw_trans": ledger}
    )
    QUERIES["account_statements"](spark, tables_dir, warehouse.root)
    lines_df = warehouse.table(MARTS, "statement_line").select(
        "transaction_id", "line_no"
    )
    assert collect_sorted_rows(lines_df) == [(1, 2), (2, 3), (3, 1), (4, 1)]
