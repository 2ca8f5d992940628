"""Test that a build reuses the previous build's load only if its dependencies are unchanged."""

import os

import pytest

from ledgermart.catalog import QUERIES
from ledgermart.marts.star import read_marts
from ledgermart.plans import ingest
from ledgermart.plans.daily import DailyBuild
from ledgermart.plans.runs import BUILD_STEPS
from ledgermart.quality.business_rules import positive_amount
from ledgermart.quality.user_tests import UserTest
from ledgermart.sources.warehouse import AUDIT, RAW
from ledgermart.staging.scope import BuildSettings
from tests import banks
from tests.support import write_delivery, measured, collect_sorted_rows
from tests.test_builds import get_step_statuses, make_bank_with_rows
from tests.test_many_accounts import TRANSACTIONS, make_sparse_id_bank


def test_two_rule_sets_share_one_load(spark, write_bank):
    with measured(spark) as metrics:
        QUERIES["user_test_gates"](spark, write_bank(make_sparse_id_bank())).collect()
    assert metrics["read"] < 28 * TRANSACTIONS


def test_reused_load_matches_full_reload_with_bad_records(spark, warehouse, tmp_path):
    def run_build(after):
        report = collect_sorted_rows(
            DailyBuild(warehouse, delivery, screen=True).run(after=after)
        )
        return report, {
            name: collect_sorted_rows(mart_df)
            for name, mart_df in read_marts(warehouse).items()
        }

    # Synthetic bad records: an exact duplicate, a key conflict, nulls and an unparseable amount.
    bad_rows = [
        banks.make_trans_row(4),
        banks.make_trans_row(4),
        banks.make_trans_row(2, amount=9),
        banks.make_trans_row(None),
    ]
    bad_rows += [
        (None,) * 10,
        banks.make_trans_row(5, amount="1,5"),
        banks.make_trans_row(6, amount=0),
    ]
    delivery = write_delivery(
        spark, tmp_path / "files", make_bank_with_rows(raw_trans=bad_rows)
    )
    first_build = DailyBuild(
        warehouse, delivery, screen=True, user_tests=[UserTest.of(positive_amount)]
    )
    assert get_step_statuses(first_build.run())[4] == "failed"
    loaded_version = warehouse.version(RAW, "trans")
    second_result = run_build(after=first_build)
    assert warehouse.version(RAW, "trans") == loaded_version
    assert warehouse.row_count(AUDIT, BUILD_STEPS) == 14
    assert second_result == run_build(after=None)


@pytest.mark.parametrize("changed", [None, "file", "table", "settings"])
def test_second_build_preserves_failures_and_reloads_on_change(
    spark, warehouse, tmp_path, changed
):
    delivery = write_delivery(
        spark,
        tmp_path / "files",
        make_bank_with_rows(raw_trans=[banks.make_trans_row(None)]),
    )
    first_build = DailyBuild(warehouse, delivery)
    first_build.run()
    if changed == "file":
        os.utime(tmp_path / "files" / "trans.csv", (0, 0))
    if changed == "table":
        ingest.load_table(warehouse, delivery, "card")
    settings = (
        BuildSettings(exempt_districts=(5,))
        if changed == "settings"
        else BuildSettings()
    )
    user_test = UserTest.from_sql("no_accounts", "SELECT * FROM raw_account")
    second_build = DailyBuild(
        warehouse, delivery, settings=settings, user_tests=[user_test]
    )
    loaded_version = warehouse.version(RAW, "trans")
    assert collect_sorted_rows(second_build.run(after=first_build))[1] == (
        2,
        "test_raw_data",
        "failed",
        1 + 2,
        None,
    )
    assert (warehouse.version(RAW, "trans") != loaded_version) == bool(changed)
