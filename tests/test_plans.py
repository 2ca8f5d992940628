"""Test the physical plan properties that let queries scale to a very large ledger."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from ledgermart.catalog import QUERIES
from tests.support import LARGE_DATA_CONF, new_session

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_METHOD_BYTES = 8_000


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_ledger_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of ``raw_trans``."""
    read_schemas = re.findall(
        r"Location: .*raw_trans\.parquet.*\n(?:Pushed.*\n)?ReadSchema: (.*)", plan
    )
    return [set(re.findall(r"(\w+):string", schema)) for schema in read_schemas]


@pytest.fixture(scope="module")
def plan(spark, odd_dir):
    session = new_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: get_explain_output(QUERIES[name](session, odd_dir))


@pytest.mark.parametrize(
    "name", ["stg_trans", "fact_transaction", "strict_cast_failures"]
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_cross_joins(plan, name):
    assert not re.search(r"\) Exchange|Python|Cartesian|NestedLoop", plan(name))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("net_flow_by_year", {"account_id", "date", "type", "amount"}),
        ("dim_transaction_profile", {"type", "operation", "k_symbol"}),
        ("test_raw_layer", {"trans_id"}),
        ("test_staging_layer", {"trans_id", "date", "type", "amount"}),
        (
            "average_daily_balance",
            {"trans_id", "account_id", "date", "type", "amount", "balance"},
        ),
    ],
)
def test_ledger_is_scanned_once_with_column_pruning(plan, name, columns):
    assert get_ledger_scan_columns(plan(name)) == [columns]


@pytest.mark.parametrize(
    "name",
    [
        "fact_transaction",
        "strict_cast_failures",
        "test_mart_layer",
        "net_flow_by_year",
        "net_flow_by_day",
        "net_flow_rollup",
        "district_monthly_trend",
        "district_drill_across",
        "account_cohort_activity",
        "loan_repayment_status",
    ],
)
def test_generated_methods_fit_jit_size_limit(spark, odd_dir, name):
    session = new_session(spark, {"spark.sql.adaptive.enabled": "false"})
    code = get_explain_output(QUERIES[name](session, odd_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= MAX_METHOD_BYTES
    )


@pytest.mark.parametrize("name", ["balance_reconciliation", "district_monthly_trend"])
def test_ledger_is_aggregated_before_joining_account_keys(spark, odd_dir, name):
    plan_text = get_explain_output(
        QUERIES[name](new_session(spark, LARGE_DATA_CONF), odd_dir), "simple"
    )
    plan_above_scan = plan_text[
        : re.search(r"FileScan parquet \[[^]]*amount#", plan_text).start()
    ]
    assert re.findall(r"Join|Exchange|Aggregate", plan_above_scan)[-1] == "Aggregate"


def test_account_join_salts_hot_keys_above_broadcast_limit(spark, odd_dir):
    plan_text = get_explain_output(
        QUERIES["fact_transaction"](new_session(spark, LARGE_DATA_CONF), odd_dir)
    )
    assert re.search(r"hashpartitioning\(account_id#\d+L, _shard", plan_text)
