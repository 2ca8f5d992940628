"""Read-only reconciliation checks for each layer, comparing counts with constants or other counts."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.measures import CREDIT, DEBIT, MONEY_TOTAL_TYPE
from ledgermart.functions.text import SPACE_SEPARATORS, sql_literal
from ledgermart.marts.dimensions import PROFILE_CODES
from ledgermart.marts.facts import FOREIGN_KEYS
from ledgermart.marts.star import FACT_TABLE
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.projection import union_all
from ledgermart.quality.data_tests import status_of
from ledgermart.sources.delivery import DOCUMENTED_ROW_COUNTS
from ledgermart.staging.ledger import CALENDAR
from ledgermart.staging.scope import MISSING_1995_STATISTICS

INFO = "INFO"

# The number of cleaned code combinations in the bank's documented extract.
DOCUMENTED_PROFILE_COUNT = 15


class Metric(NamedTuple):
    """A SQL aggregate over one table."""

    table: str
    aggregate: str = "count(*)"


class Check(NamedTuple):
    """A metric that should equal a constant or another metric."""

    name: str
    actual: Metric
    expected: Metric | int


def count_where(table: str, condition: str) -> Metric:
    """Return a metric that counts the rows matching a SQL condition."""
    return Metric(table, f"count_if({condition})")


def compute_metrics(
    metrics: Mapping[str, Metric], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a single row with one column per metric, scanning each table only once."""
    exprs_by_table = defaultdict(list)
    for name, metric in metrics.items():
        exprs_by_table[metric.table].append(f"{metric.aggregate} AS `{name}`")
    aggregates_df = union_all(
        tables[table].selectExpr(*exprs) for table, exprs in exprs_by_table.items()
    )
    return aggregates_df.selectExpr(*[f"max(`{name}`) AS `{name}`" for name in metrics])


def run_checks(
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame],
    figures: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Return ``(check_name, expected, actual, status)`` for every check, even if some fail.

    ``figures`` are informational metrics. Each is reported in a column named after it, on a row
    with status ``INFO``.
    """
    figures = figures or {}
    metrics = dict(figures)
    rows = []
    for check in checks:
        operand_exprs = []
        for role, operand in (("expected", check.expected), ("actual", check.actual)):
            if isinstance(operand, Metric):
                metrics[f"{check.name}_{role}"] = operand
            operand_exprs.append(
                f"`{check.name}_{role}`"
                if isinstance(operand, Metric)
                else f"{operand}L"
            )
        rows.append(
            [sql_literal(check.name), *operand_exprs, *("NULL" for _ in figures)]
        )
    for name in figures:
        values = (f"`{column}`" if column == name else "NULL" for column in figures)
        rows.append([sql_literal(name), "NULL", "NULL", *values])

    stack_args = ", ".join(expr for row in rows for expr in row)
    columns = ", ".join(["check_name", "expected", "actual", *figures])
    report_df = compute_metrics(metrics, tables).selectExpr(
        f"stack({len(rows)}, {stack_args}) AS ({columns})"
    )
    status = F.when(F.col("expected").isNull(), INFO).otherwise(
        status_of(F.col("actual") == F.col("expected"))
    )
    return report_df.select(
        "check_name", "expected", "actual", status.alias("status"), *figures
    )


def verify_raw(
    tables: Mapping[str, DataFrame],
    expected_row_counts: Mapping[str, int] = DOCUMENTED_ROW_COUNTS,
) -> DataFrame:
    """Check that each raw table has its expected row count."""
    checks = [
        Check(f"raw_{name}", Metric(f"raw_{name}"), count)
        for name, count in expected_row_counts.items()
    ]
    return run_checks(checks, tables)


def verify_staging(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that staging preserved row counts and applied its cleaning rules."""
    spaces = sql_literal(SPACE_SEPARATORS)
    has_blank_code = " OR ".join(
        f"btrim({column}, {spaces}) = ''" for column in PROFILE_CODES.values()
    )
    checks = [
        Check("trans_rows", Metric("stg_trans"), Metric("raw_trans")),
        Check("account_rows", Metric("stg_account"), Metric("raw_account")),
        Check("district_rows", Metric("stg_district"), Metric("raw_district")),
        Check("null_dates", count_where("stg_trans", "transaction_date IS NULL"), 0),
        Check("blank_codes", count_where("stg_trans", has_blank_code), 0),
        Check(
            "unknown_1995_statistics",
            count_where("stg_district", MISSING_1995_STATISTICS),
            1,
        ),
    ]
    return run_checks(checks, tables)


def verify_warehouse(
    tables: Mapping[str, DataFrame],
    expected_profile_count: int = DOCUMENTED_PROFILE_COUNT,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Check mart row counts, valid directions and non-null foreign keys, and report total net flow."""
    profile_table = "dim_transaction_profile"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in FOREIGN_KEYS)
    has_unknown_direction = f"direction NOT IN ('{CREDIT}', '{DEBIT}')"
    checks = [
        Check("date_rows", Metric("dim_date"), calendar.day_count),
        Check("account_rows", Metric("dim_account"), Metric("stg_account")),
        Check("district_rows", Metric("dim_district"), Metric("stg_district")),
        Check("profile_rows", Metric(profile_table), expected_profile_count),
        Check(
            "unknown_directions", count_where(profile_table, has_unknown_direction), 0
        ),
        Check("fact_rows", Metric(FACT_TABLE), Metric("raw_trans")),
        Check("missing_keys", count_where(FACT_TABLE, has_null_key), 0),
    ]
    net_flow = Metric(FACT_TABLE, f"cast(sum(signed_amount) AS {MONEY_TOTAL_TYPE})")
    return run_checks(checks, tables, figures={"net_flow": net_flow})
