"""Declarative data tests that share a single scan of each table.

Every test reduces to counting rows per value, so each table is exploded into ``(test, value)``
pairs and one aggregation evaluates all tests. Foreign keys are checked without a join, and hot
keys are partially aggregated before the shuffle. Only ``unique_id`` rescans its column: always in
``run_tests``, and in ``count_failures`` only if the shared scan cannot rule out duplicates.
"""

from collections import ChainMap, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.numbers import read_id
from ledgermart.functions.text import sql_literal
from ledgermart.operators.duplicates import flag_possible_duplicates
from ledgermart.operators.projection import union_all
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.tables import create_small_table

PASS, FAIL = "PASS", "FAIL"
WHOLE_ROW = "*"

_ROW_COUNT_MATCH = "row_count_match"


@dataclass(frozen=True)
class DataTest:
    """A test of one column, defined by SQL expressions.

    Rows are grouped by ``value``, ignoring nulls. Rows from ``parent`` (a table name and a value
    expression) are counted in the same groups. ``failures`` computes each group's failure count
    from its ``own_rows`` and ``parent_rows`` counts. The optional ``prepare`` transform first adds
    any columns that ``value`` needs. ``ticks`` is an optional 64-bit mask per row; ``failures`` can
    reference the bitwise OR of the masks in its group.
    """

    table: str
    column: str
    name: str
    value: str
    failures: str
    parent: tuple[str, str] | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    ticks: str = "0L"
    # A cheaper precheck with no false negatives and few false positives.
    early_warning: "DataTest | None" = None
    # Variant of ``prepare`` that avoids an extra scan, given each ``value`` the precheck flagged.
    prepare_warned: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def expect_no_rows_where(
    table: str, column: str, name: str, condition: str
) -> DataTest:
    """Build a test that counts one failure per row matching a SQL condition."""
    return DataTest(table, column, name, f"if({condition}, '', NULL)", "own_rows")


def not_null(table: str, column: str) -> DataTest:
    """Build a test that counts one failure per row where the column is null."""
    return expect_no_rows_where(table, column, "not_null", f"`{column}` IS NULL")


def unique(table: str, column: str) -> DataTest:
    """Build a test that counts one failure per non-null value that occurs more than once."""
    return DataTest(table, column, "unique", f"`{column}`", "if(own_rows > 1, 1, 0)")


def unique_id(table: str, column: str) -> DataTest:
    """Build a ``unique`` test for a very large table's sequential ids, avoiding a full shuffle."""
    flag_column = f"{column}_may_repeat"
    numeric_column = f"{column}_as_number"

    def get_numeric_id(df: DataFrame) -> Column:
        ((_, data_type),) = df.select(column).dtypes
        return read_id(F.col(column)) if data_type == "string" else F.col(column)

    def flag_candidate_rows(candidate_blocks: DataFrame, df: DataFrame) -> DataFrame:
        blocks = candidate_blocks.select(F.col("value").cast("bigint"))
        # The precheck assigns non-numeric ids to block 0.
        return flag_possible_duplicates(
            df, F.coalesce(get_numeric_id(df), F.lit(0)), flag_column, blocks=blocks
        )

    # A block of 64 consecutive ids can contain duplicates only if it has more rows than set bits.
    bitmap_precheck = replace(
        unique(table, column),
        value=f"if(`{column}` IS NULL, NULL, nvl(shiftright(`{numeric_column}`, 6), 0))",
        failures="if(own_rows > bit_count(ticks), 1, 0)",
        prepare=lambda df: df.withColumn(numeric_column, get_numeric_id(df)),
        ticks=f"nvl(shiftleft(1L, int(`{numeric_column}` & 63)), 0L)",
    )
    return replace(
        unique(table, column),
        value=f"if(`{flag_column}`, `{column}`, NULL)",
        prepare=lambda df: flag_possible_duplicates(
            df, get_numeric_id(df), flag_column
        ),
        early_warning=bitmap_precheck,
        prepare_warned=flag_candidate_rows,
    )


def primary_key(table: str, column: str) -> list[DataTest]:
    """Build the ``unique`` and ``not_null`` tests for a primary key."""
    return [unique(table, column), not_null(table, column)]


def accepted_values(table: str, column: str, values: Iterable[str]) -> DataTest:
    """Build a test that counts one failure per distinct non-null value not in ``values``."""
    invalid_value = (
        f"if(`{column}` IN ({', '.join(map(sql_literal, values))}), NULL, `{column}`)"
    )
    return DataTest(table, column, "accepted_values", invalid_value, "1")


def relationships(table: str, column: str, parent: str, key: str) -> DataTest:
    """Build a test that counts one failure per row whose non-null foreign key has no parent row."""
    orphan_count = "if(parent_rows = 0, own_rows, 0)"
    return DataTest(
        table,
        column,
        "relationships",
        f"`{column}`",
        orphan_count,
        (parent, f"`{key}`"),
    )


def row_count_match(table: str, source: str) -> DataTest:
    """Build a test that counts one failure if the two tables have different row counts."""
    mismatch = "if(own_rows = parent_rows, 0, 1)"
    return DataTest(table, WHOLE_ROW, _ROW_COUNT_MATCH, "''", mismatch, (source, "''"))


def find_failing_values(
    tests: Sequence[DataTest], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``(test_no, value, own_rows, failures)`` for each group failing ``tests[test_no]``."""
    probes = defaultdict(list)
    prepared = ChainMap({}, tables)
    for test_no, test in enumerate(tests):
        probes[test.table].append((test_no, False, test.value, test.ticks))
        if test.parent:
            parent, key = test.parent
            probes[parent].append((test_no, True, key, "0L"))
        if test.prepare:
            prepared[test.table] = test.prepare(prepared[test.table])
    pairs = union_all(
        _build_test_probes(prepared[name], *zip(*specs))
        for name, specs in probes.items()
    )
    counts = pairs.groupBy("test_no", "value").agg(
        F.expr("count_if(NOT is_parent) AS own_rows"),
        F.expr("count_if(is_parent) AS parent_rows"),
        F.expr("bit_or(ticks) AS ticks"),
    )
    cases = " ".join(
        f"WHEN {test_no} THEN {test.failures}" for test_no, test in enumerate(tests)
    )
    failures = F.expr(f"bigint(CASE test_no {cases} END) AS failures")
    return counts.select("test_no", "value", "own_rows", failures).filter(
        "failures > 0"
    )


def list_tests(spark: SparkSession, tests: Sequence[DataTest]) -> DataFrame:
    """Return ``(test_no, table_name, column_name, test_name)`` for each test."""
    rows = [
        (test_no, test.table, test.column, test.name)
        for test_no, test in enumerate(tests)
    ]
    schema = "test_no int, table_name string, column_name string, test_name string"
    return create_small_table(spark, rows, schema)


def run_tests(tests: Sequence[DataTest], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per test with its failure count and status. An empty table passes."""
    failure_counts = (
        find_failing_values(tests, tables)
        .groupBy("test_no")
        .agg(F.sum("failures").alias("found"))
    )
    failures = F.coalesce("found", F.lit(0))
    return (
        list_tests(failure_counts.sparkSession, tests)
        .join(failure_counts, "test_no", "left")
        .withColumns({"failures": failures, "status": status_of(failures == 0)})
        .drop("test_no", "found")
    )


def count_failures(
    tests: Sequence[DataTest],
    tables: Mapping[str, DataFrame],
    row_counts: Mapping[str, int] | None = None,
) -> dict[DataTest, int]:
    """Return the failure count of each failing test. Valid tables are scanned only once.

    The source of a ``row_count_match`` is not recounted if it has an entry in ``row_counts``.
    """

    def get_first_pass_test(test: DataTest) -> DataTest:
        if test in expected_counts:
            return expect_no_rows_where(test.table, WHOLE_ROW, "rows", "true")
        return test.early_warning or test

    def build_exact_test(test_no: int) -> DataTest:
        test = tests[test_no]
        candidates = failing_groups.filter(F.col("test_no") == test_no)
        return replace(test, prepare=partial(test.prepare_warned, candidates))

    def sum_failures(groups: DataFrame) -> dict[int, int]:
        return dict(groups.groupBy("test_no").sum("failures").collect())

    known_counts = row_counts or {}
    count_tests = [test for test in tests if test.name == _ROW_COUNT_MATCH]
    expected_counts = {
        test: known_counts[test.parent[0]]
        for test in count_tests
        if test.parent[0] in known_counts
    }
    failing_groups = checkpoint(
        find_failing_values([get_first_pass_test(test) for test in tests], tables)
    )
    first_pass_counts = sum_failures(failing_groups)
    failures = {tests[test_no]: count for test_no, count in first_pass_counts.items()}
    failures |= {
        test: int(failures.get(test, 0) != expected)
        for test, expected in expected_counts.items()
    }
    if to_recheck := [
        test_no for test_no in first_pass_counts if tests[test_no].early_warning
    ]:
        exact_counts = sum_failures(
            find_failing_values(
                [build_exact_test(test_no) for test_no in to_recheck], tables
            )
        )
        failures |= {
            tests[test_no]: exact_counts.get(index, 0)
            for index, test_no in enumerate(to_recheck)
        }
    return {test: count for test, count in failures.items() if count}


def status_of(passed: Column) -> Column:
    """Return ``PASS`` where the condition is true, otherwise ``FAIL``."""
    return F.when(passed, PASS).otherwise(FAIL)


def _build_test_probes(
    df: DataFrame,
    test_numbers: Sequence[int],
    parent_flags: Sequence[bool],
    value_exprs: Sequence[str],
    bitmask_exprs: Sequence[str],
) -> DataFrame:
    string_exprs = ", ".join(f"string({value})" for value in value_exprs)
    cases = " ".join(
        f"WHEN {probe_no} THEN {bitmask}"
        for probe_no, bitmask in enumerate(bitmask_exprs)
    )
    exploded_df = df.selectExpr(
        "*", f"posexplode(array({string_exprs})) AS (_probe, _value)"
    )
    return exploded_df.filter("_value IS NOT NULL").selectExpr(
        f"array({', '.join(map(str, test_numbers))})[_probe] AS test_no",
        f"array({', '.join(map(str, parent_flags))})[_probe] AS is_parent",
        "_value AS value",
        f"CASE _probe {cases} END AS ticks",
    )
