"""Dry run of the staging views before they are published.

Reading raw text is the most expensive part of a build, so a single scan collects cast failures,
row counts and staging test failures.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.projection import cast_fields
from ledgermart.quality.data_tests import (
    WHOLE_ROW,
    DataTest,
    count_failures,
    expect_no_rows_where,
)
from ledgermart.staging.models import FIELDS, MODELLED_TABLES


class StagingDryRunResult(NamedTuple):
    """Counts of cast failures by ``table.column``, rows by raw table, and failures by test."""

    unreadable: dict[str, int]
    row_counts: dict[str, int]
    failures: dict[DataTest, int]


def dry_run_staging(
    raw_tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> StagingDryRunResult:
    """Stage the raw tables with non-strict casts and run ``tests`` on the result."""
    views, cast_tests, row_count_tests = {}, {}, {}
    for name in MODELLED_TABLES:
        view_name = f"stg_{name}"
        raw_df = raw_tables[f"raw_{name}"]
        views[view_name] = cast_fields(
            raw_df.withColumn("raw", F.struct("*")), FIELDS[name], keep=["raw"]
        )
        row_count_tests[expect_no_rows_where(view_name, WHOLE_ROW, "rows", "true")] = (
            f"raw_{name}"
        )
        for field in (field for field in FIELDS[name] if field.checked):
            cast_failed = f"raw.`{field.source}` IS NOT NULL AND `{field.name}` IS NULL"
            cast_tests[
                expect_no_rows_where(view_name, field.name, "readable", cast_failed)
            ] = f"raw_{name}.{field.source}"
    failure_counts = count_failures([*tests, *cast_tests, *row_count_tests], views)
    return StagingDryRunResult(
        {
            column: failure_counts[test]
            for test, column in cast_tests.items()
            if test in failure_counts
        },
        {table: failure_counts.get(test, 0) for test, table in row_count_tests.items()},
        {test: failure_counts[test] for test in tests if test in failure_counts},
    )
