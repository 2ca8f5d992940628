"""Diagnostic queries that list the rows and values causing test failures.

``tables`` holds raw tables, staging views and marts, keyed by full name, such as ``raw_trans``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.marts.dimensions import PROFILE_CODES
from ledgermart.marts.reporting import Star
from ledgermart.operators.broadcasts import flag_possible_members
from ledgermart.operators.duplicates import (
    flag_possible_duplicates,
    find_duplicate_keys,
)
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import (
    Field,
    block_filter_pushdown,
    union_all,
    union_labelled,
    find_cast_failures,
)
from ledgermart.quality.data_tests import DataTest, find_failing_values, list_tests
from ledgermart.quality.verification import Metric, compute_metrics
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.codes import CodeBook
from ledgermart.staging.models import FIELDS, MODELLED_TABLES
from ledgermart.staging.scope import BuildSettings

# Every foreign key in the extract, as (child table, raw column, parent table).
RELATIONSHIPS = (
    ("trans", "account_id", "account"),
    ("disp", "account_id", "account"),
    ("loan", "account_id", "account"),
    ("order", "account_id", "account"),
    ("account", "district_id", "district"),
    ("client", "district_id", "district"),
    ("disp", "client_id", "client"),
    ("card", "disp_id", "disp"),
)


def strict_cast_failures(
    tables: Mapping[str, DataFrame], table_names: Sequence[str] = MODELLED_TABLES
) -> DataFrame:
    """Return every raw value that would fail to cast in strict staging."""
    return union_labelled(
        {
            f"raw_{name}": find_cast_failures(tables[f"raw_{name}"], FIELDS[name])
            for name in table_names
        }
    )


def find_duplicate_business_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate business keys per raw table. ``versions`` is 1 for exact duplicates."""

    def select_key_and_content(name: str) -> DataFrame:
        raw_df = tables[f"raw_{name}"]
        business_key = FIELDS[name][0].value(raw_df).cast("bigint")
        return raw_df.select(
            business_key.alias("key_value"), F.array(*raw_df.columns).alias("content")
        )

    key_columns = ["table_name", "key_value"]
    keyed_df = union_labelled(
        {f"raw_{name}": select_key_and_content(name) for name in FIELDS}
    )
    flagged_df = flag_possible_duplicates(
        keyed_df, F.col("key_value"), "may_repeat", within=["table_name"]
    )
    candidates_df = block_filter_pushdown(
        flagged_df.filter("may_repeat").select(key_columns), "key_value"
    )
    duplicate_keys_df = checkpoint(
        find_duplicate_keys(candidates_df, key_columns).select(key_columns)
    )
    # Compare full rows only for keys that are known, or very likely, to be duplicated.
    matched_df = flag_possible_members(keyed_df, duplicate_keys_df, "repeats").filter(
        "repeats"
    )
    versions_df = matched_df.groupBy(*key_columns, "content").count()
    counts_df = versions_df.groupBy(key_columns).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return block_filter_pushdown(counts_df, "key_value").filter(
        "key_value IS NOT NULL AND row_count > 1"
    )


def find_orphaned_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows whose foreign key is parseable but matches no parent row."""

    def select_keys(table: str, parent: str, **fields: Field) -> DataFrame:
        raw_df = tables[f"raw_{table}"]
        columns = [
            field.value(raw_df).cast("bigint").alias(name)
            for name, field in fields.items()
        ]
        return raw_df.select(F.lit(parent).alias("parent"), *columns)

    def select_foreign_keys(child: str, column: str, parent: str) -> DataFrame:
        foreign_key = next(field for field in FIELDS[child] if field.source == column)
        keys_df = select_keys(
            child, parent, row_id=FIELDS[child][0], missing_id=foreign_key
        )
        source_labels = {
            "table_name": F.lit(f"raw_{child}"),
            "column_name": F.lit(column),
        }
        return keys_df.withColumns(source_labels)

    children_df = block_filter_pushdown(
        union_all(select_foreign_keys(*rel) for rel in RELATIONSHIPS), "missing_id"
    )
    parents_df = union_all(
        select_keys(parent, parent, missing_id=FIELDS[parent][0])
        for parent in dict.fromkeys(parent for _, _, parent in RELATIONSHIPS)
    )
    orphans_df = lookup_join(
        children_df.dropna(subset="missing_id"),
        checkpoint(parents_df.distinct()),
        ["parent", "missing_id"],
        "anti",
    )
    return orphans_df.select("table_name", "column_name", "row_id", "missing_id")


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, naming the column in ``column_name``."""
    null_columns = F.array(*[F.when(F.col(name).isNull(), name) for name in columns])
    return df.select(F.explode(null_columns).alias("column_name"), "*").dropna(
        subset="column_name"
    )


def find_unaccepted_values(
    tests: Sequence[DataTest], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the values that fail any ``accepted_values`` test in ``tests``, with row counts."""
    value_tests = [test for test in tests if test.name == "accepted_values"]
    failures_df = find_failing_values(value_tests, tables)
    return failures_df.join(
        list_tests(failures_df.sparkSession, value_tests), "test_no"
    ).select(
        "table_name",
        "column_name",
        F.col("value").alias("bad_value"),
        F.col("own_rows").alias("row_count"),
    )


def find_row_count_mismatch(source_df: DataFrame, star: Star) -> DataFrame:
    """Return one row with the source and fact row counts if they differ, otherwise no rows."""
    tables = {"source": source_df, "fact": star.subtotals()}
    metrics = {
        "source_rows": Metric("source"),
        "fact_rows": Metric("fact", "nvl(sum(transactions), 0)"),
    }
    return compute_metrics(metrics, tables).filter(
        F.col("source_rows") != F.col("fact_rows")
    )


def find_districts_missing_statistics(
    districts_df: DataFrame, settings: BuildSettings
) -> DataFrame:
    """Return the non-exempt staged districts that are missing a 1995 statistic."""
    columns = ["district_id", "district_name", "unemployment_rate_1995", "crimes_1995"]
    return districts_df.filter(settings.unexpected_gap).select(columns)


def find_unmapped_codes(
    trans_df: DataFrame, accounts_df: DataFrame, codes: CodeBook
) -> DataFrame:
    """Return the codes missing from their code list, with row and account counts.

    This detects new operation and purpose codes, which no quality gate catches.
    """

    def unpivot_codes(df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
        values = [
            F.col(column).alias(code_list) for code_list, column in code_columns.items()
        ]
        return df.unpivot("account_id", values, "code_list", "code")

    account_codes = {"frequency": "statement_frequency_code"}
    usage_df = (
        unpivot_codes(trans_df, PROFILE_CODES)
        .union(unpivot_codes(accounts_df, account_codes))
        .dropna(subset="code")
    )
    lookup_df = codes.table.select("code_list", "code")
    return (
        lookup_join(usage_df, lookup_df, lookup_df.columns, "anti")
        .groupBy(lookup_df.columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
