"""Screening: quarantine rows that would fail a quality gate so the build can proceed with the rest.

Each table is written once, unchanged, to ``screened.<name>``. Accepted rows go to the partition
``verdict=accepted``; all others go to ``verdict=quarantine``, with the reason in ``outcome``.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.concurrency import run_concurrently
from ledgermart.functions.measures import CREDIT, DEBIT
from ledgermart.operators.broadcasts import fits_broadcast, with_paged_value
from ledgermart.operators.duplicates import CONFLICT, EXACT_DUPLICATE, label_duplicates
from ledgermart.operators.joins import salted_join
from ledgermart.operators.projection import cast_fields, union_labelled
from ledgermart.session import settings_changed
from ledgermart.sources.warehouse import SCREENED, Warehouse
from ledgermart.staging.codes import FREQUENCY_NAMES, TRANSACTION_TYPES, CodeBook
from ledgermart.staging.models import FIELDS, MODELLED_TABLES, stage
from ledgermart.staging.scope import (
    ACCEPTED,
    QUARANTINED,
    BuildSettings,
    read_accepted_rows,
)

ORPHAN = "orphan"

# In priority order: a row gets the first reason that applies to it.
QUARANTINE_REASONS = (
    EXACT_DUPLICATE,
    "unreadable",
    "missing",
    CONFLICT,
    "unknown_code",
    "out_of_calendar",
    ORPHAN,
)

# Spark sorts each task's rows by verdict unless the writer limit exceeds the number of verdicts.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def screen(
    warehouse: Warehouse,
    raw_tables: Mapping[str, DataFrame],
    codes: CodeBook,
    settings: BuildSettings = BuildSettings(),
) -> None:
    """Screen ``raw_district``, ``raw_account`` and ``raw_trans``, in that order.

    A row whose parent was quarantined is also quarantined, as an orphan.
    """

    def screen_parents() -> None:
        accounts_df, _ = run_concurrently(
            warehouse.spark,
            lambda: _stage_and_label_duplicates("account", raw_tables),
            lambda: _screen_districts(
                warehouse, _stage_and_label_duplicates("district", raw_tables), settings
            ),
        )
        _screen_accounts(warehouse, accounts_df, codes)

    # Duplicate detection does not depend on the parent tables, so it runs while they are screened.
    trans_df, _ = run_concurrently(
        warehouse.spark,
        lambda: _stage_and_label_duplicates("trans", raw_tables),
        screen_parents,
    )
    _screen_transactions(warehouse, trans_df, codes, settings)


def read_quarantined_rows(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Return the quarantined rows of a screened table, each with its ``outcome``."""
    return (
        warehouse.table(SCREENED, table_name)
        .filter(F.col("verdict") == QUARANTINED)
        .drop("verdict")
    )


def count_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the stored rows per screened table and outcome."""
    outcomes = {
        f"raw_{name}": warehouse.table(SCREENED, name).select("outcome")
        for name in MODELLED_TABLES
    }
    grouped = union_labelled(outcomes).groupBy("table_name", "outcome")
    return grouped.agg(F.count("*").alias("row_count"))


def _stage_and_label_duplicates(
    table_name: str, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Stage a table, keeping the original values in ``raw`` and the duplicate type in ``repeat``."""
    raw_df = raw_tables[f"raw_{table_name}"]
    labelled_df = label_duplicates(
        raw_df, FIELDS[table_name][0].value(raw_df), "repeat"
    )
    with_raw_df = labelled_df.withColumn("raw", F.struct(*raw_df.columns))
    return cast_fields(with_raw_df, FIELDS[table_name], keep=["raw", "repeat"])


def _screen_districts(
    warehouse: Warehouse, districts_df: DataFrame, settings: BuildSettings
) -> None:
    is_missing = _any_null("district_id") | F.expr(settings.unexpected_gap)
    _write_screened(
        warehouse,
        "district",
        _with_rejection_reason("district", districts_df, missing=is_missing),
    )


def _screen_accounts(
    warehouse: Warehouse, accounts_df: DataFrame, codes: CodeBook
) -> None:
    validated_df = _with_rejection_reason(
        "account",
        codes.with_name(
            accounts_df, "frequency", "statement_frequency_code", "label", default=""
        ),
        missing=_any_null("account_id", "account_open_date"),
        unknown_code=~F.col("label").isin(*FREQUENCY_NAMES),
    )
    _write_screened(
        warehouse,
        "account",
        _flag_orphans(warehouse, validated_df, "branch_district_id", "district"),
    )


def _screen_transactions(
    warehouse: Warehouse, trans_df: DataFrame, codes: CodeBook, settings: BuildSettings
) -> None:
    is_known_type = F.col("transaction_type_code").isin(*TRANSACTION_TYPES)
    validated_df = _with_rejection_reason(
        "trans",
        codes.with_direction(trans_df, default=""),
        missing=_any_null("transaction_id", "transaction_date", "amount"),
        unknown_code=~(is_known_type & F.col("direction").isin(CREDIT, DEBIT)),
        out_of_calendar=~settings.calendar.covers(F.col("transaction_date")),
    )
    _write_screened(
        warehouse,
        "trans",
        _flag_orphans(warehouse, validated_df, "account_id", "account"),
    )


def _any_null(*columns: str) -> Column:
    return reduce(operator.or_, [F.col(name).isNull() for name in columns])


def _with_rejection_reason(
    table_name: str, df: DataFrame, **conditions: Column
) -> DataFrame:
    """Add the first matching ``reason``, from ``conditions`` and the checks common to all tables."""
    cast_failures = [
        F.col("raw")[field.source].isNotNull() & F.col(field.name).isNull()
        for field in FIELDS[table_name]
        if field.checked
    ]
    conditions["unreadable"] = reduce(operator.or_, cast_failures)
    conditions |= {
        label: F.col("repeat") == label for label in (EXACT_DUPLICATE, CONFLICT)
    }
    reasons = [
        F.when(conditions[reason], reason)
        for reason in QUARANTINE_REASONS
        if reason in conditions
    ]
    return df.withColumn("reason", F.coalesce(*reasons))


def _flag_orphans(
    warehouse: Warehouse, df: DataFrame, foreign_key: str, parent_table: str
) -> DataFrame:
    """Flag otherwise valid rows as orphans if ``foreign_key`` matches no accepted parent row."""
    parent_key = FIELDS[parent_table][0].name
    accepted_df = stage(parent_table, read_accepted_rows(warehouse, parent_table))
    parent_keys_df = accepted_df.select(
        F.col(parent_key).alias(foreign_key), F.lit(1).alias("parents")
    )
    if fits_broadcast(parent_keys_df):
        joined_df = df.join(F.broadcast(parent_keys_df), foreign_key, "left")
    elif (
        joined_df := with_paged_value(df, parent_keys_df, foreign_key, "parents")
    ) is None:
        joined_df = salted_join(df, parent_keys_df, [foreign_key])
    return joined_df.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull("parents"), ORPHAN))
    )


def _write_screened(warehouse: Warehouse, table_name: str, df: DataFrame) -> None:
    outcome = F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome")
    verdict = (
        F.when(F.isnull("reason"), ACCEPTED).otherwise(QUARANTINED).alias("verdict")
    )
    screened_df = df.select("raw.*", outcome, verdict)
    with settings_changed(warehouse.spark, _UNSORTED_WRITE_SETTINGS):
        warehouse.write(SCREENED, table_name, screened_df, partition_by="verdict")
