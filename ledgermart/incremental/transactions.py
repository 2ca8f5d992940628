"""Apply new, late and corrected transactions to the fact table or a month-partitioned ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.concurrency import run_concurrently
from ledgermart.functions.dates import month_key
from ledgermart.functions.measures import sum_or_zero
from ledgermart.incremental.accounts import lookup_account_keys
from ledgermart.marts import dimensions, facts
from ledgermart.marts.star import METADATA_COLUMNS, FACT_TABLE, read_mart_with_metadata
from ledgermart.operators.duplicates import latest_per_key
from ledgermart.operators.joins import prefilter, filter_by_key_ranges
from ledgermart.operators.upsert import append_missing, store_partitioned, upsert
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import MARTS, QUARANTINE, Warehouse
from ledgermart.staging.codes import CodeBook
from ledgermart.staging.models import (
    FIELDS,
    MESSAGE_VERSION_COLUMNS,
    stage_messages,
    staged_columns,
)
from ledgermart.staging.scope import Scope

LEDGER = "ledger"
PROFILES = "dim_transaction_profile"
UNIDENTIFIED_MESSAGES = "unidentified_messages"
UNIDENTIFIED_ACCOUNT_MESSAGES = "unidentified_account_messages"

_ID = "transaction_id"


def stage_and_quarantine_messages(
    warehouse: Warehouse, table_name: str, feed: DataFrame
) -> DataFrame:
    """Stage raw messages for ``table_name``, and quarantine those without a parseable id."""
    id_field = FIELDS[table_name][0]
    quarantine_table = {
        "trans": UNIDENTIFIED_MESSAGES,
        "account": UNIDENTIFIED_ACCOUNT_MESSAGES,
    }[table_name]
    unidentified = feed.filter(id_field.value(feed).isNull())
    messages, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(stage_messages(table_name, feed)),
        lambda: append_missing(
            warehouse, QUARANTINE, quarantine_table, unidentified, ["feed_id"]
        ),
    )
    return messages.dropna(subset=id_field.name)


def merge_transactions(warehouse: Warehouse, feed: DataFrame, codes: CodeBook) -> int:
    """Merge a batch of raw messages into the star schema, and return the number of changed facts.

    Each row records its message version. An older message never overwrites a newer one, so
    batches can be split anywhere, replayed and applied in any order. Every message is newer than
    the extract, so files containing only extract rows are neither read nor rewritten.
    """
    messages = stage_and_quarantine_messages(warehouse, "trans", feed)

    def find_newer_messages() -> DataFrame:
        version = F.struct(*MESSAGE_VERSION_COLUMNS)
        feed_facts = read_mart_with_metadata(warehouse, FACT_TABLE).filter(
            F.isnotnull("feed_id")
        )
        latest = _join_existing_rows(messages, feed_facts, version)
        return checkpoint(
            latest.filter(F.isnull("stored") | (version > F.col("stored")))
        )

    def add_profiles() -> None:
        profiles = dimensions.dim_transaction_profile(messages, codes)
        append_missing(
            warehouse, MARTS, PROFILES, profiles, [*dimensions.PROFILE_CODES.values()]
        )

    # Write profiles before facts to preserve referential integrity.
    changes, _ = run_concurrently(warehouse.spark, find_newer_messages, add_profiles)
    account_keys = lookup_account_keys(warehouse, changes)
    calendar = Scope.of_last_build(warehouse).settings.calendar
    fact_rows = facts.fact_transaction(
        changes, account_keys, codes, METADATA_COLUMNS[FACT_TABLE], calendar
    )
    return warehouse.amend(MARTS, FACT_TABLE, fact_rows, _ID)


def read_merged_fact(warehouse: Warehouse) -> DataFrame:
    """Read the fact table, with each row's source message id, if any, in ``last_feed_id``."""
    fact = read_mart_with_metadata(warehouse, FACT_TABLE)
    return fact.withColumn("last_feed_id", F.col("feed_id")).drop(
        *METADATA_COLUMNS[FACT_TABLE]
    )


def write_ledger(warehouse: Warehouse, trans: DataFrame) -> None:
    """Write staged transactions with unique ids, partitioned by month."""
    store_partitioned(warehouse, MARTS, LEDGER, _with_month(trans), "month_key")


def restate_ledger(
    warehouse: Warehouse, messages: DataFrame, codes: CodeBook
) -> DataFrame:
    """Upsert each transaction's latest message, and return monthly totals before and after.

    Messages identical to the stored row are dropped first, so that a partition is rewritten if
    and only if its rows change.
    """

    def summarise_by_month(ledger: DataFrame, suffix: str) -> DataFrame:
        return (
            codes.with_signed_amount(ledger)
            .groupBy("month_key")
            .agg(
                F.count("*").alias(f"rows_{suffix}"),
                sum_or_zero("signed_amount").alias(f"net_flow_{suffix}"),
            )
        )

    stored = warehouse.table(MARTS, LEDGER)
    columns = staged_columns("trans")

    def find_changes() -> DataFrame:
        row = F.struct(*columns, "month_key")
        joined = _with_month(_join_existing_rows(messages, stored, row))
        changed_rows = joined.filter(~row.eqNullSafe(F.col("stored")))
        return checkpoint(changed_rows.select(*columns, "month_key", "stored"))

    before, changes = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(summarise_by_month(stored, "before")),
        find_changes,
    )
    # A date correction can move a row to another month, so remove it from its old partition.
    updates = changes.drop("stored")
    outdated = changes.select(_ID, "stored.month_key")
    restated_months = upsert(
        warehouse, MARTS, LEDGER, updates, [_ID], "month_key", outdated
    )
    after = summarise_by_month(warehouse.table(MARTS, LEDGER), "after")
    return (
        before.join(after, "month_key", "full")
        .fillna(0)
        .select(
            "month_key",
            "rows_before",
            "rows_after",
            "net_flow_before",
            "net_flow_after",
            F.col("month_key").isin(restated_months).alias("restated"),
        )
    )


def _with_month(trans: DataFrame) -> DataFrame:
    """Add ``month_key``, which is 0 for rows with a null date."""
    return trans.withColumn(
        "month_key", F.coalesce(month_key(F.col("transaction_date")), F.lit(0))
    )


def _join_existing_rows(
    messages: DataFrame, table: DataFrame, value: Column
) -> DataFrame:
    """Left-join each id's latest message to ``table``, adding its row's ``value`` as ``stored``."""
    latest = checkpoint(latest_per_key(messages, [_ID], MESSAGE_VERSION_COLUMNS))
    candidates = filter_by_key_ranges(table, latest, _ID).select(
        _ID, value.alias("stored")
    )
    return latest.join(prefilter(candidates, latest, _ID), _ID, "left")
