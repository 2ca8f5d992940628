"""Incremental load jobs over a directory of the bank's tables.

Each job applies a feed to the tables in ``warehouse_dir``, or in scratch space by default. The
jobs share the stored star schema with the full builds and can run in any order. Only missing
tables are first built from the extract.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.incremental import accounts, transactions
from ledgermart.marts.star import (
    METADATA_COLUMNS,
    FACT_TABLE,
    MART_KEYS,
    Models,
    read_mart_with_metadata,
    store_missing_marts,
    read_mart,
)
from ledgermart.operators.joins import lookup_join
from ledgermart.sources.feeds import split_into_arrival_batches
from ledgermart.sources.warehouse import MARTS, Warehouse


def _open_star(
    bank: Bank,
    warehouse_dir: str | None,
    marts: Iterable[str] = MART_KEYS,
    keyed: bool = True,
) -> Warehouse:
    warehouse = Warehouse.open(bank.spark, warehouse_dir)
    store_missing_marts(warehouse, Models(bank, keyed), marts)
    accounts.deduplicate_accounts(warehouse, bank.codes)
    return warehouse


def dim_account_upsert(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge account changes into the stored dimension, overwriting attributes and keeping keys."""
    bank = Bank.open(spark, tables_dir)
    warehouse = _open_star(bank, warehouse_dir, [accounts.DIMENSION])
    return accounts.merge_accounts(warehouse, bank.messages("account"), bank.codes)


def late_account_repair(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the keys of stored facts with late-arriving accounts, and return those facts."""
    bank = Bank.open(spark, tables_dir)
    warehouse = _open_star(bank, warehouse_dir, keyed=False)
    return accounts.repair_late_accounts(
        warehouse, bank.messages("account"), bank.codes
    )


def fact_incremental_merge(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Upsert the transaction feed into the fact table in batches, and return the merged table."""
    bank = Bank.open(spark, tables_dir)
    warehouse = _open_star(bank, warehouse_dir)
    for batch in split_into_arrival_batches(bank.table("trans_feed"), batches):
        transactions.merge_transactions(warehouse, batch, bank.codes)
    return transactions.read_merged_fact(warehouse)


def warehouse_refresh(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Apply both feeds in alternating batches; return facts with frequency and direction labels."""
    bank = Bank.open(spark, tables_dir)
    warehouse = _open_star(bank, warehouse_dir)
    feeds = [
        split_into_arrival_batches(bank.table(f"{name}_feed"), batches)
        for name in ("trans", "account")
    ]
    for trans_batch, account_batch in zip(*feeds):
        transactions.merge_transactions(warehouse, trans_batch, bank.codes)
        messages = transactions.stage_and_quarantine_messages(
            warehouse, "account", account_batch
        )
        accounts.refresh_accounts(warehouse, messages, bank.codes)

    fact = read_mart_with_metadata(warehouse, FACT_TABLE)
    profile_key = MART_KEYS[transactions.PROFILES]
    # Codes containing the separator can cause key collisions, so deduplicate to avoid join fan-out.
    profiles_by_key = read_mart(warehouse, transactions.PROFILES).groupBy(profile_key)
    directions = profiles_by_key.agg(F.min("direction").alias("direction"))
    enriched = lookup_join(
        accounts.with_frequency_name(warehouse, fact), directions, [profile_key]
    )
    columns = fact.drop(*METADATA_COLUMNS[FACT_TABLE]).columns
    return enriched.select(*columns, "statement_frequency_name", "direction")


def fact_month_restatement(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the feed to a ledger partitioned by month, rewriting only changed partitions."""
    bank = Bank.open(spark, tables_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    if not warehouse.exists(MARTS, transactions.LEDGER):
        transactions.write_ledger(warehouse, bank.keyed("trans"))
    return transactions.restate_ledger(warehouse, bank.messages("trans"), bank.codes)
