"""Apply updated code lists to a warehouse between builds.

Existing marts are relabelled rather than rebuilt, which preserves any data added by the feeds.
"""

import logging

from pyspark.sql import DataFrame

from ledgermart.bank import Bank, load_code_book
from ledgermart.functions.measures import MONEY_TOTAL_TYPE
from ledgermart.marts import dimensions, star
from ledgermart.marts.star import (
    METADATA_COLUMNS,
    FACT_TABLE,
    MART_KEYS,
    Models,
    read_mart_with_metadata,
)
from ledgermart.operators.joins import lookup_join
from ledgermart.plans import ingest
from ledgermart.quality.verification import Metric, compute_metrics, count_where
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.lookups import LOOKUP_TABLES
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.tables import create_small_table
from ledgermart.sources.warehouse import MARTS, SEEDS, Warehouse
from ledgermart.staging.codes import (
    UNKNOWN_DIRECTION,
    UNKNOWN_NAME,
    CodeBook,
    DuplicateCodesError,
)

logger = logging.getLogger(__name__)

APPLIED, REFUSED = "applied", "refused"

_ACCOUNTS = "dim_account"
_PROFILES = "dim_transaction_profile"
_LOOKUPS = "lookups"
_PROFILE_NAME_COLUMNS = "transaction_type_name, operation_name, k_symbol_name"
_REPORT_METRICS = {
    "lookup_rows": Metric(_LOOKUPS),
    "unknown_profiles": count_where(
        _PROFILES, f"'{UNKNOWN_NAME}' IN ({_PROFILE_NAME_COLUMNS})"
    ),
    "unknown_frequencies": count_where(
        _ACCOUNTS, f"statement_frequency_name = '{UNKNOWN_NAME}'"
    ),
    "fact_rows": Metric(FACT_TABLE),
    "unsigned_facts": count_where(FACT_TABLE, "signed_amount IS NULL"),
    "net_flow": Metric(FACT_TABLE, "sum(signed_amount)"),
}


def release_lookups(warehouse: Warehouse, delivery: Delivery, bank: Bank) -> DataFrame:
    """Apply a delivery's code lists, or reject them all if any contains a duplicate code.

    Missing marts are built from ``bank``. Returns a single-row report of metrics on the resulting
    warehouse, with nulls for any table that does not exist.
    """
    delivery.require_lookups()
    try:
        ingest.load_lookups(warehouse, delivery)
    except DuplicateCodesError as exc:
        logger.error("%s", exc)
        return _build_report(warehouse, REFUSED, len(exc.codes))
    codes = load_code_book(warehouse)
    _relabel_marts(warehouse, codes)
    star.store_missing_marts(warehouse, Models(bank.with_codes(codes)))
    return _build_report(warehouse, APPLIED, 0)


def _relabel_marts(warehouse: Warehouse, codes: CodeBook) -> None:
    """Update labels and signed amounts in the existing marts from ``codes``.

    Profiles are overwritten last so that a retry can still detect which directions changed.
    """
    if warehouse.exists(MARTS, _ACCOUNTS):
        accounts_df = read_mart_with_metadata(warehouse, _ACCOUNTS)
        metadata_cols = METADATA_COLUMNS[_ACCOUNTS]
        warehouse.write(
            MARTS, _ACCOUNTS, dimensions.dim_account(accounts_df, codes, metadata_cols)
        )
    if not warehouse.exists(MARTS, _PROFILES):
        return
    profiles_df = warehouse.table(MARTS, _PROFILES)
    profile_key = MART_KEYS[_PROFILES]
    previous_df = profiles_df.withColumnRenamed("direction", "was")
    changed_df = codes.with_direction(previous_df, UNKNOWN_DIRECTION).filter(
        "direction <> was"
    )
    changed_df = checkpoint(changed_df.select(profile_key).distinct())
    if warehouse.exists(MARTS, FACT_TABLE) and not changed_df.isEmpty():
        affected_facts_df = lookup_join(
            read_mart_with_metadata(warehouse, FACT_TABLE),
            changed_df,
            [profile_key],
            "inner",
        )
        warehouse.amend(
            MARTS, FACT_TABLE, codes.with_signed_amount(affected_facts_df), profile_key
        )
    warehouse.write(
        MARTS, _PROFILES, dimensions.dim_transaction_profile(profiles_df, codes)
    )


def _build_report(warehouse: Warehouse, status: str, duplicate_count: int) -> DataFrame:
    names = [
        name
        for name in (_ACCOUNTS, _PROFILES, FACT_TABLE)
        if warehouse.exists(MARTS, name)
    ]
    tables = {name: warehouse.table(MARTS, name) for name in names}
    if all(warehouse.exists(SEEDS, name) for name in LOOKUP_TABLES.values()):
        tables[_LOOKUPS] = load_code_book(warehouse).table
    metrics = {
        name: metric
        for name, metric in _REPORT_METRICS.items()
        if metric.table in tables
    }
    metric_values = compute_metrics(metrics, tables).first().asDict() if metrics else {}
    column_types = dict.fromkeys(["repeated_codes", *_REPORT_METRICS], "bigint") | {
        "net_flow": MONEY_TOTAL_TYPE
    }
    schema = ", ".join(["status string", *map(" ".join, column_types.items())])
    row = (status, duplicate_count, *map(metric_values.get, _REPORT_METRICS))
    return create_small_table(warehouse.spark, [row], schema)
