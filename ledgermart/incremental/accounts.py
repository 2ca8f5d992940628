"""Apply account feed messages to the account dimension and update the fact table's keys.

The stored dimension is the single source of truth for a fact's account and branch keys. Its
``branch_district_id`` is the branch under which the account's facts are booked, so merging
transactions before or after any of these jobs gives the same keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.marts import dimensions, facts
from ledgermart.marts.facts import ACCOUNT_KEYS
from ledgermart.marts.star import (
    ANNOUNCED_BY_FEED,
    METADATA_COLUMNS,
    FACT_TABLE,
    TYPE_CODE,
    read_mart_with_metadata,
    read_mart,
)
from ledgermart.operators.broadcasts import fits_broadcast, with_packed_number
from ledgermart.operators.duplicates import latest_per_key
from ledgermart.operators.joins import lookup_join, filter_by_key_ranges
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.tables import observe_row_count
from ledgermart.sources.warehouse import MARTS, Warehouse
from ledgermart.staging.codes import CodeBook
from ledgermart.staging.models import MESSAGE_VERSION_COLUMNS

DIMENSION = "dim_account"

_ID, _BRANCH = "account_id", "branch_district_id"
_ATTRIBUTES = ("account_open_date", "statement_frequency_code")
_IS_OUTDATED = f"struct({', '.join(ACCOUNT_KEYS)}) <> due"


def read_dim_account(warehouse: Warehouse) -> DataFrame:
    """Read the account dimension without its metadata columns."""
    return read_mart(warehouse, DIMENSION)


def deduplicate_accounts(warehouse: Warehouse, codes: CodeBook) -> None:
    """Deduplicate a dimension built without quality gates, since updates require unique ids.

    Rows with a null id are dropped, as no fact references them. A duplicated account keeps the
    attributes on which all of its rows agree; conflicting attributes are set to null.
    """
    stored = read_mart_with_metadata(warehouse, DIMENSION)
    if warehouse.is_amended(MARTS, DIMENSION):
        return
    if stored.groupBy(_ID).count().filter(f"count > 1 OR {_ID} IS NULL").isEmpty():
        return
    resolved_columns = [
        F.when(F.min(F.struct(name)) == F.max(F.struct(name)), F.min(name)).alias(name)
        for name in (*_ATTRIBUTES, *METADATA_COLUMNS[DIMENSION])
    ]
    accounts = stored.dropna(subset=_ID).groupBy(_ID).agg(*resolved_columns)
    warehouse.write(MARTS, DIMENSION, _dimension_rows(accounts, codes))


def merge_accounts(
    warehouse: Warehouse, messages: DataFrame, codes: CodeBook
) -> DataFrame:
    """Upsert accounts from their latest messages, without changing keys or deleting rows.

    Each row records its message version, so the merge is idempotent and order-independent.
    Returns the merged dimension, with the action applied to each row in ``merge_action``.
    """
    latest = _join_existing_accounts(warehouse, messages)
    branch_id = F.when(F.isnull("stored"), F.col(_BRANCH)).otherwise(
        F.col("stored")[_BRANCH]
    )
    changes = latest.filter("is_newer").withColumn(_BRANCH, branch_id)
    _upsert_accounts(warehouse, changes, codes)

    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM stored.{name}" for name in _ATTRIBUTES
    )
    action = F.when(F.isnull("stored"), "inserted").when(F.expr(has_changed), "updated")
    merged = read_dim_account(warehouse)
    report = merged.join(changes.select(_ID, action.alias("merge_action")), _ID, "left")
    return report.select(*merged.columns, "merge_action").fillna(
        {"merge_action": "unchanged"}
    )


def repair_late_accounts(
    warehouse: Warehouse, messages: DataFrame, codes: CodeBook
) -> DataFrame:
    """Insert late-arriving accounts into the dimension and backfill their facts' missing keys.

    Returns the facts of all accounts inserted from the feed, in this run or an earlier one.
    """
    latest = _join_existing_accounts(warehouse, messages)
    _upsert_accounts(warehouse, latest.filter(F.isnull("stored")), codes)
    _rekey_facts(
        warehouse, latest.filter(ANNOUNCED_BY_FEED), suspects="account_key IS NULL"
    )

    late_ids = checkpoint(
        warehouse.table(MARTS, DIMENSION).filter(ANNOUNCED_BY_FEED).select(_ID)
    )
    repaired = lookup_join(warehouse.table(MARTS, FACT_TABLE), late_ids, [_ID], "semi")
    return repaired.dropna(subset="account_key").drop(
        TYPE_CODE, *MESSAGE_VERSION_COLUMNS
    )


def refresh_accounts(
    warehouse: Warehouse, messages: DataFrame, codes: CodeBook
) -> None:
    """Upsert accounts, and rekey the facts of those that are new or have changed branch.

    Facts are compared against the dimension rather than this batch's changes, so rerunning a
    batch after a crash completes any unfinished updates.
    """
    latest = _join_existing_accounts(warehouse, messages)
    has_moved = f"{_BRANCH} IS DISTINCT FROM stored.{_BRANCH}"
    changes = latest.filter(f"is_newer OR feed_id = stored.feed_id AND {has_moved}")
    _upsert_accounts(warehouse, changes, codes)
    _rekey_facts(
        warehouse, latest, moved=changes.filter(f"stored IS NULL OR {has_moved}")
    )


def lookup_account_keys(warehouse: Warehouse, account_ids: DataFrame) -> DataFrame:
    """Return ``facts.build_unique_account_key_lookup`` for stored accounts in ``account_ids``."""
    accounts = filter_by_key_ranges(warehouse.table(MARTS, DIMENSION), account_ids, _ID)
    matched = accounts.join(account_ids.select(_ID).distinct(), _ID, "semi")
    return facts.build_unique_account_key_lookup(
        matched, warehouse.table(MARTS, "dim_district")
    )


def with_frequency_name(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Add the account's statement frequency name to each fact that has an account key.

    The code book limits the number of distinct labels, so they are dictionary-encoded and packed
    by account id. This avoids shuffling the facts even when the account dimension itself is far
    too large to broadcast.
    """
    name = "statement_frequency_name"
    labelled = read_dim_account(warehouse).dropna(subset=name)
    labels = [label for (label,) in labelled.select(name).distinct().collect()]
    label_array = F.lit([None, *labels]).cast("array<string>")
    indices = labelled.groupBy(_ID).agg(
        (F.array_position(label_array, F.min(name)) - 1).alias(name)
    )
    encoded = with_packed_number(fact, indices, _ID, name, len(labels))
    if encoded is None:
        encoded = lookup_join(fact, indices, [_ID])
    return encoded.withColumn(
        name, F.when(F.isnotnull("account_key"), label_array[F.col(name)])
    )


def _join_existing_accounts(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Left-join each account's latest message to its ``stored`` row and flag ``is_newer``."""
    latest = checkpoint(latest_per_key(messages, [_ID], MESSAGE_VERSION_COLUMNS))
    candidates = filter_by_key_ranges(warehouse.table(MARTS, DIMENSION), latest, _ID)
    joined = latest.join(
        candidates.select(_ID, F.struct("*").alias("stored")), _ID, "left"
    )
    stored_version = F.struct(
        *[F.col("stored")[name].alias(name) for name in MESSAGE_VERSION_COLUMNS]
    )
    flags = {
        "is_newer": F.struct(*MESSAGE_VERSION_COLUMNS) > stored_version,
        ANNOUNCED_BY_FEED: F.coalesce(F.col("stored")[ANNOUNCED_BY_FEED], F.lit(True)),
    }
    return checkpoint(joined.withColumns(flags))


def _upsert_accounts(
    warehouse: Warehouse, accounts: DataFrame, codes: CodeBook
) -> None:
    warehouse.amend(MARTS, DIMENSION, _dimension_rows(accounts, codes), _ID)


def _dimension_rows(accounts: DataFrame, codes: CodeBook) -> DataFrame:
    return dimensions.dim_account(accounts, codes, keep=METADATA_COLUMNS[DIMENSION])


def _rekey_facts(
    warehouse: Warehouse,
    accounts: DataFrame,
    suspects: str = "true",
    moved: DataFrame | None = None,
) -> None:
    """Update the facts of the given accounts with the dimension's current keys.

    Only facts matching the SQL predicate ``suspects`` are scanned for stale keys. Passing new or
    moved accounts as ``moved`` skips that scan, unless other accounts also have stale keys.
    """
    current_keys = lookup_account_keys(warehouse, accounts).select(
        _ID, F.struct(*ACCOUNT_KEYS).alias("due")
    )
    # Without a broadcast, scanning three columns first is cheaper than shuffling full fact rows.
    if moved is not None and not moved.isEmpty() and fits_broadcast(current_keys):
        if _rekey_moved_account_facts(warehouse, current_keys, moved) == 0:
            return
    fact = read_mart_with_metadata(warehouse, FACT_TABLE)
    joined = lookup_join(
        fact.filter(suspects).select(_ID, *ACCOUNT_KEYS), current_keys, [_ID], "inner"
    )
    key_updates = checkpoint(joined.filter(_IS_OUTDATED).select(_ID, "due").distinct())
    if not key_updates.isEmpty():
        fact_rows = lookup_join(fact.drop(*ACCOUNT_KEYS), key_updates, [_ID], "inner")
        _upsert_rekeyed_facts(warehouse, fact_rows)


def _rekey_moved_account_facts(
    warehouse: Warehouse, current_keys: DataFrame, moved: DataFrame
) -> int:
    """Rekey the facts of ``moved`` accounts in one scan; return the remaining stale fact count."""
    flagged_keys = current_keys.join(
        F.broadcast(moved.select(_ID, F.lit(True).alias("moved"))), _ID, "left"
    )
    joined = read_mart_with_metadata(warehouse, FACT_TABLE).join(
        F.broadcast(flagged_keys), _ID
    )
    affected, get_affected_count = observe_row_count(
        joined.filter(f"moved OR {_IS_OUTDATED}")
    )
    upserted_count = _upsert_rekeyed_facts(warehouse, affected.filter("moved"))
    return get_affected_count() - upserted_count


def _upsert_rekeyed_facts(warehouse: Warehouse, fact_rows: DataFrame) -> int:
    rekeyed = fact_rows.drop(*ACCOUNT_KEYS).select("*", "due.*")
    return warehouse.amend(MARTS, FACT_TABLE, rekeyed, _ID)
