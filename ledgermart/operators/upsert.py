"""Upserts into partitioned tables that read and rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.broadcasts import fits_broadcast
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import Warehouse


def store_partitioned(
    warehouse: Warehouse, layer: str, table_name: str, df: DataFrame, partition_by: str
) -> None:
    """Overwrite a partitioned table, rebalancing to produce well-sized files despite skew."""
    warehouse.write(layer, table_name, df.hint("rebalance", partition_by), partition_by)


def append_missing(
    warehouse: Warehouse,
    layer: str,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
) -> None:
    """Append only rows whose keys are not already in the table, making the write idempotent."""
    if warehouse.exists(layer, table_name):
        missing_df = df.join(warehouse.table(layer, table_name), list(keys), "anti")
        df = checkpoint(missing_df.select(df.columns))
        if df.isEmpty():
            return
    warehouse.append(layer, table_name, df)


def upsert(
    warehouse: Warehouse,
    layer: str,
    table_name: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    outdated_df: DataFrame | None = None,
) -> list[int]:
    """Upsert ``updates_df`` by key and return the rewritten partition values.

    If rows can be deleted or move between partitions, ``outdated_df`` must contain the key and
    current partition of every row to remove or replace. Both inputs are evaluated more than once
    and must not read from the target table, so checkpoint them. The table is created if missing.
    """
    if not warehouse.exists(layer, table_name):
        store_partitioned(warehouse, layer, table_name, updates_df, partition_by)
        return sorted(_collect_partition_values(updates_df, partition_by))

    updated_partitions = _collect_partition_values(updates_df, partition_by)
    delete_only = (
        set()
        if outdated_df is None
        else _collect_partition_values(outdated_df, partition_by) - updated_partitions
    )
    affected_partitions = sorted(updated_partitions | delete_only)
    if not affected_partitions:
        return []

    target_df = warehouse.table(layer, table_name).filter(
        F.col(partition_by).isin(affected_partitions)
    )
    unchanged_df = _anti_join_keys(
        target_df,
        (updates_df if outdated_df is None else outdated_df).select(*keys),
        partition_by,
    )
    empty_partitions = (
        delete_only
        - _collect_partition_values(unchanged_df, partition_by, among=delete_only)
        if delete_only
        else set()
    )
    merged_df = unchanged_df.unionByName(updates_df.hint("rebalance", partition_by))
    warehouse.replace_partitions(
        layer, table_name, merged_df.select(target_df.columns), empty_partitions
    )
    return affected_partitions


def _anti_join_keys(
    target_df: DataFrame, keys_df: DataFrame, partition_by: str
) -> DataFrame:
    """Return target rows with no match in ``keys_df``, keeping them clustered by partition.

    If the keys can be broadcast, the rows are rewritten without a shuffle.
    """
    if fits_broadcast(keys_df):
        return target_df.join(F.broadcast(keys_df), keys_df.columns, "anti")
    return target_df.join(keys_df, keys_df.columns, "anti").hint(
        "rebalance", partition_by
    )


def _collect_partition_values(
    df: DataFrame, column: str, among: set[int] | None = None
) -> set[int]:
    """Collect the distinct partition values. Each maps to a directory, so the result is small."""
    filtered_df = df.filter(
        F.col(column).isin(among) if among else F.col(column).isNotNull()
    )
    return {value for (value,) in filtered_df.select(column).distinct().collect()}
