"""Detect and deduplicate rows that share an id: exact duplicates, conflicts and older versions.

A key may have any number of rows, because rows with a hot key are aggregated before the shuffle.

Counting rows per id would shuffle every id in the table. Instead, integer ids are first aggregated
into bitmaps covering blocks of 64 consecutive ids. A block contains a duplicate if and only if it
has more rows than set bits. A file of sequential ids then shuffles one row per block, and only
candidate blocks are checked row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.operators.broadcasts import flag_possible_members
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import union_all
from ledgermart.operators.skew import HotGroups, replicate_rows
from ledgermart.sources.scratch import checkpoint

EXACT_DUPLICATE = "copy"
CONFLICT = "conflict"

# Sentinel block for null ids. It is larger than any real block id.
_NULL_BLOCK_ID = 2**62


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their ``row_count``."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def aggregate_id_blocks(
    df: DataFrame, row_id: Column, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``distinct_ids`` and any ``aggregates`` per block of integer ids.

    Blocks are disjoint, so summing ``distinct_ids`` gives the table's distinct id count.
    """
    distinct_count = F.expr("nvl(bit_count(bit_or(shiftleft(1L, int(_id & 63)))), 0)")
    blocks = df.withColumn("_id", row_id).groupBy(
        *within, _block_id(F.col("_id")).alias("_block")
    )
    return blocks.agg(
        F.count("*").alias("row_count"),
        distinct_count.alias("distinct_ids"),
        *aggregates,
    )


def flag_possible_duplicates(
    df: DataFrame,
    row_id: Column,
    flag_col: str,
    within: Sequence[str] = (),
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Flag every row whose integer id is null or duplicated. False positives are possible.

    Ids are compared per group of the non-null ``within`` columns. This takes an extra scan, unless
    the candidate ``blocks`` are provided as distinct ``(*within, id >> 6)`` rows.
    """
    if blocks is not None:
        return _flag_rows_in_blocks(
            df, row_id, blocks.toDF(*within, "_block"), flag_col
        )
    return _flag_rows_in_blocks(
        df, row_id, _find_blocks_with_duplicates(df, row_id, within), flag_col
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row by ``version_cols`` for each non-null key, plus any ``aggregates``."""
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = F.max(F.struct(*version_cols, *value_cols)).alias("_latest")
    grouped = df.dropna(subset=list(keys)).groupBy(*keys).agg(latest, *aggregates)
    aggregate_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select("*", "_latest.*").select(*df.columns, *aggregate_cols)


def keyed_rows(raw: DataFrame, row_id: Column) -> DataFrame:
    """Deduplicate to one row per id, dropping null ids and ids with conflicting rows."""
    row = F.struct(*raw.columns)
    min_max_rows = raw.groupBy(row_id.alias("_id")).agg(
        F.min(row).alias("_least"), F.max(row).alias("_greatest")
    )
    is_valid = F.col("_id").isNotNull() & (F.col("_least") == F.col("_greatest"))
    return min_max_rows.filter(is_valid).select("_least.*")


def keyed_rows_in_place(raw: DataFrame, row_id: Column) -> DataFrame:
    """Apply ``keyed_rows`` to a large table with integer ids, shuffling only possible duplicates.

    These are deduplicated and checkpointed, so each use of the result scans the table only once.
    """
    flagged = flag_possible_duplicates(raw, row_id, "_suspect")
    unique_rows = flagged.filter("NOT _suspect")
    candidates = flagged.filter("_suspect")
    deduplicated = checkpoint(keyed_rows(candidates.select(raw.columns), row_id))
    return unique_rows.select(raw.columns).union(deduplicated)


def label_duplicates(raw: DataFrame, row_id: Column, label_col: str) -> DataFrame:
    """Add ``label_col`` with each row's duplicate type, or null if it is not a duplicate.

    In a set of identical rows, all but one are labelled ``EXACT_DUPLICATE``. The remaining row is
    labelled ``CONFLICT`` if a different row has the same integer id.
    """
    blocks = _find_blocks_with_duplicates(raw, row_id)
    flagged = _flag_rows_in_blocks(raw, row_id, blocks, "_suspect")
    candidates = flagged.filter("_suspect").withColumns(
        {"_id": row_id, "_block": _block_id(row_id)}
    )
    parts = [flagged.filter("NOT _suspect")]
    if hot_groups := HotGroups.among(blocks, ["_block"], "_rows"):
        candidates, hot_rows = hot_groups.split(candidates)
        parts.append(_label_by_counts(hot_rows, raw.columns, label_col))
    parts.append(_label_by_window(candidates, raw.columns, label_col))
    return union_all(parts).select(*raw.columns, label_col)


def _label_by_window(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Label duplicates with a single shuffle. Each id's rows must fit in one task."""
    window = Window.partitionBy("_id").orderBy(*columns)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    is_exact_duplicate = F.row_number().over(window) > F.rank().over(window)
    has_conflict = F.count("_id").over(full_window) > F.count("_id").over(peer_window)
    return df.withColumn(
        label_col,
        F.when(is_exact_duplicate, EXACT_DUPLICATE).when(has_conflict, CONFLICT),
    )


def _label_by_counts(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Label rows with hot ids by collapsing exact duplicates into counts, then expanding them."""
    versions = checkpoint(
        df.groupBy("_id", *columns).agg((F.count("*") - 1).alias("_copies"))
    )
    conflicts = find_duplicate_keys(versions, ["_id"]).select(
        "_id", F.lit(CONFLICT).alias(label_col)
    )
    exact_duplicates = replicate_rows(versions, "_copies").withColumn(
        label_col, F.lit(EXACT_DUPLICATE)
    )
    return union_all([lookup_join(versions, conflicts, ["_id"]), exact_duplicates])


def _find_blocks_with_duplicates(
    df: DataFrame, row_id: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return the blocks whose row count (``_rows``) exceeds their distinct id count."""
    blocks = aggregate_id_blocks(df, row_id, within=within).filter(
        "row_count > distinct_ids"
    )
    return checkpoint(
        blocks.select(*within, "_block", F.col("row_count").alias("_rows"))
    )


def _flag_rows_in_blocks(
    df: DataFrame, row_id: Column, blocks: DataFrame, flag_col: str
) -> DataFrame:
    with_block_id = df.withColumn("_block", _block_id(row_id))
    return flag_possible_members(with_block_id, blocks.drop("_rows"), flag_col).drop(
        "_block"
    )


def _block_id(row_id: Column) -> Column:
    return F.coalesce(F.shiftright(row_id.cast("bigint"), 6), F.lit(_NULL_BLOCK_ID))
