"""Lookups, star joins and as-of joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.operators.broadcasts import fits_broadcast
from ledgermart.operators.projection import union_all
from ledgermart.operators.skew import SHARD_COLUMN, HotGroups, sharded_join
from ledgermart.session import STREAM_SHARDS, get_setting
from ledgermart.sources.scratch import checkpoint

# Maximum number of key ranges that ``filter_by_key_ranges`` pushes down to a scan.
_MAX_PUSHDOWN_RANGES = 32
# Key range widths, as powers of two, that ``prefilter`` tries in order.
_RANGE_BITS = (0, 4, 10, 16)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large table to a lookup with few rows per key; ``how`` is inner, left, semi or anti.

    The lookup is broadcast if it fits. Otherwise both sides are shuffled, and hot keys in ``df``
    are salted. Adaptive query execution is not enough here: it leaves a join skewed if an
    aggregation on the same key immediately precedes or follows it. Hot keys cannot be detected in
    advance for a streaming DataFrame, so all of its keys are salted.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join`` but without a broadcast, for a lookup that grows with ``df``."""
    if df.isStreaming:
        return sharded_join(
            df, lookup, on, how, get_setting(df.sparkSession, STREAM_SHARDS)
        )
    hot_groups = HotGroups.find(df, on)
    if hot_groups is None:
        return df.join(lookup, list(on), how)
    return (
        hot_groups.scatter(df)
        .join(hot_groups.replicate(lookup), [*on, SHARD_COLUMN], how)
        .drop(SHARD_COLUMN)
    )


def dimension_key_lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Look up dimension columns by a single-column or composite natural key.

    ``on`` and ``output_cols`` both map result column names to dimension column names. Unmatched
    rows are kept with nulls; duplicate dimension keys produce one row per match.
    """
    lookup = dimension.select(
        [F.col(source).alias(alias) for alias, source in (on | output_cols).items()]
    )
    return lookup_join(df, lookup, list(on)).select(*df.columns, *output_cols)


def star_join(
    fact_totals: DataFrame, dimension: DataFrame, foreign_key: str, dimension_key: str
) -> DataFrame:
    """Join aggregated facts to a dimension, dropping rows with null or unmatched keys."""
    return fact_totals.join(
        dimension.withColumnRenamed(dimension_key, foreign_key), foreign_key
    )


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose integer ``key`` is not in ``keys_df`` via a best-effort broadcast semi join.

    This is only an optimization, so downstream results must not depend on it. If there are too many
    keys to broadcast, they are bucketed into ranges, of which sequential ids need only a few.
    """
    for bits in _RANGE_BITS:
        key_range = F.shiftright(key, bits)
        ranges = keys_df.select(key_range.alias("_range"))
        ranges = checkpoint(ranges.distinct()) if bits else ranges
        if fits_broadcast(ranges):
            return df.join(F.broadcast(ranges), key_range == F.col("_range"), "semi")
    return df


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer ``key`` falls in one of a few ranges covering ``keys_df``.

    Unlike ``prefilter``, the predicate is pushed down, so the scan skips files outside the ranges.
    """
    partitioned_keys = (
        keys_df.select(key).dropna().repartitionByRange(_MAX_PUSHDOWN_RANGES, key)
    )
    bounds = (
        partitioned_keys.groupBy(F.spark_partition_id())
        .agg(F.min(key), F.max(key))
        .collect()
    )
    predicates = [
        f"`{key}` >= {low}L AND `{key}` <= {high}L" for _, low, high in bounds
    ]
    return df.filter(" OR ".join(predicates) or "false")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    inclusive: bool = True,
) -> DataFrame:
    """Join each left row to the latest right row as of ``date_col``, with nulls if there is none.

    Both sides must have at most one row per key and date, so the date range bounds each window
    partition. The sides are unioned and forward-filled, which avoids generating row pairs.
    """
    value_cols = [name for name in right.columns if name not in (*keys, date_col)]
    timeline = union_all(
        [left, right.select(*keys, date_col, F.struct(*value_cols).alias("_state"))]
    )
    is_left = F.col("_state").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left.asc() if inclusive else is_left.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_latest", F.last("_state", ignorenulls=True).over(running_window)
    )
    return filled.filter(is_left).select(*left.columns, "_latest.*")
