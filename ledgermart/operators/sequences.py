"""Ordered window functions (row number, lag, lead, running totals) for groups of any size.

A regular window processes each group in a single task. Groups too large for that are split into
consecutive slices, which are computed independently and then adjusted using per-slice summaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.operators.skew import join_summaries, split_hot_groups
from ledgermart.session import get_shuffle_partitions
from ledgermart.sources.scratch import checkpoint, materialize


@dataclass(frozen=True)
class WindowScan:
    """Window columns to compute, partitioned by ``keys`` in ascending ``order`` with nulls first.

    Each mapping goes from an output column name to its source column. Rows that tie on ``order``
    are processed one at a time, in arbitrary order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    position: str | None = None
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)
    totals: Mapping[str, str] = field(default_factory=dict)


def apply_window_scan(df: DataFrame, scan: WindowScan) -> DataFrame:
    """Add the window columns specified by ``scan``. ``df`` is evaluated more than once."""
    regular_rows, hot_rows = split_hot_groups(df, scan.keys)
    windowed = _scan_by_window(regular_rows, scan)
    if hot_rows is None:
        return windowed
    return windowed.unionByName(
        _scan_by_slices(hot_rows, scan).to(windowed.schema.toNullable())
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def _scan_by_window(df: DataFrame, scan: WindowScan) -> DataFrame:
    window = Window.partitionBy(*scan.keys).orderBy(*scan.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {
        **{name: F.lag(source).over(window) for name, source in scan.previous.items()},
        **{
            name: F.lead(source).over(window) for name, source in scan.following.items()
        },
        **{
            name: F.sum(source).over(running_window)
            for name, source in scan.totals.items()
        },
    }
    if scan.position:
        columns[scan.position] = F.row_number().over(window).cast("bigint")
    return df.withColumns(columns)


def _scan_by_slices(df: DataFrame, scan: WindowScan) -> DataFrame:
    slice_scan = replace(scan, keys=[*scan.keys, "_slice"], order=[*scan.order, "_tie"])
    # The tie-breaker lets identical rows span slices. Both it and the sampled slice assignments are
    # materialized before use, so that a task retry cannot move a row to another slice.
    numbered = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id()), "hot-rows"
    )
    partitioned = numbered.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *scan.keys, *slice_scan.order
    )
    sliced = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "hot-slices"
    )

    tie_breaker, adjusted_cols = F.col("_tie"), {}
    for name, source in scan.previous.items():
        is_first = tie_breaker == F.col("_first._tie")
        adjusted_cols[name] = F.when(is_first, F.col("_before")[source]).otherwise(
            F.col(name)
        )
    for name, source in scan.following.items():
        is_last = tie_breaker == F.col("_last._tie")
        adjusted_cols[name] = F.when(is_last, F.col("_after")[source]).otherwise(
            F.col(name)
        )
    for name in filter(None, [*scan.totals, scan.position]):
        offset = F.col(f"_carried_{name}")
        adjusted_cols[name] = F.coalesce(F.col(name) + offset, F.col(name), offset)

    # At most one row per hot group plus one per slice boundary.
    slice_context = checkpoint(_slice_context(sliced, scan))
    windowed = _scan_by_window(sliced, slice_scan).withColumn(
        "_part", F.struct(*slice_scan.keys)
    )
    return join_summaries(windowed, slice_context, "_part").withColumns(adjusted_cols)


def _slice_context(sliced: DataFrame, scan: WindowScan) -> DataFrame:
    """Return each group slice's boundary rows, adjacent rows and the totals of preceding slices."""
    source_cols = [*scan.previous.values(), *scan.following.values()]
    row = F.struct(*dict.fromkeys([*scan.order, "_tie", *source_cols]))
    totals = {name: F.sum(source) for name, source in scan.totals.items()}
    if scan.position:
        totals[scan.position] = F.count("*")
    summaries = sliced.groupBy(*scan.keys, "_slice").agg(
        F.min(row).alias("_first"),
        F.max(row).alias("_last"),
        *[value.alias(name) for name, value in totals.items()],
    )
    window = Window.partitionBy(*scan.keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select(
        F.struct(*scan.keys, "_slice").alias("_part"),
        "_first",
        "_last",
        F.lag("_last").over(window).alias("_before"),
        F.lead("_first").over(window).alias("_after"),
        *[
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ],
    )
