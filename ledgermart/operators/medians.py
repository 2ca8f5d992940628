"""Exact medians per group, for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.operators.sequences import WindowScan, apply_window_scan
from ledgermart.operators.skew import join_summaries, split_hot_groups
from ledgermart.sources.scratch import checkpoint, materialize


def with_median_and_deviation(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``group_size``, ``median`` and ``median_deviation`` (the median absolute deviation).

    Even-sized groups use the lower median. ``value`` must be non-null and have at most 14 digits.
    ``rows`` is evaluated more than once.
    """

    def add_statistics(df: DataFrame, add_median: Callable) -> DataFrame:
        with_median = add_median(df, keys, value, "median")
        with_deviation = with_median.withColumn(
            "_deviation", F.abs(F.col(value) - F.col("median"))
        )
        with_stats = add_median(
            with_deviation.drop("group_size"), keys, "_deviation", "median_deviation"
        )
        return with_stats.drop("_deviation")

    regular_rows, hot_rows = split_hot_groups(rows, keys)
    result = add_statistics(regular_rows, _median_by_window)
    return (
        result
        if hot_rows is None
        else result.unionByName(add_statistics(hot_rows, _median_by_counts))
    )


def _median_by_window(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)").over(
        window
    )
    return rows.withColumns(
        {
            name: median.cast(rows.schema[value].dataType),
            "group_size": F.count("*").over(window),
        }
    )


def _median_by_counts(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute medians from cumulative histograms to avoid shuffling a group into one partition."""
    with_group_key = rows.withColumn("_key", F.struct(*keys))
    histogram = materialize(with_group_key.groupBy("_key", value).count(), "histogram")
    group_sizes = checkpoint(
        histogram.groupBy("_key").agg(F.sum("count").alias("group_size"))
    )
    cumulative = apply_window_scan(
        histogram, WindowScan(["_key"], [value], totals={"_up_to": "count"})
    )
    medians = (
        join_summaries(cumulative, group_sizes, "_key")
        .filter(2 * F.col("_up_to") >= F.col("group_size"))
        .groupBy("_key", "group_size")
        .agg(F.min(value).alias(name))
    )
    return join_summaries(with_group_key, checkpoint(medians), "_key").drop("_key")
