"""Split archived message feeds into batches in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_arrival_batches(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed into ``num_batches`` consecutive ``feed_id`` ranges of roughly equal size."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    if not percentiles:
        return [feed_df]
    bounds = feed_df.agg(F.percentile_approx("feed_id", percentiles, 100)).first()[0]
    bounds = bounds or [0] * len(percentiles)
    feed_id = F.col("feed_id")
    middle_batches = [
        feed_df.filter((feed_id > low) & (feed_id <= high))
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        feed_df.filter(feed_id <= bounds[0]),
        *middle_batches,
        feed_df.filter(feed_id > bounds[-1]),
    ]
