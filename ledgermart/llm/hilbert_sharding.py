"""Hilbert curve sharding over multiple metadata columns, implemented in Spark SQL.

A lexicographic sort only clusters the first column. The Hilbert curve preserves locality, so a
contiguous range is compact in every dimension, and Parquet min/max statistics let a filter on any
of the columns skip most files.

Rows are shuffled once, range-partitioned by curve index. Global ranks are derived from the
partition sizes, which avoids sorting or numbering all rows in a single task.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.concurrency import map_concurrently
from ledgermart.llm.groups import unpack_row
from ledgermart.operators.projection import block_filter_pushdown
from ledgermart.session import settings_changed, get_shuffle_partitions
from ledgermart.sources.scratch import PARQUET_PAGE_OPTIONS, materialize
from ledgermart.sources.tables import create_small_table

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_SERIAL_BITS = 33
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SAMPLES_PER_RANGE = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_RANGES_PER_TASK, _SAMPLES_PER_TASK = 8, 100


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shard_count: int,
    id_column: str = "doc_id",
    *,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position in its shard.

    Each dimension is a numeric, string, date or timestamp column. It is split into ``2 ** bits``
    exact quantile bins, nulls first, so skewed columns also span the whole axis. Rows are ordered
    by curve index, then id; the order of ties is undefined. Shard row counts differ by at most
    one, even if all rows have the same curve index. Document text is passed through unchanged,
    and empty input returns no rows.
    """
    if shard_count < 1 or not 1 <= bits <= 16 or not 1 <= len(dimensions) * bits <= 62:
        raise ValueError(
            "There must be a shard, 1 to 16 bits per dimension, and up to 62 in all."
        )
    bins = map_concurrently(
        docs.sparkSession,
        lambda name: _compute_quantile_bins(docs, name, bits),
        dimensions,
    )
    axes = [f"x{i}" for i in range(len(dimensions))]
    df = docs.select(F.struct("*").alias("row"), F.spark_partition_id().alias("origin"))
    for axis, name in zip(axes, dimensions):
        df = _assign_bins(df, axis, F.col("row")[name], bins[name])
    indexed_df = with_curve_index(df, axes, bits)
    # The source partition id is a tiebreaker that lets range boundaries split identical rows.
    keyed_df = indexed_df.withColumn("id", F.col("row")[id_column])
    # Ranges have equal row counts, but the curve clusters long texts, skewing their byte sizes.
    # Over-partition and let AQE coalesce adjacent partitions into evenly sized tasks.
    partition_conf = {
        _INITIAL_PARTITIONS: str(
            _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
        ),
        _SAMPLES_PER_RANGE: str(_SAMPLES_PER_TASK // _RANGES_PER_TASK),
    }
    with settings_changed(docs.sparkSession, partition_conf):
        sorted_df, total_rows = _sort_into_blocks(
            keyed_df, ["curve_index", "id", "origin"], F.lit(1)
        )

    rank = F.col("before") + F.col("serial") % 2**_SERIAL_BITS
    shard = _integer_divide(rank * shard_count, max(total_rows, 1))
    slot = rank - _integer_divide(shard * total_rows + (shard_count - 1), shard_count)
    return unpack_row(
        sorted_df, curve_index="curve_index", shard=shard.cast("int"), slot=slot
    )


def write_shards(
    sharded_df: DataFrame, output_path: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write ``assign_shards`` output to a new Parquet directory, partitioned by shard, and read it back."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    writer = sorted_df.write.options(
        maxRecordsPerFile=rows_per_file, **PARQUET_PAGE_OPTIONS
    )
    writer.parquet(output_path, partitionBy="shard", compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(output_path)


def with_curve_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace ``int`` coordinates below ``2 ** bits`` with their Hilbert ``curve_index``.

    Implements Skilling's transform ("Programming the Hilbert curve", 2004). Each step is a separate
    projection to keep expressions small; whole-stage codegen compiles them into one loop.
    """
    first_axis = F.col(axes[0])
    for bit, axis in itertools.product(range(bits - 1, 0, -1), axes):
        # If this bit is set, invert the first axis's low bits; otherwise swap them with this axis's.
        low_mask = (1 << bit) - 1
        invert_mask = F.shiftright(F.shiftleft(axis, 31 - bit), 31).bitwiseAND(low_mask)
        swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(
            invert_mask.bitwiseXOR(low_mask)
        )
        new_first_axis = first_axis.bitwiseXOR(invert_mask).bitwiseXOR(swap_mask)
        df = df.withColumns(
            {axis: F.col(axis).bitwiseXOR(swap_mask)} | {axes[0]: new_first_axis}
        )

    bit_order = enumerate(itertools.product(range(bits), reversed(axes)))
    interleaved = (
        f"(bigint(({axis} >> {bit}) & 1) << {position})"
        for position, (bit, axis) in bit_order
    )
    df = df.withColumn("curve_index", F.expr(" | ".join(interleaved))).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_decoded = F.col("curve_index").bitwiseXOR(
            F.shiftright("curve_index", shift)
        )
        df = df.withColumn("curve_index", gray_decoded)
    return df


def _compute_quantile_bins(
    docs: DataFrame, dimension: str, bits: int
) -> list[tuple[int, object]]:
    """Return sorted ``(bin id, lower bound)`` pairs, binning each value by the midpoint of its ranks."""
    counts_df = (
        docs.select(dimension)
        .toDF("value")
        .groupBy("value")
        .agg(F.count("*").alias("rows"))
    )
    sorted_df, total_rows = _sort_into_blocks(counts_df, ["value"], F.col("rows"))
    cumulative_count = F.col("before") + F.sum("rows").over(
        Window.partitionBy("block").orderBy("serial")
    )
    bin_id = F.floor(
        (cumulative_count - F.col("rows") / 2) / max(total_rows, 1) * 2**bits
    )
    lower_bounds_df = (
        sorted_df.select(bin_id.alias("cell"), "value")
        .groupBy("cell")
        .agg(F.min("value"))
    )
    return sorted(tuple(row) for row in lower_bounds_df.collect() if row[1] is not None)


def _assign_bins(
    df: DataFrame, axis: str, value: Column, bins: list[tuple]
) -> DataFrame:
    """Add the value's bin id as ``axis`` by binary search over the lower bounds. Nulls go to bin 0."""
    lower_bounds = F.array(*[F.lit(bound) for _, bound in bins])
    search_index = F.col(axis)
    df = df.withColumn(axis, F.lit(0))
    for step in (1 << level for level in reversed(range(len(bins).bit_length()))):
        should_advance = F.get(lower_bounds, search_index.bitwiseOR(step - 1)) <= value
        df = df.withColumn(
            axis,
            F.when(should_advance, search_index.bitwiseOR(step)).otherwise(
                search_index
            ),
        )
    assigned_bin = F.get(F.lit([0, *(bin_id for bin_id, _ in bins)]), axis)
    # Generate a separate method per search, since the JVM does not JIT-compile very large methods.
    return block_filter_pushdown(
        df.withColumn(axis, F.coalesce(assigned_bin, F.lit(0))), axis
    )


def _sort_into_blocks(
    df: DataFrame, sort_columns: list[str], weight: Column
) -> tuple[DataFrame, int]:
    """Range-partition, sort and materialize ``df``, returning the rows and their total weight. Adds
    ``block`` (partition id), ``serial`` (increasing id) and ``before`` (weight of earlier partitions).
    """
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    indexed_df = sorted_df.withColumn("serial", F.monotonically_increasing_id())
    materialized_df = materialize(indexed_df, "sorted", release_shuffles=True)
    materialized_df = materialized_df.withColumn(
        "block", F.shiftright("serial", _SERIAL_BITS)
    )
    weights = dict(
        sorted(materialized_df.groupBy("block").agg(F.sum(weight)).collect())
    )
    offsets = zip(weights, itertools.accumulate(weights.values(), initial=0))
    offsets_df = create_small_table(
        df.sparkSession, offsets, "block bigint, before bigint"
    )
    return materialized_df.join(F.broadcast(offsets_df), "block"), sum(weights.values())


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
