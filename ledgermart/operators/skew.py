"""Utilities for detecting hot keys and mitigating data skew with salting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.broadcasts import fits_broadcast
from ledgermart.session import HOT_GROUP_ROWS, get_setting, get_shuffle_partitions
from ledgermart.sources.scratch import checkpoint

SHARD_COLUMN = "_shard"


@dataclass(frozen=True)
class HotGroups:
    """The groups in a table that are too large for one task, with a shard count for each."""

    keys: Sequence[str]
    shards: DataFrame

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotGroups | None":
        """Find groups larger than ``HOT_GROUP_ROWS``, including null keys, or return None."""
        return cls.among(
            df.groupBy(*keys).agg(F.count("*").alias("_size")), keys, "_size"
        )

    @classmethod
    def among(
        cls, counts_df: DataFrame, keys: Sequence[str], size_col: str
    ) -> "HotGroups | None":
        """Like ``find``, but use the precomputed group sizes in ``size_col``."""
        spark = counts_df.sparkSession
        threshold = get_setting(spark, HOT_GROUP_ROWS)
        num_shards = F.least(
            F.ceil(F.col(size_col) / threshold), F.lit(get_shuffle_partitions(spark))
        )
        columns = [F.struct(*keys).alias("_group"), num_shards.alias("_shards")]
        hot_df = checkpoint(
            counts_df.filter(F.col(size_col) > threshold).select(columns)
        )
        return None if hot_df.isEmpty() else cls(keys, hot_df)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows from regular groups and rows from hot groups."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a ``SHARD_COLUMN`` salt to distribute each hot group, even one of identical rows.

        The salt is deterministic, so a retried task assigns each row to the same shard.
        """
        salted_df = self._join(df.withColumn(SHARD_COLUMN, _salt(df)), "left")
        shard = F.pmod(SHARD_COLUMN, F.coalesce("_shards", F.lit(1)))
        return salted_df.withColumn(SHARD_COLUMN, shard).drop("_shards")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its group, for joining to ``scatter`` output."""
        shard_ids = F.sequence(F.lit(0), F.coalesce("_shards", F.lit(1)) - 1)
        return (
            self._join(df, "left")
            .withColumn(SHARD_COLUMN, F.explode(shard_ids))
            .drop("_shards")
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keyed_df = df.withColumn("_group", F.struct(*self.keys))
        return join_summaries(keyed_df, self.shards, "_group", how).drop("_group")


def join_summaries(
    df: DataFrame, summary_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized summary table with roughly one row per hot group.

    Broadcast the summary if it fits; otherwise use a salted join. The shard count is capped at the
    hot group threshold so that the replicated summary stays smaller than the table it summarizes.
    """
    if fits_broadcast(summary_df):
        return df.join(F.broadcast(summary_df), join_key, how)
    spark = df.sparkSession
    num_shards = min(get_shuffle_partitions(spark), get_setting(spark, HOT_GROUP_ROWS))
    return sharded_join(df, summary_df, [join_key], how, num_shards)


def sharded_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, num_shards: int
) -> DataFrame:
    """Join by salting ``df`` into ``num_shards`` shards and replicating the lookup to each."""
    salted_df = df.withColumn("_lane", F.pmod(_salt(df), F.lit(num_shards)).cast("int"))
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``(regular rows, hot group rows)``; the latter is None if no group is hot."""
    hot_groups = HotGroups.find(df, keys)
    return hot_groups.split(df) if hot_groups else (df, None)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks."""
    chunk_size = get_setting(df.sparkSession, HOT_GROUP_ROWS)
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(chunk_size))
    copy_ids = F.sequence(
        "_start", F.least(F.col("_start") + (chunk_size - 1), F.col(count_col))
    )
    chunks_df = df.filter(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn("_copy", F.explode(copy_ids)).drop(
        "_start", "_copy", count_col
    )


def _salt(df: DataFrame) -> Column:
    """Hash all columns into a salt, including the partition ID for batch input.

    Streaming messages have distinct IDs, but batch rows may differ only by partition.
    """
    partition_id_cols = [] if df.isStreaming else [F.spark_partition_id()]
    return F.xxhash64(*partition_id_cols, *df.columns)
