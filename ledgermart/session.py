"""Spark session setup for the CLI, and library-specific settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = "spark.ledgermart.broadcastBytes"
# Skew threshold: a group with more rows than this is always split across tasks.
HOT_GROUP_ROWS = "spark.ledgermart.hotGroupRows"
# Number of tasks across which a streaming join shards one account's messages.
STREAM_SHARDS = "spark.ledgermart.streamShards"

_DEFAULTS = {BROADCAST_BYTES: 64 * 2**20, HOT_GROUP_ROWS: 100_000, STREAM_SHARDS: 16}

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 4

# These do not affect results. Sizing (executors, shuffle partitions) is left to the cluster.
RECOMMENDED_SETTINGS = {
    "spark.app.name": "ledgermart",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.globalTempDatabase": "staging",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` can override."""
    return SparkSession.builder.config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    ).getOrCreate()


def get_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for a library setting, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        # When blocks overlap across threads, only the one that changed a setting restores it.
        for key in (
            key for key, value in settings.items() if previous_values[key] != value
        ):
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


def balanced_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Split large scans into several tasks per core in a ``with`` block, unless already configured.

    Spark targets one split per core. Files rarely pack that evenly, and a single leftover task
    then nearly doubles the stage duration.
    """
    num_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return settings_changed(
        spark, {_MIN_SPLITS: spark.conf.get(_MIN_SPLITS, None) or str(num_splits)}
    )
