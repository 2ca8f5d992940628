"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgermart.session import settings_changed
from ledgermart.sources import files

# Parquet estimates when a page will be full from recent rows. When long rows follow short ones, as
# in a sorted table, pages and compression buffers grow far too large, so check the size more often.
PARQUET_PAGE_OPTIONS = {"parquet.page.size.row.check.max": "100"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPE_KEY = "ledgermart.scratchScope"
_RUN_FOLDER = f"ledgermart-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active ``scratch_scope``, or else in this process's directory."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    base_dir = scope_dir or f"{shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
    return f"{base_dir}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def transient_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path and delete it when the ``with`` block exits."""
    path = scratch_path(spark, "transient")
    try:
        yield path
    finally:
        file_system, location = files.resolve_path(spark, path)
        file_system.delete(location, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside a ``with`` block when it exits.

    Results must be consumed or stored inside the block. Other threads' tables are not affected.
    """
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_KEY)
    with transient_folder(spark) as scope_dir:
        sc.setLocalProperty(_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope_dir)


def materialize(df: DataFrame, label: str, release_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This suits large results and loops: readers can prune columns, and joins get accurate size
    statistics. With ``release_shuffles``, Spark deletes the shuffle files right after the write
    instead of waiting for garbage collection, so they do not accumulate on local disks in long jobs.
    """
    return store_table(df, scratch_path(df.sparkSession, label), release_shuffles)


def store_table(df: DataFrame, path: str, release_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist, and read it back. See ``materialize``."""
    spark = df.sparkSession
    with settings_changed(
        spark, {_SHUFFLE_CLEANUP_KEY: "true"} if release_shuffles else {}
    ):
        df.write.options(**PARQUET_PAGE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, which has less setup overhead than a table."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call this only after all results are consumed."""
    file_system, location = files.resolve_path(
        spark, f"{shared_folder(spark)}/{_RUN_FOLDER}"
    )
    file_system.delete(location, True)
