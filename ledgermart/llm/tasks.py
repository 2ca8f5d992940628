"""Helpers for Python code in Spark tasks: size-bounded chunking, broadcast models and file I/O."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.compute import binary_length, list_value_length
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.arrays import lengths_to_offsets
from ledgermart.sources import files

Model = TypeVar("Model")

# Bytes of text a task processes at a time. Its working arrays use roughly 50x this much memory.
CHUNK_BYTES = 2**20
# Fixed per-row overhead, so that empty rows also count towards the chunk size.
_ROW_BYTES = 128
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a limit.

    Spark's default 64 MB batch is buffered several times in both the JVM and Python, off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 * CHUNK_BYTES))


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of a text, list or struct array, each up to ``CHUNK_BYTES`` or one oversized value."""
    offsets = lengths_to_offsets(_sizes(values) + _ROW_BYTES)
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right") - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the size of the values in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[column])
    )


def map_chunks(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each chunk of a column as an Arrow UDF returning ``return_type``."""

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_chunk_slices(batch)
        )

    # Mark as nondeterministic, or pushing down a filter on the result would evaluate the UDF twice.
    return F.arrow_udf(apply_to_chunks, return_type).asNondeterministic()(values)


def broadcast_model(
    spark: SparkSession, source: Any, build_model: Callable[[Any], Model]
) -> Callable[[], Model]:
    """Broadcast plain data and return a getter that lazily builds a model from it once per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_model() -> Model:
        if "model" not in broadcast.value:
            broadcast.value["model"] = build_model(broadcast.value["source"])
        return broadcast.value["model"]

    return get_model


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an empty folder for task output and return its fully qualified path."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    file_system, location = files.resolve_path(spark, folder)
    file_system.mkdirs(location)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that executors resolve it to the same location."""
    file_system, location = files.resolve_path(spark, path)
    return file_system.makeQualified(location).toString()


def open_file(path: str) -> pa.NativeFile:
    """Open an input stream in a task, inferring compression from the file extension."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_stream(location)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a task retry can safely overwrite it."""
    file_system, location = _resolve_filesystem(path)
    temp_path = posixpath.join(
        posixpath.dirname(location), f"_draft-{uuid.uuid4().hex}"
    )
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    file_system.move(temp_path, location)


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    sizes = (
        list_value_length(values)
        if pa.types.is_list(values.type)
        else binary_length(values)
    )
    return sizes.fill_null(0).to_numpy()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(path, safe="/:@") if urlsplit(path).scheme else path
    )
