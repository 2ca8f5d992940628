"""Read and write WARC files as chunks, so a record never has to fit in memory or in one row.

A chunk is ``(record_id, chunk_no, warc_head, http_head, data)``. The header columns hold the raw
header blocks, including the trailing blank line; ``http_head`` is empty for non-HTTP records.
Headers are repeated on every chunk, so filtering on them needs no join. Concatenating ``data`` in
``chunk_no`` order (zero-based) gives the payload. An empty payload has a single empty chunk.
"""

import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermart.llm.tasks import (
    CHUNK_BYTES,
    split_batches,
    create_output_folder,
    open_file,
    publish_file,
    limit_arrow_batch_size,
)

_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "warc_head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
    }
)
_ARCHIVE_SCHEMA = "archive string, records bigint, bytes bigint"
_RECORD_END = b"\r\n\r\n"
_GZIP_WINDOW_BITS = 31
# A header block over this limit is assumed to indicate a corrupt file.
_MAX_HEAD_BYTES = 2**24


def warc_header(name: str) -> Column:
    """Extract a ``warc_head`` field by case-insensitive name, or null if it is missing."""
    return F.nullif(F.regexp_extract("warc_head", _field_pattern(name), 1), F.lit(""))


def read_chunks(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = 2**20,
    pattern: str = "*.warc{,.gz}",
) -> DataFrame:
    """Stream the records of all archives in a folder as chunks of at most ``chunk_bytes``.

    ``bytes_so_far`` and ``sha1_so_far`` hold the cumulative payload size and digest, so the
    ``is_last`` chunk describes the whole record. Each file is read by a single task, preserving
    chunk order. A corrupt or truncated file fails the job. The result is empty if no files match.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold one byte at least.")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                try:
                    yield from _to_record_batches(
                        _parse(io.BufferedReader(file, 2**16), chunk_bytes)
                    )
                except (OSError, ValueError) as error:
                    raise ValueError(
                        f"{path} is not a sound WARC file: {error}"
                    ) from error

    # With the content column pruned, Spark only lists the files and assigns them to tasks by size.
    paths = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select("path")
    return paths.mapInArrow(read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def write_chunks(
    chunks: DataFrame,
    folder: str,
    *,
    in_order: bool = False,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write chunks to archives in a new folder, one gzip member per record; return the manifest.

    Set ``in_order`` to skip the shuffle when each record's chunks are already contiguous and sorted
    within a partition. Missing or duplicate chunks fail the job either way. Output rolls over to a
    new archive once it reaches ``archive_bytes``, which bounds the work per read task.
    """
    spark = chunks.sparkSession
    folder = create_output_folder(spark, folder)
    limit_arrow_batch_size(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches, "data") for row in batch.to_pylist()
        )
        records = (
            record for _, record in itertools.groupby(rows, itemgetter("record_id"))
        )
        for archive_no, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():06d}-{archive_no:04d}.warc.gz"
            )
            with publish_file(f"{folder}/{filename}") as stream:
                for record_count, record in enumerate(
                    itertools.chain([first_record], records), start=1
                ):
                    _write_record(stream, record)
                    if (size := stream.tell()) >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [filename], "records": [record_count], "bytes": [size]}
            )

    chunks = chunks.select("record_id", "chunk_no", "warc_head", "http_head", "data")
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    chunks.mapInArrow(write_partition, _ARCHIVE_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{folder}/manifest")


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _get_header_field(header: str, name: str) -> str:
    match = re.search(_field_pattern(name), header)
    return match[1] if match else ""


def _write_record(stream: BinaryIO, chunks: Iterable[dict]) -> None:
    compressor = zlib.compressobj(wbits=_GZIP_WINDOW_BITS)
    remaining_bytes = 0
    for chunk_no, chunk in enumerate(chunks):
        if chunk["chunk_no"] != chunk_no:
            raise ValueError(
                f"The chunks of {chunk['record_id']} do not count up from 0."
            )
        if chunk_no == 0:
            remaining_bytes = int(
                _get_header_field(chunk["warc_head"], "Content-Length")
            ) - len(chunk["http_head"])
            stream.write(
                compressor.compress(chunk["warc_head"].encode() + chunk["http_head"])
            )
        stream.write(compressor.compress(chunk["data"]))
        remaining_bytes -= len(chunk["data"])
    if remaining_bytes:
        raise ValueError(
            f"The chunks of {chunk['record_id']} do not add up to its length."
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def _parse(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """Parse a WARC stream, yielding one row per chunk."""
    while lookahead := stream.peek(1):
        if lookahead[0] in _RECORD_END:
            stream.read(1)
            continue
        warc_head = _read_head(stream, _MAX_HEAD_BYTES).decode(errors="replace")
        length = _get_header_field(warc_head, "Content-Length").strip()
        is_complete = warc_head.startswith("WARC/") and warc_head.endswith(
            ("\n\n", "\n\r\n")
        )
        if not (is_complete and length.isdigit()):
            raise ValueError(
                "a record lacks its version, its length or the end of its header"
            )
        is_http = (
            _get_header_field(warc_head, "Content-Type")
            .lower()
            .startswith("application/http")
        )
        http_head = (
            _read_head(stream, min(int(length), _MAX_HEAD_BYTES)) if is_http else b""
        )
        record_id = _get_header_field(warc_head, "WARC-Record-ID")
        size = int(length) - len(http_head)
        digest = hashlib.sha1(usedforsecurity=False)
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, size)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"it ends within {record_id}")
            digest.update(data)
            yield record_id, chunk_no, warc_head, http_head, data, end == size, end, digest.hexdigest()


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block through its terminating blank line, up to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for first_row in rows:
        batch_rows, batch_bytes = [], 0
        for row in itertools.chain([first_row], rows):
            batch_rows.append(row)
            if (batch_bytes := batch_bytes + sum(map(len, row[2:5]))) >= CHUNK_BYTES:
                break
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=_CHUNK_SCHEMA)
