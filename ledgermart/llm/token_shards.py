"""Read and write shards of packed token sequences that a training job can memory-map.

Each task tokenizes its documents into batches with a bounded token count, then packs each batch
into one shard using best-fit decreasing. Writing needs no shuffle. A shard is two NumPy files:

``NAME.ids.npy``
    Token ids, one right-padded sequence per row.
``NAME.index.npz``
    ``position_ids`` is a matrix of the same shape that resets to 0 at each segment and is 0 in the
    padding. The per-segment arrays, in row order, are ``cu_seqlens`` (end offset within the row),
    ``doc_ids`` with its validity mask ``has_doc_id``, and ``starts`` (token offset within the
    document). Row ``r`` holds the segments ``row_bounds[r]:row_bounds[r + 1]``.
"""

import io
import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
)
from ledgermart.llm.tasks import (
    split_batches,
    qualify_path,
    create_output_folder,
    open_file,
    publish_file,
)
from ledgermart.llm.tokenization import Encoding
from ledgermart.sources import files

_IDS = ".ids.npy"
_INDEX = ".index.npz"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "shard string, sequences bigint, segments bigint, tokens bigint"
_SEQUENCE_SCHEMA = (
    "shard string, row int, n_tokens int, doc_ids array<bigint>, starts array<bigint>, "
    "cu_seqlens array<int>, input_ids binary, position_ids binary"
)
_ROWS_PER_BATCH, _SHARDS_PER_TASK = 256, 4


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    pad_id: int | None = None,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize and pack documents into shards in a new folder, and return the manifest written there.

    Only documents longer than ``capacity`` tokens are split, into full rows plus a remainder, and
    nothing is truncated. Null or empty text encodes to just the end-of-document id, which is also
    the default ``pad_id``. Rows with null or duplicate ids are packed normally. Empty input writes
    no shards. A shard is flushed once it reaches ``shard_tokens`` tokens, which bounds task memory.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold one token at least.")
    spark = docs.sparkSession
    encode = encoding.encoder(docs.sparkSession)
    folder, resolved_pad_id = create_output_folder(spark, folder), (
        encoding.end_id if pad_id is None else pad_id
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_number, token_batch in enumerate(
            _iter_token_batches(batches, encode, shard_tokens)
        ):
            name = f"shard-{TaskContext.get().partitionId():06d}-{shard_number:04d}"
            input_ids, index = _pack_shard(*token_batch, capacity, resolved_pad_id)
            with publish_file(f"{folder}/{name}{_INDEX}") as stream:
                np.savez_compressed(archive := io.BytesIO(), **index)
                stream.write(archive.getbuffer())
            with publish_file(f"{folder}/{name}{_IDS}") as stream:
                np.save(stream, input_ids)
            manifest_row = {
                "shard": name,
                "sequences": len(input_ids),
                "segments": len(index["starts"]),
            }
            yield pa.RecordBatch.from_pylist(
                [manifest_row | {"tokens": len(token_batch[1])}]
            )

    input_df = docs.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "id", "text"
    )
    input_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{_MANIFEST}")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards listed in a folder's manifest, returning one row per sequence.

    ``cu_seqlens`` starts with 0. ``input_ids`` and ``position_ids`` hold the raw bytes of each
    matrix row. Positions use the smallest unsigned integer type that can represent the capacity.
    """
    if not files.exists(spark, f"{folder}/{_MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete set of token shards.")
    # The manifest is the source of truth: a failed attempt may have written more shards than its retry.
    shards_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/{_MANIFEST}")
        .select("shard")
    )
    base_path = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["shard"].to_pylist()):
            yield from _read_shard_sequences(f"{base_path}/{name}").to_batches(
                _ROWS_PER_BATCH
            )

    return shards_df.repartition(1 + shards_df.count() // _SHARDS_PER_TASK).mapInArrow(
        read_partition, _SEQUENCE_SCHEMA
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, assigning items longest first to the tightest bin that fits."""
    open_bins = _BinSegmentTree(capacity)
    assignments = np.empty(len(lengths), np.int64)
    bin_count = 0
    order = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = open_bins.take(length) or (capacity, bin_count)
        assignments[item_index], bin_count = bin_id, max(bin_count, bin_id + 1)
        if free_space > length:
            open_bins.put(free_space - length, bin_id)
    return assignments


class _BinSegmentTree:
    """Segment tree of open bins indexed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, free_space: int, bin_id: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the tightest bin that fits ``length`` and return ``(free_space, bin_id)``, or None."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return free_space, bin_id

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], encode: Callable, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, flat token ids and offsets in batches of about ``shard_tokens`` tokens."""
    encoded_chunks = (
        (chunk["id"], *encode(chunk["text"]))
        for chunk in split_batches(batches, "text")
    )
    while True:
        doc_ids = []
        token_ids = []
        lengths = []
        token_count = 0
        for chunk_doc_ids, chunk_token_ids, offsets in encoded_chunks:
            doc_ids += chunk_doc_ids.to_pylist()
            token_ids.append(chunk_token_ids)
            lengths.append(np.diff(offsets))
            if (token_count := token_count + len(chunk_token_ids)) >= shard_tokens:
                break
        if not token_count:
            return
        token_ids = np.concatenate(token_ids)
        lengths = np.concatenate(lengths)
        yield pa.array(doc_ids, pa.int64()), token_ids, lengths_to_offsets(lengths)


def _pack_shard(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    capacity: int,
    pad_id: int,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pack tokenized documents into one shard and return its token id matrix and index."""
    segment_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
    doc_indices = parent_indices(segment_offsets)
    starts = (np.arange(len(doc_indices)) - segment_offsets[doc_indices]) * capacity
    lengths = np.minimum(np.diff(doc_offsets)[doc_indices] - starts, capacity)
    row_indices = best_fit_decreasing(lengths, capacity)

    order = np.argsort(row_indices, kind="stable")
    doc_indices = doc_indices[order]
    starts = starts[order]
    lengths = lengths[order]
    row_indices = row_indices[order]
    row_offsets = lengths_to_offsets(np.bincount(row_indices))
    token_offsets = lengths_to_offsets(lengths)
    ends = token_offsets[1:] - token_offsets[row_offsets[row_indices]]
    input_ids = np.full((len(row_offsets) - 1, capacity), pad_id, token_ids.dtype)
    position_range = np.arange(capacity, dtype=np.min_scalar_type(capacity))
    position_ids = np.zeros_like(input_ids, position_range.dtype)
    for row, end, length, source_offset in zip(
        row_indices, ends, lengths, doc_offsets[doc_indices] + starts
    ):
        input_ids[row, end - length : end] = token_ids[
            source_offset : source_offset + length
        ]
        position_ids[row, end - length : end] = position_range[:length]
    return input_ids, {
        "position_ids": position_ids,
        "row_bounds": row_offsets,
        "cu_seqlens": ends.astype(np.int32),
        "doc_ids": doc_ids.fill_null(0).to_numpy()[doc_indices],
        "has_doc_id": doc_ids.is_valid().to_numpy(zero_copy_only=False)[doc_indices],
        "starts": starts,
    }


def _read_shard_sequences(path_prefix: str) -> pa.Table:
    with open_file(path_prefix + _IDS) as ids_file, open_file(
        path_prefix + _INDEX
    ) as index_file:
        input_ids, index = (
            np.load(io.BytesIO(file.read())) for file in (ids_file, index_file)
        )
    row_offsets = index["row_bounds"]
    ends = index["cu_seqlens"]
    row_indices = np.arange(len(input_ids) + 1)
    return pa.table(
        {
            "shard": pa.repeat(posixpath.basename(path_prefix), len(input_ids)),
            "row": row_indices[:-1].astype(np.int32),
            "n_tokens": ends[row_offsets[1:] - 1],
            "doc_ids": to_list_array(
                pa.array(index["doc_ids"], mask=~index["has_doc_id"]), row_offsets
            ),
            "starts": to_list_array(index["starts"], row_offsets),
            "cu_seqlens": to_list_array(
                np.insert(ends, row_offsets[:-1], 0), row_offsets + row_indices
            ),
            "input_ids": to_binary_array(
                input_ids.ravel(), row_indices * input_ids.shape[1]
            ),
            "position_ids": to_binary_array(
                index["position_ids"].ravel(), row_indices * input_ids.shape[1]
            ),
        }
    )
