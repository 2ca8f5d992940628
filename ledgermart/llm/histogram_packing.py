"""Best-fit-decreasing sequence packing for a whole corpus, planned from a length histogram.

Best fit treats pieces of equal length as interchangeable, and likewise sequences with equal
remaining capacity. The plan therefore needs only counts, and its runtime and size depend only on
the capacity. Each piece is assigned a slot by its rank among pieces of the same length. The result
uses as few sequences as packing the pieces individually.
"""

import bisect
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    parent_indices,
    to_struct_array,
)
from ledgermart.llm.groups import unpack_row
from ledgermart.llm.tasks import map_chunks
from ledgermart.llm.tokenization import Encoding
from ledgermart.operators.joins import lookup_join
from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import create_small_table

# ``monotonically_increasing_id`` stores the partition id above this many low bits.
_SERIAL_BITS = 33


class Slots(NamedTuple):
    """Slot assignments for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with the document id, ``piece``,
    ``start``, ``length``, ``ids``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Only documents longer than ``capacity`` tokens are split: the first piece holds the remainder
    and the rest are full. Null or empty text yields one piece containing the EOS token. Rows with
    null or duplicate ids are packed too. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold one token at least.")
    encode = encoding.encoder(docs.sparkSession)
    pieces = map_chunks(
        F.col(text_column),
        lambda texts: _split_into_pieces(*encode(texts), capacity),
        "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>",
    )
    pieces_df = docs.select(id_column, pieces.alias("pieces")).select(
        id_column, F.inline("pieces")
    )
    return assign_slots(pieces_df.withColumn("ids_crc32", F.crc32("ids")), capacity)


def assign_slots(
    pieces_df: DataFrame, capacity: int, length_column: str = "length"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose lengths are between 1 and ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Slot assignment among equal-length pieces
    depends on the input partitioning. Pieces of one length are never shuffled to a single task:
    each partition ranks its pieces locally and adds the counts from preceding partitions.
    """
    df = pieces_df.select(
        F.struct("*").alias("row"), F.col(length_column).alias("length")
    )
    sorted_df = df.sortWithinPartitions("length")
    materialized_df = materialize(
        sorted_df.withColumn("serial", F.monotonically_increasing_id()), "pieces"
    )
    materialized_df = materialized_df.withColumn(
        "partition", F.shiftright("serial", _SERIAL_BITS)
    )

    counts_df = materialized_df.groupBy("length", "partition").agg(
        F.count("*").alias("pieces"), F.min("serial").alias("first_serial")
    )
    cumulative_count = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("partition")
    )
    rank_offset = cumulative_count - F.col("pieces") - F.col("first_serial")
    counts_df = materialize(
        counts_df.withColumn("shift", rank_offset).drop("first_serial"), "length-counts"
    )
    histogram = dict(counts_df.groupBy("length").sum("pieces").take(capacity + 1))
    plan_schema = ", ".join(f"{name} bigint" for name in Slots._fields)
    plan_df = create_small_table(
        pieces_df.sparkSession, plan_slots(histogram, capacity), plan_schema
    )

    rank = F.col("serial") + F.col("shift")
    ranked_df = lookup_join(
        materialized_df, counts_df.drop("pieces"), ["length", "partition"], "inner"
    )
    assigned_df = ranked_df.join(F.broadcast(plan_df), "length").filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    relative_rank = rank - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    return unpack_row(
        assigned_df,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_rank, per_sequence),
        offset=F.col("first_offset") + relative_rank % per_sequence * F.col("length"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit-decreasing packing plan from a histogram of piece lengths.

    Sequences with the same layout form a block, and each length adds at most two blocks. A block has
    fewer than sqrt(2 * capacity) distinct lengths, which bounds the plan size regardless of counts.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    plan: list[Slots] = []
    # Sorted (remaining capacity, first sequence, sequence count) blocks. The last never runs out.
    blocks = [(capacity, 0, sum(histogram.values()))]
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < num_pieces:
            remaining, first_sequence, num_sequences = blocks.pop(
                bisect.bisect_left(blocks, (length,))
            )
            # The best-fit sequence remains the best fit as long as it can hold another piece.
            per_sequence = min(remaining // length, num_pieces - rank)
            num_used = min(num_sequences, (num_pieces - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - remaining,
                )
            )
            rank += num_used * per_sequence
            bisect.insort(
                blocks, (remaining - per_sequence * length, first_sequence, num_used)
            )
            if num_used < num_sequences:
                bisect.insort(
                    blocks,
                    (remaining, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def assemble_sequences(pieces_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``ids`` and ordered source spans."""
    piece = F.struct("offset", F.col(id_column).alias("id"), "start", "length", "ids")
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("parts")
    )
    return grouped_df.select(
        "sequence_id",
        F.col("parts.id").alias("doc_ids"),
        F.col("parts.start").alias("starts"),
        F.col("parts.length").alias("lengths"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )


def _split_into_pieces(
    token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Array:
    """Split each document into a list of pieces of at most ``capacity`` tokens."""
    piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
    doc_idx = parent_indices(piece_offsets)
    piece_idx = np.arange(piece_offsets[-1])
    split_offsets = np.append(
        0,
        offsets[doc_idx + 1] - (piece_offsets[doc_idx + 1] - 1 - piece_idx) * capacity,
    )
    pieces = to_struct_array(
        piece=(piece_idx - piece_offsets[doc_idx]).astype(np.int32),
        start=split_offsets[:-1] - offsets[doc_idx],
        length=np.diff(split_offsets),
        ids=to_binary_array(token_ids, split_offsets),
    )
    return to_list_array(pieces, piece_offsets)
