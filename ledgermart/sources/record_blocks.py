"""Read delimited files in parallel, even when their quoted fields contain line breaks.

A task cannot tell whether its file split starts inside a quoted field, so it tracks both possible
quote states while packing its lines into blocks. The actual states are then resolved in order from
the start of the file: each split's end state determines the next split's start state.
"""

import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermart.sources.scratch import materialize
from ledgermart.sources.tables import create_small_table

_BLOCK_BYTES = 2_048
_BATCH_BLOCKS = 500

# One value per possible start state of the split: index 0 is outside quotes, index 1 is inside.
_BOOL_PER_QUOTE_STATE = pa.list_(pa.bool_())
_BLOCKS_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "split": pa.int64(),
        "block": pa.int64(),
        "text": pa.binary(),
        "is_blank": pa.bool_(),
        "starts_open": _BOOL_PER_QUOTE_STATE,
        "ends_open": _BOOL_PER_QUOTE_STATE,
        # True if this block and all earlier blocks in the split start mid-record.
        "is_carried": _BOOL_PER_QUOTE_STATE,
    }
)
_SPLIT_STARTS_SCHEMA = "part string, split long, way int, owner long, header_split long, header_is_cut boolean"


def build_record_blocks(
    lines_df: DataFrame, separator: str
) -> tuple[DataFrame, DataFrame]:
    """Pack the lines of a text scan into two DataFrames of ``(part, run, has_header, text)``.

    In both, the blocks of each ``(part, run)`` are consecutive and concatenate to complete records.
    The first DataFrame is not shuffled. The second holds the blocks that start or end mid-record.
    """
    line = F.col("value")
    has_quote = line.contains('"')
    flagged_df = lines_df.select(
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        line.cast("binary"),
        (has_quote & _ends_in_quoted_field(line, separator)).alias("opens"),
        (
            ~has_quote | _ends_in_quoted_field(F.concat(F.lit('"'), line), separator)
        ).alias("stays_open"),
    )
    blocks_df = materialize(
        flagged_df.mapInArrow(
            _pack_lines_into_blocks, from_arrow_schema(_BLOCKS_SCHEMA)
        ),
        "blocks",
    )
    resolved_df = blocks_df.join(
        F.broadcast(_resolve_split_starts(blocks_df)), ["part", "split"]
    )

    def with_run_columns(
        df: DataFrame, run_expr: str, header_condition: str
    ) -> DataFrame:
        has_header = F.expr(f"run <=> header_split AND {header_condition}")
        return df.withColumn("run", F.expr(run_expr)).withColumn(
            "has_header", has_header
        )

    is_partial = F.expr("starts_open[way] OR ends_open[way]")
    complete_df = with_run_columns(
        resolved_df.where(~is_partial), "split", "NOT header_is_cut"
    )
    partial_df = with_run_columns(
        resolved_df.where(is_partial),
        "if(is_carried[way], owner, split)",
        "header_is_cut",
    )
    repartitioned_df = partial_df.repartitionByRange("part", "run")
    reassembled_df = repartitioned_df.sortWithinPartitions(
        "part", "run", "split", "block"
    )
    columns = ["part", "run", "has_header", "text"]
    return complete_df.select(columns), reassembled_df.select(columns)


def _ends_in_quoted_field(line: Column, separator: str) -> Column:
    """Check whether a record's first line ends in a quoted field. Only a leading quote opens one."""
    terminators = rf"\x{{{ord(separator):x}}}\r"
    quoted_prefix = '"(?:[^"]++|"")*+'
    return line.rlike(
        rf'\A(?:(?:{quoted_prefix}"|(?!")[^{terminators}]*+)[{terminators}])*+{quoted_prefix}\z'
    )


def _pack_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lines = itertools.chain.from_iterable(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for batch in batches
    )
    blocks = (
        (*split_key, *block)
        for split_key, split_lines in itertools.groupby(lines, itemgetter(0, 1))
        for block in _iter_split_blocks(split_lines)
    )
    while batch := list(itertools.islice(blocks, _BATCH_BLOCKS)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], schema=_BLOCKS_SCHEMA
        )


def _iter_split_blocks(lines: Iterator[tuple]) -> Iterable[tuple]:
    """Yield a split's blocks, ending each at a record boundary if the size limit allows.

    Successive blocks alternate which start state they assume when looking for that boundary.
    """
    in_quotes = is_continuation = (False, True)
    for block_index in itertools.count():
        starts_in_quotes = in_quotes
        block_lines = []
        block_bytes = 0
        for _, _, line, *transitions in lines:
            in_quotes = (transitions[in_quotes[0]], transitions[in_quotes[1]])
            block_lines.append(line)
            block_bytes += len(line) + 1
            if block_bytes >= _BLOCK_BYTES and (
                not in_quotes[block_index % 2] or block_bytes >= 2 * _BLOCK_BYTES
            ):
                break
        if not block_lines:
            return
        text = b"\n".join([*block_lines, b""])
        is_continuation = (False, is_continuation[1] and starts_in_quotes[1])
        yield block_index, text, not text.strip(
            b"\r\n"
        ), starts_in_quotes, in_quotes, is_continuation


def _resolve_split_starts(blocks_df: DataFrame) -> DataFrame:
    """Resolve each split's starting quote state (``way``) and locate its file's header.

    ``owner`` is the earlier split that the split's continuation blocks are grouped with.
    """
    non_blank_block = F.when(~F.col("is_blank"), F.col("block"))
    summaries_df = blocks_df.groupBy("part", "split").agg(
        F.max_by("ends_open", "block").alias("ends_open"),
        F.max_by("is_carried", "block").alias("is_carried"),
        F.min_by(F.col("ends_open")[0], non_blank_block).alias("first_is_cut"),
    )
    split_starts = []
    for part, part_summaries in itertools.groupby(
        sorted(summaries_df.collect()), itemgetter(0)
    ):
        splits, quote_state, owner_split = list(part_summaries), 0, None
        non_blank_splits = (
            (row.split, row.first_is_cut)
            for row in splits
            if row.first_is_cut is not None
        )
        header_info = next(non_blank_splits, (None, False))
        for row in splits:
            split_starts.append(
                (part, row.split, quote_state, owner_split, *header_info)
            )
            quote_state, owner_split = int(row.ends_open[quote_state]), (
                owner_split if row.is_carried[quote_state] else row.split
            )
    return create_small_table(
        blocks_df.sparkSession, split_starts, _SPLIT_STARTS_SCHEMA
    )
