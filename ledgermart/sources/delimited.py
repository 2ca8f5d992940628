"""Read and write delimited text files without inferring types or altering values."""

import csv
import io
import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.sources import files
from ledgermart.sources.record_blocks import build_record_blocks
from ledgermart.sources.tables import text_schema

_BATCH_RECORDS = 10_000

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    columns: Sequence[str] | None = None,
    is_small: bool = False,
) -> DataFrame:
    """Read a file, or a folder of part files, as string columns named by the header.

    Empty fields become null. The job fails on a line with the wrong number of fields, a part file
    with a different header, or a header that does not match ``columns``, if given.

    Part files are first scanned for quoted line breaks and NULs, which Spark's parser mishandles.
    Affected files are read with Python's ``csv`` parser instead. Either way, files of any size are
    split across tasks. Set ``is_small`` to skip the scan for small files without NULs.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Missing source file: {path}")
    csv_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=columns and text_schema(columns),
        sep=separator,
        inferSchema=False,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=is_small,
    )
    lines_df = spark.read.text(path, lineSep="\n")
    if is_small or not (irregular_paths := _find_irregular_parts(lines_df)):
        return csv_df
    is_irregular = F.col("_metadata.file_path").isin(irregular_paths)
    fallback_df = _parse_record_blocks(
        lines_df.filter(is_irregular), csv_df.columns, separator
    )
    return csv_df.filter(~is_irregular).union(fallback_df)


def write_delimited(df: DataFrame, path: str, separator: str = ";") -> None:
    """Write a new folder of delimited files, each with a header, that round-trip unchanged.

    Fields are quoted only when needed, unless a record could then be mistaken for a blank line.
    """
    quote_all = len(df.columns) == 1 or separator <= " "
    df.write.options(**_CSV_OPTIONS).csv(
        path, sep=separator, quoteAll=quote_all, lineSep="\n"
    )


def _find_irregular_parts(lines_df: DataFrame) -> list[str]:
    """Return paths of files where a line has an unclosed quote, a NUL or an embedded carriage return."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    has_unclosed_quote = line.contains('"') & (quote_count % 2 == 1)
    has_embedded_cr = line.contains("\r") & (F.instr(line, "\r") < F.length(line))
    irregular_df = lines_df.filter(
        has_unclosed_quote | has_embedded_cr | line.contains("\0")
    )
    return [
        path
        for (path,) in irregular_df.select("_metadata.file_path").distinct().collect()
    ]


def _parse_record_blocks(
    lines_df: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Parse each sequence of complete records, holding one batch in memory at a time."""

    def iter_batch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        blocks = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for (path, _, has_header), group in itertools.groupby(
            blocks, itemgetter(0, 1, 2)
        ):
            try:
                yield from _iter_records(
                    map(itemgetter(3), group), columns, separator, has_header
                )
            except csv.Error as error:
                raise ValueError(f"MALFORMED file {path}: {error}") from error

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_batch_records(batches)
        while batch := list(itertools.islice(records, _BATCH_RECORDS)):
            column_values = (
                [value or None for value in column] for column in zip(*batch)
            )
            yield pa.record_batch(
                [pa.array(values, pa.string()) for values in column_values],
                names=columns,
            )

    complete_df, reassembled_df = build_record_blocks(lines_df, separator)
    schema = text_schema(columns)
    return complete_df.mapInArrow(parse_partition, schema).union(
        reassembled_df.mapInArrow(parse_partition, schema)
    )


def _iter_records(
    blocks: Iterable[bytes], columns: Sequence[str], separator: str, has_header: bool
) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    streams = (
        io.StringIO(block.decode(errors="replace"), newline="") for block in blocks
    )
    reader = csv.reader(
        itertools.chain.from_iterable(streams), delimiter=separator, strict=True
    )
    for index, record in enumerate(filter(None, reader)):
        if len(record) != len(columns):
            raise csv.Error(
                f"the record starting with {record[0]!r:.80} has {len(record)} fields"
            )
        if index or not has_header:
            yield record
        elif [name.lower() for name in record] != [name.lower() for name in columns]:
            raise csv.Error(f"its header is not {separator.join(columns)}")
