"""Parse semicolon-separated files supplied as a table of lines: ``(file_id, line_no, line)``.

Every file has its own column order, which Spark's CSV reader cannot handle in one scan. Instead,
each header becomes an array of column positions that is joined to the file's lines, so no file
has to be collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import block_filter_pushdown

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or separators.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^";]*+)'


def _is_well_formed(num_fields: int) -> Column:
    return F.col("line").rlike(
        rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )


def _fields() -> Column:
    """Split a well-formed line into fields, keeping their quotes."""
    return F.regexp_extract_all(
        F.concat("line", F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def classify_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``kind`` (header, empty, loaded or rejected) and ``positions`` to every line.

    ``positions`` holds the 1-based position of each of ``columns`` in the line's file. It is null
    unless the file's header is well-formed and contains exactly these columns.
    """
    is_well_formed = _is_well_formed(len(columns))
    headers_df = (
        lines_df.filter((F.col("line_no") == 1) & is_well_formed)
        .select("file_id", F.transform(_fields(), _unquote).alias("names"))
        .filter(F.sort_array("names") == F.lit(sorted(columns)))
        .select(
            "file_id",
            F.array(*[F.array_position("names", name) for name in columns]).alias(
                "positions"
            ),
        )
    )
    kind = (
        F.when(F.col("line_no") <= 1, "header")
        .when(F.col("line") == "", "empty")
        .when(F.col("positions").isNotNull() & is_well_formed, "loaded")
        .otherwise("rejected")
    )
    return block_filter_pushdown(
        lookup_join(lines_df, headers_df, ["file_id"]).withColumn("kind", kind), "kind"
    )


def parse_lines(
    lines_df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse well-formed lines into string columns matched by header name. Empty fields become null.

    Other lines are skipped. In strict mode, a bad header or malformed line raises ``ValueError``.
    """
    classified_df = classify_lines(lines_df, columns)
    if strict and (
        bad_file := audit_files(classified_df).filter(F.col("status") != "OK").first()
    ):
        line_no = 1 if bad_file.status == "BAD_HEADER" else bad_file.first_rejected_line
        raise ValueError(f"File {bad_file.file_id}, line {line_no}: {bad_file.status}")
    fields_df = classified_df.filter(F.col("kind") == "loaded").withColumn(
        "fields", _fields()
    )
    values = [
        _unquote(F.expr(f"fields[int(positions[{index}]) - 1]")).alias(name)
        for index, name in enumerate(columns)
    ]
    return fields_df.select("file_id", "line_no", *values)


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with its rejection reason."""
    reason = F.when(F.col("positions").isNull(), "bad_header").otherwise("malformed")
    rejected_df = classified_df.filter(F.col("kind") == "rejected")
    return rejected_df.select("file_id", "line_no", "line", reason.alias("reason"))


def audit_files(classified_df: DataFrame) -> DataFrame:
    """Return each file's status and its counts of loaded, rejected and empty lines."""
    kind = F.col("kind")
    rejected_count = F.count_if(kind == "rejected")
    return classified_df.groupBy("file_id").agg(
        F.count_if(kind == "loaded").alias("loaded_rows"),
        rejected_count.alias("rejected_lines"),
        F.count_if(kind == "empty").alias("empty_lines"),
        F.min(F.when(kind == "rejected", F.col("line_no"))).alias(
            "first_rejected_line"
        ),
        F.when(F.count("positions") == 0, "BAD_HEADER")
        .when(rejected_count > 0, "MALFORMED")
        .otherwise("OK")
        .alias("status"),
    )
