"""Parse and audit the transaction files stored as one row per line in ``trans_file_line``."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.sources import file_lines
from ledgermart.sources.tables import RAW_COLUMNS, read_table
from ledgermart.sources.warehouse import QUARANTINE, Warehouse


def csv_scan_text(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the well-formed lines of all files into string columns, matched by header name."""
    lines_df = read_table(spark, tables_dir, "trans_file_line")
    return file_lines.parse_lines(lines_df, RAW_COLUMNS["trans"], strict)


def csv_file_audit(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that cannot be loaded and return a per-file audit report."""
    lines_df = read_table(spark, tables_dir, "trans_file_line")
    classified_df = file_lines.classify_lines(lines_df, RAW_COLUMNS["trans"])
    rejected_df = file_lines.get_rejected_lines(classified_df)
    Warehouse.open(spark, warehouse_dir).write(QUARANTINE, "file_lines", rejected_df)
    return file_lines.audit_files(classified_df)
