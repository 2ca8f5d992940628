"""Schemas and Parquet readers for the bank's input tables."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columns of the eight tables in the bank's extract. All are strings.
RAW_COLUMNS = {
    "account": ("account_id", "district_id", "frequency", "date"),
    "card": ("card_id", "disp_id", "type", "issued"),
    "client": ("client_id", "birth_number", "district_id"),
    "disp": ("disp_id", "client_id", "account_id", "type"),
    "district": tuple(f"a{number}" for number in range(1, 17)),
    "loan": (
        "loan_id",
        "account_id",
        "date",
        "amount",
        "duration",
        "payments",
        "status",
    ),
    "order": ("order_id", "account_id", "bank_to", "account_to", "amount", "k_symbol"),
    "trans": (
        "trans_id",
        "account_id",
        "date",
        "type",
        "operation",
        "amount",
        "balance",
        "k_symbol",
        "bank",
        "account",
    ),
}


def text_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


_ENVELOPE_SCHEMA = "feed_id bigint, sent_at timestamp"

SCHEMAS = {
    **{f"raw_{name}": text_schema(columns) for name, columns in RAW_COLUMNS.items()},
    "code_lookup": text_schema(("code_list", "code", "name", "direction")),
    "trans_feed": f"{_ENVELOPE_SCHEMA}, {text_schema(RAW_COLUMNS['trans'])}",
    "account_feed": f"{_ENVELOPE_SCHEMA}, {text_schema(RAW_COLUMNS['account'])}",
    "trans_file_line": "file_id bigint, line_no int, line string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that gives its row count without an extra scan.

    The count is available only after the DataFrame has been written.
    """
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )
