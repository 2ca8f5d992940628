"""Ingest a delivery: unmodified text into the raw layer and code lists into the lookup layer."""

import logging
from collections.abc import Mapping
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.concurrency import map_concurrently
from ledgermart.operators.projection import union_labelled
from ledgermart.sources import files
from ledgermart.sources.delivery import DOCUMENTED_ROW_COUNTS, Delivery
from ledgermart.sources.lookups import LOOKUP_TABLES
from ledgermart.sources.tables import create_small_table
from ledgermart.sources.warehouse import RAW, SEEDS, Warehouse
from ledgermart.staging.codes import CodeBook

logger = logging.getLogger(__name__)

OK, MISMATCH = "OK", "MISMATCH"


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows in each table using a single Spark job."""
    labelled_df = union_labelled({name: df.select() for name, df in tables.items()})
    return dict.fromkeys(tables, 0) | dict(
        labelled_df.groupBy("table_name").count().collect()
    )


def get_expected_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return each raw table's manifest row count, falling back to the documented count."""
    return DOCUMENTED_ROW_COUNTS | (
        files.read_json(warehouse.spark, _manifest_path(warehouse)) or {}
    )


def load_table(warehouse: Warehouse, delivery: Delivery, name: str) -> int:
    """Overwrite one raw table from its source file and return the loaded row count.

    A missing file raises ``FileNotFoundError`` and leaves the existing table unchanged.
    """
    row_count = load_tables(warehouse, delivery, [name])[name].count()
    logger.info("Loaded %d rows into %s.%s", row_count, RAW, name)
    return row_count


def load_tables(
    warehouse: Warehouse, delivery: Delivery, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """Overwrite the named raw tables (default: all in the manifest) and return the stored tables.

    A missing file aborts the load: tables listed before it are loaded and later ones are unchanged.
    """
    manifest = delivery.manifest()
    names = list(manifest) if names is None else names

    def load_raw_table(name: str) -> DataFrame:
        return warehouse.store(RAW, name, delivery.read_table(name))

    available = list(
        takewhile(lambda n: files.exists(delivery.spark, delivery.table_path(n)), names)
    )
    loaded_tables = map_concurrently(warehouse.spark, load_raw_table, available)
    manifest_counts = {name: manifest[name] for name in available if name in manifest}
    files.write_json(
        warehouse.spark,
        _manifest_path(warehouse),
        get_expected_row_counts(warehouse) | manifest_counts,
    )
    if len(available) < len(names):
        raise FileNotFoundError(
            f"Missing source file: {delivery.table_path(names[len(available)])}"
        )
    return loaded_tables


def load_lookups(warehouse: Warehouse, delivery: Delivery) -> int:
    """Overwrite the four lookup tables from their source files and return the total row count.

    All four are validated first: a duplicate code raises ``DuplicateCodesError`` before any write.
    """
    lookups = {
        code_list: delivery.read_lookup(code_list) for code_list in LOOKUP_TABLES
    }
    entries = CodeBook.from_lists(lookups.get).entries

    def write_lookup(code_list: str) -> None:
        warehouse.write(SEEDS, LOOKUP_TABLES[code_list], lookups[code_list])

    map_concurrently(warehouse.spark, write_lookup, LOOKUP_TABLES)
    return len(entries)


def ingest(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Load every file and return a report reconciling row counts against the manifest.

    The null and character counts let the sender confirm that no value was altered.
    """

    def compute_row_stats(df: DataFrame) -> DataFrame:
        null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
        length_expr = " + ".join(
            f"coalesce(length(`{name}`), 0L)" for name in df.columns
        )
        return df.selectExpr(f"{null_count_expr} AS nulls", f"{length_expr} AS length")

    loaded_tables = load_tables(warehouse, delivery)
    stats_df = (
        union_labelled(
            {name: compute_row_stats(df) for name, df in loaded_tables.items()}
        )
        .groupBy("table_name")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.sum("nulls").alias("null_values"),
            F.sum("length").alias("characters"),
        )
    )
    manifest_counts = delivery.manifest().items()
    expected_df = create_small_table(
        warehouse.spark, manifest_counts, "table_name string, expected_rows bigint"
    )
    status = F.when(F.col("loaded_rows") == F.col("expected_rows"), OK).otherwise(
        MISMATCH
    )
    return (
        expected_df.join(stats_df, "table_name", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _manifest_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/{RAW}/expected_rows.json"
