"""Shared test helpers for accessing sample tables and comparing results with reference SQL."""

import csv
import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ledgermart.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.tables import RAW_COLUMNS, SCHEMAS
from ledgermart.sql_specs import SqlSpecs

# Spark config that forces small tables through the code paths used for very large ones.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "0",
    HOT_GROUP_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp with time zone": "timestamp",
}


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``"sf0.01"``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_delivery(
    spark: SparkSession, delivery_dir: Path, tables: Mapping[str, Sequence[tuple]]
) -> Delivery:
    """Write the eight CSV files and their manifest in the bank's delivery format."""
    delivery_dir.mkdir()
    manifest = {}
    for name, columns in RAW_COLUMNS.items():
        rows = tables.get(f"raw_{name}", [])
        header = (
            [column.upper() for column in columns] if name == "district" else columns
        )
        with open(
            delivery_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, delimiter=";").writerows([header, *rows])
        manifest[name] = {"rows": len(rows)}
    (delivery_dir / "manifest.json").write_text(json.dumps(manifest))
    return Delivery(spark, str(delivery_dir))


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with timestamps in UTC."""
    return _normalize_and_sort_rows(
        zip(*[column.to_pylist() for column in df.toArrow().columns])
    )


def assert_matches_sql(df: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that schema and rows, duplicates included, match the SQL result (doubles within tolerance)."""
    with connect_duckdb(tables_dir) as connection:
        relation = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(str(t).lower(), str(t).lower()) for t in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types)), (
            df.dtypes,
            relation.columns,
            types,
        )
        expected = _normalize_and_sort_rows(relation.fetchall())
    actual = collect_sorted_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def new_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with its own config on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of rows ``read``, ``written`` and ``shuffled`` by the block's jobs, populated on exit."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    context.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
            metrics.update(shuffled=stage.shuffleWriteRecords())


def fetch_sql_rows(name: str, tables_dir: str, columns: str = "*") -> list[tuple]:
    """Run the package's named SQL statement in DuckDB and return its rows."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({SqlSpecs().statement(name)})"
        ).fetchall()


def _normalize_and_sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        # Sort by doubles last so that rounding differences cannot reorder the rows.
        exact_keys = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return [exact_keys, [v for v in row if isinstance(v, float)]]

    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
