"""Test Hilbert curve invariants, shard assignment and file skipping."""

import itertools
import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgermart.llm.hilbert_sharding import (
    assign_shards,
    with_curve_index,
    write_shards,
)
from ledgermart.sources.tables import create_small_table
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import new_session

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_and_validate_shards(sharded_df, shard_count):
    """Collect rows sorted by shard and slot, asserting balanced shards, contiguous slots and curve order."""
    rows = sharded_df.orderBy("shard", "slot").collect()
    sizes = [sum(row.shard == shard for row in rows) for shard in range(shard_count)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    return rows


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    axes = [f"x{i}" for i in range(dimensions)]
    cells = list(itertools.product(range(2**bits), repeat=dimensions))
    grid_df = create_small_table(
        spark, cells, ", ".join(f"{axis} int" for axis in axes)
    )
    path = with_curve_index(
        grid_df.selectExpr("*", "array(*) AS cell"), axes, bits
    ).collect()
    path.sort(key=lambda row: row.curve_index)
    assert [row.curve_index for row in path] == list(range(len(cells)))
    for cell, next_cell in itertools.pairwise(row.cell for row in path):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_filter_on_any_skewed_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (
            n,
            f"site{rng.randint(0, 999):03d}",
            rng.lognormvariate(0, 5),
            date.fromordinal(day),
        )
        for n, day in enumerate(rng.choices(range(730_000, 731_000), k=6400))
    ]
    schema = "doc_id bigint, site string, score double, day date"
    docs = create_small_table(new_session(spark, NO_COALESCE_CONF), rows, schema)
    sharded_df = assign_shards(docs, ["site", "score", "day"], 8)
    assert "Python" not in corpora.get_physical_plan(sharded_df)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=50)
    assert to_multiset(
        row[:4] for row in collect_and_validate_shards(written_df, 8)
    ) == to_multiset(rows)

    row_groups = [
        pq.read_metadata(path).row_group(0) for path in tmp_path.glob("*/*/*.parquet")
    ]
    for column in (1, 2, 3):
        column_stats = [row_group.column(column).statistics for row_group in row_groups]
        files_scanned = [
            sum(stats.min <= row[column] <= stats.max for stats in column_stats)
            for row in rows[:50]
        ]
        assert sum(files_scanned) / len(files_scanned) < 0.3 * len(row_groups)


def test_identical_rows_are_distributed_evenly(spark):
    docs = documents(new_session(spark, NO_COALESCE_CONF), [(7, None)] * 1001, 5)
    rows = collect_and_validate_shards(assign_shards(docs, ["doc_id", "text"], 8), 8)
    assert len(rows) == 1001


@pytest.mark.parametrize("shard_count", [3, 50])
def test_preserves_edge_case_rows_and_breaks_ties_by_id(spark, shard_count):
    rows = corpora.make_edge_case_documents()
    edge_case_expr = "array(1d, double('nan'), NULL)[int(pmod(doc_id, 3))] AS n"
    docs = documents(spark, rows).selectExpr("*", "'old' AS shard", edge_case_expr)
    sharded_df = assign_shards(
        corpora.with_conflicting_columns(docs), ["n", "value"], shard_count
    )
    sharded_rows = collect_and_validate_shards(sharded_df, shard_count)
    assert Counter(row[:2] for row in sharded_rows) == to_multiset(rows)
    sort_keys = [
        (row.curve_index, row.doc_id) for row in sharded_rows if row.doc_id is not None
    ]
    assert (
        sort_keys == sorted(sort_keys) and len({index for index, _ in sort_keys}) == 3
    )
    corpora.assert_conflicting_columns_preserved(sharded_df)


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), ["doc_id", "text"], 8)
    assert write_shards(sharded_df, str(tmp_path / "shards")).collect() == []
