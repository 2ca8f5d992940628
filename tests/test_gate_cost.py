"""Test that quality gates reuse earlier results to avoid redundant table scans."""

import pytest

from ledgermart.quality.data_tests import (
    count_failures,
    row_count_match,
    unique,
    unique_id,
)
from ledgermart.sources.tables import create_small_table
from ledgermart.sources.warehouse import RAW
from tests.support import LARGE_DATA_CONF, measured, new_session

ROW_COUNT = 10_000


def test_duplicate_ids_need_only_one_extra_scan(spark, warehouse):
    ids_df = spark.range(ROW_COUNT).selectExpr(f"string(id % {ROW_COUNT - 3}) AS id")
    tables = {"things": warehouse.store(RAW, "things", ids_df)}
    test = unique_id("things", "id")
    with measured(spark) as metrics:
        assert count_failures([test], tables) == {test: 3}
    assert metrics["read"] < 2.5 * ROW_COUNT


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_unique_id_matches_unique_on_malformed_ids(spark, settings):
    # Synthetic malformed IDs.
    ids = [
        None,
        None,
        "",
        "",
        "?",
        "?",
        "x",
        "700",
        "0700",
        "-65",
        "-65",
        "-65",
        *["9" * 25] * 2,
    ]
    df = create_small_table(new_session(spark, settings), zip(ids), "id string")
    tests = [unique("things", "id"), unique_id("things", "id")]
    assert count_failures(tests, {"things": df}) == dict.fromkeys(tests, 4)
    assert count_failures(tests, {"things": df.limit(0)}) == {}


@pytest.mark.parametrize(
    ("own", "source"),
    [(0, 0), (0, ROW_COUNT), (5, 0), (5, ROW_COUNT), (ROW_COUNT, ROW_COUNT)],
)
def test_row_count_match_reuses_known_source_count(spark, own, source):
    tables = {"own": spark.range(own), "source": spark.range(source)}
    test = row_count_match("own", "source")
    with measured(spark) as metrics:
        failures = count_failures([test], tables, {"source": source})
    assert (
        failures
        == count_failures([test], tables)
        == ({} if own == source else {test: 1})
    )
    assert metrics["read"] < own + ROW_COUNT / 2
