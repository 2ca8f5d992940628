"""Tests that reading an amended table shuffles only the amended keys, not the full table."""

import pytest

from ledgermart.session import BROADCAST_BYTES
from ledgermart.sources.warehouse import MARTS, Warehouse
from tests.support import measured, new_session, collect_sorted_rows


@pytest.mark.parametrize("key", ["id - 100", "id * 1000", "concat('k', id)"])
def test_amended_keys_exceeding_broadcast_limit_avoid_full_table_shuffle(
    spark, tmp_path, key
):
    def create_versioned_df(start, end, version):
        columns = [f"{key} AS key", "id DIV 10 AS owner", f"{version} AS version"]
        return session.range(start, end).selectExpr(*columns)

    conf = {BROADCAST_BYTES: "4096", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    session = new_session(spark, conf)
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.write(MARTS, "things", create_versioned_df(0, 30_000, 0))
    warehouse.amend(MARTS, "things", create_versioned_df(0, 300, 1), "key")
    warehouse.amend(MARTS, "things", create_versioned_df(0, 200, 2), "owner")
    warehouse.amend(MARTS, "things", create_versioned_df(0, 50, 3), "key")
    with measured(session) as metrics:
        rows = collect_sorted_rows(warehouse.table(MARTS, "things"))
    assert rows == collect_sorted_rows(
        create_versioned_df(0, 30_000, "int(id < 50) + int(id < 200) + int(id < 300)")
    )
    assert metrics["shuffled"] < 3_000
