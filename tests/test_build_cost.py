"""Tests that builds use all cores and that business rules avoid shuffling the fact table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgermart.plans.daily import DailyBuild, StepOutcome
from ledgermart.quality.business_rules import opened_first
from ledgermart.session import BROADCAST_BYTES
from ledgermart.sources.warehouse import MARTS, RAW, Warehouse
from tests.support import write_delivery, measured, new_session, collect_sorted_rows

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.mark.parametrize("chosen", [None, "3"])
def test_min_partitions_defaults_to_four_per_core_unless_configured(
    spark, tmp_path, chosen
):
    def capture_min_partitions() -> StepOutcome:
        captured_values.append(session.conf.get(MIN_PARTITIONS_KEY, None))
        return StepOutcome()

    session = new_session(spark, {MIN_PARTITIONS_KEY: chosen} if chosen else {})
    captured_values = []
    build = DailyBuild(
        Warehouse(session, str(tmp_path)), write_delivery(session, tmp_path / "in", {})
    )
    build.steps = {"watch": capture_min_partitions}
    build.run()
    assert captured_values == [chosen or str(4 * spark.sparkContext.defaultParallelism)]
    assert session.conf.get(MIN_PARTITIONS_KEY, None) == chosen


@pytest.mark.parametrize(
    ("layer", "data_type"), [(RAW, "string"), (MARTS, "decimal(12,2)")]
)
def test_dictionary_encodes_codes_but_not_amounts(spark, warehouse, layer, data_type):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "string(id % 3) AS code", f"cast(1000000 + id div 2 AS {data_type}) AS amount"
    )
    warehouse.write(layer, "rows", df)
    (part_file,) = Path(warehouse.location(layer, "rows")).glob("*.parquet")
    row_group = pq.read_metadata(part_file).row_group(0)
    assert [row_group.column(n).has_dictionary_page for n in range(2)] == [True, False]


def test_open_date_check_avoids_fact_shuffle_with_large_account_dimension(spark):
    conf = {BROADCAST_BYTES: "1280", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    session = new_session(spark, conf)
    fact_df = session.range(10_000, numPartitions=2).selectExpr(
        "id",
        "string(id % 100) account_key",
        "if(id < 3, 19930101, 19930102) transaction_date_key",
    )
    accounts_df = session.range(101).selectExpr(
        "string(id % 100) account_key",
        "date'1993-01-02' - int(id % 100 div 50) account_open_date",
    )
    with measured(session) as metrics:
        assert collect_sorted_rows(opened_first(fact_df, accounts_df).select("id")) == [
            (0,),
            (0,),
            (1,),
            (2,),
        ]
    assert metrics["shuffled"] < 2_000
