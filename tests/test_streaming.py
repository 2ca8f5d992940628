"""Test that streaming jobs keep exactly-once semantics with out-of-order data and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.concurrency import map_concurrently
from ledgermart.operators.joins import lookup_join
from ledgermart.session import STREAM_SHARDS
from ledgermart.sources.feeds import split_into_arrival_batches
from ledgermart.sources.warehouse import LIVE, Warehouse
from ledgermart.streaming.job import Inbox
from ledgermart.streaming.queries import JOBS
from tests import banks
from tests.support import LARGE_DATA_CONF, new_session, collect_sorted_rows

# Maps each job to the SQL statement that defines its expected result.
STATEMENTS = {
    "fact_log": "stream_fact_append",
    "distinct_transactions": "stream_redelivery_dedup",
    "daily_net_flow": "stream_daily_net_flow",
    "account_balances": "stream_account_balances",
    "feed_quality": "stream_quality_monitor",
    "withdrawal_bursts": "stream_withdrawal_bursts",
    "debits_after_account_change": "stream_debits_after_account_change",
}


def delete_last_commit(warehouse: Warehouse, job_name: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between sink write and commit."""
    commits_dir = Path(warehouse.path("checkpoints", job_name), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@pytest.fixture(scope="module")
def troubled_runs(spark, odd_dir, tmp_path_factory):
    """Run every job with the second half of its feeds arriving first and each batch replayed."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_job(job_name: str):
        session = new_session(spark, {"spark.sql.shuffle.partitions": "2"})
        bank = Bank.open(session, odd_dir)
        warehouse = Warehouse(session, str(base_dir / job_name))
        inbox = Inbox(session, str(base_dir / f"{job_name}_inbox"))
        for batch_index in (1, 0):
            job = JOBS[job_name](warehouse, bank)
            for feed in job.feeds:
                inbox.post(
                    feed,
                    split_into_arrival_batches(bank.table(f"{feed}_feed"), 2)[
                        batch_index
                    ],
                )
            job.catch_up(inbox)
            delete_last_commit(warehouse, job_name)
            job.catch_up(inbox)
        return job

    return map_concurrently(spark, run_job, JOBS)


def test_every_message_is_either_logged_or_quarantined(troubled_runs):
    job = troubled_runs["fact_log"]
    stored_ids_df = (
        job.result().select("feed_id").union(job.quarantine().select("feed_id"))
    )
    assert collect_sorted_rows(stored_ids_df) == collect_sorted_rows(
        job.bank.table("trans_feed").select("feed_id")
    )
    reasons = {row.reason for row in job.quarantine().collect()}
    assert {"no account_key", "no signed_amount"} <= reasons


def test_late_withdrawal_merges_two_sessions_into_one_burst(
    spark, warehouse, write_bank
):
    hours = [0, 1, 2, 50, 51, 52, 26, 76.001]
    feed = [
        banks.make_feed_message(n, hour, banks.make_trans_row(n, operation="VYBER"))
        for n, hour in enumerate(hours)
    ]
    bank = Bank.open(spark, write_bank({"trans_feed": feed}))
    job = JOBS["withdrawal_bursts"](warehouse, bank)
    inbox = Inbox(spark, f"{warehouse.root}/inbox")
    for batch_filter, expected_bursts in [
        ("feed_id < 6", [(3,), (3,)]),
        ("feed_id >= 6", [(7,)]),
    ]:
        inbox.post("trans", bank.table("trans_feed").filter(batch_filter))
        job.catch_up(inbox)
        assert (
            collect_sorted_rows(job.result().select("withdrawals")) == expected_bursts
        )


def test_withdrawal_batch_does_not_rewrite_earlier_months(spark, warehouse, write_bank):
    hours = [0, 1000, 2000]
    feed = [
        banks.make_feed_message(n, hour, banks.make_trans_row(1, operation="VYBER"))
        for n, hour in enumerate(hours)
    ]
    bank = Bank.open(spark, write_bank({"trans_feed": feed}))
    JOBS["withdrawal_bursts"](warehouse, bank).backfill(batches=3)
    sessions_df = warehouse.table(LIVE, "withdrawal_bursts").select(
        "month_key", "batch_id"
    )
    assert collect_sorted_rows(sessions_df) == [(199810, 0), (199811, 1), (199812, 2)]


@pytest.fixture
def busy_account(spark, write_bank):
    """Return a bank with all messages on one hot account, in a session with broadcasts disabled."""
    debits = [
        banks.make_feed_message(n, 1, banks.make_trans_row(n, type="VYDAJ"))
        for n in range(400)
    ]
    feeds = {
        "trans_feed": debits,
        "account_feed": [banks.make_feed_message(1, 0, banks.make_account_row(1))],
    }
    conf = LARGE_DATA_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    tables_dir = write_bank({"raw_account": [banks.make_account_row(1)], **feeds})
    return Bank.open(new_session(spark, conf), tables_dir)


def test_streaming_lookup_join_spreads_hot_key_across_partitions(
    busy_account, tmp_path
):
    session = busy_account.spark
    inbox = Inbox(busy_account.spark, str(tmp_path / "inbox"))
    inbox.post("trans", busy_account.table("trans_feed"))
    accounts_df = busy_account.staged("account")
    joined_df = lookup_join(inbox.stream("trans"), accounts_df, ["account_id"])
    writer = joined_df.select(
        F.spark_partition_id().alias("task"), "branch_district_id"
    ).writeStream
    writer = writer.option("checkpointLocation", str(tmp_path / "state")).trigger(
        availableNow=True
    )
    writer.start(str(tmp_path / "joined")).awaitTermination()
    counts_df = (
        session.read.parquet(str(tmp_path / "joined")).dropna().groupBy("task").count()
    )
    row_counts = [count for _, count in counts_df.collect()]
    assert sum(row_counts) == 400 and max(row_counts) < 150


def test_stream_stream_join_salts_hot_key_and_keeps_shard_count_on_restart(
    busy_account, tmp_path
):
    session = busy_account.spark
    inbox = Inbox(busy_account.spark, str(tmp_path / "inbox"))
    job = JOBS["debits_after_account_change"](
        Warehouse(session, str(tmp_path)), busy_account
    )
    inbox.post("account", busy_account.table("account_feed"))
    for shard_count, batch_df in zip(
        ("12", "500"), split_into_arrival_batches(busy_account.table("trans_feed"), 2)
    ):
        session.conf.set(STREAM_SHARDS, shard_count)
        inbox.post("trans", batch_df)
        job.catch_up(inbox)
    row_counts = [
        count
        for _, count in job.result().groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(row_counts) == 400 and max(row_counts) < 100
