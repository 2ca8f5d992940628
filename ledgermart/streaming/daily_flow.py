"""Daily net flow from a stream in which corrections retract earlier messages.

The state store holds the latest message for each transaction. Each micro-batch produces per-day
deltas, so its cost depends on the batch size rather than on the size of the history.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from ledgermart.functions.measures import MONEY_TOTAL_TYPE, to_cents, coalesce_zero
from ledgermart.operators.upsert import store_partitioned
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import LIVE, Warehouse
from ledgermart.streaming.job import StreamJob
from ledgermart.streaming.state import NULL_SENTINEL, STATE_SCHEMA, merge_into_state

# Each state entry covers a block of at most 2^12 consecutive ids, which are processed together.
_BLOCK_BITS = 12
_COLUMNS = ["transaction_id", "sent_at", "feed_id", "day", "cents"]


class DailyNetFlow(StreamJob):
    """Maintain daily transaction counts and net flow from each transaction's latest message."""

    name = "daily_net_flow"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        signed_df = self.bank.codes.with_signed_amount(messages).dropna(
            subset="transaction_id"
        )
        encoded_df = signed_df.select(
            F.shiftright("transaction_id", _BLOCK_BITS).alias("block"),
            "transaction_id",
            F.unix_micros("sent_at").alias("sent_at"),
            "feed_id",
            F.coalesce(F.unix_date("transaction_date"), F.lit(NULL_SENTINEL)).alias(
                "day"
            ),
            coalesce_zero(to_cents(F.col("signed_amount")), "bigint").alias("cents"),
        )
        # Drop superseded messages before the shuffle to avoid skew from heavily repeated ids.
        prefiltered_df = encoded_df.mapInPandas(
            lambda chunks: map(_get_latest_messages, chunks), encoded_df.schema
        )
        changes = prefiltered_df.groupBy("block").applyInPandasWithState(
            _apply_messages,
            outputStructType="day bigint, transactions bigint, cents bigint",
            stateStructType=STATE_SCHEMA,
            outputMode="append",
            timeoutConf="NoTimeout",
        )
        return changes.writeStream.foreachBatch(self.add_changes)

    def add_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's changes to the stored totals in the affected year partitions.

        Each daily total records the last batch id applied to it, which makes retries idempotent.
        """
        warehouse = Warehouse(changes.sparkSession, self.warehouse.root)
        day = F.date_from_unix_date(F.col("day").cast("int"))
        net_flow = F.sum(F.col("cents").cast("decimal(20,0)")) / 100
        batch_totals = checkpoint(
            changes.groupBy(
                day.alias("transaction_date"), F.year(day).alias("year")
            ).agg(
                F.sum("transactions").alias("transactions"),
                net_flow.cast(MONEY_TOTAL_TYPE).alias("net_flow"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        if not warehouse.exists(LIVE, self.name):
            store_partitioned(warehouse, LIVE, self.name, batch_totals, "year")
            return
        existing_df = warehouse.table(LIVE, self.name).join(
            batch_totals, "year", "semi"
        )
        unapplied_df = batch_totals.join(
            existing_df, ["transaction_date", "batch_id"], "anti"
        )
        updated_df = (
            existing_df.unionByName(unapplied_df)
            .groupBy("transaction_date", "year")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("net_flow").alias("net_flow"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        warehouse.replace_partitions(
            LIVE, self.name, updated_df.hint("rebalance", "year")
        )

    def result(self) -> DataFrame:
        daily_totals = self.warehouse.table(LIVE, self.name).where(
            F.col("transactions") > 0
        )
        return daily_totals.select("transaction_date", "transactions", "net_flow")


def _get_latest_messages(messages: pd.DataFrame) -> pd.DataFrame:
    sorted_messages = messages.sort_values(["sent_at", "feed_id"])
    return sorted_messages.drop_duplicates("transaction_id", keep="last")


def _apply_messages(
    block: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the latest messages in state for a block of ids and emit the net change per day."""
    before, after = merge_into_state(state, chunks, _COLUMNS, _get_latest_messages)
    retractions = before.assign(transactions=-1, cents=-before["cents"])
    deltas = pd.concat([retractions, after.assign(transactions=1)])
    changes = (
        deltas[deltas["day"] != NULL_SENTINEL]
        .groupby("day")[["transactions", "cents"]]
        .sum()
    )
    yield changes[changes.any(axis="columns")].reset_index()
