"""Append-only jobs. Spark's file sink commits each batch exactly once, even across restarts."""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.functions.dates import MICROS_PER_DAY, time_bucket_index
from ledgermart.marts.facts import REQUIRED_FACT_COLUMNS, fact_transaction
from ledgermart.marts.star import unique_account_keys
from ledgermart.session import STREAM_SHARDS
from ledgermart.sources.warehouse import LIVE
from ledgermart.staging.ledger import is_debit
from ledgermart.staging.models import staged_columns
from ledgermart.staging.scope import ACCEPTED, QUARANTINED
from ledgermart.streaming.job import StreamJob


class FactLog(StreamJob):
    """Append each transaction message as a fact row, or quarantine it if a required column is null.

    The rejection reason names the first such column. The log and the quarantine are two partitions
    of one sink, so a single commit covers both.
    """

    name = "fact_log"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        # Keep the source ids and codes so that rejected rows can be repaired.
        source_message = F.struct(*staged_columns("trans")).alias("message")
        fact_df = fact_transaction(
            messages.select("*", source_message),
            self._account_keys,
            self.bank.codes,
            keep=["feed_id", "sent_at", "message"],
        )
        rejection_reasons = [
            F.when(F.col(name).isNull(), f"no {name}") for name in REQUIRED_FACT_COLUMNS
        ]
        is_rejected = F.col("reason").isNotNull()
        validated_df = fact_df.withColumn(
            "reason", F.coalesce(*rejection_reasons)
        ).withColumns(
            {
                "message": F.when(is_rejected, F.col("message")),
                "verdict": F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED),
            }
        )
        return self.warehouse.sink(
            LIVE, self.name, validated_df, partition_by="verdict"
        )

    def result(self) -> DataFrame:
        """Return the accepted messages. Corrections and redeliveries appear as separate rows."""
        return self._partition(ACCEPTED).drop("reason", "message")

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their staged columns and rejection reason."""
        return self._partition(QUARANTINED).select(
            "feed_id", "sent_at", "message.*", "reason"
        )

    @cached_property
    def _account_keys(self) -> DataFrame:
        return unique_account_keys(self.bank)

    def _partition(self, verdict: str) -> DataFrame:
        log_df = self.warehouse.table(LIVE, self.name)
        return log_df.filter(F.col("verdict") == verdict).drop("verdict")


class DistinctTransactions(StreamJob):
    """Deduplicate staged transaction versions, dropping redeliveries and keeping corrections."""

    name = "distinct_transactions"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                    []
                ).to_batches()

        versions = messages.select(staged_columns("trans")).dropna(
            subset="transaction_id"
        )
        # Streaming dropDuplicates only runs after the shuffle, which sends all duplicates of a row
        # to one task. Deduplicate each Arrow batch first to avoid skew.
        prefiltered_df = versions.mapInArrow(
            deduplicate_batches, versions.schema.toNullable()
        )
        return self.warehouse.sink(LIVE, self.name, prefiltered_df.dropDuplicates())

    def result(self) -> DataFrame:
        return self.warehouse.table(LIVE, self.name)


class DebitsAfterAccountChange(StreamJob):
    """Join each account message to the debits sent up to 30 days after it.

    The stream-stream join is keyed by account, period and shard rather than account alone. The
    period limits comparisons to messages close in time, and the shard salts the join key to spread
    a hot account's debits across tasks.
    """

    name = "debits_after_account_change"
    feeds = ("account", "trans")

    WINDOW_MICROS = 30 * MICROS_PER_DAY

    def writer(self, accounts: DataFrame, transactions: DataFrame) -> DataStreamWriter:
        num_shards = self.lasting_setting(STREAM_SHARDS)
        period = time_bucket_index(F.col("sent_at"), self.WINDOW_MICROS)
        account_changes = (
            accounts.dropna(subset="account_id")
            .withColumn("period", F.explode(F.array(period, period + 1)))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
            .withColumnsRenamed({"feed_id": "change_feed_id", "sent_at": "changed_at"})
        )
        debits = (
            self.bank.codes.with_direction(transactions)
            .filter(
                is_debit() & (F.col("amount") > 0) & F.col("account_id").isNotNull()
            )
            .withColumn("period", period)
            .withColumn("shard", F.pmod(F.hash("feed_id"), F.lit(num_shards)))
            .withColumnsRenamed(
                {"feed_id": "debit_feed_id", "sent_at": "debit_sent_at"}
            )
        )
        delay_micros = F.unix_micros("debit_sent_at") - F.unix_micros("changed_at")
        joined_df = (
            account_changes.join(debits, ["account_id", "period", "shard"])
            .filter(delay_micros.between(0, self.WINDOW_MICROS))
            .select(
                "change_feed_id",
                "debit_feed_id",
                "account_id",
                "changed_at",
                "debit_sent_at",
                "transaction_id",
                "amount",
            )
        )
        return self.warehouse.sink(LIVE, self.name, joined_df)

    def result(self) -> DataFrame:
        return self.warehouse.table(LIVE, self.name)
