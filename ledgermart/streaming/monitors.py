"""Stateful aggregation jobs that upsert the rows updated by each micro-batch.

The rows hold totals rather than increments, so batch writes are idempotent.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgermart.functions.dates import utc_day
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import block_filter_pushdown
from ledgermart.quality.data_tests import status_of
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import LIVE, Warehouse
from ledgermart.staging.codes import TRANSACTION_TYPES
from ledgermart.staging.models import MESSAGE_VERSION_COLUMNS
from ledgermart.streaming.job import StreamJob


def _build_upsert_writer(job: StreamJob, df: DataFrame, key: str) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        Warehouse(batch_df.sparkSession, job.warehouse.root).amend(
            LIVE, job.name, batch_df, key
        )

    return df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class AccountBalances(StreamJob):
    """Maintain each account's current balance.

    A late message for an earlier date does not change it; a correction to the latest posting does.
    """

    name = "account_balances"

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        required_cols = ["transaction_id", "account_id", "balance_after"]
        valid_df = block_filter_pushdown(
            messages, *required_cols, "transaction_date"
        ).dropna(subset=required_cols)
        order_cols = ["transaction_date", "transaction_id", *MESSAGE_VERSION_COLUMNS]
        latest_posting = F.max(F.struct(*order_cols, "balance_after"))
        balances = (
            valid_df.filter(self.bank.calendar.covers(F.col("transaction_date")))
            .groupBy("account_id")
            .agg(
                F.count("*").alias("messages"),
                F.min("balance_after").alias("lowest_balance"),
                latest_posting["transaction_date"].alias("last_date"),
                latest_posting["transaction_id"].alias("last_transaction_id"),
                latest_posting["balance_after"].alias("balance"),
            )
        )
        return _build_upsert_writer(self, balances, "account_id")

    def result(self) -> DataFrame:
        return self.warehouse.table(LIVE, self.name)


class QualityMonitor(StreamJob):
    """Count data test failures per UTC hour of ``sent_at``. Late messages update their window."""

    name = "feed_quality"

    BACK_DATED_DAYS = 7

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        has_nulls = (
            F.isnull("transaction_id")
            | F.isnull("transaction_date")
            | F.isnull("amount")
        )
        failure_counts = {
            "null_values": F.count_if(has_nulls),
            "unknown_types": F.count_if(
                ~F.col("transaction_type_code").isin(*TRANSACTION_TYPES)
            ),
            "unknown_accounts": F.count_if(F.isnull("is_listed")),
        }
        age_days = F.datediff(utc_day(F.col("sent_at")), "transaction_date")
        hourly_metrics = (
            lookup_join(messages, self._listed_accounts, ["account_id"])
            .groupBy(F.window("sent_at", "1 hour")["start"].alias("window_start"))
            .agg(
                F.count("*").alias("messages"),
                *[count.alias(name) for name, count in failure_counts.items()],
                F.count_if(age_days > self.BACK_DATED_DAYS).alias("back_dated"),
                status_of(sum(failure_counts.values()) == 0).alias("status"),
            )
        )
        return _build_upsert_writer(self, hourly_metrics, "window_start")

    def result(self) -> DataFrame:
        return self.warehouse.table(LIVE, self.name)

    @cached_property
    def _listed_accounts(self) -> DataFrame:
        account_ids = self.bank.staged("account").select("account_id").distinct()
        return checkpoint(account_ids.withColumn("is_listed", F.lit(True)))
