"""Entry points that backfill each streaming job from the archived feeds in a tables directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.bank import Bank
from ledgermart.sources.warehouse import Warehouse
from ledgermart.streaming.bursts import WithdrawalBursts
from ledgermart.streaming.daily_flow import DailyNetFlow
from ledgermart.streaming.job import StreamJob
from ledgermart.streaming.logs import (
    DebitsAfterAccountChange,
    DistinctTransactions,
    FactLog,
)
from ledgermart.streaming.monitors import AccountBalances, QualityMonitor

# Job classes keyed by output table name.
JOBS = {
    job.name: job
    for job in (
        FactLog,
        DistinctTransactions,
        DailyNetFlow,
        AccountBalances,
        QualityMonitor,
        WithdrawalBursts,
        DebitsAfterAccountChange,
    )
}


def _run_backfill(
    job: type[StreamJob], spark: SparkSession, tables_dir: str
) -> DataFrame:
    return job(Warehouse.open(spark), Bank.open(spark, tables_dir)).backfill()


def stream_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast, validate and enrich transaction messages, appending to a fact log exactly once."""
    return _run_backfill(FactLog, spark, tables_dir)


def stream_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate redelivered transaction messages, keeping corrections."""
    return _run_backfill(DistinctTransactions, spark, tables_dir)


def stream_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily net flow, with corrections replacing earlier messages."""
    return _run_backfill(DailyNetFlow, spark, tables_dir)


def stream_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each account's current balance, handling late and corrected messages."""
    return _run_backfill(AccountBalances, spark, tables_dir)


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count data test failures on the feed per hour."""
    return _run_backfill(QualityMonitor, spark, tables_dir)


def stream_withdrawal_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect bursts of cash withdrawals per account."""
    return _run_backfill(WithdrawalBursts, spark, tables_dir)


def stream_debits_after_account_change(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Find debits sent up to 30 days after a change message for the same account."""
    return _run_backfill(DebitsAfterAccountChange, spark, tables_dir)
