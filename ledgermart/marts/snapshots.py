"""Periodic snapshot facts: monthly balances and account statements.

Balances are as reported by the bank. They are carried forward, never recomputed or summed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.dates import month_start, month_starts
from ledgermart.functions.measures import MONEY_TYPE, coalesce_zero
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.sequences import WindowScan, apply_window_scan
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import MARTS, Warehouse
from ledgermart.staging import ledger
from ledgermart.staging.codes import AFTER_TRANSACTION, WEEKLY


def _credit_debit_aggregates() -> list[Column]:
    return [
        ledger.sum_amount_where(ledger.is_credit()).alias("credits"),
        ledger.sum_amount_where(ledger.is_debit()).alias("debits"),
    ]


def monthly_balance_snapshot(
    postings: DataFrame, calendar: Calendar = ledger.CALENDAR
) -> DataFrame:
    """Build one row per account and month since its first posting, including inactive months."""
    month = month_start(F.col("transaction_date")).alias("month")
    active_months = postings.groupBy("account_id", month).agg(
        F.count("*").alias("transactions"),
        *_credit_debit_aggregates(),
        ledger.closing_balance().alias("closing_balance"),
    )
    # Forward-fill each active month's closing balance into the inactive months that follow it.
    account_window = Window.partitionBy("account_id").orderBy("month")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("month").over(account_window), 1), F.lit(calendar.last_day)
    )
    opening_balance = coalesce_zero(
        F.lag("closing_balance").over(account_window), MONEY_TYPE
    )
    filled = active_months.withColumns(
        {"until": fill_end_date, "opening": opening_balance}
    ).withColumn(
        "month_start_date", F.explode(month_starts(F.col("month"), F.col("until")))
    )
    is_active = F.col("month_start_date") == F.col("month")
    return filled.select(
        "account_id",
        "month_start_date",
        coalesce_zero(F.when(is_active, F.col("transactions")), "bigint").alias(
            "transactions"
        ),
        coalesce_zero(F.when(is_active, F.col("credits"))).alias("credits"),
        coalesce_zero(F.when(is_active, F.col("debits"))).alias("debits"),
        F.coalesce(F.when(is_active, F.col("opening")), "closing_balance").alias(
            "opening_balance"
        ),
        "closing_balance",
    )


def statement_lines(postings: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Number the postings of accounts in ``dim_account`` in ledger order per statement period.

    The period is a day, a week starting on Monday or a month, depending on statement frequency.
    """
    frequency = F.col("statement_frequency_name")
    day = F.col("transaction_date")
    week_start = F.trunc(day, "week")

    def get_period_boundary(weekly: Column, monthly: Column) -> Column:
        daily = F.when(frequency == AFTER_TRANSACTION, day)
        return daily.when(frequency == WEEKLY, weekly).otherwise(monthly)

    frequencies = checkpoint(dim_account.select("account_id", frequency))
    lines = lookup_join(postings, frequencies, ["account_id"], "inner").select(
        *postings.columns,
        get_period_boundary(week_start, month_start(day)).alias("period_start"),
        get_period_boundary(F.date_add(week_start, 6), F.last_day(day)).alias(
            "period_end"
        ),
    )
    partition_by = ["account_id", "period_start"]
    return apply_window_scan(
        lines, WindowScan(partition_by, ledger.LEDGER_ORDER, position="line_no")
    )


def statement_headers(lines: DataFrame) -> DataFrame:
    """Aggregate lines into one row per statement, keyed by ``account_id`` and ``period_start``."""
    periods = lines.groupBy("account_id", "period_start", "period_end").agg(
        F.count("*").alias("line_count"),
        *_credit_debit_aggregates(),
        F.max_by("balance_after", "line_no").alias("closing_balance"),
    )
    account_window = Window.partitionBy("account_id").orderBy("period_start")
    return periods.select(
        "account_id",
        F.row_number().over(account_window).alias("statement_no"),
        "period_start",
        "period_end",
        "line_count",
        "credits",
        "debits",
        coalesce_zero(F.lag("closing_balance").over(account_window), MONEY_TYPE).alias(
            "opening_balance"
        ),
        "closing_balance",
    )


def store_statements(
    warehouse: Warehouse, postings: DataFrame, dim_account: DataFrame
) -> DataFrame:
    """Write statement lines, then the headers aggregated from them, and return the headers."""
    lines = warehouse.store(
        MARTS, "statement_line", statement_lines(postings, dim_account)
    )
    return warehouse.store(MARTS, "statement", statement_headers(lines))
