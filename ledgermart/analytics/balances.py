"""Balance history reports. Each end-of-day balance carries forward to the next posting date."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgermart.functions.dates import month_starts
from ledgermart.functions.measures import MONEY_TYPE, total
from ledgermart.operators.calendar import Calendar
from ledgermart.staging.codes import PENALTY_INTEREST
from ledgermart.staging.ledger import (
    CALENDAR,
    sum_amount_where,
    daily_balances,
    is_customer_activity,
)

_DATE_COLUMN = "transaction_date"


def _account_date_window() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy(_DATE_COLUMN)


def _balance_intervals(
    postings: DataFrame, calendar: Calendar, *aggregates: Column
) -> DataFrame:
    """Return daily balances with ``held_until``, the inclusive end of each validity interval."""
    interval_end = F.date_sub(F.lead(_DATE_COLUMN).over(_account_date_window()), 1)
    held_until = F.coalesce(interval_end, F.lit(calendar.last_day))
    return daily_balances(postings, *aggregates).withColumn("held_until", held_until)


def average_daily_balance(
    postings: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the average, minimum and maximum end-of-day balance per account and month.

    Each balance is weighted by its number of days in the month, which avoids exploding by day.
    """
    month = F.col("month_start_date")
    balance = F.col("balance")
    monthly_intervals = _balance_intervals(postings, calendar).withColumn(
        "month_start_date",
        F.explode(month_starts(F.col(_DATE_COLUMN), F.col("held_until"))),
    )
    days = (
        F.datediff(
            F.least("held_until", F.last_day(month)), F.greatest(_DATE_COLUMN, month)
        )
        + 1
    )
    day_count = F.sum(days).cast("int")
    return monthly_intervals.groupBy("account_id", month).agg(
        day_count.alias("day_count"),
        F.round(F.sum(balance * days) / day_count, 2)
        .cast(MONEY_TYPE)
        .alias("average_balance"),
        F.min(balance).alias("lowest_balance"),
        F.max(balance).alias("highest_balance"),
        F.sum(F.when(balance < 0, days).otherwise(0))
        .cast("int")
        .alias("overdrawn_days"),
    )


def overdraft_episodes(postings: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Find consecutive days with a negative closing balance, with lowest balance and penalties."""
    penalties = sum_amount_where(F.col("k_symbol_code") == PENALTY_INTEREST).alias(
        "penalties"
    )
    is_overdrawn = F.col("balance") < 0
    # Gaps and islands: the running count of non-overdrawn days is constant within an episode.
    episode_id = F.count_if(~is_overdrawn).over(_account_date_window())
    start_date = F.min(_DATE_COLUMN)
    end_date = F.max("held_until")
    return (
        _balance_intervals(postings, calendar, penalties)
        .withColumn("episode", episode_id)
        .filter(is_overdrawn)
        .groupBy("account_id", "episode")
        .agg(
            start_date.alias("start_date"),
            end_date.alias("end_date"),
            (F.datediff(end_date, start_date) + 1).alias("day_count"),
            F.min("balance").alias("lowest_balance"),
            (end_date == F.lit(calendar.last_day)).alias("is_open"),
            total("penalties").alias("penalty_interest"),
        )
        .drop("episode")
    )


def dormant_periods(
    postings: DataFrame, min_idle_days: int = 180, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find periods longer than ``min_idle_days`` with no customer activity on an account."""
    balances = daily_balances(
        postings, F.bool_or(is_customer_activity()).alias("is_used")
    )
    next_used = F.lead(_DATE_COLUMN).over(_account_date_window())
    activity_gaps = balances.filter("is_used").select(
        "account_id",
        F.col(_DATE_COLUMN).alias("last_used"),
        next_used.alias("next_used"),
        F.datediff(F.coalesce(next_used, F.lit(calendar.last_day)), _DATE_COLUMN).alias(
            "idle_days"
        ),
        "balance",
    )
    return activity_gaps.filter(F.col("idle_days") > min_idle_days)
