"""Regular payments: instalments, standing orders, recurring transfers and interbank settlement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.dates import month_number, month_start, month_starts
from ledgermart.functions.measures import MONEY_TOTAL_TYPE, coalesce_zero, total
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import block_filter_pushdown
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.codes import LOAN_INSTALMENT
from ledgermart.staging.ledger import (
    CALENDAR,
    COUNTERPARTY,
    sum_amount_where,
    is_credit,
    is_debit,
    transfers,
)


def loan_repayment_status(
    loans: DataFrame, postings: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Reconcile each loan's instalments due within the calendar against payments in the ledger.

    A month counts as paid if the account made a loan payment of the exact instalment amount in it.
    """
    join_keys = ["account_id", "monthly_payment"]
    # The arrays of paid and due months are both bounded by the calendar.
    paid_months = (
        postings.filter(is_debit() & (F.col("k_symbol_code") == LOAN_INSTALMENT))
        .groupBy("account_id", F.col("amount").alias("monthly_payment"))
        .agg(F.collect_set(month_start(F.col("transaction_date"))).alias("paid"))
    )
    loan_date = F.col("loan_date")
    empty_array = F.array().cast("array<date>")
    months_elapsed = month_number(F.lit(calendar.last_day)) - month_number(loan_date)
    last_due_date = F.add_months(loan_date, F.least("duration_months", months_elapsed))
    due = F.coalesce(
        month_starts(F.add_months(loan_date, 1), last_due_date), empty_array
    )
    term_cols = [*join_keys, "loan_date", "duration_months"]
    valid_loans = (
        block_filter_pushdown(loans, *term_cols)
        .dropna(subset=term_cols)
        .filter("duration_months > 0")
    )
    reconciled = lookup_join(
        valid_loans, checkpoint(paid_months), join_keys
    ).withColumns(
        {
            "months_due": F.size(due),
            "missed": F.array_except(due, F.coalesce("paid", empty_array)),
        }
    )
    return reconciled.select(
        "loan_id",
        "account_id",
        "months_due",
        (F.col("months_due") - F.size("missed")).alias("months_paid"),
        (F.col("monthly_payment") * F.size("missed"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("arrears"),
        F.array_min("missed").alias("first_missed_month"),
    )


def standing_order_execution(
    orders: DataFrame, postings: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Summarize the debits that match each standing order on account, counterparty and amount.

    The status is ``active`` if the order was executed in the calendar's last two months,
    ``lapsed`` if it was only executed earlier, and ``never`` if no debit matches.
    """
    join_keys = ["account_id", *COUNTERPARTY, "amount"]
    day = F.col("transaction_date")
    months_spanned = month_number(F.max(day)) - month_number(F.min(day)) + 1
    executions = (
        transfers(postings)
        .filter(is_debit())
        .groupBy(join_keys)
        .agg(
            F.count_distinct("transaction_id").alias("executions"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            (months_spanned - F.size(F.collect_set(month_number(day)))).alias(
                "missed_months"
            ),
        )
    )
    is_recent = (
        month_number(F.lit(calendar.last_day)) - month_number(F.col("last_date")) < 2
    )
    status = F.when(is_recent, "active").when(~is_recent, "lapsed").otherwise("never")
    return lookup_join(orders, checkpoint(executions), join_keys).select(
        "order_id",
        coalesce_zero("executions", "bigint").alias("executions"),
        "first_date",
        "last_date",
        "missed_months",
        status.alias("status"),
    )


def recurring_payments(postings: DataFrame, min_months: int = 6) -> DataFrame:
    """Find streaks of consecutive months with transfers per account, counterparty and direction."""
    series_keys = ["account_id", *COUNTERPARTY, "direction"]
    month = month_start(F.col("transaction_date")).alias("month")
    monthly_counts = checkpoint(
        transfers(postings).groupBy(*series_keys, month, "amount").count()
    )

    # Gaps and islands: the month number minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy(*series_keys).orderBy("month"))
    streak_aggs = {
        "first_month": F.min("month"),
        "last_month": F.max("month"),
        "month_count": F.count("*").cast("int"),
    }
    streaks = checkpoint(
        monthly_counts.select(*series_keys, "month")
        .distinct()
        .withColumn("run", month_number(F.col("month")) - row_number)
        .groupBy(*series_keys, "run")
        .agg(*[expr.alias(name) for name, expr in streak_aggs.items()])
        .filter(F.col("month_count") >= min_months)
    )
    # Join fan-out is small because only a few streaks per series fit within the calendar.
    amount_counts = (
        lookup_join(monthly_counts, streaks, series_keys, "inner")
        .filter(F.col("month").between(F.col("first_month"), F.col("last_month")))
        .groupBy(*series_keys, *streak_aggs, "amount")
        .agg(F.sum("count").alias("count"))
    )
    return amount_counts.groupBy(*series_keys, *streak_aggs).agg(
        F.sum("count").alias("transactions"),
        total(F.col("amount") * F.col("count")).alias("total_amount"),
        F.min(F.struct(-F.col("count"), "amount"))["amount"].alias("usual_amount"),
    )


def partner_bank_settlement(postings: DataFrame) -> DataFrame:
    """Return incoming and outgoing totals and the running net position per partner bank and day."""
    daily_totals = (
        postings.dropna(subset="partner_bank_code")
        .groupBy("partner_bank_code", "transaction_date")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("partner_account").alias("partner_accounts"),
            sum_amount_where(is_credit()).alias("incoming"),
            sum_amount_where(is_debit()).alias("outgoing"),
        )
    )
    cumulative_window = Window.partitionBy("partner_bank_code").orderBy(
        "transaction_date"
    )
    net_position = F.sum(F.col("incoming") - F.col("outgoing")).over(cumulative_window)
    return daily_totals.withColumn("net_position", net_position.cast(MONEY_TOTAL_TYPE))
