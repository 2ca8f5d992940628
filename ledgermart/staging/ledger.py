"""Postings: the valid transactions used as the input to every ledger analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.measures import CREDIT, DEBIT, signed_amount, sum_or_zero
from ledgermart.functions.text import MISSING_CODE
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.projection import block_filter_pushdown
from ledgermart.staging.codes import BANK_PURPOSES, CASH_OPERATIONS, CodeBook

# The date range covered by the bank's extract.
CALENDAR = Calendar(date(1993, 1, 1), date(1998, 12, 31))

COUNTERPARTY = ("partner_bank_code", "partner_account")
LEDGER_ORDER = ("transaction_date", "transaction_id", "balance_after", "signed_amount")


def postings(
    trans_df: DataFrame, code_book: CodeBook, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return staged transactions in the calendar range with both ids, a signed amount and a balance.

    Adds ``direction`` and ``signed_amount``. Does not deduplicate or check that the account exists.
    """
    required_cols = ["transaction_id", "account_id", "amount", "balance_after"]
    direction = F.col("direction")
    return (
        block_filter_pushdown(
            code_book.with_direction(trans_df),
            *required_cols,
            "transaction_date",
            "direction"
        )
        .dropna(subset=required_cols)
        .filter(
            calendar.covers(F.col("transaction_date")) & direction.isin(CREDIT, DEBIT)
        )
        .withColumn("signed_amount", signed_amount(direction, F.col("amount")))
    )


def transfers(postings_df: DataFrame) -> DataFrame:
    """Return the postings that have a counterparty."""
    # Push down only the cheap bank code filter, so that the rows it drops are never parsed.
    with_bank_df = postings_df.dropna(subset="partner_bank_code")
    return block_filter_pushdown(with_bank_df, "partner_account").dropna(
        subset="partner_account"
    )


def daily_balances(postings_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the closing ``balance`` and any extra ``aggregates`` per account and posting date.

    At this grain the calendar bounds the rows per account regardless of posting volume, so
    downstream windows partitioned by account are safe from skew.
    """
    by_account_day = postings_df.groupBy("account_id", "transaction_date")
    return by_account_day.agg(closing_balance().alias("balance"), *aggregates)


def counterparty() -> Column:
    """Format the counterparty as ``<bank>/<account>``; null if either part is null."""
    return F.concat("partner_bank_code", F.lit("/"), "partner_account")


def has_counterparty() -> Column:
    return F.isnotnull("partner_bank_code") & F.isnotnull("partner_account")


def is_credit() -> Column:
    return F.col("direction") == CREDIT


def is_debit() -> Column:
    return F.col("direction") == DEBIT


def is_cash_payout() -> Column:
    """Match cash operations with no purpose code, which excludes fees and bills booked as cash."""
    return F.col("operation_code").isin(*CASH_OPERATIONS) & (
        F.col("k_symbol_code") == MISSING_CODE
    )


def is_customer_activity() -> Column:
    """Match postings other than bank-initiated interest and fees."""
    return ~F.col("k_symbol_code").isin(*BANK_PURPOSES)


def sum_amount_where(condition: Column) -> Column:
    """Return an aggregate that sums ``amount`` where ``condition`` holds; 0 if no rows match."""
    return sum_or_zero(F.when(condition, F.col("amount")))


def closing_balance() -> Column:
    """Return an aggregate for the balance after the last posting in ledger order."""
    return F.max(F.struct("transaction_date", "transaction_id", "balance_after"))[
        "balance_after"
    ]
