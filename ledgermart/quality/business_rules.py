"""Optional business rules that can be used as quality gates via ``UserTest.of``.

They are not among the standard tests, because real ledgers have valid exceptions to most of them.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.dates import date_key
from ledgermart.marts.reporting import Star
from ledgermart.marts.star import FACT_TABLE
from ledgermart.operators.broadcasts import fits_broadcast
from ledgermart.operators.joins import lookup_join
from ledgermart.quality.reconciliation import account_residuals
from ledgermart.quality.verification import Metric, compute_metrics
from ledgermart.sources.scratch import checkpoint


def positive_amount(stg_trans: DataFrame) -> DataFrame:
    """Return transactions whose amount is zero or negative."""
    return stg_trans.filter(F.col("amount") <= 0)


def opened_first(fact_transaction: DataFrame, dim_account: DataFrame) -> DataFrame:
    """Return fact rows dated before their account was opened."""
    open_dates = dim_account.select(
        "account_key", date_key(F.col("account_open_date")).alias("opened")
    )
    if not fits_broadcast(open_dates):
        # Keep only accounts whose first transaction predates opening, so the join rarely shuffles.
        first_date = F.min("transaction_date_key").alias("first")
        account_dates = open_dates.join(
            fact_transaction.groupBy("account_key").agg(first_date), "account_key"
        )
        open_dates = checkpoint(
            account_dates.filter(F.col("first") < F.col("opened")).drop("first")
        )
    joined_df = lookup_join(fact_transaction, open_dates, ["account_key"], "inner")
    return joined_df.filter(F.col("transaction_date_key") < F.col("opened"))


def balance_adds_up(
    fact_transaction: DataFrame, tolerance: Decimal = Decimal("0.50")
) -> DataFrame:
    """Return accounts whose signed total and final balance differ by more than ``tolerance``."""
    residuals = account_residuals(Star({FACT_TABLE: fact_transaction}))
    return residuals.filter(F.abs("residual") > tolerance)


def amount_kept(stg_trans: DataFrame, fact_transaction: DataFrame) -> DataFrame:
    """Return the total amounts of the staging and fact tables if they differ."""
    tables = {"staged": stg_trans, "stored": fact_transaction}
    totals = compute_metrics(
        {name: Metric(name, "sum(amount)") for name in tables}, tables
    )
    return totals.filter("staged IS DISTINCT FROM stored")


RULES = (positive_amount, opened_first, balance_adds_up, amount_kept)
