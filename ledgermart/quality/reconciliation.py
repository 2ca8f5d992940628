"""Reconcile the ledger internally and against the message feed.

Accounts start at zero, so signed amounts must sum to the balance, both overall and at each posting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.measures import (
    CREDIT,
    DEBIT,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    to_cents,
    from_cents,
    coalesce_zero,
    ratio,
    sum_or_zero,
)
from ledgermart.marts.reporting import Star
from ledgermart.operators.duplicates import latest_per_key
from ledgermart.operators.joins import prefilter
from ledgermart.operators.sequences import WindowScan, apply_window_scan
from ledgermart.operators.trails import reorder_broken_chains
from ledgermart.sources.scratch import checkpoint, materialize
from ledgermart.staging.codes import UNKNOWN_DIRECTION, CodeBook
from ledgermart.staging.ledger import LEDGER_ORDER
from ledgermart.staging.models import MESSAGE_VERSION_COLUMNS


def account_residuals(star: Star) -> DataFrame:
    """Return the signed total, final balance and their difference per account in the fact table."""
    sort_columns = ["transaction_date_key", "transaction_id", "balance_after"]
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in sort_columns))
    subtotals = star.account_subtotals(
        last=F.max(F.when(is_complete, F.struct(*sort_columns)))
    )
    totals = subtotals.groupBy("account_key").agg(
        F.sum("transactions").alias("transactions"),
        sum_or_zero("net_flow").alias("signed_total"),
        F.max("last")["balance_after"].alias("final_balance"),
    )
    residual = (F.col("signed_total") - F.col("final_balance")).cast(MONEY_TOTAL_TYPE)
    return totals.dropna(subset="account_key").withColumn("residual", residual)


def bank_residual(residuals: DataFrame) -> DataFrame:
    """Return a one-row reconciliation summary of all accounts that have a final balance."""
    totals = residuals.dropna(subset="final_balance").agg(
        F.count("*").alias("accounts"),
        F.count_if(F.col("residual") != 0).alias("accounts_off"),
        sum_or_zero("signed_total").alias("signed_total"),
        sum_or_zero("final_balance").alias("final_balance_total"),
        sum_or_zero("residual").alias("difference"),
        coalesce_zero(F.max(F.abs("residual"))).alias("largest_residual"),
    )
    relative_difference = F.abs(
        ratio(F.col("difference"), F.col("final_balance_total"))
    )
    return totals.withColumn("relative_difference", relative_difference)


def find_continuity_breaks(postings: DataFrame) -> DataFrame:
    """Return postings whose balance is not the previous balance plus the signed amount."""
    scan = WindowScan(
        ["account_id"],
        LEDGER_ORDER,
        previous={"balance_before": "balance_after"},
        totals={"running_total": "signed_amount"},
    )
    windowed_df = apply_window_scan(
        materialize(postings.select("account_id", *LEDGER_ORDER), "ledger"), scan
    )
    expected_balance = coalesce_zero("balance_before", MONEY_TYPE) + F.col(
        "signed_amount"
    )
    return windowed_df.filter(F.col("balance_after") != expected_balance).select(
        "account_id",
        "transaction_id",
        "transaction_date",
        "signed_amount",
        "balance_after",
        expected_balance.cast(MONEY_TOTAL_TYPE).alias("expected_balance"),
        (F.col("balance_after") - expected_balance).cast(MONEY_TOTAL_TYPE).alias("gap"),
        F.col("running_total").cast(MONEY_TOTAL_TYPE),
    )


def audit_sign_rules(trans: DataFrame, codes: CodeBook) -> DataFrame:
    """Compare each transaction type's configured direction with the observed balance changes."""
    type_column = "transaction_type_code"
    sort_columns = [
        "transaction_date",
        "transaction_id",
        "balance_after",
        "amount",
        type_column,
    ]
    ledger_df = materialize(
        trans.select("account_id", *sort_columns), "ledger"
    ).dropna()
    windowed_df = apply_window_scan(
        ledger_df,
        WindowScan(["account_id"], sort_columns, previous={"before": "balance_after"}),
    )
    amount = F.nullif(F.col("amount"), F.lit(0))
    balance_change = F.col("balance_after") - coalesce_zero("before", MONEY_TYPE)
    increases = F.count_if(balance_change == amount)
    decreases = F.count_if(balance_change == -amount)
    observed = (
        F.when(increases > decreases, CREDIT)
        .when(decreases > increases, DEBIT)
        .otherwise(UNKNOWN_DIRECTION)
    )
    audit_df = windowed_df.groupBy(type_column).agg(
        F.count("*").alias("row_count"),
        increases.alias("rises"),
        decreases.alias("falls"),
        observed.alias("observed_direction"),
    )
    enriched_df = codes.with_direction(audit_df, UNKNOWN_DIRECTION)
    return enriched_df.withColumnRenamed("direction", "listed_direction")


def recover_same_day_order(postings: DataFrame) -> DataFrame:
    """Assign sequence numbers to same-day postings whose balances reconcile, but not in id order.

    Transaction ids must be unique. Days with no valid ordering are excluded.
    """
    columns = [
        "transaction_id",
        "account_id",
        "transaction_date",
        "signed_amount",
        "balance_after",
    ]
    balance = F.col("balance_after")
    transitions = materialize(postings.select(columns), "ledger").select(
        "account_id",
        "transaction_date",
        F.col("transaction_id").alias("step_id"),
        to_cents(balance - F.col("signed_amount")).alias("source"),
        to_cents(balance).alias("target"),
    )
    return reorder_broken_chains(
        transitions, ["account_id", "transaction_date"]
    ).select(
        F.col("step_id").alias("transaction_id"),
        "account_id",
        "transaction_date",
        from_cents(F.col("target") - F.col("source")).alias("signed_amount"),
        from_cents(F.col("target")).alias("balance_after"),
        F.col("position").cast("int").alias("sequence_no"),
    )


def diff_feed_against_extract(trans: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare the latest feed message for each transaction with the extract."""
    compared_columns = sorted(set(trans.columns) - {"transaction_id"})
    row_struct = F.struct(*compared_columns)
    message_count = F.count("*").alias("messages")
    latest_df = latest_per_key(
        messages, ["transaction_id"], MESSAGE_VERSION_COLUMNS, message_count
    )
    latest_df = checkpoint(
        latest_df.select("transaction_id", "messages", row_struct.alias("sent"))
    )
    extract_df = (
        prefilter(trans, latest_df, "transaction_id")
        .groupBy("transaction_id")
        .agg(F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest"))
    )
    status = (
        F.when(F.col("least").isNull(), "missing")
        .when(F.col("least") != F.col("greatest"), "ambiguous")
        .when(F.col("least") != F.col("sent"), "changed")
        .otherwise("same")
    )
    changed_columns = [
        F.expr(f"if(least.{name} <=> sent.{name}, NULL, '{name}')")
        for name in compared_columns
    ]
    return latest_df.join(extract_df, "transaction_id", "left").select(
        "transaction_id",
        "messages",
        status.alias("status"),
        F.when(status == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
