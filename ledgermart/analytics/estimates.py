"""Sketch-based approximate aggregations that scan the ledger once with a bounded shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.dates import month_start
from ledgermart.functions.measures import to_cents, distinct_sketch, from_cents
from ledgermart.staging.ledger import counterparty, transfers

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000
# Tracking this many items keeps the frequency error below 0.03% of the row count.
_TRACKED_COUNTERPARTIES = 10_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def monthly_sketches(postings: DataFrame) -> DataFrame:
    """Return monthly posting counts and mergeable HLL sketches of accounts and counterparties."""
    return postings.groupBy(month_start(F.col("transaction_date")).alias("month")).agg(
        F.count("*").alias("transactions"),
        distinct_sketch(F.col("account_id")).alias("accounts"),
        distinct_sketch(counterparty()).alias("counterparties"),
    )


def active_parties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts and counterparties per month, per year and overall."""
    day = F.col("month").cast("string")
    periods = F.array(
        day.substr(1, len("YYYY-MM")), day.substr(1, len("YYYY")), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("counterparties")).alias(
                "counterparties"
            ),
        )
    )


def amount_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate amount quantiles by year, direction and channel. Each is an observed amount."""
    group_keys = [
        F.year("transaction_date").alias("year"),
        "direction",
        "operation_code",
    ]
    estimates = F.percentile_approx(
        to_cents(F.col("amount")), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return postings.groupBy(*group_keys).agg(
        F.count("*").alias("transactions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *[
            from_cents(estimates[index]).alias(name)
            for index, name in enumerate(QUANTILES)
        ],
    )


def frequent_counterparties(
    postings: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return counterparties whose estimated share of all transfers is at least ``min_share``."""
    max_items_tracked = _TRACKED_COUNTERPARTIES
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    partial_sketches = (
        transfers(postings)
        .select(counterparty().alias("item"), merge_group.alias("part"))
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            F.count("*").alias("transfers"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would try to combine zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("transfers").alias("total_transfers"),
    )
    top_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))",
        "total_transfers",
    )
    # Split on the last slash: a bank code may contain one, but an account number cannot.
    account = F.substring_index("item", "/", -1)
    return top_items.filter(
        F.col("count") >= min_share * F.col("total_transfers")
    ).select(
        F.left("item", F.length("item") - F.length(account) - 1).alias(
            "partner_bank_code"
        ),
        account.alias("partner_account"),
        F.col("count").alias("transfers"),
        "total_transfers",
    )
