"""Transaction monitoring reports for audit and compliance review."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.keys import surrogate_key
from ledgermart.functions.measures import MONEY_TOTAL_TYPE
from ledgermart.operators.duplicates import aggregate_id_blocks
from ledgermart.operators.joins import lookup_join, salted_join
from ledgermart.operators.medians import with_median_and_deviation
from ledgermart.operators.projection import union_all
from ledgermart.operators.sequences import top_n_per_group
from ledgermart.sources.scratch import checkpoint, materialize
from ledgermart.staging.ledger import (
    COUNTERPARTY,
    is_cash_payout,
    is_credit,
    is_debit,
    transfers,
)


def suspected_duplicate_payments(postings: DataFrame) -> DataFrame:
    """Find transfers with the same account, date, payee and amount but different ids."""
    payments = (
        transfers(postings)
        .filter(is_debit() & (F.col("amount") > 0))
        .groupBy("account_id", "transaction_date", *COUNTERPARTY, "amount")
        .agg(
            F.count_distinct("transaction_id").alias("payments"),
            F.min("transaction_id").alias("first_transaction_id"),
        )
    )
    excess_amount = (F.col("amount") * (F.col("payments") - 1)).cast(MONEY_TOTAL_TYPE)
    return payments.filter(F.col("payments") > 1).withColumn(
        "excess_amount", excess_amount
    )


def rolling_cash_withdrawals(postings: DataFrame) -> DataFrame:
    """Return rolling 7-day and 30-day cash withdrawal totals per account and withdrawal date."""
    daily_withdrawals = (
        postings.filter(is_debit() & is_cash_payout())
        .groupBy("account_id", F.unix_date("transaction_date").alias("day"))
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("withdrawals"))
    )

    def rolling_sum(column: str, window_days: int) -> Column:
        window = (
            Window.partitionBy("account_id")
            .orderBy("day")
            .rangeBetween(1 - window_days, 0)
        )
        return F.sum(column).over(window)

    return daily_withdrawals.select(
        "account_id",
        F.date_from_unix_date("day").alias("transaction_date"),
        F.col("amount").cast(MONEY_TOTAL_TYPE).alias("day_amount"),
        rolling_sum("amount", 7).cast(MONEY_TOTAL_TYPE).alias("amount_7d"),
        rolling_sum("amount", 30).cast(MONEY_TOTAL_TYPE).alias("amount_30d"),
        rolling_sum("withdrawals", 30).alias("withdrawals_30d"),
    )


def pass_through_payments(
    postings: DataFrame,
    min_credit: Decimal = Decimal(50_000),
    min_share: Decimal = Decimal("0.8"),
    max_days: int = 5,
) -> DataFrame:
    """Match large credits to outgoing transfers of most of their amount within ``max_days``.

    The range join is rewritten as an equi-join: dates are exploded, and amounts are bucketed on a
    log scale so that any match is in the credit's bucket or the one below. Even on a high-volume
    account, credits are then compared only with debits of a similar date and amount.
    """
    amount = F.col("amount")
    is_candidate = F.when(is_credit(), amount >= min_credit).otherwise(
        (amount >= min_credit * min_share) & F.col("partner_bank_code").isNotNull()
    )
    # Widen the buckets slightly so floating-point error cannot drop a match at the lower bound.
    amount_bucket = F.floor(F.log(1.001 / float(min_share), amount))
    candidates = checkpoint(
        postings.filter(is_candidate)
        .select(
            "direction",
            "account_id",
            "transaction_id",
            "transaction_date",
            "amount",
            amount_bucket.alias("band"),
            F.when(is_debit(), F.col("partner_bank_code")).alias("partner_bank_code"),
        )
        .distinct()
    )

    def prefix_columns(prefix: str) -> list[Column]:
        sources = {
            "id": "transaction_id",
            "date": "transaction_date",
            "amount": "amount",
        }
        return [
            F.col(source).alias(f"{prefix}_{suffix}")
            for suffix, source in sources.items()
        ]

    day = F.col("transaction_date")
    credits = (
        candidates.filter(is_credit())
        .withColumn("day", F.explode(F.sequence(day, F.date_add(day, max_days))))
        .withColumn("band", F.explode(F.array(F.col("band") - 1, "band")))
        .select("account_id", "day", "band", *prefix_columns("credit"))
    )
    debits = candidates.filter(is_debit()).select(
        "account_id",
        day.alias("day"),
        "band",
        *prefix_columns("debit"),
        "partner_bank_code",
    )
    credit_amount = F.col("credit_amount")
    pairs = salted_join(credits, debits, ["account_id", "day", "band"], "inner").drop(
        "day", "band"
    )
    return pairs.filter(
        F.col("debit_amount").between(credit_amount * min_share, credit_amount)
    )


def unusual_amounts(
    postings: DataFrame, min_postings: int = 20, factor: int = 10
) -> DataFrame:
    """Find amounts over ``factor`` median deviations above the median per account and type."""
    group_keys = ["account_id", "direction", "operation_code", "k_symbol_code"]
    projected = postings.select(
        *group_keys, "transaction_id", "transaction_date", "amount"
    )
    deviation = F.col("median_deviation")
    return (
        with_median_and_deviation(
            materialize(projected, "ledger"), group_keys, "amount"
        )
        .filter((F.col("group_size") >= min_postings) & (deviation > 0))
        .filter(F.col("amount") - F.col("median") > factor * deviation)
        .select(
            "transaction_id",
            "account_id",
            "transaction_date",
            "amount",
            F.col("median").alias("median_amount"),
            deviation.cast(MONEY_TOTAL_TYPE),
        )
    )


def audit_sample(postings: DataFrame, size: int = 100) -> DataFrame:
    """Return a deterministic sample of transaction ids, stratified by year and operation.

    Ids are selected in hash order. Hashes are uniformly distributed, so each stratum's size gives
    an estimated hash threshold for its sample. Only ids below it are shuffled and ranked. Strata
    that yield too few ids are retried with a higher threshold until their sample is complete.
    """
    strata = ["year", "operation_code"]
    id_col = "transaction_id"
    postings_with_year = postings.withColumn("year", F.year("transaction_date"))
    population = materialize(postings_with_year.select(*strata, id_col), "members")
    id_blocks = aggregate_id_blocks(population, F.col(id_col), within=strata)
    stratum_sizes = id_blocks.groupBy(strata).agg(
        F.sum("distinct_ids").alias("stratum_size")
    )
    target_size = F.least("stratum_size", F.lit(size))
    id_hash = surrogate_key(id_col)

    pending = checkpoint(stratum_sizes.filter(target_size > 0))
    expected_ids = 4 * size
    samples = []
    while not samples or not pending.isEmpty():
        bounds = pending.withColumn(
            "bound", _hash_threshold(expected_ids / F.col("stratum_size"))
        )
        hashed_ids = lookup_join(population, bounds, strata, "inner").withColumn(
            "lot", id_hash
        )
        candidates = hashed_ids.filter(F.col("lot") < F.col("bound")).distinct()
        sample = checkpoint(
            top_n_per_group(candidates, strata, ["lot", id_col], size, "draw_no")
        )
        completed = sample.filter(F.col("draw_no") == target_size).select(strata)
        samples.append(sample.join(completed, strata, "semi"))
        pending = checkpoint(pending.join(completed, strata, "anti"))
        expected_ids = 16 * expected_ids
    weight = (F.col("stratum_size") / target_size).alias("weight")
    return union_all(samples).select(*strata, id_col, "draw_no", "stratum_size", weight)


def _hash_threshold(fraction: Column) -> Column:
    """Return the string below which the given ``fraction`` of all hexadecimal hashes sorts."""
    prefix = F.lpad(F.lower(F.hex(F.floor(fraction * 16**12))), 12, "0")
    return F.when(fraction < 1, prefix).otherwise("g")
