"""Score each posting for anomalies against its own account's baseline.

The score is the sum of four components, each measured as surprisal in bits:

- channel: how rarely the account uses this direction and operation;
- amount: how far the amount is, on a logarithmic scale, from the channel's typical amounts;
- timing: how rarely that channel is used in this period of the month;
- counterparty: whether this is a one-off counterparty, on a channel where those are rare.

Baselines are applied leave-one-out, so that an outlier cannot mask itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.dates import integer_divide
from ledgermart.operators.joins import lookup_join
from ledgermart.sources.warehouse import MODELS, Warehouse
from ledgermart.staging.ledger import counterparty

_CHANNEL = ["account_id", "direction", "operation_code"]
_PERIODS_PER_MONTH = 6
# ``size`` is the log-scaled amount in integer thousandths, so that sums are exact in any order.
_SIZE_UNIT = 1_000
# Pseudo-count and standard deviation of the variance prior, which dominates on short histories.
_PRIOR_POSTINGS = 2
_PRIOR_STDDEV = 1.0 * _SIZE_UNIT
# Amounts follow Student's t distribution with this many degrees of freedom.
_DEGREES_OF_FREEDOM = 6


@dataclass(frozen=True)
class AccountBaselines:
    """Fitted baselines: statistics per account and channel, and the recurring counterparties."""

    channels: DataFrame
    acquaintances: DataFrame


def extract_observations(postings: DataFrame) -> DataFrame:
    """Extract the identifiers and features used for fitting and scoring from postings."""
    period = F.least(
        integer_divide(F.dayofmonth("transaction_date") - 1, 5),
        F.lit(_PERIODS_PER_MONTH - 1),
    )
    return postings.select(
        "transaction_id",
        "transaction_date",
        "amount",
        *_CHANNEL,
        counterparty().alias("partner"),
        F.round(_SIZE_UNIT * F.asinh("amount")).cast("bigint").alias("size"),
        period.cast("int").alias("month_part"),
    )


def fit_baselines(warehouse: Warehouse, observations: DataFrame) -> AccountBaselines:
    """Aggregate the output of ``extract_observations`` into account baselines, and store them."""
    log_amount = F.col("size")
    period_counts = {
        f"in_part_{n}": F.count_if(F.col("month_part") == n)
        for n in range(_PERIODS_PER_MONTH)
    }
    aggregates = {
        "uses": F.count("*"),
        "size_sum": F.sum(log_amount),
        "size_squares": F.sum((log_amount * log_amount).cast("decimal(18,0)")),
        **period_counts,
    }
    partner_stats = observations.groupBy(*_CHANNEL, "partner").agg(
        *[v.alias(n) for n, v in aggregates.items()]
    )
    partner_stats = warehouse.store(MODELS, "account_dealings", partner_stats)

    has_partner = F.col("partner").isNotNull()
    posting_count = F.col("uses")
    channel_stats = partner_stats.groupBy(_CHANNEL).agg(
        *[F.sum(name).alias(name) for name in aggregates],
        F.count_if(has_partner & (posting_count == 1)).alias("strangers"),
    )
    account_stats = partner_stats.groupBy("account_id").agg(
        F.sum(posting_count).alias("account_uses")
    )
    channel_stats = lookup_join(channel_stats, account_stats, ["account_id"])
    return AccountBaselines(
        warehouse.store(MODELS, "account_channels", channel_stats),
        partner_stats.filter(has_partner & (posting_count > 1)).select(
            *_CHANNEL, "partner"
        ),
    )


def score_anomalies(observations: DataFrame, baselines: AccountBaselines) -> DataFrame:
    """Score the ``observations`` that ``baselines`` were fitted on, and report the main reason."""
    known_partners = baselines.acquaintances.withColumn("is_known", F.lit(True))
    joined = lookup_join(observations, baselines.channels, _CHANNEL)
    joined = lookup_join(joined, known_partners, [*_CHANNEL, "partner"])

    posting_count = F.col("uses")
    period_counts = F.array(*[f"in_part_{n}" for n in range(_PERIODS_PER_MONTH)])
    is_one_off = F.col("partner").isNotNull() & F.col("is_known").isNull()
    surprisals = {
        "amount": _amount_surprisal(),
        "timing": F.log2(
            F.array_max(period_counts) / period_counts[F.col("month_part")]
        ),
        "channel": F.log2(F.col("account_uses") / posting_count),
        "counterparty": F.when(
            is_one_off, F.log2(F.try_divide(posting_count, "strangers"))
        ).otherwise(0),
    }
    scored = joined.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        *[
            F.round(bits, 4).alias(f"{component}_score")
            for component, bits in surprisals.items()
        ],
    )
    scores = {component: F.col(f"{component}_score") for component in surprisals}
    reasons = [
        F.struct(bits.alias("bits"), F.lit(n).alias("name"))
        for n, bits in scores.items()
    ]
    return scored.select(
        "*",
        F.round(sum(scores.values()), 4).alias("anomaly_score"),
        F.greatest(*reasons)["name"].alias("main_reason"),
    )


def _amount_surprisal() -> Column:
    log_amount = F.col("size")
    other_count = F.col("uses") - 1
    total = (F.col("size_sum") - log_amount).cast("double")
    sum_squares = (F.col("size_squares") - log_amount * log_amount).cast("double")
    mean = F.coalesce(F.try_divide(total, other_count), log_amount)
    squared_deviations = F.greatest(sum_squares - mean * total, F.lit(0))
    variance = (squared_deviations + _PRIOR_POSTINGS * _PRIOR_STDDEV**2) / (
        other_count + _PRIOR_POSTINGS
    )
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log2(1 + (log_amount - mean) ** 2 / (_DEGREES_OF_FREEDOM * variance))
    )
