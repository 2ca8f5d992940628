"""Classify the purpose of outgoing transfers with naive Bayes on payee, amount and day of month.

The model has one row per payee and grows with the data. It is therefore kept as a table and joined
to the transfers, so it does not have to fit on a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import union_all
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.codes import PAYMENT_PURPOSES
from ledgermart.staging.ledger import counterparty

# Feature name under which the model stores the class priors.
_PRIOR = "prior"
_BANDS_PER_LOG_UNIT = 3


def _features() -> dict[str, Column]:
    return {
        "payee": F.coalesce(counterparty(), F.lit("")),
        "amount_band": F.floor(_BANDS_PER_LOG_UNIT * F.asinh("amount")).cast("string"),
        "day_of_month": F.dayofmonth("transaction_date").cast("string"),
    }


def train(labelled: DataFrame, purposes: Sequence[str] = PAYMENT_PURPOSES) -> DataFrame:
    """Fit the model table: ``(feature, value)`` and one log-likelihood column per purpose.

    A null value represents any unseen value. Its likelihood grows with a purpose's distinct value
    count (Witten-Bell smoothing), so an unseen payee favours purposes that often have new payees.
    """
    features = _features()
    counts = checkpoint(
        labelled.withColumns(features)
        .unpivot("k_symbol_code", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *[
                F.count_if(F.col("k_symbol_code") == name).alias(name)
                for name in purposes
            ]
        )
    )
    # One row per feature.
    totals = counts.groupBy("feature").agg(
        (F.count("*") + 1).alias("vocabulary"),
        F.struct(*[F.sum(name).alias(name) for name in purposes]).alias("examples"),
        F.struct(*[(F.count_if(F.col(n) > 0) + 1).alias(n) for n in purposes]).alias(
            "variety"
        ),
    )

    def log_likelihood(purpose: str) -> Column:
        cardinality = F.col("variety")[purpose]
        smoothed = F.coalesce(purpose, F.lit(0)) + cardinality / F.col("vocabulary")
        return F.log(smoothed / (F.col("examples")[purpose] + cardinality)).alias(
            purpose
        )

    seen_and_unseen = union_all([counts.join(F.broadcast(totals), "feature"), totals])
    priors = [
        F.log(F.max(F.col("examples")[name]) + 1e-3).alias(name) for name in purposes
    ]
    return union_all(
        [
            seen_and_unseen.select("feature", "value", *map(log_likelihood, purposes)),
            totals.groupBy(F.lit(_PRIOR).alias("feature")).agg(*priors),
        ]
    )


def predict(transfers: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_code`` and its ``confidence``; both are null if the model is empty."""
    purposes = model.drop("feature", "value").columns
    # Collects only the prior and one row per feature.
    defaults = {
        row.feature: row for row in model.filter(F.col("value").isNull()).collect()
    }
    if not defaults:
        null_predictions = [
            "string(NULL) AS predicted_code",
            "double(NULL) AS confidence",
        ]
        return transfers.selectExpr("*", *null_predictions)

    enriched = transfers.withColumns(_features())
    log_scores = {purpose: F.lit(defaults[_PRIOR][purpose]) for purpose in purposes}
    for feature in _features():
        weights = model.filter(F.col("feature") == feature).select(
            F.col("value").alias(feature),
            F.struct(*purposes).alias(f"{feature}_weights"),
        )
        enriched = lookup_join(enriched, weights, [feature])
        for purpose in purposes:
            unseen_weight = F.lit(defaults[feature][purpose])
            log_scores[purpose] += F.coalesce(
                F.col(f"{feature}_weights")[purpose], unseen_weight
            )

    odds = {purpose: F.exp(value) for purpose, value in log_scores.items()}
    best = F.greatest(
        *[F.struct(v.alias("odds"), F.lit(n).alias("code")) for n, v in odds.items()]
    )
    return enriched.select(
        *transfers.columns,
        best["code"].alias("predicted_code"),
        F.round(best["odds"] / sum(odds.values()), 6).alias("confidence"),
    )
