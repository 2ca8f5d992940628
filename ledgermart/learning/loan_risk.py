"""Predict loan default risk using only the data available when each loan was granted."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.measures import ratio
from ledgermart.marts.facts import with_history_before_grant, with_loan_outcome
from ledgermart.operators.joins import prefilter
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.ledger import (
    sum_amount_where,
    daily_balances,
    is_credit,
    is_debit,
)

_DAYS_PER_MONTH = 30


def loan_features(loans: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``(loan_id, loan_date, is_troubled, features)`` for dated loans of known status."""
    loans = checkpoint(with_loan_outcome(loans)).dropna(
        subset=["loan_date", "is_troubled"]
    )
    balances = daily_balances(
        prefilter(postings, loans, "account_id"),
        sum_amount_where(is_credit()).alias("credited"),
        sum_amount_where(is_debit()).alias("debited"),
    )
    running_window = Window.partitionBy("account_id").orderBy("transaction_date")
    history = balances.withColumns(
        {
            "first_day": F.min("transaction_date").over(running_window),
            "mean_balance": F.avg("balance").over(running_window),
            "lowest_balance": F.min("balance").over(running_window),
            "overdrawn_share": F.avg((F.col("balance") < 0).cast("int")).over(
                running_window
            ),
            "credits": F.sum("credited").over(running_window),
            "debits": F.sum("debited").over(running_window),
        }
    )
    return with_history_before_grant(loans, history).select(
        "loan_id",
        "loan_date",
        "is_troubled",
        _to_feature_vector(_feature_columns()).alias("features"),
    )


def train(examples: DataFrame, models_dir: str) -> str:
    """Fit and save a regularised logistic regression on ``loan_features``; return its path.

    Models are versioned by training timestamp. Earlier ones are kept so their scores are traceable.
    """
    label = F.col("is_troubled").cast("double").alias("label")
    training_data = examples.select("features", label, F.lit(1.0).alias("weight"))
    # A weak prior for each class keeps the fit finite when the data has only one class or is empty.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        _to_feature_vector([F.lit(0.0)] * len(_feature_columns())),
        F.col("id").cast("double"),
        F.lit(0.05),
    )
    regression = LogisticRegression(
        regParam=0.02, maxIter=30, tol=1e-4, weightCol="weight"
    )
    model_path = f"{models_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    regression.fit(training_data.union(prior)).save(model_path)
    return model_path


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Return ``(loan_id, is_troubled, risk)`` from the saved model; scoring ignores the label."""
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored.select("loan_id", "is_troubled", risk.alias("risk"))


def _feature_columns() -> list[Column]:
    """Return the feature expressions for loan affordability and account behaviour."""
    payment = F.col("monthly_payment")
    months = F.greatest(
        F.datediff("loan_date", "first_day") / _DAYS_PER_MONTH, F.lit(1.0)
    )
    income = ratio(F.col("credits"), months)
    return [
        ratio(F.col("mean_balance"), payment),
        ratio(F.col("lowest_balance"), payment),
        ratio(F.col("balance"), payment),
        ratio(income, payment),
        ratio(F.col("mean_balance"), income),
        ratio(F.col("amount"), income),
        ratio(F.col("debits"), F.col("credits")),
        F.col("overdrawn_share"),
        F.col("duration_months") / 12,
        ratio(income, payment).isNull().cast("double"),
    ]


def _to_feature_vector(features: list[Column]) -> Column:
    """Assemble a feature vector, log-scaling to limit outlier influence and imputing nulls as 0."""
    return array_to_vector(
        F.array(*[F.coalesce(F.asinh(value), F.lit(0.0)) for value in features])
    )
