"""Train and score models on a directory of bank tables, holding out the calendar's last year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.functions.text import MISSING_CODE
from ledgermart.learning import (
    anomalies,
    cash_forecast,
    loan_risk,
    payment_purpose,
    segments,
)
from ledgermart.sources.scratch import checkpoint, materialize
from ledgermart.sources.warehouse import MODELS, Warehouse
from ledgermart.staging.codes import OUTGOING_TRANSFER, PAYMENT_PURPOSES
from ledgermart.staging.ledger import COUNTERPARTY


def loan_default_model(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train and save a default risk model on earlier loans, then score the holdout loans."""
    bank = Bank.open(spark, tables_dir)
    examples = checkpoint(loan_risk.loan_features(bank.keyed("loan"), bank.postings))
    is_training = F.year("loan_date") < bank.calendar.last_day.year
    models_dir = Warehouse.open(spark, warehouse_dir).path(MODELS, "loan_risk")
    model_path = loan_risk.train(examples.filter(is_training), models_dir)
    return loan_risk.score(examples.filter(~is_training), model_path)


def payment_purpose_model(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on earlier labelled transfers; predict the purpose of holdout and unlabelled ones."""
    bank = Bank.open(spark, tables_dir)
    postings = bank.keyed_postings
    holdout_year = bank.calendar.last_day.year
    purpose = F.col("k_symbol_code")
    transfers = materialize(
        postings.filter(F.col("operation_code") == OUTGOING_TRANSFER)
        .filter(purpose.isin(*PAYMENT_PURPOSES, MISSING_CODE))
        .select(
            "transaction_id",
            "transaction_date",
            "k_symbol_code",
            "amount",
            *COUNTERPARTY
        ),
        "transfers",
    )
    is_training = (purpose != MISSING_CODE) & (
        F.year("transaction_date") < holdout_year
    )
    trained = payment_purpose.train(transfers.filter(is_training))
    model = Warehouse.open(spark, warehouse_dir).store(
        MODELS, "payment_purpose", trained
    )
    predictions = payment_purpose.predict(transfers.filter(~is_training), model)
    return predictions.select(
        "transaction_id", "k_symbol_code", "predicted_code", "confidence"
    )


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts into five segments by usage."""
    return segments.assign_segments(
        segments.usage_profiles(Bank.open(spark, tables_dir).postings)
    )


def cash_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each district's monthly cash withdrawals a year ahead, alongside the actuals."""
    bank = Bank.open(spark, tables_dir)
    year = bank.calendar.last_day.year
    return cash_forecast.cash_demand_forecast(
        bank.postings, bank.keyed("account"), year
    )


def transaction_anomaly_scores(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every posting for anomalies in amount, timing, channel and counterparty."""
    observations = materialize(
        anomalies.extract_observations(Bank.open(spark, tables_dir).postings), "ledger"
    )
    baselines = anomalies.fit_baselines(
        Warehouse.open(spark, warehouse_dir), observations
    )
    return anomalies.score_anomalies(observations, baselines)
