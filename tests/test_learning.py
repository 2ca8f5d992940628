"""Tests for the ML models: holdout accuracy, absence of temporal leakage, and reproducibility."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from ledgermart.catalog import QUERIES
from ledgermart.sources.tables import RAW_COLUMNS
from ledgermart.staging.codes import OUTGOING_TRANSFER, PAYMENT_PURPOSES
from tests import banks
from tests.support import (
    new_session,
    collect_sorted_rows,
    get_sample_dir,
    fetch_sql_rows,
)

MODELS = [
    "loan_default_model",
    "payment_purpose_model",
    "account_segments",
    "cash_demand_forecast",
    "transaction_anomaly_scores",
]


def replace_1998_values(tables, name, column, replacements):
    """Return ``tables`` with ``replacements`` applied to one column of the rows dated 1998.

    Rows with duplicate IDs are left unchanged.
    """
    col_idx = RAW_COLUMNS[name].index(column)
    date_idx = RAW_COLUMNS[name].index("date")
    id_counts = Counter(row[0] for row in tables[f"raw_{name}"])

    def replace_value(row):
        if (row[date_idx] or "").startswith("98") and id_counts[row[0]] == 1:
            return (
                *row[:col_idx],
                replacements.get(row[col_idx], row[col_idx]),
                *row[col_idx + 1 :],
            )
        return row

    return tables | {f"raw_{name}": list(map(replace_value, tables[f"raw_{name}"]))}


@pytest.mark.parametrize("name", MODELS)
def test_model_handles_dirty_data_and_is_independent_of_partitioning(
    spark, odd_dir, name
):
    result = collect_sorted_rows(QUERIES[name](spark, odd_dir))
    assert result and all(v is not None and v == v for row in result for v in row)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    assert (
        collect_sorted_rows(
            QUERIES[name](new_session(spark, no_coalesce_conf), odd_dir)
        )
        == result
    )


@pytest.mark.parametrize("name", MODELS)
def test_model_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "outcome", "table", "column", "changes"),
    [
        (
            "loan_default_model",
            "is_troubled",
            "loan",
            "status",
            {"A": "D", "C": "B", "D": "C"},
        ),
        (
            "payment_purpose_model",
            "k_symbol_code",
            "trans",
            "k_symbol",
            {"UVER": "SIPO"},
        ),
        ("cash_demand_forecast", "actual", "trans", "amount", {"100": "9000"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, write_bank, name, outcome, table, column, changes
):
    changed_dir = write_bank(
        replace_1998_values(banks.make_dirty_bank(seed=1), table, column, changes)
    )
    before_df, after_df = (
        QUERIES[name](spark, tables_dir) for tables_dir in (odd_dir, changed_dir)
    )
    assert collect_sorted_rows(before_df) != collect_sorted_rows(after_df)
    assert collect_sorted_rows(before_df.drop(outcome)) == collect_sorted_rows(
        after_df.drop(outcome)
    )


def test_troubled_loans_get_higher_risk_scores(spark, warehouse):
    predictions = QUERIES["loan_default_model"](
        spark, get_sample_dir("sf0.1"), warehouse.root
    ).collect()
    troubled_scores = np.array([row.risk for row in predictions if row.is_troubled])
    performing_scores = np.array(
        [row.risk for row in predictions if not row.is_troubled]
    )
    area_under_roc = (
        1 + np.sign(np.subtract.outer(troubled_scores, performing_scores)).mean()
    ) / 2
    assert area_under_roc >= 0.75
    assert Path(warehouse.path("models", "loan_risk")).is_dir()


def test_purpose_model_error_is_at_most_half_of_majority_baseline(spark):
    tables_dir = get_sample_dir("sf0.01")
    postings = fetch_sql_rows(
        "postings", tables_dir, "operation_code, transaction_date, k_symbol_code"
    )
    ((majority_class, _),) = Counter(
        purpose
        for operation, day, purpose in postings
        if operation == OUTGOING_TRANSFER
        and day.year < 1998
        and purpose in PAYMENT_PURPOSES
    ).most_common(1)
    predictions = QUERIES["payment_purpose_model"](spark, tables_dir).collect()
    holdout_rows = [row for row in predictions if row.k_symbol_code in PAYMENT_PURPOSES]
    error_count = sum(row.predicted_code != row.k_symbol_code for row in holdout_rows)
    assert 2 * error_count <= sum(
        row.k_symbol_code != majority_class for row in holdout_rows
    )
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_segments_form_compact_clusters(spark):
    accounts = QUERIES["account_segments"](spark, get_sample_dir("sf0.01")).collect()
    features = np.array(
        [[math.log1p(row[1]), math.log1p(row[2]), *row[3:5]] for row in accounts]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in accounts])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


def test_forecast_includes_earliest_months_and_low_activity_districts(
    spark, write_bank
):
    def run_forecast(first_amount):
        withdrawal = {"type": "VYDAJ", "operation": "VYBER"}
        days = [
            year * 10_000 + month * 100 + 1
            for year in range(93, 98)
            for month in range(1, 13)
        ]
        trans_rows = [banks.make_trans_row(day, date=day, **withdrawal) for day in days]
        trans_rows.append(
            banks.make_trans_row(
                1, account_id=2, date=930102, amount=first_amount, **withdrawal
            )
        )
        account_rows = [
            banks.make_account_row(1),
            banks.make_account_row(2, district_id=2),
        ]
        tables_dir = write_bank({"raw_trans": trans_rows, "raw_account": account_rows})
        return (
            QUERIES["cash_demand_forecast"](spark, tables_dir)
            .filter("district_id = 2")
            .first()
        )

    assert 0 < run_forecast(1_000_000).forecast < run_forecast(2_000_000).forecast


def test_injected_anomalies_rank_highest_with_expected_reason(spark, write_bank):
    transfer = {
        "type": "VYDAJ",
        "operation": OUTGOING_TRANSFER,
        "bank": "AB",
        "account": 12,
    }
    days = [
        year * 10_000 + month * 100 + 3
        for year in range(93, 99)
        for month in range(1, 13)
    ]
    trans_rows = [
        banks.make_trans_row(day, date=day, amount=500 + day % 7, **transfer)
        for day in days
    ]
    anomalies = {
        "amount": {"amount": 90_000},
        "timing": {"date": 950622},
        "channel": {"operation": "VYBER KARTOU", "bank": None},
        "counterparty": {"account": 99},
    }
    baseline = transfer | {"date": 950603, "amount": 500}
    trans_rows += [
        banks.make_trans_row(n, **baseline | overrides)
        for n, overrides in enumerate(anomalies.values())
    ]
    scores_df = QUERIES["transaction_anomaly_scores"](
        spark, write_bank({"raw_trans": trans_rows})
    )
    top_df = scores_df.orderBy("anomaly_score", ascending=False).limit(len(anomalies))
    assert collect_sorted_rows(top_df.select("transaction_id", "main_reason")) == list(
        enumerate(anomalies)
    )
