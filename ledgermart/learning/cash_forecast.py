"""Forecast each district's monthly cash demand one year ahead.

A single district's history is too noisy to estimate trend or seasonality, so both are fitted on
bank-wide totals. The forecast is then allocated top-down by each district's historical share. The
full history is used, with recent months weighted more heavily.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.analytics.districts import get_account_districts
from ledgermart.functions.dates import month_number
from ledgermart.functions.measures import coalesce_zero, total
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.ledger import is_cash_payout, is_debit

# When fitting, monthly demand is capped at this multiple of the district's median for the year.
_OUTLIER_FACTOR = 4
# Monthly decay factor for the weights used to estimate a district's share.
_RECENCY_DECAY = 0.85
# Monthly decay factor for the weights used to estimate bank-wide growth and seasonality.
_CURVE_RECENCY_DECAY = 0.96
# Damping factor applied to growth for each month of the forecast horizon.
_GROWTH_DAMPING = 0.97


def cash_demand_forecast(
    postings: DataFrame, accounts: DataFrame, year: int
) -> DataFrame:
    """Return actual and forecast demand for each month of ``year``, fitting on earlier years."""
    start = F.lit(date(year, 1, 1))
    # Month offsets are relative to the start of the forecast, so historical months are negative.
    month = F.col("month")
    amount = F.col("actual").cast("double")
    month_offset = (
        month_number(F.col("transaction_date")) - month_number(start)
    ).alias("month")
    demand = checkpoint(
        postings.filter(is_debit() & is_cash_payout())
        .groupBy("account_id", month_offset)
        .agg(F.sum("amount").alias("amount"))
        .join(get_account_districts(accounts).dropna(), "account_id")
        .groupBy("district_id", "month")
        .agg(total("amount").alias("actual"))
    )

    yearly_median = F.median(amount).over(
        Window.partitionBy("district_id", F.floor(month / 12))
    )
    clipped = F.floor(
        F.greatest(F.least(amount, _OUTLIER_FACTOR * yearly_median), F.lit(0))
    )
    history = demand.filter(month < 0).withColumn("tamed", clipped)
    totals = dict(history.groupBy("month").sum("tamed").collect())
    # Pad the series to whole years, with a minimum of two to estimate year-over-year growth.
    months = np.arange(min([-24, *totals]) // 12 * 12, 0)
    fitted, forecast = fit_seasonal_trend(
        np.array([totals.get(n, 0) for n in months], float)
    )

    weighted_total = float(fitted @ _RECENCY_DECAY**-months) or 1.0
    weighted = F.col("tamed") * F.pow(_RECENCY_DECAY, -month)
    shares = history.groupBy("district_id").agg(
        (F.sum(weighted) / weighted_total).alias("share")
    )
    grid = shares.select(
        "*", F.posexplode(F.lit(forecast.tolist())).alias("month", "curve")
    )
    return grid.join(demand, ["district_id", "month"], "left").select(
        "district_id",
        F.add_months(start, month).alias("month_start_date"),
        coalesce_zero("actual").alias("actual"),
        F.round(F.col("share") * F.col("curve"), 2).alias("forecast"),
    )


def fit_seasonal_trend(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a trend with multiplicative seasonality to whole years of monthly totals.

    Returns the fitted values and a twelve-month forecast. Growth, level and seasonality use
    weighted medians for robustness to outliers. If activity is too sparse to give a positive
    level, the trend falls back to the weighted mean of the history.
    """
    months = np.arange(1 - len(totals), 1)
    weights = _CURVE_RECENCY_DECAY**-months
    growth = _weighted_median(totals[12:] - totals[:-12], weights[12:]) / 12
    level = _weighted_median(totals - growth * months, _RECENCY_DECAY**-months)
    if level <= 0:
        growth = 0
        level = np.average(totals, weights=_RECENCY_DECAY**-months)
    trend = np.maximum(level + growth * months, 0)
    valid_mask = (trend > 0) & (totals > 0)
    ratios = np.divide(totals, trend, out=np.ones_like(totals), where=valid_mask)
    seasonality = np.array(
        [_weighted_median(ratios[n::12], weights[n::12]) for n in range(12)]
    )
    future_trend = np.maximum(
        level + growth * np.cumsum(_GROWTH_DAMPING ** np.arange(1, 13)), 0
    )
    return trend * np.tile(seasonality, len(totals) // 12), future_trend * seasonality


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    midpoints = np.cumsum(weights[order]) - weights[order] / 2
    return np.interp(weights.sum() / 2, midpoints, values[order])
