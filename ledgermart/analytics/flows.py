"""Net flow reports on the star schema, by period, location and transaction type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.dates import month_key, month_starts, integer_divide
from ledgermart.functions.measures import (
    MONEY_TOTAL_TYPE,
    coalesce_zero,
    ratio,
    total,
    sum_or_zero,
)
from ledgermart.marts.reporting import Star
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.joins import star_join
from ledgermart.staging.ledger import CALENDAR

_DATE_KEY = "transaction_date_key"
_BRANCH_KEY = "branch_district_key"
_PROFILE_KEY = "transaction_profile_key"


def _flow_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the transaction count and net flow subtotals."""
    return [
        coalesce_zero(F.sum("transactions"), "bigint").alias("transactions"),
        total("net_flow").alias("net_flow"),
    ]


def _daily_subtotals(star: Star, *grain: str) -> DataFrame:
    """Join daily subtotals to the date dimension. Facts without a date are excluded."""
    subtotals = star.subtotals(_DATE_KEY, *grain)
    return star_join(subtotals, star.marts["dim_date"], _DATE_KEY, "date_key")


def net_flow_total(star: Star) -> DataFrame:
    """Return one row with the total transaction count and net flow, including undated facts."""
    return star.subtotals().agg(*_flow_aggregates())


def net_flow_by_year(star: Star) -> DataFrame:
    """Return transaction count and net flow per year, ascending. Undated facts are excluded."""
    return (
        _daily_subtotals(star).groupBy("year").agg(*_flow_aggregates()).orderBy("year")
    )


def net_flow_by_day(star: Star) -> DataFrame:
    """Return every date dimension row with its transaction count and net flow, defaulting to 0."""
    totals = (
        star.subtotals(_DATE_KEY)
        .groupBy(F.col(_DATE_KEY).alias("date_key"))
        .agg(*_flow_aggregates())
    )
    daily_flows = star.marts["dim_date"].join(totals, "date_key", "left")
    return daily_flows.fillna(0, ["transactions", "net_flow"])


def net_flow_rollup(star: Star) -> DataFrame:
    """Roll up net flow by region, district and year; ``grain`` identifies the aggregation level."""
    subtotals = star.account_subtotals(
        integer_divide(F.col(_DATE_KEY), 10_000).cast("int").alias("year")
    )
    dated_subtotals = subtotals.dropna(subset="year")
    enriched = star_join(
        dated_subtotals, star.marts["dim_district"], _BRANCH_KEY, "district_key"
    )
    grain = F.lit(["year", "district", "region", "total"])[F.bit_count(F.grouping_id())]
    rollup = enriched.rollup("region", "district_id", "year").agg(
        grain.alias("grain"),
        F.sum("transactions").alias("transactions"),
        F.count_distinct("account_key").alias("accounts"),
        total("net_flow").alias("net_flow"),
    )
    return rollup.select("grain", *rollup.drop("grain").columns)


def monthly_flow_by_profile(star: Star) -> DataFrame:
    """Break down monthly flow by direction, channel and purpose, with shares and weekend counts."""
    profiles = star.marts["dim_transaction_profile"]
    weekend_transactions = F.when(F.col("is_weekend"), F.col("transactions")).otherwise(
        0
    )
    profile_totals = (
        star_join(
            _daily_subtotals(star, _PROFILE_KEY), profiles, _PROFILE_KEY, _PROFILE_KEY
        )
        .groupBy("month_start_date", "direction", "operation_name", "k_symbol_name")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum(weekend_transactions).alias("weekend_transactions"),
            sum_or_zero("amount").alias("amount"),
        )
    )
    direction_total = F.sum("amount").over(
        Window.partitionBy("month_start_date", "direction")
    )
    return profile_totals.withColumn(
        "amount_share", ratio(F.col("amount"), direction_total)
    )


def district_monthly_trend(star: Star, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return year-to-date, trailing and prior-year net flow for every district and month."""
    month_col = "month_start_date"
    all_months = month_starts(F.lit(calendar.first_day), F.lit(calendar.last_day))
    spine = (
        star.marts["dim_district"]
        .select("district_id", F.col("district_key").alias(_BRANCH_KEY))
        .dropna()
        .distinct()
        .withColumn(month_col, F.explode(all_months))
        .withColumn("month_key", month_key(F.col(month_col)))
    )
    grain = [_BRANCH_KEY, "month_key"]
    subtotals = star.account_subtotals(
        integer_divide(F.col(_DATE_KEY), 100).alias("month_key")
    )
    flows = spine.join(
        subtotals.groupBy(grain).agg(*_flow_aggregates()), grain, "left"
    ).fillna(0)

    window = Window.partitionBy("district_id").orderBy(month_col)
    ytd_window = Window.partitionBy("district_id", F.year(month_col)).orderBy(month_col)
    net_flow = F.sum("net_flow")
    return flows.select(
        "district_id",
        month_col,
        "transactions",
        "net_flow",
        net_flow.over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("year_to_date_flow"),
        net_flow.over(window.rowsBetween(-2, 0))
        .cast(MONEY_TOTAL_TYPE)
        .alias("trailing_3_month_flow"),
        F.lag("net_flow", 12).over(window).alias("previous_year_flow"),
    )
