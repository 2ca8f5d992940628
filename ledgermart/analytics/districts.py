"""Reports by branch district. ``accounts`` and the other entities must have one row per id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.dates import utc_day
from ledgermart.functions.measures import MONEY_TOTAL_TYPE, ratio, total, sum_or_zero
from ledgermart.marts.facts import with_loan_outcome
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.duplicates import latest_per_key
from ledgermart.operators.joins import as_of_join
from ledgermart.operators.projection import union_all
from ledgermart.operators.sequences import top_n_per_group
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.tables import create_small_table
from ledgermart.staging.ledger import CALENDAR, closing_balance

# Demographic columns of the district dimension.
INDICATORS = (
    "urban_ratio_pct",
    "average_salary",
    "unemployment_rate_1995",
    "entrepreneurs_per_1000",
    "crimes_per_1000_1996",
)


def get_account_districts(accounts: DataFrame) -> DataFrame:
    """Select ``(account_id, district_id)`` from staged accounts."""
    return accounts.select(
        "account_id", F.col("branch_district_id").alias("district_id")
    )


def quarterly_balances(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate deposits by district and quarter.

    Balances are semi-additive: they can be summed across accounts, but not across time.
    """
    month = F.col("month_start_date")
    quarter_end_balance = F.when(F.month(month) % 3 == 0, F.col("closing_balance"))
    return (
        snapshot.join(get_account_districts(accounts), "account_id", "left")
        .groupBy(
            "district_id",
            F.year(month).alias("year"),
            F.quarter(month).alias("quarter"),
        )
        .agg(
            F.count(quarter_end_balance).alias("accounts"),
            F.count_if(quarter_end_balance < 0).alias("overdrawn_accounts"),
            total(quarter_end_balance).alias("closing_balance"),
            F.round(F.sum("closing_balance") / 3, 2)
            .cast(MONEY_TOTAL_TYPE)
            .alias("average_balance"),
            total(F.col("credits") - F.col("debits")).alias("net_flow"),
        )
    )


def top_accounts(postings: DataFrame, accounts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` accounts by turnover per district and year, with their share of it."""
    yearly_totals = postings.groupBy(
        "account_id", F.year("transaction_date").alias("year")
    ).agg(F.count("*").alias("transactions"), total(F.abs("amount")).alias("turnover"))
    turnover = checkpoint(
        yearly_totals.join(get_account_districts(accounts).dropna(), "account_id")
    )
    group_keys = ["district_id", "year"]
    district_totals = turnover.groupBy(group_keys).agg(F.sum("turnover").alias("whole"))
    ranked = top_n_per_group(
        turnover, group_keys, [F.desc("turnover"), "account_id"], n, "rank_no"
    )
    return ranked.join(district_totals, group_keys).select(
        *group_keys,
        "rank_no",
        "account_id",
        "transactions",
        "turnover",
        ratio(F.col("turnover"), F.col("whole")).alias("turnover_share"),
    )


def drill_across(
    districts: DataFrame,
    accounts: DataFrame,
    postings: DataFrame,
    loans: DataFrame,
    cards: DataFrame,
    rights: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Aggregate transactions, loans and cards by district and year.

    Each fact table is aggregated separately and the results are unioned to avoid join fan-out.
    """

    def agg_by_year(
        df: DataFrame, key_col: str, date_col: str, **measures: Column
    ) -> DataFrame:
        grouped = df.groupBy(key_col, F.year(date_col).alias("year"))
        return grouped.agg(*[measure.alias(name) for name, measure in measures.items()])

    row_count = F.count("*")
    flow_measures = {"transactions": row_count, "net_flow": total("signed_amount")}
    loan_measures = {
        "loans": row_count,
        "loan_amount": total("amount"),
        "troubled_loans": F.count_if("is_troubled"),
    }
    card_counts = agg_by_year(cards, "disp_id", "issued_date", cards=row_count)
    activity = union_all(
        [
            agg_by_year(postings, "account_id", "transaction_date", **flow_measures),
            agg_by_year(
                with_loan_outcome(loans), "account_id", "loan_date", **loan_measures
            ),
            card_counts.join(rights, "disp_id").select("account_id", "year", "cards"),
        ]
    )
    grain = ["district_id", "year"]
    sums = [
        F.sum(name).alias(name) for name in (*flow_measures, *loan_measures, "cards")
    ]
    totals = (
        activity.join(get_account_districts(accounts), "account_id")
        .groupBy(grain)
        .agg(*sums)
    )

    years = F.sequence(F.lit(calendar.first_day.year), F.lit(calendar.last_day.year))
    spine = districts.select(
        "district_id", "population", F.explode(years).alias("year")
    )
    net_flow_per_1000 = 1000 * ratio(F.col("net_flow"), F.col("population"))
    report = spine.join(totals, grain, "left").fillna(0)
    return report.withColumn("net_flow_per_1000", net_flow_per_1000).drop("population")


def indicator_correlation(
    dim_district: DataFrame, accounts: DataFrame, postings: DataFrame
) -> DataFrame:
    """Regress districts' mean final balance on each indicator; return correlation and slope."""
    balances = postings.groupBy("account_id").agg(closing_balance().alias("balance"))
    avg_balance = (F.sum("balance") / F.count("*")).cast("double")
    grouped = balances.join(get_account_districts(accounts), "account_id").groupBy(
        "district_id"
    )
    indicator_cols = [F.col(name).cast("double").alias(name) for name in INDICATORS]
    observations = (
        grouped.agg(avg_balance.alias("y"))
        .join(dim_district, "district_id")
        .unpivot("y", indicator_cols, "indicator", "x")
        .dropna()
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    covariance = F.when(has_variance, F.covar_pop("x", "y"))
    regression_stats = observations.groupBy("indicator").agg(
        F.count("*").alias("districts"),
        ratio(covariance, F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"),
        ratio(covariance, F.var_pop("x")).alias("slope"),
    )
    all_indicators = create_small_table(
        postings.sparkSession, zip(INDICATORS), "indicator string"
    )
    return all_indicators.join(regression_stats, "indicator", "left").fillna(
        0, "districts"
    )


def net_flow_as_of(postings: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate net flow by year and the account's branch district as of the start of each day.

    ``moved_transactions`` counts postings whose as-of district differs from the current one.
    """
    date_col = "transaction_date"
    district = "branch_district_id"
    daily_totals = postings.groupBy("account_id", date_col).agg(
        F.count("*").alias("transactions"), F.sum("signed_amount").alias("net_flow")
    )
    effective_date = F.date_add(
        utc_day(F.col("valid_from") - F.expr("interval 1 microsecond")), 1
    )
    versions = history.select(
        "account_id",
        F.coalesce(effective_date, F.expr("date '0001-01-01'")).alias(date_col),
        "version_no",
        district,
    )
    effective_versions = latest_per_key(
        versions, ["account_id", date_col], ["version_no"]
    )
    current = history.filter("is_current").select(
        "account_id", F.col(district).alias("current")
    )
    moved = F.when(F.col(district).eqNullSafe(F.col("current")), 0).otherwise(
        F.col("transactions")
    )
    return (
        as_of_join(daily_totals, effective_versions, ["account_id"], date_col)
        .join(current, "account_id", "left")
        .groupBy(F.year(date_col).alias("year"), district)
        .agg(
            F.sum("transactions").alias("transactions"),
            sum_or_zero("net_flow").alias("net_flow"),
            F.sum(moved).alias("moved_transactions"),
        )
    )
