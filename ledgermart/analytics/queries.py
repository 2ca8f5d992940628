"""Analytics queries over a directory of the bank's tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.analytics import (
    accounts,
    balances,
    districts,
    estimates,
    flows,
    monitoring,
    networks,
    payments,
)
from ledgermart.bank import Bank
from ledgermart.marts.dimensions import dim_account_history
from ledgermart.marts.reporting import Star
from ledgermart.marts.snapshots import monthly_balance_snapshot
from ledgermart.marts.star import Models
from ledgermart.sources.warehouse import MARTS, Warehouse


def _load_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Bank.open(spark, tables_dir).postings


def net_flow_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the total transaction count and net flow, including undated transactions."""
    return flows.net_flow_total(Star.open(spark, tables_dir))


def net_flow_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the transaction count and net flow per year."""
    return flows.net_flow_by_year(Star.open(spark, tables_dir))


def net_flow_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the transaction count and net flow per day, including days with no transactions."""
    return flows.net_flow_by_day(Star.open(spark, tables_dir))


def net_flow_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up net flow by region, district and year, with subtotals and a grand total."""
    return flows.net_flow_rollup(Star.open(spark, tables_dir))


def monthly_flow_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down monthly flow by channel and purpose, including weekend activity."""
    return flows.monthly_flow_by_profile(Star.open(spark, tables_dir))


def district_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly net flow per district, with year-to-date, trailing and prior-year values."""
    calendar = Bank.open(spark, tables_dir).calendar
    return flows.district_monthly_trend(Star.open(spark, tables_dir), calendar)


def net_flow_by_branch_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute net flow by each account's branch district as of the transaction date."""
    bank = Bank.open(spark, tables_dir)
    history = dim_account_history(bank.keyed("account"), bank.messages("account"))
    return districts.net_flow_as_of(bank.postings, history)


def district_quarter_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute deposit balances per district and quarter."""
    bank = Bank.open(spark, tables_dir)
    snapshot = monthly_balance_snapshot(bank.postings, bank.calendar)
    return districts.quarterly_balances(snapshot, bank.keyed("account"))


def district_drill_across(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill across transactions, loans and cards by district and year."""
    bank = Bank.open(spark, tables_dir)
    return districts.drill_across(
        districts=bank.keyed("district"),
        accounts=bank.keyed("account"),
        postings=bank.postings,
        loans=bank.keyed("loan"),
        cards=bank.keyed("card"),
        rights=bank.keyed("disp"),
        calendar=bank.calendar,
    )


def top_accounts_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten accounts by turnover for each district and year."""
    bank = Bank.open(spark, tables_dir)
    return districts.top_accounts(bank.postings, bank.keyed("account"))


def district_indicator_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate district demographic indicators with the average balance per district."""
    bank = Bank.open(spark, tables_dir)
    dim_district = Models(bank, keyed=True)["dim_district"]
    return districts.indicator_correlation(
        dim_district, bank.keyed("account"), bank.postings
    )


def average_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the time-weighted balance per account and month, used to calculate interest."""
    bank = Bank.open(spark, tables_dir)
    return balances.average_daily_balance(bank.postings, calendar=bank.calendar)


def overdraft_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of consecutive days in which an account was overdrawn."""
    bank = Bank.open(spark, tables_dir)
    return balances.overdraft_episodes(bank.postings, calendar=bank.calendar)


def dormant_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find periods of more than 180 days with no customer activity on an account."""
    bank = Bank.open(spark, tables_dir)
    return balances.dormant_periods(bank.postings, calendar=bank.calendar)


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one wide row per account with its activity, spending by purpose and main payee."""
    bank = Bank.open(spark, tables_dir)
    return accounts.account_summary(bank.keyed("account"), bank.postings)


def account_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute account retention for cohorts grouped by opening quarter."""
    bank = Bank.open(spark, tables_dir)
    return accounts.cohort_activity(bank.keyed("account"), bank.postings, bank.calendar)


def loan_repayment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each loan's instalment schedule against the payments in the ledger."""
    bank = Bank.open(spark, tables_dir)
    return payments.loan_repayment_status(
        bank.keyed("loan"), bank.postings, bank.calendar
    )


def standing_order_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each standing order to its executed transfers and flag lapsed orders."""
    bank = Bank.open(spark, tables_dir)
    return payments.standing_order_execution(
        bank.keyed("order"), bank.postings, bank.calendar
    )


def recurring_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find payments with one counterparty in six consecutive months, such as salaries or bills."""
    return payments.recurring_payments(_load_postings(spark, tables_dir))


def partner_bank_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily inflows and outflows per partner bank, with the running net position."""
    return payments.partner_bank_settlement(_load_postings(spark, tables_dir))


def double_payment_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find suspected duplicate transfers with different ids, which key uniqueness tests miss."""
    return monitoring.suspected_duplicate_payments(_load_postings(spark, tables_dir))


def rolling_cash_withdrawals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum cash withdrawals per account over rolling 7-day and 30-day windows."""
    return monitoring.rolling_cash_withdrawals(_load_postings(spark, tables_dir))


def pass_through_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find large credits that are mostly transferred to another bank within days."""
    return monitoring.pass_through_payments(_load_postings(spark, tables_dir))


def unusual_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find amounts that are high outliers for their account and transaction type."""
    return monitoring.unusual_amounts(_load_postings(spark, tables_dir))


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministically sample 100 transactions per year and operation, with sampling weights."""
    return monitoring.audit_sample(_load_postings(spark, tables_dir))


def account_holder_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared holders."""
    return networks.holder_groups(Bank.open(spark, tables_dir).keyed("disp"))


def counterparty_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts connected through shared private counterparties."""
    return networks.counterparty_clusters(_load_postings(spark, tables_dir))


def troubled_loan_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accounts within four hops of a troubled loan."""
    bank = Bank.open(spark, tables_dir)
    return networks.troubled_loan_exposure(bank.keyed("loan"), bank.postings)


def payment_network_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank accounts and counterparties by flow-weighted centrality in the payment network."""
    return networks.payment_network_rank(_load_postings(spark, tables_dir))


def approx_active_counterparties(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate active account and counterparty counts."""
    sketches = estimates.monthly_sketches(_load_postings(spark, tables_dir))
    stored = Warehouse.open(spark, warehouse_dir).store(
        MARTS, "monthly_activity_sketch", sketches
    )
    return estimates.active_parties(stored)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate amount quantiles per year, direction and channel."""
    return estimates.amount_quantiles(_load_postings(spark, tables_dir))


def approx_frequent_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find counterparties that appear in approximately 0.5% or more of all transfers."""
    return estimates.frequent_counterparties(_load_postings(spark, tables_dir))
