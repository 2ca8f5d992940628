"""Account activity reports. ``accounts`` must have one row per id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.dates import month_number, integer_divide
from ledgermart.functions.measures import total
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.projection import block_filter_pushdown
from ledgermart.staging import codes, ledger


def account_summary(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per account with its activity, spending by purpose and main payee."""
    purpose = F.col("k_symbol_code")
    is_debit = ledger.is_debit()
    filters = {
        "credits": ledger.is_credit(),
        "debits": is_debit,
        "household_paid": is_debit & (purpose == codes.HOUSEHOLD),
        "insurance_paid": is_debit & (purpose == codes.INSURANCE),
        "loan_paid": is_debit & (purpose == codes.LOAN_INSTALMENT),
    }
    partner = F.when(ledger.has_counterparty(), F.struct(*ledger.COUNTERPARTY))
    partner_totals = postings.groupBy("account_id", partner.alias("partner")).agg(
        F.count("*").alias("transactions"),
        *[
            F.sum(F.when(cond, F.col("amount"))).alias(name)
            for name, cond in filters.items()
        ],
        F.min("transaction_date").alias("first_date"),
        F.max(F.struct(*ledger.LEDGER_ORDER)).alias("last"),
    )
    is_payee = F.col("partner").isNotNull() & F.col("debits").isNotNull()
    main_payee = F.min(F.when(is_payee, F.struct(-F.col("debits"), "partner")))[
        "partner"
    ]
    account_totals = partner_totals.groupBy("account_id").agg(
        F.sum("transactions").alias("transactions"),
        *[total(name).alias(name) for name in filters],
        F.count("partner").alias("counterparties"),
        F.min("first_date").alias("first_date"),
        F.max("last")["transaction_date"].alias("last_date"),
        F.max("last")["balance_after"].alias("final_balance"),
        main_payee["partner_bank_code"].alias("main_payee_bank"),
        main_payee["partner_account"].alias("main_payee_account"),
    )
    summary = accounts.select("account_id").join(account_totals, "account_id", "left")
    return summary.fillna(0, ["transactions", *filters, "counterparties"])


def cohort_activity(
    accounts: DataFrame, postings: DataFrame, calendar: Calendar = ledger.CALENDAR
) -> DataFrame:
    """Group accounts into cohorts by opening quarter and count active accounts per quarter."""

    def quarters_since(day: Column) -> Column:
        return integer_divide(
            month_number(day) - month_number(F.col("cohort_start")), 3
        ).cast("int")

    open_date = F.col("account_open_date")
    account_cohorts = (
        block_filter_pushdown(accounts, "account_open_date")
        .filter(calendar.covers(open_date))
        .select("account_id", F.trunc(open_date, "quarter").alias("cohort_start"))
    )
    quarter = F.trunc("transaction_date", "quarter").alias("quarter")
    quarterly_activity = postings.groupBy("account_id", quarter).agg(
        F.bool_or(ledger.is_customer_activity()).alias("is_active"),
        F.sum("signed_amount").alias("net_flow"),
    )
    cohort_metrics = (
        quarterly_activity.join(account_cohorts, "account_id")
        .groupBy(
            "cohort_start", quarters_since(F.col("quarter")).alias("quarters_since")
        )
        .agg(
            F.count_if("is_active").alias("active_accounts"),
            total("net_flow").alias("net_flow"),
        )
    )
    cohorts = account_cohorts.groupBy("cohort_start").agg(
        F.count("*").alias("cohort_accounts")
    )
    quarter_offsets = F.sequence(F.lit(0), quarters_since(F.lit(calendar.last_day)))
    spine = cohorts.withColumn("quarters_since", F.explode(quarter_offsets))
    return spine.join(
        cohort_metrics, ["cohort_start", "quarters_since"], "left"
    ).fillna(0)
