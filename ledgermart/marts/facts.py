"""Transaction, loan and card fact tables. Unmatched lookups yield null keys and never drop rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.keys import surrogate_key
from ledgermart.functions.measures import coalesce_zero, ratio
from ledgermart.marts.dimensions import PROFILE_CODES, with_district_key
from ledgermart.operators.broadcasts import fits_broadcast, with_paged_value
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.duplicates import find_duplicate_keys
from ledgermart.operators.joins import as_of_join, lookup_join, prefilter, salted_join
from ledgermart.sources.scratch import checkpoint, materialize
from ledgermart.staging.codes import (
    GOOD_LOAN_STATUSES,
    TROUBLED_LOAN_STATUSES,
    CodeBook,
)
from ledgermart.staging.ledger import CALENDAR, COUNTERPARTY, daily_balances

# Maps each transaction fact foreign key to the dimension and key column it references.
FOREIGN_KEYS = {
    "transaction_date_key": ("dim_date", "date_key"),
    "account_key": ("dim_account", "account_key"),
    "branch_district_key": ("dim_district", "district_key"),
    "transaction_profile_key": ("dim_transaction_profile", "transaction_profile_key"),
}

# Foreign keys resolved through the account lookup.
ACCOUNT_KEYS = ("account_key", "branch_district_key")

# The amounts are additive; balance_after is semi-additive and must never be summed over time.
MEASURES = ("amount", "signed_amount", "balance_after")

# Columns that must be populated for a fact row to be usable in analysis.
REQUIRED_FACT_COLUMNS = ("transaction_id", *FOREIGN_KEYS, "signed_amount")

# Column holding the number of identical transaction fact rows that a row represents.
ROW_MULTIPLICITY = "copies"


def build_account_key_lookup(accounts: DataFrame, dim_district: DataFrame) -> DataFrame:
    """Return ``ACCOUNT_KEYS`` and ``ROW_MULTIPLICITY`` for each staged account and branch.

    The account key and branch are looked up independently, and each match fans out. An account
    staged twice therefore has a multiplicity of four, which the key and row count tests report.
    Resolving both lookups per account means the ledger needs only one join.
    """
    branches = dim_district.groupBy(
        F.col("district_id").alias("branch_district_id"),
        F.col("district_key").alias("branch_district_key"),
    ).agg(F.count("*").alias("district_rows"))
    match_counts = (
        accounts.join(branches, "branch_district_id", "left")
        .groupBy("account_id", "branch_district_key")
        .agg(
            F.count("account_id").alias("listings"),
            F.max("district_rows").alias("district_rows"),
        )
        .filter(F.col("listings") > 0)
    )
    # After aggregation, each window partition is bounded by the number of districts.
    account_row_count = F.sum("listings").over(Window.partitionBy("account_id"))
    multiplicity = (
        account_row_count * F.col("listings") * F.coalesce("district_rows", F.lit(1))
    )
    key = surrogate_key("account_id").alias("account_key")
    return match_counts.select(
        "account_id", key, "branch_district_key", multiplicity.alias(ROW_MULTIPLICITY)
    )


def build_unique_account_key_lookup(
    accounts: DataFrame, dim_district: DataFrame
) -> DataFrame:
    """Return one row of keys per account. Assumes unique ids, so omits ``ROW_MULTIPLICITY``."""
    return checkpoint(
        with_district_key(accounts, dim_district, "branch").select(
            "account_id",
            surrogate_key("account_id").alias("account_key"),
            "branch_district_key",
        )
    )


def build_facts_without_account_keys(
    transactions: DataFrame,
    codes: CodeBook,
    keep: Sequence[str] = (),
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build fact rows from transaction columns alone, omitting ``ACCOUNT_KEYS``."""
    return codes.with_signed_amount(transactions).select(
        *dict.fromkeys([*keep, "account_id"]),
        "transaction_id",
        calendar.key(F.col("transaction_date")).alias("transaction_date_key"),
        surrogate_key(*PROFILE_CODES.values()).alias("transaction_profile_key"),
        *COUNTERPARTY,
        *MEASURES,
    )


def fact_transaction(
    transactions: DataFrame,
    account_keys: DataFrame,
    codes: CodeBook,
    keep: Sequence[str] = (),
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build fact rows from a batch or stream of staged transactions, with ``keep`` columns first.

    The ledger is read once and joined once. Rows are exploded after the join, so the fan-out from
    a heavily duplicated account is distributed across the same partitions as its transactions.
    """
    base_facts = build_facts_without_account_keys(transactions, codes, keep, calendar)
    if fits_broadcast(account_keys):
        joined = base_facts.join(F.broadcast(account_keys), "account_id", "left")
    elif (joined := _with_packed_account_keys(base_facts, account_keys)) is None:
        joined = salted_join(base_facts, account_keys, ["account_id"])
    if ROW_MULTIPLICITY in account_keys.columns:
        copy_numbers = F.sequence(F.lit(1), F.coalesce(ROW_MULTIPLICITY, F.lit(1)))
        joined = joined.withColumn("copy_no", F.explode(copy_numbers))
    return joined.select(
        *keep, "transaction_id", *FOREIGN_KEYS, *COUNTERPARTY, *MEASURES
    )


def _with_packed_account_keys(
    df: DataFrame, account_keys: DataFrame
) -> DataFrame | None:
    """Join a large account lookup without shuffling ``df``, or return None if not possible.

    Only a numeric branch index is broadcast per account; ``account_key`` is derived from the id.
    """
    if (
        df.isStreaming
        or not find_duplicate_keys(account_keys, ["account_id"]).isEmpty()
    ):
        return None
    branch_columns = account_keys.drop("account_id", "account_key").columns
    accounts = account_keys.select(
        "account_id", F.struct(*branch_columns).alias("_branch")
    )
    distinct_branches = accounts.select("_branch").distinct()
    branches = materialize(
        distinct_branches.withColumn("_no", F.monotonically_increasing_id()), "branches"
    )
    indexed_accounts = lookup_join(accounts, branches, ["_branch"])
    with_branch_index = with_paged_value(df, indexed_accounts, "account_id", "_no")
    if with_branch_index is None:
        return None
    key = F.when(F.isnotnull("_no"), surrogate_key("account_id")).alias("account_key")
    joined = lookup_join(
        with_branch_index, branches.select("_no", "_branch.*"), ["_no"]
    )
    return joined.select(*df.columns, key, *branch_columns)


def with_loan_outcome(loans: DataFrame) -> DataFrame:
    """Add ``is_troubled``, which is null for an unknown status."""
    status = F.col("status_code")
    is_troubled = F.when(status.isin(*TROUBLED_LOAN_STATUSES), True)
    return loans.withColumn(
        "is_troubled", is_troubled.when(status.isin(*GOOD_LOAN_STATUSES), False)
    )


def with_history_before_grant(loans: DataFrame, daily_history: DataFrame) -> DataFrame:
    """As-of join each loan to its account's latest daily row strictly before the loan date."""
    join_keys = ["account_id", "loan_date"]
    loan_dates = loans.select(join_keys).dropna().distinct()
    history = daily_history.withColumnRenamed("transaction_date", "loan_date")
    prior_state = as_of_join(
        loan_dates, history, ["account_id"], "loan_date", inclusive=False
    )
    return lookup_join(loans, checkpoint(prior_state), join_keys)


def fact_loan(
    loans: DataFrame,
    account_keys: DataFrame,
    postings: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build one row per loan, with the account balance as of the day before the loan date."""
    loans = checkpoint(with_loan_outcome(loans))
    balances = daily_balances(prefilter(postings, loans, "account_id"))
    return lookup_join(
        with_history_before_grant(loans, balances), account_keys, ["account_id"]
    ).select(
        "loan_id",
        calendar.key(F.col("loan_date")).alias("loan_date_key"),
        "account_key",
        "branch_district_key",
        "amount",
        "duration_months",
        "monthly_payment",
        "status_code",
        "is_troubled",
        F.col("balance").alias("balance_at_grant"),
    )


def fact_card(
    cards: DataFrame,
    dispositions: DataFrame,
    clients: DataFrame,
    account_keys: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build one row per card, resolving its client and account through its disposition."""
    client_keys = clients.select(
        "client_id", surrogate_key("client_id").alias("client_key")
    )
    enriched_cards = lookup_join(cards, dispositions.drop("right_type"), ["disp_id"])
    enriched_cards = lookup_join(enriched_cards, client_keys, ["client_id"])
    return lookup_join(enriched_cards, account_keys, ["account_id"]).select(
        "card_id",
        calendar.key(F.col("issued_date")).alias("issued_date_key"),
        "card_type",
        "client_key",
        "account_key",
        "branch_district_key",
    )


def get_account_holders(dispositions: DataFrame) -> DataFrame:
    """Return distinct account-client pairs, with ``is_owner`` true if any disposition is OWNER."""
    key_columns = ["account_id", "client_id"]
    is_owner = F.bool_or(F.col("right_type") == "OWNER")
    return (
        dispositions.dropna(subset=key_columns)
        .groupBy(key_columns)
        .agg(is_owner.alias("is_owner"))
    )


def account_holder_bridge(dispositions: DataFrame, postings: DataFrame) -> DataFrame:
    """Build a bridge table whose weights allocate each account's net flow equally to holders."""
    account_holders = checkpoint(get_account_holders(dispositions))
    holder_counts = account_holders.groupBy("account_id").agg(
        F.count("*").alias("holders")
    )
    net_flows = postings.groupBy("account_id").agg(
        F.sum("signed_amount").alias("net_flow")
    )
    allocations = holder_counts.join(net_flows, "account_id", "left").select(
        "account_id",
        "holders",
        (1 / F.col("holders")).alias("weight"),
        ratio(coalesce_zero("net_flow"), F.col("holders")).alias("allocated_net_flow"),
    )
    return lookup_join(account_holders, checkpoint(allocations), ["account_id"])
