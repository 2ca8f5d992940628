"""Dimension tables. Surrogate keys are hashes of business keys, so are stable across rebuilds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions import dates
from ledgermart.functions.keys import surrogate_key
from ledgermart.functions.measures import rate_per_thousand
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.duplicates import latest_per_key
from ledgermart.operators.joins import dimension_key_lookup
from ledgermart.operators.projection import union_all
from ledgermart.operators.sequences import WindowScan, apply_window_scan
from ledgermart.sources.scratch import checkpoint
from ledgermart.staging.codes import UNKNOWN_DIRECTION, UNKNOWN_NAME, CodeBook
from ledgermart.staging.ledger import CALENDAR

# Code columns that define a transaction profile, keyed by the code list used to label them.
PROFILE_CODES = {
    "type": "transaction_type_code",
    "operation": "operation_code",
    "k_symbol": "k_symbol_code",
}

# A woman's birth number is her birth date as YYMMDD with 50 added to the month.
_FEMALE_MONTH_OFFSET = 50


def dim_date(spark: SparkSession, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build the date dimension with one row per calendar day, keyed by YYYYMMDD."""
    day = F.col("date_day")
    return calendar.days(spark).select(
        dates.date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        dates.month_name(day).alias("month_name"),
        dates.month_start(day).alias("month_start_date"),
        dates.weekday_name(day).alias("day_of_week_name"),
        dates.is_weekend(day).alias("is_weekend"),
    )


def dim_account(
    accounts: DataFrame, codes: CodeBook, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build one row per staged account, with its frequency label. Fact tables carry the branch."""
    code_column = "statement_frequency_code"
    name_column = "statement_frequency_name"
    return codes.with_name(
        accounts, "frequency", code_column, name_column, UNKNOWN_NAME
    ).select(
        surrogate_key("account_id").alias("account_key"),
        "account_id",
        "account_open_date",
        F.year("account_open_date").alias("account_open_year"),
        code_column,
        name_column,
        *keep,
    )


def dim_district(districts: DataFrame) -> DataFrame:
    """Build one row per staged district, with crimes per 1,000 residents for comparability."""
    crime_rate = rate_per_thousand(F.col("crimes_1996"), F.col("population"))
    key = surrogate_key("district_id").alias("district_key")
    return districts.select(key, "*", crime_rate.alias("crimes_per_1000_1996"))


def dim_transaction_profile(transactions: DataFrame, codes: CodeBook) -> DataFrame:
    """Build one row per observed (type, operation, purpose), including unknown codes."""
    profiles = transactions.select(*PROFILE_CODES.values()).distinct()
    columns = []
    for code_list, code_column in PROFILE_CODES.items():
        name_column = code_column.removesuffix("code") + "name"
        profiles = codes.with_name(
            profiles, code_list, code_column, name_column, UNKNOWN_NAME
        )
        columns += [code_column, name_column]
    key = surrogate_key(*PROFILE_CODES.values()).alias("transaction_profile_key")
    return codes.with_direction(profiles, UNKNOWN_DIRECTION).select(
        key, *columns, "direction"
    )


def with_district_key(df: DataFrame, districts: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_district_key`` by ``<role>_district_id``. Duplicate districts do not fan out."""
    keys = districts.select("district_id", "district_key").distinct()
    return dimension_key_lookup(
        df,
        keys,
        {f"{role}_district_id": "district_id"},
        {f"{role}_district_key": "district_key"},
    )


def dim_client(clients: DataFrame, districts: DataFrame) -> DataFrame:
    """Build one row per staged client, with birth date and sex decoded from the birth number."""
    birth_number = F.col("birth_number")
    is_female = dates.integer_divide(birth_number, 100) % 100 > _FEMALE_MONTH_OFFSET
    yymmdd = F.when(is_female, birth_number - 100 * _FEMALE_MONTH_OFFSET).otherwise(
        birth_number
    )
    birth_date = dates.date_from_yymmdd(yymmdd)
    sex = F.when(birth_date.isNotNull(), F.when(is_female, "F").otherwise("M"))
    return with_district_key(clients, districts, "home").select(
        surrogate_key("client_id").alias("client_key"),
        "client_id",
        birth_date.alias("birth_date"),
        sex.alias("sex"),
        "home_district_key",
    )


def dim_account_history(accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's branch and statement frequency.

    Validity periods have no gaps or overlaps. The row from the extract, if any, is the initial
    version and has an unbounded start (null ``valid_from``). A message creates a new version only
    if it changes a tracked attribute.
    """
    state = F.struct("branch_district_id", "statement_frequency_code").alias("state")
    deduped_messages = latest_per_key(messages, ["account_id", "sent_at"], ["feed_id"])
    states = union_all(
        [
            accounts.select("account_id", state),
            deduped_messages.select(
                "account_id", state, F.col("sent_at").alias("valid_from")
            ),
        ]
    )
    partition_by = ["account_id"]
    order_by = ["valid_from"]
    with_previous = apply_window_scan(
        checkpoint(states),
        WindowScan(partition_by, order_by, previous={"before": "state"}),
    )
    changes = checkpoint(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    )
    version_scan = WindowScan(
        partition_by,
        order_by,
        position="version_no",
        following={"valid_to": "valid_from"},
    )
    return apply_window_scan(changes, version_scan).select(
        "account_id",
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
