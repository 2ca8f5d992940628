"""Staging models: the target name, type and cleaning rule for every raw column."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgermart.functions.dates import yymmdd_to_date
from ledgermart.functions.numbers import (
    normalize_numeric_id,
    read_decimal,
    read_id,
    read_integer,
    read_money,
)
from ledgermart.functions.text import blank_to_null, clean_code, trim_text
from ledgermart.operators.duplicates import keyed_rows, keyed_rows_in_place
from ledgermart.operators.projection import Field, cast_fields

_read_percentage = partial(read_decimal, precision=5, scale=1)
_read_rate = partial(read_decimal, precision=4, scale=2)

# The first field of each table is its primary key.
FIELDS: dict[str, Sequence[Field]] = {
    "trans": (
        Field("trans_id", "transaction_id", read_id, checked=True),
        Field("account_id", "account_id", read_id, checked=True),
        Field("date", "transaction_date", yymmdd_to_date, checked=True),
        Field("type", "transaction_type_code", clean_code),
        Field("operation", "operation_code", clean_code),
        Field("k_symbol", "k_symbol_code", clean_code),
        Field("amount", "amount", read_money, checked=True),
        Field("balance", "balance_after", read_money, checked=True),
        Field("bank", "partner_bank_code", blank_to_null),
        Field("account", "partner_account", normalize_numeric_id),
    ),
    "account": (
        Field("account_id", "account_id", read_id, checked=True),
        Field("district_id", "branch_district_id", read_integer, checked=True),
        Field("date", "account_open_date", yymmdd_to_date, checked=True),
        Field("frequency", "statement_frequency_code", trim_text),
    ),
    # The two 1995 statistics are not validated because the source uses "?" for missing values.
    "district": (
        Field("a1", "district_id", read_integer, checked=True),
        Field("a2", "district_name", trim_text),
        Field("a3", "region", trim_text),
        Field("a4", "population", read_integer, checked=True),
        Field("a5", "municipalities_under_500", read_integer, checked=True),
        Field("a6", "municipalities_500_1999", read_integer, checked=True),
        Field("a7", "municipalities_2000_9999", read_integer, checked=True),
        Field("a8", "municipalities_over_10000", read_integer, checked=True),
        Field("a9", "number_of_cities", read_integer, checked=True),
        Field("a10", "urban_ratio_pct", _read_percentage, checked=True),
        Field("a11", "average_salary", read_integer, checked=True),
        Field("a12", "unemployment_rate_1995", _read_rate),
        Field("a13", "unemployment_rate_1996", _read_rate, checked=True),
        Field("a14", "entrepreneurs_per_1000", read_integer, checked=True),
        Field("a15", "crimes_1995", read_integer),
        Field("a16", "crimes_1996", read_integer, checked=True),
    ),
    "client": (
        Field("client_id", "client_id", read_id),
        Field("birth_number", "birth_number", read_integer),
        Field("district_id", "home_district_id", read_integer),
    ),
    "disp": (
        Field("disp_id", "disp_id", read_id),
        Field("client_id", "client_id", read_id),
        Field("account_id", "account_id", read_id),
        Field("type", "right_type", clean_code),
    ),
    "card": (
        Field("card_id", "card_id", read_id),
        Field("disp_id", "disp_id", read_id),
        Field("type", "card_type", clean_code),
        Field("issued", "issued_date", yymmdd_to_date),
    ),
    "loan": (
        Field("loan_id", "loan_id", read_id),
        Field("account_id", "account_id", read_id),
        Field("date", "loan_date", yymmdd_to_date),
        Field("amount", "amount", read_money),
        Field("duration", "duration_months", read_integer),
        Field("payments", "monthly_payment", read_money),
        Field("status", "status_code", clean_code),
    ),
    "order": (
        Field("order_id", "order_id", read_id),
        Field("account_id", "account_id", read_id),
        Field("bank_to", "partner_bank_code", blank_to_null),
        Field("account_to", "partner_account", normalize_numeric_id),
        Field("amount", "amount", read_money),
        Field("k_symbol", "k_symbol_code", clean_code),
    ),
}

# Source tables of the transaction star schema, with parent tables first.
MODELLED_TABLES = ("district", "account", "trans")

# Columns that order the messages for one entity; the highest version is the current one.
MESSAGE_VERSION_COLUMNS = ("sent_at", "feed_id")


def stage(table_name: str, raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast and clean the columns of a raw table. No rows are dropped."""
    return cast_fields(raw_df, FIELDS[table_name], strict)


def stage_deduplicated(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Stage one row per id, deduplicating identical rows and dropping null or conflicting ids."""
    deduplicate = keyed_rows_in_place if table_name == "trans" else keyed_rows
    return stage(table_name, deduplicate(raw_df, FIELDS[table_name][0].value(raw_df)))


def stage_messages(table_name: str, feed_df: DataFrame) -> DataFrame:
    """Stage a batch or stream of feed messages for a table, keeping the envelope columns."""
    return cast_fields(feed_df, FIELDS[table_name], keep=("feed_id", "sent_at"))


def with_empty_envelope(df: DataFrame) -> DataFrame:
    """Add null envelope columns so that extract rows sort as older than any feed message."""
    return df.selectExpr("bigint(NULL) AS feed_id", "timestamp(NULL) AS sent_at", "*")


def staged_columns(table_name: str) -> list[str]:
    """Return the column names of a staged table."""
    return [field.name for field in FIELDS[table_name]]
