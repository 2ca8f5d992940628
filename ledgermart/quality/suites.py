"""The 45 data tests that gate the warehouse: 6 on the raw layer, 11 on staging and 28 on the marts."""

from ledgermart.functions.measures import CREDIT, DEBIT
from ledgermart.marts.facts import FOREIGN_KEYS, REQUIRED_FACT_COLUMNS
from ledgermart.marts.star import FACT_TABLE
from ledgermart.quality.data_tests import (
    WHOLE_ROW,
    DataTest,
    accepted_values,
    expect_no_rows_where,
    not_null,
    primary_key,
    relationships,
    row_count_match,
    unique_id,
)
from ledgermart.staging.codes import FREQUENCY_NAMES, TRANSACTION_TYPES
from ledgermart.staging.scope import BuildSettings

RAW_TESTS = (
    unique_id("raw_trans", "trans_id"),
    not_null("raw_trans", "trans_id"),
    *primary_key("raw_account", "account_id"),
    *primary_key("raw_district", "a1"),
)

MART_TESTS = (
    *primary_key("dim_date", "date_key"),
    *primary_key("dim_date", "full_date"),
    *primary_key("dim_district", "district_key"),
    *primary_key("dim_district", "district_id"),
    *primary_key("dim_account", "account_key"),
    *primary_key("dim_account", "account_id"),
    accepted_values("dim_account", "statement_frequency_name", FREQUENCY_NAMES),
    *primary_key("dim_transaction_profile", "transaction_profile_key"),
    accepted_values("dim_transaction_profile", "direction", (CREDIT, DEBIT)),
    unique_id(FACT_TABLE, "transaction_id"),
    *(not_null(FACT_TABLE, column) for column in REQUIRED_FACT_COLUMNS),
    *(
        relationships(FACT_TABLE, column, *parent)
        for column, parent in FOREIGN_KEYS.items()
    ),
    row_count_match(FACT_TABLE, "raw_trans"),
)


def standard_suites(settings: BuildSettings) -> dict[str, tuple[DataTest, ...]]:
    """Return the standard test suites, keyed by layer."""
    staging_tests = (
        *primary_key("stg_account", "account_id"),
        not_null("stg_account", "account_open_date"),
        *primary_key("stg_district", "district_id"),
        expect_no_rows_where(
            "stg_district", WHOLE_ROW, "nulls_only_for", settings.unexpected_gap
        ),
        unique_id("stg_trans", "transaction_id"),
        not_null("stg_trans", "transaction_id"),
        not_null("stg_trans", "transaction_date"),
        not_null("stg_trans", "amount"),
        accepted_values("stg_trans", "transaction_type_code", TRANSACTION_TYPES),
    )
    return {"raw": RAW_TESTS, "staging": staging_tests, "warehouse": MART_TESTS}


def all_tests(settings: BuildSettings = BuildSettings()) -> list[DataTest]:
    """Return the tests for all layers as a flat list."""
    return [test for suite in standard_suites(settings).values() for test in suite]


SUITES = standard_suites(BuildSettings())
