"""Tests, checks, profiles and reconciliations over a directory of the bank's tables.

On a warehouse, tests and reconciliations validate the last build's inputs and outputs. Source
checks and profiles cover all delivered rows, including those quarantined by screening.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.bank import Bank
from ledgermart.marts.facts import REQUIRED_FACT_COLUMNS
from ledgermart.marts.reporting import Star
from ledgermart.marts.star import FACT_TABLE, Models
from ledgermart.quality import (
    discovery,
    profiling,
    reconciliation,
    screening,
    suites,
    verification,
    violations,
)
from ledgermart.quality.data_tests import run_tests
from ledgermart.sources.warehouse import Warehouse


def _open_source_bank(spark: SparkSession, tables_dir: str) -> Bank:
    return Bank.open(spark, tables_dir).as_delivered()


def test_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the six key tests that gate the raw layer."""
    return run_tests(suites.RAW_TESTS, Models.open(spark, tables_dir))


def test_staging_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the eleven tests that gate the staging layer."""
    models = Models(Bank.open(spark, tables_dir))
    return run_tests(suites.standard_suites(models.bank.settings)["staging"], models)


def test_mart_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the 28 tests that gate the star schema."""
    return run_tests(suites.MART_TESTS, Models.open(spark, tables_dir))


def verify_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each raw table's row count with the documented count."""
    return verification.verify_raw(Models(_open_source_bank(spark, tables_dir)))


def verify_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify that staging preserved every row and applied its cleaning rules."""
    return verification.verify_staging(Models.open(spark, tables_dir))


def verify_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the grain and completeness of every mart, and the total net flow."""
    models = Models.open(spark, tables_dir)
    return verification.verify_warehouse(models, calendar=models.bank.calendar)


def screen_delivery(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store accepted and quarantined rows, and count them by outcome."""
    bank = _open_source_bank(spark, tables_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    screening.screen(warehouse, Models(bank), bank.codes, bank.settings)
    return screening.count_outcomes(warehouse)


def strict_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every raw value that would fail the build under strict casting."""
    return violations.strict_cast_failures(Models(_open_source_bank(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return duplicate business keys, distinguishing exact duplicates from conflicting rows."""
    return violations.find_duplicate_business_keys(
        Models(_open_source_bank(spark, tables_dir))
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fact rows that fail a not-null test."""
    return violations.find_rows_with_nulls(
        Models.open(spark, tables_dir)[FACT_TABLE], REQUIRED_FACT_COLUMNS
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the values that fail an accepted-values test, with their counts."""
    return violations.find_unaccepted_values(
        suites.all_tests(), Models.open(spark, tables_dir)
    )


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows of any source table that reference a missing parent."""
    return violations.find_orphaned_rows(Models(_open_source_bank(spark, tables_dir)))


def check_row_count_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the transaction counts of the raw layer and the fact table if they differ."""
    source = Bank.open(spark, tables_dir).raw("trans")
    return violations.find_row_count_mismatch(source, Star.open(spark, tables_dir))


def check_nulls_only_for(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return districts with missing 1995 statistics, excluding the known exceptions."""
    bank = Bank.open(spark, tables_dir)
    return violations.find_districts_missing_statistics(
        bank.staged("district"), bank.settings
    )


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return codes missing from the lookup tables, with the rows and accounts that use them."""
    bank = _open_source_bank(spark, tables_dir)
    return violations.find_unmapped_codes(
        bank.staged("trans"), bank.staged("account"), bank.codes
    )


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile missing values, sentinels and invalid dates in every raw column."""
    return profiling.profile_sources(_open_source_bank(spark, tables_dir).raw_tables())


def code_combination_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile raw code combinations, showing which become identical after cleaning."""
    return profiling.profile_code_combinations(
        _open_source_bank(spark, tables_dir).raw("trans")
    )


def approx_source_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to help identify keys and code lists."""
    return profiling.approx_cardinality(
        _open_source_bank(spark, tables_dir).raw_tables()
    )


def source_rule_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer cleaning rules and data tests from the raw tables, with supporting row counts."""
    return discovery.propose_rules(_open_source_bank(spark, tables_dir).raw_tables())


def balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each account's sum of signed amounts with its final balance."""
    return reconciliation.account_residuals(Star.open(spark, tables_dir))


def balance_reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the bank's total net flow with the sum of its final balances."""
    return reconciliation.bank_residual(balance_reconciliation(spark, tables_dir))


def balance_continuity_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return postings whose balance is not the previous balance plus the signed amount."""
    return reconciliation.find_continuity_breaks(Bank.open(spark, tables_dir).postings)


def sign_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each transaction type's configured direction with the observed balance changes."""
    bank = Bank.open(spark, tables_dir)
    return reconciliation.audit_sign_rules(bank.staged("trans"), bank.codes)


def same_day_order_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the order of same-day transactions where id order is inconsistent with balances."""
    return reconciliation.recover_same_day_order(
        Bank.open(spark, tables_dir).keyed_postings
    )


def extract_feed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each transaction in the message feed with the full extract."""
    bank = _open_source_bank(spark, tables_dir)
    return reconciliation.diff_feed_against_extract(
        bank.staged("trans"), bank.messages("trans")
    )
