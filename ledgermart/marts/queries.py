"""Entry points that build dimensions and facts from a directory of the bank's source tables.

Persisted tables are written to ``warehouse_dir`` (scratch space by default) and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.bank import Bank
from ledgermart.marts import dimensions, facts, snapshots, star
from ledgermart.marts.star import Models
from ledgermart.sources.warehouse import MARTS, Warehouse, publish_view


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the account dimension, with a stable surrogate key and a statement frequency label."""
    return Models.open(spark, tables_dir)["dim_account"]


def dim_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the district dimension, with a stable surrogate key and a crime rate."""
    return Models.open(spark, tables_dir)["dim_district"]


def dim_transaction_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the observed transaction code combinations, with labels and cash flow direction."""
    return Models.open(spark, tables_dir)["dim_transaction_profile"]


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the transaction fact: four dimension keys, counterparty and exact signed amounts."""
    return Models.open(spark, tables_dir)[star.FACT_TABLE]


def build_marts(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the star schema without quality gates; report each mart's rows, keys and net flow."""
    bank = Bank.open(spark, tables_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    views = bank.staging_views()
    for name, view in views.items():
        publish_view(name, view)
    star.store_star(warehouse, views, bank.codes, bank.calendar)
    return star.summarize_marts(warehouse)


def fact_posting(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write typed postings so that warehouse reports do not have to reparse the text sources."""
    return Bank.open(spark, tables_dir).store_postings(
        Warehouse.open(spark, warehouse_dir)
    )


def dim_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the client dimension, with birth date, sex and home district."""
    bank = Bank.open(spark, tables_dir)
    return dimensions.dim_client(bank.keyed("client"), Models(bank)["dim_district"])


def dim_account_history(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each account's branch and statement frequency."""
    bank = Bank.open(spark, tables_dir)
    history = dimensions.dim_account_history(
        bank.keyed("account"), bank.messages("account")
    )
    return Warehouse.open(spark, warehouse_dir).store(
        MARTS, "dim_account_history", history
    )


def fact_loan(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the loan fact table, with the account balance at loan origination."""
    bank = Bank.open(spark, tables_dir)
    account_keys = star.unique_account_keys(bank)
    fact = facts.fact_loan(
        bank.keyed("loan"), account_keys, bank.postings, bank.calendar
    )
    return Warehouse.open(spark, warehouse_dir).store(MARTS, "fact_loan", fact)


def fact_card(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the card fact table, with client, account and branch foreign keys."""
    bank = Bank.open(spark, tables_dir)
    cards, dispositions, clients = map(bank.keyed, ("card", "disp", "client"))
    fact = facts.fact_card(
        cards, dispositions, clients, star.unique_account_keys(bank), bank.calendar
    )
    return Warehouse.open(spark, warehouse_dir).store(MARTS, "fact_card", fact)


def account_holder_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the account-holder bridge table, which allocates net flow without double counting."""
    bank = Bank.open(spark, tables_dir)
    return facts.account_holder_bridge(bank.keyed("disp"), bank.postings)


def monthly_balance_snapshot(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per account and month, forward-filling balances through inactive months."""
    bank = Bank.open(spark, tables_dir)
    snapshot = snapshots.monthly_balance_snapshot(bank.postings, bank.calendar)
    return Warehouse.open(spark, warehouse_dir).store(
        MARTS, "monthly_balance_snapshot", snapshot
    )


def account_statements(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write statement headers and lines at each account's frequency, and return the headers."""
    bank = Bank.open(spark, tables_dir)
    accounts = Models(bank, keyed=True)["dim_account"]
    return snapshots.store_statements(
        Warehouse.open(spark, warehouse_dir), bank.postings, accounts
    )
