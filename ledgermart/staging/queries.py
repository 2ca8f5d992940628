"""Staging views over a directory of the bank's tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.bank import Bank
from ledgermart.sources.warehouse import publish_view


def stg_trans(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Stage transactions: cast ids, dates and amounts, and normalize codes and partner accounts."""
    return publish_view(
        "stg_trans", Bank.open(spark, tables_dir).staged("trans", strict)
    )


def stg_account(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Stage accounts: cast ids and the opening date, and trim the statement frequency."""
    return publish_view(
        "stg_account", Bank.open(spark, tables_dir).staged("account", strict)
    )


def stg_district(
    spark: SparkSession, tables_dir: str, strict: bool = False
) -> DataFrame:
    """Stage districts: rename and cast all sixteen columns. Missing statistics become null."""
    return publish_view(
        "stg_district", Bank.open(spark, tables_dir).staged("district", strict)
    )
