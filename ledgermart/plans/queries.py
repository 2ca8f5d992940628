"""Entry points for running the ingestion and build jobs on a directory of bank tables.

The jobs read files, so the tables are first exported unchanged as a delivery in scratch storage.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.bank import Bank, load_code_book
from ledgermart.marts.star import FACT_TABLE, Models, read_mart
from ledgermart.operators.calendar import Calendar
from ledgermart.plans import ingest
from ledgermart.plans.daily import DailyBuild
from ledgermart.plans.lineage import build_by_lineage
from ledgermart.plans.runs import SUCCESS
from ledgermart.quality import business_rules
from ledgermart.quality.user_tests import UserTest
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.warehouse import MARTS, RAW, Warehouse
from ledgermart.staging.scope import BuildSettings


def raw_ingest(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the eight files as text and validate their row counts against the manifest."""
    with Bank.open(spark, tables_dir).delivered(lookups=False) as delivery:
        return ingest.ingest(Warehouse.open(spark, warehouse_dir), delivery)


def lookup_load(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four code lists from their files, and return the stored entries."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    with Bank.open(spark, tables_dir).delivered(tables=[]) as delivery:
        ingest.load_lookups(warehouse, delivery)
    return load_code_book(warehouse).table


def raw_table_reload(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None = None,
    name: str = "order",
) -> DataFrame:
    """Load one raw table, overwrite it with a second load, and return the stored table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    with Bank.open(spark, tables_dir).delivered([name], lookups=False) as delivery:
        for _ in range(2):
            ingest.load_table(warehouse, delivery, name)
    return warehouse.table(RAW, name)


def warehouse_build(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily job, stopping at the first failed quality gate, and report its seven steps."""
    with Bank.open(spark, tables_dir).delivered() as delivery:
        return DailyBuild(Warehouse.open(spark, warehouse_dir), delivery).run()


def warehouse_build_screened(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the daily job with screening; return the fact table, or no rows if a gate fails."""
    bank = Bank.open(spark, tables_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    with bank.delivered() as delivery:
        report_df = DailyBuild(warehouse, delivery, screen=True).run()
    if all(step.status == SUCCESS for step in report_df.collect()):
        return read_mart(warehouse, FACT_TABLE)
    return Models(bank)[FACT_TABLE].limit(0)


def warehouse_build_by_lineage(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and test models in dependency order, skipping only those downstream of a failure."""
    bank = Bank.open(spark, tables_dir)
    warehouse = Warehouse.open(spark, warehouse_dir)
    return build_by_lineage(warehouse, Models(bank), bank.codes, bank.settings)


def user_test_gates(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report on a screened build through 1999 with the four business rules as quality gates.

    A staging failure prevents the mart rules from running, so a second run omits the staging rule
    and reuses the data loaded by the first. Districts 69 and 77 are exempt.
    """
    warehouse = Warehouse.open(spark, warehouse_dir)
    settings = BuildSettings(Calendar(date(1993, 1, 1), date(1999, 12, 31)), (69, 77))
    tests = [UserTest.of(rule) for rule in business_rules.RULES]
    mart_by_column = {
        "date_rows": "dim_date",
        "district_rows": "dim_district",
        "fact_rows": FACT_TABLE,
    }

    def create_build(delivery: Delivery, tests: list[UserTest]) -> DailyBuild:
        return DailyBuild(
            warehouse, delivery, screen=True, settings=settings, user_tests=tests
        )

    def run_build(
        run_no: int, build: DailyBuild, after: DailyBuild | None = None
    ) -> DataFrame:
        build.run(after=after)
        report_df = build.user_test_report().select(F.lit(run_no).alias("run_no"), "*")
        for column, mart in mart_by_column.items():
            row_count = (
                warehouse.row_count(MARTS, mart)
                if warehouse.exists(MARTS, mart)
                else None
            )
            report_df = report_df.withColumn(column, F.lit(row_count).cast("bigint"))
        return report_df

    with Bank.open(spark, tables_dir).delivered() as delivery:
        first_build = create_build(delivery, tests)
        second_build = create_build(
            delivery, [test for test in tests if test.layer != "staging"]
        )
        return run_build(1, first_build).union(
            run_build(2, second_build, after=first_build)
        )
