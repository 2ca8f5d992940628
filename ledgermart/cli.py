"""Command-line interface.

Commands exit with 0 on success, 1 if a load, quality gate or check fails, and 2 on a usage error,
so that a scheduler can stop based on the exit code.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart import catalog
from ledgermart.bank import Bank, WarehouseBank, load_code_book
from ledgermart.operators.calendar import Calendar
from ledgermart.plans import ingest
from ledgermart.plans.daily import DailyBuild
from ledgermart.plans.layers import Layers
from ledgermart.plans.lineage import build_by_lineage
from ledgermart.plans.releases import REFUSED, release_lookups
from ledgermart.plans.runs import FAILED
from ledgermart.quality import verification
from ledgermart.quality.data_tests import FAIL, run_tests
from ledgermart.quality.suites import SUITES, standard_suites
from ledgermart.quality.user_tests import read_sql_tests
from ledgermart.session import build_session
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.scratch import checkpoint, release_scratch
from ledgermart.sources.warehouse import Warehouse
from ledgermart.staging.codes import DuplicateCodesError
from ledgermart.staging.scope import BuildSettings
from ledgermart.streaming.job import Inbox
from ledgermart.streaming.queries import JOBS

logger = logging.getLogger(__name__)

EXIT_OK, EXIT_FAILED = 0, 1

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int]

_FAILING_STATUSES = (FAIL, FAILED, REFUSED, ingest.MISMATCH)
_MAX_REPORT_ROWS = 1_000


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return its exit code."""
    args = parse_arguments(argv)
    if args.command is None:
        for name in catalog.QUERIES:
            print(f"{name:<36}{catalog.get_query_description(name)}")
        return EXIT_OK
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgermart").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    try:
        return execute(spark, args)
    finally:
        release_scratch(spark)
        spark.stop()


def execute(spark: SparkSession, args: Arguments) -> int:
    """Run a parsed command in an existing Spark session."""
    try:
        return args.command(spark, args)
    except (FileNotFoundError, DuplicateCodesError) as error:
        logger.error("%s", error)
        return EXIT_FAILED


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse the command and its options, exiting with code 2 if they are invalid."""
    parser = argparse.ArgumentParser(prog="ledgermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(command=None)

    def add_command(
        name: str, command: Command, require_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--warehouse",
            required=require_warehouse,
            help="the warehouse's root folder",
        )
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, KEY=VALUE",
        )
        return sub

    load = add_command("ingest", _ingest)
    build = add_command("build", _build)
    for sub in (load, build, add_command("release-lookups", _release_lookups)):
        sub.add_argument(
            "--delivery", required=True, help="the folder of delivered files"
        )
    build.add_argument(
        "--screen", action="store_true", help="quarantine rows that would fail"
    )
    build.add_argument(
        "--resume", action="store_true", help="go on where the last run stopped"
    )
    build.add_argument(
        "--retries", type=int, default=2, help="for a step that raises an error"
    )
    build.add_argument("--retry-delay", type=float, default=120, metavar="SECONDS")
    build.add_argument(
        "--tests", help="a folder of SQL files, each returning violating rows"
    )
    defaults = BuildSettings()
    build.add_argument(
        "--first-day", type=date.fromisoformat, default=defaults.calendar.first_day
    )
    build.add_argument(
        "--last-day", type=date.fromisoformat, default=defaults.calendar.last_day
    )
    build.add_argument(
        "--exempt-districts",
        type=int,
        nargs="*",
        default=defaults.exempt_districts,
        metavar="ID",
        help="the districts that may lack their 1995 statistics",
    )
    add_command("build-models", _build_models)
    add_command("test", _test).add_argument("layer", choices=SUITES)
    verify = add_command("verify", _verify)
    verify.add_argument("layer", choices=SUITES)
    verify.add_argument(
        "--profiles",
        type=int,
        default=verification.DOCUMENTED_PROFILE_COUNT,
        help="how many combinations of codes the warehouse should hold",
    )

    run = add_command("run", _run, require_warehouse=False)
    sql = add_command("sql", _sql)
    run.add_argument(
        "query", choices=catalog.QUERIES, metavar="QUERY", help="see the command list"
    )
    run.add_argument(
        "--tables", help="a folder of Parquet tables; by default the warehouse"
    )
    sql.add_argument("statement")
    for sub in (run, sql):
        sub.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which messages arrive"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, stop once caught up"
    )

    export = add_command("export", _export, require_warehouse=False)
    export.add_argument(
        "--tables", help="a folder of Parquet tables; by default the warehouse"
    )
    export.add_argument("--delivery", required=True, help="a new folder for the files")

    args = parser.parse_args(argv)
    if "tables" in args and not (args.tables or args.warehouse):
        parser.error("one of --tables and --warehouse is required")
    return args


def _ingest(spark: SparkSession, args: Arguments) -> int:
    """Load a delivery's files and lookup tables, and validate row counts against its manifest."""
    warehouse = Warehouse(spark, args.warehouse)
    delivery = Delivery(spark, args.delivery)
    report = ingest.ingest(warehouse, delivery)
    ingest.load_lookups(warehouse, delivery)
    return _print_and_check_report(report)


def _build(spark: SparkSession, args: Arguments) -> int:
    """Load a delivery, then build and test each layer, stopping if a quality gate fails."""
    warehouse = Warehouse(spark, args.warehouse)
    delivery = Delivery(spark, args.delivery)
    settings = BuildSettings(
        Calendar(args.first_day, args.last_day), tuple(args.exempt_districts)
    )
    tests = read_sql_tests(spark, args.tests) if args.tests else []
    retry_policy = (args.retries, args.retry_delay)
    build = DailyBuild(warehouse, delivery, args.screen, *retry_policy, settings, tests)
    return _print_and_check_report(build.run(args.resume))


def _release_lookups(spark: SparkSession, args: Arguments) -> int:
    """Replace the lookup tables and refresh the marts' labels and signs, or reject the release."""
    warehouse = Warehouse(spark, args.warehouse)
    delivery = Delivery(spark, args.delivery)
    return _print_and_check_report(
        release_lookups(warehouse, delivery, WarehouseBank(warehouse))
    )


def _build_models(spark: SparkSession, args: Arguments) -> int:
    """Build and test each model from the raw layer, skipping models downstream of a failure."""
    warehouse = Warehouse(spark, args.warehouse)
    layers = Layers.as_built(warehouse)
    codes = load_code_book(warehouse)
    return _print_and_check_report(
        build_by_lineage(warehouse, layers, codes, layers.scope.settings)
    )


def _test(spark: SparkSession, args: Arguments) -> int:
    """Run all data tests for a layer."""
    layers = Layers.as_built(Warehouse(spark, args.warehouse), strict=False)
    return _print_and_check_report(
        run_tests(standard_suites(layers.scope.settings)[args.layer], layers)
    )


def _verify(spark: SparkSession, args: Arguments) -> int:
    """Verify the row counts and grain of a layer without modifying it."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.layer == "raw":
        return _print_and_check_report(
            verification.verify_raw(
                Layers(warehouse), ingest.get_expected_row_counts(warehouse)
            )
        )
    layers = Layers.as_built(warehouse, strict=False)
    if args.layer == "staging":
        return _print_and_check_report(verification.verify_staging(layers))
    calendar = layers.scope.settings.calendar
    return _print_and_check_report(
        verification.verify_warehouse(layers, args.profiles, calendar)
    )


def _run(spark: SparkSession, args: Arguments) -> int:
    """Run a query. Any tables it writes are stored in the warehouse, if one is given."""
    query_kwargs = (
        {"warehouse_dir": args.warehouse} if catalog.writes_tables(args.query) else {}
    )
    query = catalog.QUERIES[args.query]
    return _output_result(
        query(spark, args.tables or args.warehouse, **query_kwargs), args
    )


def _sql(spark: SparkSession, args: Arguments) -> int:
    """Run SQL on the warehouse's tables and views, such as marts.dim_date or staging.stg_trans."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.attach()
    Layers.as_built(warehouse).publish_staging()
    return _output_result(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: Arguments) -> int:
    """Run a streaming job that updates a table in the live layer from inbox messages."""
    warehouse = Warehouse(spark, args.warehouse)
    job = JOBS[args.job](warehouse, WarehouseBank(warehouse))
    job.start(Inbox(spark, args.inbox), args.interval).awaitTermination()
    return EXIT_OK


def _export(spark: SparkSession, args: Arguments) -> int:
    """Export the eight extract tables and the lookup tables as delivery files."""
    Bank.open(spark, args.tables or args.warehouse).export(
        Delivery(spark, args.delivery)
    )
    return EXIT_OK


def _print_and_check_report(report: DataFrame) -> int:
    """Print a report with one row per file, step or test; return ``EXIT_FAILED`` if any failed."""
    report = checkpoint(report)
    report.show(_MAX_REPORT_ROWS, truncate=False)
    passed = report.filter(F.col("status").isin(*_FAILING_STATUSES)).isEmpty()
    return EXIT_OK if passed else EXIT_FAILED


def _output_result(result: DataFrame, args: Arguments) -> int:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)
    return EXIT_OK


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
