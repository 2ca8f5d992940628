"""Build models in dependency order so that a failure blocks only downstream models."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.concurrency import map_concurrently
from ledgermart.marts.star import DIMENSION_KEYS, FACT_TABLE, define_mart
from ledgermart.plans.ingest import row_counts
from ledgermart.plans.runs import FAILED, SKIPPED, SUCCESS
from ledgermart.quality.data_tests import run_tests
from ledgermart.quality.suites import all_tests
from ledgermart.quality.violations import strict_cast_failures
from ledgermart.sources.tables import create_small_table
from ledgermart.sources.warehouse import MARTS, Warehouse, publish_view
from ledgermart.staging.codes import CodeBook
from ledgermart.staging.models import stage
from ledgermart.staging.scope import BuildSettings

# Models and their upstream dependencies. Models in the same level are built, then tested, together.
LINEAGE = (
    {"raw_trans": [], "raw_account": [], "raw_district": []},
    {
        "stg_trans": ["raw_trans"],
        "stg_account": ["raw_account"],
        "stg_district": ["raw_district"],
    },
    {
        "dim_date": [],
        "dim_account": ["stg_account"],
        "dim_district": ["stg_district"],
        "dim_transaction_profile": ["stg_trans"],
    },
    {FACT_TABLE: ["stg_trans", "stg_account", *DIMENSION_KEYS]},
)


def build_by_lineage(
    warehouse: Warehouse,
    raw_tables: Mapping[str, DataFrame],
    codes: CodeBook,
    settings: BuildSettings = BuildSettings(),
) -> DataFrame:
    """Build and test every model whose dependencies all passed, and return a per-model report.

    ``raw_tables`` holds the three raw tables. Nothing is written for a skipped model.
    """
    tables: dict[str, DataFrame] = {}
    passed_nodes: set[str] = set()
    report_rows = []

    def build_model(node: str) -> DataFrame:
        layer, _, source = node.partition("_")
        if layer == "raw":
            return raw_tables[node]
        if layer == "stg":
            publish_view(node, stage(source, raw_tables[f"raw_{source}"], strict=True))
            # Tests use non-strict casts to count all invalid values rather than fail on the first.
            return stage(source, raw_tables[f"raw_{source}"])
        return warehouse.store(
            MARTS, node, define_mart(node, tables, codes, settings.calendar)
        )

    for level in LINEAGE:
        ready_nodes = [
            node for node, parents in level.items() if passed_nodes.issuperset(parents)
        ]
        report_rows += [
            (node, SKIPPED, None, None) for node in level if node not in ready_nodes
        ]
        if not ready_nodes:
            continue
        built_tables = map_concurrently(warehouse.spark, build_model, ready_nodes)
        tables |= built_tables
        failures, counts = _count_model_failures(
            ready_nodes, tables, settings
        ), row_counts(built_tables)
        passed_nodes |= {node for node in ready_nodes if not failures[node]}
        report_rows += [
            (n, FAILED if failures[n] else SUCCESS, failures[n], counts[n])
            for n in ready_nodes
        ]

    schema = "node string, status string, failures bigint, row_count bigint"
    return create_small_table(warehouse.spark, report_rows, schema)


def _count_model_failures(
    nodes: list[str], tables: Mapping[str, DataFrame], settings: BuildSettings
) -> Counter:
    """Count test failures per model, plus cast failures for staging views."""
    tests = [test for test in all_tests(settings) if test.table in nodes]
    failures_df = run_tests(tests, tables).select("table_name", "failures")
    if sources := [
        node.removeprefix("stg_") for node in nodes if node.startswith("stg_")
    ]:
        view_name = F.replace("table_name", F.lit("raw_"), F.lit("stg_"))
        failures_df = failures_df.union(
            strict_cast_failures(tables, sources).groupBy(view_name).count()
        )
    failures = Counter()
    for node, count in failures_df.collect():
        failures[node] += count
    return failures
