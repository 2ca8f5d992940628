"""Reporting interface to the transaction star schema: dimensions and fact aggregates.

Reports never join row-level facts. They pre-aggregate to the required grain, then join dimensions
to the resulting subtotals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.marts import facts
from ledgermart.marts.facts import ACCOUNT_KEYS, ROW_MULTIPLICITY
from ledgermart.marts.star import FACT_TABLE, MART_KEYS, Models, read_marts
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import block_filter_pushdown
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import MARTS, Warehouse

# Measures included in every subtotal.
_MEASURE_AGGREGATES = {
    "transactions": "count(*)",
    "amount": "sum(amount)",
    "net_flow": "sum(signed_amount)",
}


class Star:
    """Aggregate queries over the five ``marts`` of the star schema.

    Subtotals contain ``transactions``, ``amount`` and ``net_flow``. They are partial aggregates:
    a grouping key may have multiple rows, so reports must re-aggregate them.
    """

    def __init__(self, marts: Mapping[str, DataFrame]):
        self.marts = marts

    @staticmethod
    def open(spark: SparkSession, tables_dir: str) -> "Star":
        """Load the star schema from a warehouse at ``tables_dir``, or derive it from the inputs."""
        warehouse = Warehouse(spark, tables_dir)
        if all(warehouse.exists(MARTS, name) for name in MART_KEYS):
            return Star(read_marts(warehouse))
        return VirtualStar(Bank.open(spark, tables_dir))

    def subtotals(self, *grain: Column | str) -> DataFrame:
        """Aggregate measures by any fact columns other than ``ACCOUNT_KEYS``."""
        return _aggregate_measures(self.marts[FACT_TABLE], grain)

    def account_subtotals(
        self, *grain: Column | str, **min_max_aggs: Column
    ) -> DataFrame:
        """Aggregate by ``ACCOUNT_KEYS`` and a time ``grain``, with optional min/max aggregates."""
        return _aggregate_measures(
            self.marts[FACT_TABLE], grain, ACCOUNT_KEYS, **min_max_aggs
        )


class VirtualStar(Star):
    """A ``Star`` that computes the same aggregates from source tables without building the fact."""

    def __init__(self, bank: Bank):
        super().__init__(Models(bank))
        transactions = self.marts["stg_trans"]
        self._facts = facts.build_facts_without_account_keys(
            transactions, bank.codes, calendar=bank.calendar
        )
        self._keys = facts.build_account_key_lookup(
            self.marts["stg_account"], self.marts["dim_district"]
        )

    def subtotals(self, *grain: Column | str) -> DataFrame:
        """Aggregate by ``grain``, joining only accounts that fan out to keep the lookup small."""
        fanout_accounts = checkpoint(
            self._keys.filter(F.col(ROW_MULTIPLICITY) > 1).select(
                "account_id", ROW_MULTIPLICITY
            )
        )
        joined = lookup_join(self._facts, fanout_accounts, ["account_id"])
        return _scale_by_multiplicity(
            _aggregate_measures(joined, grain, [ROW_MULTIPLICITY])
        )

    def account_subtotals(
        self, *grain: Column | str, **min_max_aggs: Column
    ) -> DataFrame:
        """Aggregate before joining account keys, so high-volume accounts do not skew the join."""
        aggregated = _aggregate_measures(
            self._facts, grain, ["account_id"], **min_max_aggs
        )
        return _scale_by_multiplicity(
            aggregated.join(self._keys, "account_id", "left").drop("account_id")
        )


def _aggregate_measures(
    fact: DataFrame,
    grain: Sequence[Column | str],
    keys: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    agg_exprs = {
        name: F.expr(sql) for name, sql in _MEASURE_AGGREGATES.items()
    } | extra_aggs
    aggregated = fact.groupBy(*grain, *keys).agg(
        *[agg.alias(name) for name, agg in agg_exprs.items()]
    )
    # Prevent downstream dimension joins from pushing filters down into the ledger scan.
    return (
        block_filter_pushdown(aggregated, *aggregated.columns[: len(grain)])
        if grain
        else aggregated
    )


def _scale_by_multiplicity(subtotals: DataFrame) -> DataFrame:
    multiplicity = F.coalesce(ROW_MULTIPLICITY, F.lit(1))
    return subtotals.withColumns(
        {name: F.col(name) * multiplicity for name in _MEASURE_AGGREGATES}
    ).drop(ROW_MULTIPLICITY)
