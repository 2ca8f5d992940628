"""Define, write and read the five marts of the transaction star schema."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.concurrency import map_concurrently, run_concurrently
from ledgermart.functions.measures import coalesce_zero, total
from ledgermart.marts import dimensions, facts
from ledgermart.operators.calendar import Calendar
from ledgermart.operators.duplicates import aggregate_id_blocks
from ledgermart.operators.projection import union_labelled
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.warehouse import MARTS, Warehouse
from ledgermart.staging.codes import CodeBook
from ledgermart.staging.ledger import CALENDAR
from ledgermart.staging.models import MESSAGE_VERSION_COLUMNS, with_empty_envelope

FACT_TABLE = "fact_transaction"
DIMENSION_KEYS = dict(facts.FOREIGN_KEYS.values())
MART_KEYS = {**DIMENSION_KEYS, FACT_TABLE: "transaction_id"}

# True for accounts that appear only in the feed.
ANNOUNCED_BY_FEED = "announced_by_feed"
# Determines the sign of a fact's amount; it cannot always be derived from the profile key.
TYPE_CODE = "transaction_type_code"
# Extra columns stored with a mart so that feeds and releases can update it incrementally.
METADATA_COLUMNS = {
    "dim_account": ("branch_district_id", ANNOUNCED_BY_FEED, *MESSAGE_VERSION_COLUMNS),
    FACT_TABLE: ("account_id", TYPE_CODE, *MESSAGE_VERSION_COLUMNS),
}


def define_mart(
    name: str,
    tables: Mapping[str, DataFrame],
    codes: CodeBook,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build a mart with its metadata columns from the staging views and dimensions in ``tables``."""
    match name:
        case "dim_date":
            return dimensions.dim_date(codes.table.sparkSession, calendar)
        case "dim_account":
            accounts = tables["stg_account"].withColumn(ANNOUNCED_BY_FEED, F.lit(False))
            return dimensions.dim_account(
                with_empty_envelope(accounts), codes, METADATA_COLUMNS[name]
            )
        case "dim_district":
            return dimensions.dim_district(tables["stg_district"])
        case "dim_transaction_profile":
            return dimensions.dim_transaction_profile(tables["stg_trans"], codes)
        case "fact_transaction":
            key_lookup = checkpoint(
                facts.build_account_key_lookup(
                    tables["stg_account"], tables["dim_district"]
                )
            )
            if key_lookup.filter(F.col(facts.ROW_MULTIPLICITY) > 1).isEmpty():
                key_lookup = key_lookup.drop(facts.ROW_MULTIPLICITY)
            transactions = tables["stg_trans"]
            passthrough_cols = ["account_id", TYPE_CODE]
            fact = facts.fact_transaction(
                transactions, key_lookup, codes, passthrough_cols, calendar
            )
            return with_empty_envelope(fact).select(
                *fact.columns[len(passthrough_cols) :], *METADATA_COLUMNS[name]
            )
    raise KeyError(name)


class Models(dict[str, DataFrame]):
    """A bank's raw tables, staging views and marts by name, defined lazily and not materialized.

    If ``keyed`` is true, the staging views are deduplicated to one row per id.
    """

    def __init__(self, bank: Bank, keyed: bool = False):
        super().__init__()
        self.bank = bank
        self._stage = bank.keyed if keyed else bank.staged

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "Models":
        """Load the models via ``Bank.open``, reusing any marts already stored in the warehouse."""
        models = cls(Bank.open(spark, tables_dir))
        warehouse = Warehouse(spark, tables_dir)
        for name in MART_KEYS:
            if warehouse.exists(MARTS, name):
                models[name] = read_mart(warehouse, name)
        return models

    def __missing__(self, name: str) -> DataFrame:
        layer, _, source = name.partition("_")
        if layer == "raw":
            self[name] = self.bank.raw(source)
        elif layer == "stg":
            self[name] = self._stage(source)
        else:
            mart = define_mart(name, self, self.bank.codes, self.bank.calendar)
            self[name] = mart.drop(*METADATA_COLUMNS.get(name, ()))
        return self[name]


def unique_account_keys(bank: Bank) -> DataFrame:
    """Build a key lookup with one row per account from deduplicated accounts and districts."""
    districts = dimensions.dim_district(bank.keyed("district"))
    return facts.build_unique_account_key_lookup(bank.keyed("account"), districts)


def store_star(
    warehouse: Warehouse,
    views: Mapping[str, DataFrame],
    codes: CodeBook,
    calendar: Calendar = CALENDAR,
) -> None:
    """Overwrite the four dimensions, then the fact, using the stored districts for branch keys."""

    def store_dimension(name: str) -> DataFrame:
        return warehouse.store(MARTS, name, define_mart(name, views, codes, calendar))

    def define_fact() -> DataFrame:
        upstream = {**views, "dim_district": store_dimension("dim_district")}
        return define_mart(FACT_TABLE, upstream, codes, calendar)

    dimension_jobs = [
        partial(store_dimension, name)
        for name in DIMENSION_KEYS
        if name != "dim_district"
    ]
    fact, *_ = run_concurrently(warehouse.spark, define_fact, *dimension_jobs)
    warehouse.write(MARTS, FACT_TABLE, fact)


def store_missing_marts(
    warehouse: Warehouse, models: Models, names: Iterable[str] = MART_KEYS
) -> None:
    """Write the named marts that are missing from the warehouse, leaving existing ones unchanged."""

    def store_mart(name: str, tables: Mapping[str, DataFrame] = models) -> None:
        mart = define_mart(name, tables, models.bank.codes, models.bank.calendar)
        warehouse.write(MARTS, name, mart)

    missing = [name for name in names if not warehouse.exists(MARTS, name)]
    map_concurrently(
        warehouse.spark, store_mart, [name for name in missing if name != FACT_TABLE]
    )
    if FACT_TABLE in missing:
        accounts = read_mart_with_metadata(warehouse, "dim_account")
        district_table = "dim_district"
        upstream = {
            "stg_account": accounts,
            district_table: read_mart(warehouse, district_table),
        }
        store_mart(FACT_TABLE, upstream | {"stg_trans": models["stg_trans"]})


def read_mart(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a stored mart without its metadata columns."""
    return warehouse.table(MARTS, name).drop(*METADATA_COLUMNS.get(name, ()))


def read_mart_with_metadata(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a mart with its metadata columns. If any are missing, raise instead of rebuilding it."""
    mart = warehouse.table(MARTS, name)
    if missing_cols := [
        column for column in METADATA_COLUMNS[name] if column not in mart.columns
    ]:
        raise ValueError(
            f"{MARTS}.{name} lacks {', '.join(missing_cols)}. Build it again to update it."
        )
    return mart


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read all five stored marts, keyed by table name."""
    return {name: read_mart(warehouse, name) for name in MART_KEYS}


def summarize_marts(warehouse: Warehouse) -> DataFrame:
    """Return row and distinct key counts for each stored mart, plus the fact table's net flow."""

    def summarize(name: str, mart: DataFrame) -> DataFrame:
        key = F.col(MART_KEYS[name])
        if name != FACT_TABLE:
            return mart.agg(
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("distinct_keys"),
            )
        return aggregate_id_blocks(
            mart, key, F.sum("signed_amount").alias("net_flow")
        ).agg(
            coalesce_zero(F.sum("row_count"), "bigint").alias("row_count"),
            coalesce_zero(F.sum("distinct_ids"), "bigint").alias("distinct_keys"),
            total("net_flow").alias("net_flow"),
        )

    marts = read_marts(warehouse)
    return union_labelled({name: summarize(name, mart) for name, mart in marts.items()})
