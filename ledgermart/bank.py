"""Access to a bank's input tables and the staging views that most jobs read from."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgermart.concurrency import run_concurrently
from ledgermart.sources import files
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.lookups import LOOKUP_TABLES
from ledgermart.sources.scratch import transient_folder
from ledgermart.sources.tables import RAW_COLUMNS, read_table
from ledgermart.sources.warehouse import MARTS, RAW, SCREENED, SEEDS, Warehouse
from ledgermart.staging import ledger
from ledgermart.staging.codes import CodeBook
from ledgermart.staging.models import (
    MODELLED_TABLES,
    stage,
    stage_deduplicated,
    stage_messages,
)
from ledgermart.staging.scope import BuildSettings, Scope

POSTINGS = "fact_posting"


def load_code_book(warehouse: Warehouse) -> CodeBook:
    """Load the code book from the warehouse's lookup tables."""
    return CodeBook.from_lists(lambda name: warehouse.table(SEEDS, LOOKUP_TABLES[name]))


class Bank:
    """Provides access to input tables through ``table``, which takes a name from ``SCHEMAS``.

    The other methods take the short name of an extract table, such as ``"trans"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_reader: Callable[[str], DataFrame],
        settings: BuildSettings = BuildSettings(),
    ):
        self.spark = spark
        self.table = cache(table_reader)
        self.settings = settings
        self.calendar = settings.calendar

    @staticmethod
    def open(spark: SparkSession, tables_dir: str) -> "Bank":
        """Open a directory of ``<name>.parquet`` tables, or a warehouse with its last build scope."""
        warehouse = Warehouse(spark, tables_dir)
        if warehouse.exists(RAW, "trans"):
            return WarehouseBank(warehouse)
        return Bank(spark, partial(read_table, spark, tables_dir))

    def as_delivered(self) -> "Bank":
        """Return this bank with all delivered rows, including any quarantined by screening."""
        return self

    def with_codes(self, codes: CodeBook) -> "Bank":
        """Return a bank with the same data and a different code book."""

        def table_reader(name: str) -> DataFrame:
            return codes.table if name == "code_lookup" else self.table(name)

        return Bank(self.spark, table_reader, self.settings)

    def raw(self, name: str) -> DataFrame:
        """Return an extract table as unparsed strings."""
        return self.table(f"raw_{name}")

    def raw_tables(self, names: Iterable[str] = RAW_COLUMNS) -> dict[str, DataFrame]:
        """Return extract tables keyed by full name, such as ``raw_trans``."""
        return {f"raw_{name}": self.raw(name) for name in names}

    def staged(self, name: str, strict: bool = False) -> DataFrame:
        """Return all rows of an extract table, typed and cleaned."""
        return stage(name, self.raw(name), strict)

    def staging_views(self, strict: bool = False) -> dict[str, DataFrame]:
        """Return the star schema's three staging views keyed by name, such as ``stg_trans``."""
        return {f"stg_{name}": self.staged(name, strict) for name in MODELLED_TABLES}

    def keyed(self, name: str) -> DataFrame:
        """Stage an extract table and deduplicate it by id, dropping null and conflicting ids."""
        return stage_deduplicated(name, self.raw(name))

    def messages(self, name: str) -> DataFrame:
        """Return the staged message feed for ``"trans"`` or ``"account"``."""
        return stage_messages(name, self.table(f"{name}_feed"))

    def export(
        self,
        delivery: Delivery,
        tables: Iterable[str] = RAW_COLUMNS,
        lookups: bool = True,
    ) -> Delivery:
        """Write extract tables, and optionally lookup tables, as the files of a new delivery."""
        unscreened = self.as_delivered()
        exports = [
            partial(
                delivery.write_tables, {name: unscreened.raw(name) for name in tables}
            )
        ]
        if lookups:
            exports.append(partial(delivery.write_lookups, self.table("code_lookup")))
        run_concurrently(self.spark, *exports)
        return delivery

    @contextmanager
    def delivered(
        self, tables: Iterable[str] = RAW_COLUMNS, lookups: bool = True
    ) -> Iterator[Delivery]:
        """Yield a delivery exported to a temporary directory that is removed on exit."""
        with transient_folder(self.spark) as temp_dir:
            yield self.export(Delivery(self.spark, temp_dir), tables, lookups)

    @cached_property
    def codes(self) -> CodeBook:
        return CodeBook(self.table("code_lookup"))

    @cached_property
    def postings(self) -> DataFrame:
        """All postings, including duplicates."""
        return ledger.postings(self.staged("trans"), self.codes, self.calendar)

    @cached_property
    def keyed_postings(self) -> DataFrame:
        """Postings deduplicated by transaction id, excluding null and conflicting ids."""
        return ledger.postings(self.keyed("trans"), self.codes, self.calendar)

    def store_postings(self, warehouse: Warehouse) -> DataFrame:
        """Materialize the postings as a typed mart and return the stored table."""
        return warehouse.store(MARTS, POSTINGS, self.postings)


class WarehouseBank(Bank):
    """Reads extract and lookup tables from a warehouse. Feeds are expected in its root directory.

    Defaults to the rows and settings of the last build, so reports never count rows that are
    excluded from the marts.

    Parsing strings dominates report run time, so reports reuse the materialized postings until
    the transactions or the transaction type lookup are reloaded.
    """

    def __init__(self, warehouse: Warehouse, scope: Scope | None = None):
        self.scope = scope or Scope.of_last_build(warehouse)
        super().__init__(warehouse.spark, self._read, self.scope.settings)
        self.warehouse = warehouse
        self._origin_path = f"{warehouse.path(MARTS, POSTINGS)}/origin.json"

    def as_delivered(self) -> Bank:
        return WarehouseBank(self.warehouse, replace(self.scope, screened=False))

    @cached_property
    def postings(self) -> DataFrame:
        if files.read_json(self.spark, self._origin_path) == self._versions():
            return self.warehouse.table(MARTS, POSTINGS)
        return super().postings

    def store_postings(self, warehouse: Warehouse) -> DataFrame:
        stored = super().store_postings(warehouse)
        if warehouse.root == self.warehouse.root:
            files.write_json(self.spark, self._origin_path, self._versions())
        return stored

    def _versions(self) -> dict:
        sources = [(RAW, "trans"), (SCREENED, "trans"), (SEEDS, LOOKUP_TABLES["type"])]
        versions = [
            self.warehouse.version(*table) for table in (*sources, (MARTS, POSTINGS))
        ]
        return self.scope.to_json() | {"versions": versions}

    def _read(self, name: str) -> DataFrame:
        if name.startswith("raw_"):
            return self.scope.raw_table(self.warehouse, name.removeprefix("raw_"))
        if name == "code_lookup":
            return load_code_book(self.warehouse).table
        return read_table(self.spark, self.warehouse.root, name)
