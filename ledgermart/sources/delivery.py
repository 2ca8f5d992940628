"""Read and write deliveries. A delivery is a folder containing one extract from the bank.

::

    <folder>/account.csv ... trans.csv    semicolon-separated; a file or a folder of part files
    <folder>/lookups/<table>.csv          comma-separated code lists; optional
    <folder>/manifest.json                ``{"trans": {"rows": 123}, ...}``; optional
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.concurrency import map_concurrently
from ledgermart.session import balanced_scan_splits
from ledgermart.sources import files
from ledgermart.sources.delimited import read_delimited, write_delimited
from ledgermart.sources.lookups import LOOKUP_TABLES, lookup_columns, standard_lookup
from ledgermart.sources.tables import observe_row_count

# The row counts in the documentation of the bank's original extract.
DOCUMENTED_ROW_COUNTS = {
    "account": 4_500,
    "card": 892,
    "client": 5_369,
    "disp": 5_369,
    "district": 77,
    "loan": 682,
    "order": 6_471,
    "trans": 1_056_320,
}


class Delivery:
    """Reads and writes the files of one delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.lookups_folder = f"{self.folder}/lookups"

    def manifest(self) -> dict[str, int]:
        """Return the expected row count per table, or the documented counts if there is no manifest."""
        manifest = files.read_json(self.spark, f"{self.folder}/manifest.json")
        if manifest is None:
            return DOCUMENTED_ROW_COUNTS
        return {name: entry["rows"] for name, entry in manifest.items()}

    def fingerprint(self) -> dict:
        """Return the manifest and a hash of the delivered files' paths, sizes and modification times."""
        manifest = self.manifest()
        expected_paths = [self.lookups_folder, *map(self.table_path, manifest)]
        existing_paths = [
            path for path in expected_paths if files.exists(self.spark, path)
        ]
        files_df = self.spark.read.load(
            existing_paths, "binaryFile", recursiveFileLookup=True
        )
        (digest,) = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return {"manifest": manifest, "files": digest}

    def table_path(self, name: str) -> str:
        """Return the expected path of a table's file."""
        return f"{self.folder}/{name}.csv"

    def read_table(self, name: str) -> DataFrame:
        """Read one table of the extract with all columns as strings."""
        return read_delimited(self.spark, self.table_path(name))

    def read_lookup(self, code_list: str) -> DataFrame:
        """Read a code list as strings, falling back to the standard list if the delivery has no lookups."""
        if not files.exists(self.spark, self.lookups_folder):
            return standard_lookup(self.spark, code_list)
        path = self._lookup_path(code_list)
        columns = lookup_columns(code_list)
        return read_delimited(self.spark, path, ",", columns, is_small=True)

    def require_lookups(self) -> None:
        """Raise ``FileNotFoundError`` unless the delivery includes its own code lists."""
        if not files.exists(self.spark, self.lookups_folder):
            raise FileNotFoundError(f"Missing code lists: {self.lookups_folder}")

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Export tables of string columns, then write a manifest with their row counts."""

        def export_table(name: str) -> dict[str, int]:
            observed_df, get_row_count = observe_row_count(tables[name])
            write_delimited(observed_df, self.table_path(name))
            return {"rows": get_row_count()}

        with balanced_scan_splits(self.spark):
            manifest = map_concurrently(self.spark, export_table, tables)
        files.write_json(self.spark, f"{self.folder}/manifest.json", manifest)

    def write_lookups(self, lookup_df: DataFrame) -> None:
        """Export each code list to a separate file."""

        def export_lookup(code_list: str) -> None:
            entries_df = lookup_df.filter(F.col("code_list") == code_list)
            path = self._lookup_path(code_list)
            write_delimited(entries_df.select(lookup_columns(code_list)), path, ",")

        map_concurrently(self.spark, export_lookup, LOOKUP_TABLES)

    def _lookup_path(self, code_list: str) -> str:
        return f"{self.lookups_folder}/{LOOKUP_TABLES[code_list]}.csv"
