"""A warehouse of Parquet tables under one root directory, addressed by layer and name."""

import uuid
from collections.abc import Iterable, Sequence
from statistics import mode
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType, LongType, StructType

from ledgermart.operators.broadcasts import flag_possible_members, with_packed_number
from ledgermart.sources import files
from ledgermart.sources.scratch import checkpoint, scratch_path
from ledgermart.sources.tables import observe_row_count

RAW = "raw"
SEEDS = "seeds"
SCREENED = "screened"
QUARANTINE = "quarantine"
STAGING = "staging"
MARTS = "marts"
LIVE = "live"
MODELS = "models"
AUDIT = "audit"

_STORED_LAYERS = (RAW, SEEDS, SCREENED, QUARANTINE, MARTS, LIVE, MODELS, AUDIT)
_BLUE, _GREEN = "blue", "green"
# Compact a table once it has at least _SEVERAL amendments totalling _FOLD_SHARE or more of its base
# size, or _VERY_MANY amendments of any size.
_FOLD_SHARE, _SEVERAL, _VERY_MANY = 0.25, 8, 1_000
# The data is mostly digits and hexadecimal keys, which Snappy compresses poorly.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Tasks read whole row groups, so keep them small to spread a table evenly across tasks.
_ROW_GROUP_BYTES = 16 * 2**20
# Large enough for codes and dates; ids and amounts exceed it within a few thousand rows.
_TEXT_DICTIONARY_BYTES = 64 * 2**10


class _TableMetadata(NamedTuple):
    folder: str
    schema: dict
    partition_by: str | None
    version: str = ""
    rows: int | None = None
    # The key column of each amendment, in order, and the total size of all amendments.
    amendments: Sequence[str] = ()
    amended_bytes: int = 0


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register a staging model as a global temp view without materializing it.

    The view is ``staging.<name>`` in a session from ``build_session``, else ``global_temp.<name>``.
    """
    df.createOrReplaceGlobalTempView(name)
    return df


class Warehouse:
    """Single-writer tables stored at ``<root>/<layer>/<name>``. Staging contains only views.

    Overwrites use a blue-green swap: new rows are written to the inactive subdirectory, and then
    ``current.json`` is updated to point at it. Readers never see a partially written table, and a
    failed write leaves the previous version in place. Small upserts are stored as amendments
    (merge-on-read delta files) next to the base data and are committed in the same way.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to an empty one in shared scratch space."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def path(self, layer: str, name: str) -> str:
        """Return the table's root directory, which holds all of its data and metadata."""
        for identifier in (layer, name):
            if not identifier.isidentifier():
                raise ValueError(f"Not a layer or table name: {identifier!r}")
        return f"{self.root}/{layer}/{name}"

    def location(self, layer: str, name: str) -> str:
        """Return the directory containing the table's current Parquet files."""
        return f"{self.path(layer, name)}/{self._require(layer, name).folder}"

    def next_location(self, layer: str, name: str) -> str:
        """Return the target directory for the table's next overwrite."""
        metadata = self._describe(layer, name)
        folder = _GREEN if metadata and metadata.folder == _BLUE else _BLUE
        return f"{self.path(layer, name)}/{folder}"

    def exists(self, layer: str, name: str) -> bool:
        """Return True if the table has a committed version."""
        return self._describe(layer, name) is not None

    def version(self, layer: str, name: str) -> str | None:
        """Return a token that changes whenever the table does, or None if it does not exist."""
        metadata = self._describe(layer, name)
        return metadata and metadata.version

    def row_count(self, layer: str, name: str) -> int:
        """Return the row count recorded at write time, or recount if the table has changed."""
        cached_count = self._require(layer, name).rows
        return self.table(layer, name).count() if cached_count is None else cached_count

    def is_amended(self, layer: str, name: str) -> bool:
        """Return True if the table has amendments that have not been compacted yet."""
        return bool(self._require(layer, name).amendments)

    def table(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a table with its amendments applied."""
        metadata = self._require(layer, name)
        schema = StructType.fromJson(metadata.schema)
        location = f"{self.path(layer, name)}/{metadata.folder}"
        base_df = self.spark.read.schema(schema).parquet(location)
        if not metadata.amendments:
            return base_df.to(schema) if metadata.partition_by else base_df
        amendments_df = self.spark.read.schema(schema).parquet(f"{location}-amendments")
        return _apply_amendments(base_df, amendments_df, metadata.amendments)

    def write(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table, creating its layer if needed."""
        location, (observed_df, get_row_count) = self.next_location(
            layer, name
        ), observe_row_count(df)
        writer = observed_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**_encoding(layer, df)).parquet(
            location, partitionBy=partition_by
        )
        self._switch_over(layer, name, df, partition_by, get_row_count())

    def amend(self, layer: str, name: str, df: DataFrame, key: str) -> int:
        """Upsert ``df``, replacing all rows with the same non-null ``key``; return its row count.

        Only the upserted rows are written, and ``df`` may read from the table. The table is created
        if missing, and is periodically compacted and sorted by the most frequently used upsert key.
        """
        metadata = self._describe(layer, name)
        if metadata is None:
            self.write(layer, name, df)
            return self.row_count(layer, name)
        if metadata.partition_by:
            raise ValueError(
                f"{layer}.{name} is partitioned, and so is changed by partition."
            )
        location = self.location(layer, name)
        keys = [*metadata.amendments, key]
        amendment_dir = f"{location}-amendments/amendment={len(keys)}"
        observed_df, get_row_count = observe_row_count(
            df.select(StructType.fromJson(metadata.schema).names)
        )
        observed_df.write.mode("overwrite").options(**_COMPRESSION).parquet(
            amendment_dir
        )
        if not get_row_count():
            return 0
        amended_bytes = metadata.amended_bytes + files.get_folder_size(
            self.spark, amendment_dir
        )
        self._publish(
            layer,
            name,
            metadata._replace(rows=None, amendments=keys, amended_bytes=amended_bytes),
        )
        is_large = len(
            keys
        ) >= _SEVERAL and amended_bytes >= _FOLD_SHARE * files.get_folder_size(
            self.spark, location
        )
        if is_large or len(keys) >= _VERY_MANY:
            repartitioned_df = self.table(layer, name).repartitionByRange(mode(keys))
            self.write(layer, name, repartitioned_df.sortWithinPartitions(mode(keys)))
        return get_row_count()

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.write(layer, name, df)
        return self.table(layer, name)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        if metadata := self._describe(layer, name):
            writer = df.write.mode("append")
            writer.parquet(
                self.location(layer, name), partitionBy=metadata.partition_by
            )
            self._publish(layer, name, metadata._replace(rows=None))
        else:
            self.write(layer, name, df)

    def sink(
        self,
        layer: str,
        name: str,
        stream_df: DataFrame,
        partition_by: str | None = None,
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to a table. Readers see only committed batches."""
        if not self.exists(layer, name):
            self._switch_over(layer, name, stream_df, partition_by, rows=None)
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.location(layer, name)
        )
        return writer.partitionBy(partition_by) if partition_by else writer

    def replace_partitions(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partitions_to_clear: Iterable[int] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate ``partitions_to_clear``.

        ``df`` may read from the table itself: Spark commits the new files after all tasks finish.
        """
        metadata = self._require(layer, name)
        location = self.location(layer, name)
        partition_col = metadata.partition_by
        self._publish(layer, name, metadata._replace(rows=None))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(location, partitionBy=partition_col)
        for value in partitions_to_clear:
            empty_df = df.drop(partition_col).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{location}/{partition_col}={int(value)}"
            )

    def attach(self) -> None:
        """Register every stored table as a view in the session catalog, e.g. ``raw.order``.

        Call this again after a build so that the views point at the overwritten tables' new files.
        """
        for layer in _STORED_LAYERS:
            for name in files.list_names(self.spark, f"{self.root}/{layer}"):
                if name.isidentifier() and self.exists(layer, name):
                    self._attach(layer, name)

    def _attach(self, layer: str, name: str) -> None:
        metadata = self._require(layer, name)
        location = self.location(layer, name)
        schema = StructType.fromJson(metadata.schema)
        # An empty table may have no files to infer the schema from.
        empty_source = f"inline(cast(array() AS array<struct<{schema.toDDL()}>>))"
        is_empty = self.spark.read.schema(schema).parquet(location).isEmpty()
        source = empty_source if is_empty else f"parquet.`{location}`"
        query = f"SELECT * FROM {source}"
        if metadata.amendments:
            query = _apply_amendments_sql(
                metadata, source, f"parquet.`{location}-amendments`"
            )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")

    def _switch_over(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        rows: int | None,
    ) -> None:
        folder = self.next_location(layer, name).rpartition("/")[2]
        schema = df.schema.toNullable().jsonValue()
        self._publish(
            layer, name, _TableMetadata(folder, schema, partition_by, rows=rows)
        )

    def _publish(self, layer: str, name: str, metadata: _TableMetadata) -> None:
        content = metadata._replace(version=uuid.uuid4().hex)._asdict()
        files.write_json(self.spark, f"{self.path(layer, name)}/current.json", content)

    def _describe(self, layer: str, name: str) -> _TableMetadata | None:
        content = files.read_json(self.spark, f"{self.path(layer, name)}/current.json")
        return content and _TableMetadata(**content)

    def _require(self, layer: str, name: str) -> _TableMetadata:
        if metadata := self._describe(layer, name):
            return metadata
        raise FileNotFoundError(f"No complete table {layer}.{name} in {self.root}")


def _encoding(layer: str, df: DataFrame) -> dict[str, str | int]:
    """Return Parquet write options that avoid dictionary encoding for ids and amounts.

    High-cardinality dictionaries save little space and cost a cache miss per value written or read.
    In all-string layers, only the dictionary size can distinguish these columns from codes.
    """
    options = _COMPRESSION | {"parquet.block.size": _ROW_GROUP_BYTES}
    if layer in (RAW, SCREENED):
        return options | {"parquet.dictionary.page.size": _TEXT_DICTIONARY_BYTES}
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, LongType | DecimalType)
    ]
    return options | {
        f"parquet.enable.dictionary#{name}": "false" for name in numeric_cols
    }


def _apply_amendments(
    base_df: DataFrame, amendments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge base rows and amendments, dropping rows superseded by a later amendment.

    The amended keys are broadcast to avoid shuffling the table. If they are too large to broadcast
    even when packed, a Bloom filter selects candidate rows and only those are joined.
    """
    amendment_id = F.col("amendment")
    amendments_df = amendments_df.filter(amendment_id <= len(keys))
    merged_df = base_df.withColumn("amendment", F.lit(0)).unionByName(amendments_df)
    unpacked_lookups = {}
    for key in dict.fromkeys(keys):
        amendment_ids = [
            n for n, amendment_key in enumerate(keys, 1) if amendment_key == key
        ]
        key_amendments_df = amendments_df.filter(
            amendment_id.isin(amendment_ids)
        ).dropna(subset=key)
        latest_df = key_amendments_df.groupBy(key).agg(
            F.max(amendment_id).alias("_latest")
        )
        with_latest_df = with_packed_number(
            merged_df, latest_df, key, "_latest", amendment_ids[-1]
        )
        if with_latest_df is not None:
            merged_df = with_latest_df.filter(amendment_id >= F.col("_latest")).drop(
                "_latest"
            )
            continue
        flag_col, unpacked_lookups[key] = f"_doubtful_{key}", checkpoint(latest_df)
        merged_df = flag_possible_members(
            merged_df, unpacked_lookups[key].select(key), flag_col
        )
        merged_df = merged_df.withColumn(
            flag_col,
            F.col(flag_col) & F.isnotnull(key) & (amendment_id < amendment_ids[-1]),
        )
    if not unpacked_lookups:
        return merged_df.select(base_df.columns)

    is_candidate = F.expr(" OR ".join(f"`_doubtful_{key}`" for key in unpacked_lookups))
    candidates_df = merged_df.filter(is_candidate)
    for key, latest_df in unpacked_lookups.items():
        is_superseded = (F.col(key) == F.col("_amended")) & (
            amendment_id < F.col("_latest")
        )
        candidates_df = candidates_df.join(
            latest_df.toDF("_amended", "_latest"), is_superseded, "anti"
        )
    return merged_df.filter(~is_candidate).union(candidates_df).select(base_df.columns)


def _apply_amendments_sql(
    metadata: _TableMetadata, rows: str, amendments_source: str
) -> str:
    """Build the SQL equivalent of ``_apply_amendments`` for use in a view."""
    columns = ", ".join(
        f"`{name}`" for name in StructType.fromJson(metadata.schema).names
    )
    query = (
        f"SELECT {columns} FROM (SELECT {columns}, 0 AS amendment FROM {rows} UNION ALL "
        f"SELECT {columns}, amendment FROM {amendments_source} WHERE amendment <= {len(metadata.amendments)})"
    )
    for key in dict.fromkeys(metadata.amendments):
        amendment_ids = ", ".join(
            str(n)
            for n, amendment_key in enumerate(metadata.amendments, 1)
            if amendment_key == key
        )
        query += (
            f" ANTI JOIN (SELECT `{key}` AS amended_key, max(amendment) AS latest FROM {amendments_source} "
            f"WHERE amendment IN ({amendment_ids}) GROUP BY `{key}`) "
            f"ON `{key}` = amended_key AND amendment < latest"
        )
    return query
