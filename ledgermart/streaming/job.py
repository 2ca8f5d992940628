"""Shared streaming job infrastructure: the file source, checkpointing and query startup."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgermart.bank import Bank
from ledgermart.session import get_setting
from ledgermart.sources import files
from ledgermart.sources.feeds import split_into_arrival_batches
from ledgermart.sources.scratch import transient_folder
from ledgermart.sources.tables import SCHEMAS
from ledgermart.sources.warehouse import Warehouse
from ledgermart.staging.models import stage_messages

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


class Inbox:
    """Landing directory for Parquet message files, under ``trans_feed/`` and ``account_feed/``."""

    def __init__(
        self, spark: SparkSession, folder: str, max_batch_bytes: int = 8 * 2**30
    ):
        self.spark = spark
        self.folder = folder
        self.max_batch_bytes = max_batch_bytes

    def post(self, feed: str, messages: DataFrame) -> None:
        """Append raw messages to the ``"trans"`` or ``"account"`` feed."""
        messages.write.mode("append").parquet(f"{self.folder}/{feed}_feed")

    def stream(self, feed: str) -> DataFrame:
        """Return a stream of staged messages. A backlog is read in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[f"{feed}_feed"])
        reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return stage_messages(feed, reader.parquet(f"{self.folder}/{feed}_feed"))


class StreamJob(ABC):
    """Base class for jobs that maintain a ``live.<name>`` table. ``bank`` has the static tables."""

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]] = ("trans",)

    def __init__(self, warehouse: Warehouse, bank: Bank):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.bank = bank

    @abstractmethod
    def writer(self, *messages: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink, given a stream for each of its ``feeds``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def lasting_setting(self, name: str) -> int:
        """Return a setting pinned at the job's first start, as it determines the state layout."""
        path = f"{self.warehouse.path('checkpoints', self.name)}/{name}.json"
        if files.read_json(self.spark, path) is None:
            files.write_json(self.spark, path, get_setting(self.spark, name))
        return files.read_json(self.spark, path)

    def start(self, inbox: Inbox, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or else stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*map(inbox.stream, self.feeds)).trigger(**trigger)
        writer = writer.option(
            "checkpointLocation", self.warehouse.path("checkpoints", self.name)
        )
        # A query copies the session config at startup, so the settings can be unset afterwards.
        with _temporary_default_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, inbox: Inbox) -> None:
        """Process all messages that have arrived since the last run, then stop."""
        self.start(inbox).awaitTermination()

    def backfill(self, batches: int = 3) -> DataFrame:
        """Replay the bank's archived feeds in arrival order, running the job once per batch."""
        feed_batches = {
            f: split_into_arrival_batches(self.bank.table(f"{f}_feed"), batches)
            for f in self.feeds
        }
        with transient_folder(self.spark) as folder:
            inbox = Inbox(self.spark, folder)
            for batch_index in range(batches):
                for feed in self.feeds:
                    inbox.post(feed, feed_batches[feed][batch_index])
                self.catch_up(inbox)
        return self.result()


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
