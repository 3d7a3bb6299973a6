"""A checkpointed streaming job that runs with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermotide.sources.stores import Warehouse

# No job uses a watermark, so late updates are always processed and replays are always deduplicated.
# State therefore grows with the feed and is kept on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint in the warehouse, if one exists.

    Attributes:
        name: Name of the job's checkpoint folder in the warehouse.
        writer: The stream writer, with its sink configured.
        stored: Callable that reads the job's output so far.
    """

    warehouse: Warehouse
    name: str
    writer: DataStreamWriter
    stored: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored output."""
        self._start(availableNow=True).awaitTermination()
        return self.stored()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a query that triggers every ``interval`` (e.g. ``"1 minute"``) until stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger) -> StreamingQuery:
        checkpoint = self.warehouse.location(f"checkpoints/{self.name}")
        # A streaming query copies the session config when it starts.
        with _START_LOCK, _temporary_defaults(self.warehouse.spark, STATE_SETTINGS):
            return (
                self.writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
