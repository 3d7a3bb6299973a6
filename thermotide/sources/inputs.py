"""Readers for the input tables used by the predefined queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermotide.datasets import INDICATOR_READINGS_SCHEMA, LANDED_FILES_SCHEMA, Dataset
from thermotide.sources.extracts import read_extract
from thermotide.sources.stores import Warehouse

# Streams process their backlog in micro-batches of approximately this size.
MICRO_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the Parquet files or folders named ``<table>.parquet`` in one folder."""

    spark: SparkSession
    folder: str

    def extract(self, dataset: Dataset) -> DataFrame:
        """Read the latest release as strings, keeping the source columns for ingest to validate."""
        return read_extract(self.spark, dataset, self._path(f"{dataset.name}_extract"))

    def staged(self, dataset: Dataset) -> DataFrame:
        """Read the staged release, using the current staging table if the folder is a warehouse."""
        table = Warehouse(self.spark, self.folder).staging(dataset)
        return (
            table.read() if table.exists() else self._read(table.name, dataset.schema)
        )

    def updates(self, dataset: Dataset) -> DataFrame:
        """Read the change feed of new and revised rows."""
        return self._read(dataset.feed_name, dataset.feed_schema)

    def indicator_readings(self) -> DataFrame:
        """Read dated readings of the additional indicators, in long format."""
        return self._read("indicator_readings", INDICATOR_READINGS_SCHEMA)

    def landed_files(self) -> DataFrame:
        """Read the table of downloaded CSV files, with one row per file version."""
        return self._read("landed_files", LANDED_FILES_SCHEMA)

    def update_stream(self, dataset: Dataset) -> DataFrame:
        return self._stream(dataset.feed_name, dataset.feed_schema)

    def landed_file_stream(self) -> DataFrame:
        return self._stream("landed_files", LANDED_FILES_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _stream(self, table_name: str, schema: StructType) -> DataFrame:
        # The streaming file source rejects a path to a single file, but accepts a glob matching it.
        path_glob = self._path("{" + table_name + "}")
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).parquet(path_glob)

    def _path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"
