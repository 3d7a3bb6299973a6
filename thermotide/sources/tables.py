"""Parquet tables with a declared schema that support full and partition-level overwrites."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.functions.periods import year_bucket
from thermotide.parallel import in_parallel
from thermotide.sources.catalog import CatalogView
from thermotide.sources.in_memory import create_empty_df
from thermotide.sources.versions import Version, VersionStore

# Progress marker of each incremental writer, keyed by a name that the writer chooses.
Progress = Mapping[str, int] | None


@dataclass(frozen=True, eq=False)
class PartitionLayout:
    """Partition by the integer ``value``, stored as column ``name``, and sort files by ``order``.

    Each task writes one file per table partition in its data. If ``clustered``, rows are first
    range-partitioned by the partition and sort columns. The file count is then roughly tasks plus
    partitions, and min/max statistics let a filter on the first sort column skip most files.
    """

    name: str
    value: Column
    order: Sequence[str] = ()
    clustered: bool = False


def decade_layout(
    year: Column, sort_cols: Sequence[str] = (), clustered: bool = False
) -> PartitionLayout:
    """Partition by decade for partition pruning on year ranges, and sort for Parquet page skipping."""
    return PartitionLayout("year_bucket", year_bucket(year), sort_cols, clustered)


class Table:
    """A versioned table with atomic commits. Assumes a single writer at a time.

    If a ``view`` is given, it is repointed to the current data after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        layout: PartitionLayout | None = None,
        view: CatalogView | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.layout = layout
        self.view = view
        self.versions = VersionStore(spark, location)

    @property
    def name(self) -> str:
        return self.versions.location.rpartition("/")[2]

    def exists(self) -> bool:
        return self.versions.current().number > 0

    def progress(self, writer: str) -> int | None:
        """Return the last progress marker committed by ``writer``. A full overwrite clears it."""
        return self.versions.current().progress.get(writer)

    def partitions(self) -> set[int]:
        """Return the values of the non-empty partitions."""
        return {
            _parse_partition_value(folder) for folder in self.versions.current().folders
        } - {None}

    def running_digests(self, partitions: Sequence[int]) -> dict[int, int]:
        """Return a cumulative hash per partition that changes when it or a preceding one changes."""
        folders = self.versions.current().folders
        hasher = hashlib.blake2b()
        digests = {}
        for partition in partitions:
            partition_folders = (
                folder
                for folder in folders
                if _parse_partition_value(folder) == partition
            )
            hasher.update("".join(partition_folders).encode())
            digests[partition] = int.from_bytes(hasher.digest()[:8])
        return digests

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, which remains readable across later writes.

        If ``partitions`` is given, all others are pruned without being listed or opened.
        """
        folders = self.versions.published().folders
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._scan(folders)

    def replace(self, df: DataFrame) -> int:
        """Create or fully overwrite the table. Returns the number of rows written."""
        base = self.versions.current()
        folders, row_count = self._write(df)
        self._publish(base, folders, {})
        return row_count

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], progress: Progress = None
    ) -> int:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        base = self.versions.current()
        new_folders, row_count = self._write(df)
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in partitions
        ]
        self._publish(
            base,
            [*retained_folders, *new_folders],
            {**base.progress, **(progress or {})},
        )
        return row_count

    def append(self, df: DataFrame, progress: Progress = None) -> int:
        """Append rows without rewriting existing files. Returns the number of rows written."""
        return self.replace_partitions(df, (), progress)

    def record(self, progress: Progress) -> None:
        """Commit a writer's progress without changing any data."""
        if progress:
            base = self.versions.current()
            self._publish(base, base.folders, {**base.progress, **progress})

    def prepare(self) -> Table:
        """Prepare the table for partition-level writes and return it.

        A missing table is created empty. Unpartitioned data is rewritten using the layout.
        """
        base = self.versions.current()
        unpartitioned_folders = [
            folder for folder in base.folders if _parse_partition_value(folder) is None
        ]
        if base.number == 0:
            self._publish(base, [], {})
        elif self.layout and unpartitioned_folders:
            new_folders, _ = self._write(self._scan(unpartitioned_folders))
            retained_folders = [
                folder for folder in base.folders if folder not in unpartitioned_folders
            ]
            self._publish(base, [*retained_folders, *new_folders], base.progress)
        return self

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self.versions.uri, folders)
        )

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        """Write to a new folder. Returns the non-empty data folders and the row count."""
        folder = self.versions.new_folder()
        df = _conform_to_schema(df, self.schema)
        if self.layout is None:
            df, observation = observe_row_count(df)
            df.write.parquet(self.versions.uri(folder))
            row_count = observation.get["rows"]
            return ([folder] if row_count else []), row_count
        partition_col = self.layout.name
        sort_cols = self.layout.order
        output_df = df.withColumn(partition_col, self.layout.value)
        if self.layout.clustered:
            # Salt with the input partition ID so that skewed keys stay spread across tasks.
            output_df = output_df.withColumn("_task", F.spark_partition_id())
            output_df = output_df.repartitionByRange(
                partition_col, *sort_cols, "_task"
            ).drop("_task")
        # Observe after the range shuffle, whose sampling pass would otherwise double-count rows.
        output_df, observation = observe_row_count(output_df)
        sorted_df = output_df.sortWithinPartitions(partition_col, *sort_cols)
        sorted_df.write.partitionBy(partition_col).parquet(self.versions.uri(folder))
        return self.versions.partitions_in(folder), observation.get["rows"]

    def _publish(
        self, base: Version, folders: Sequence[str], progress: Mapping[str, int]
    ) -> None:
        view_folders = folders
        if self.view and not folders:
            # The view infers its schema from a file, so write a zero-row file for an empty table.
            view_folders = [self.versions.new_folder("_empty")]
            create_empty_df(self.spark, self.schema).write.parquet(
                self.versions.uri(view_folders[0])
            )
        self.versions.publish(
            Version(base.number + 1, folders, self.schema.jsonValue(), progress)
        )
        if self.view:
            self.view.point_to(
                self.spark, self.versions.absolute_location(), view_folders
            )


def replace_together(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite several tables, committing only after all of the writes have succeeded."""
    tables = list(dfs_by_table)
    base_versions = [table.versions.current() for table in tables]
    writes = (partial(table._write, df) for table, df in dfs_by_table.items())
    write_results = in_parallel(tables[0].spark, *writes)
    for table, base, (folders, _) in zip(
        tables, base_versions, write_results, strict=True
    ):
        table._publish(base, folders, {})


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose ``rows`` count is available after the write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast to the schema. Aliasing is required to write column comments to the files."""
    cols_with_metadata = [
        F.col(field.name).alias(field.name, metadata=field.metadata) for field in schema
    ]
    return df.to(schema).select(*cols_with_metadata)


def _parse_partition_value(folder: str) -> int | None:
    _, separator, value = folder.rpartition("=")
    return int(value) if separator else None
