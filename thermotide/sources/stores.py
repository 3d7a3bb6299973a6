"""Storage layers: normalised CSV in the lake and typed tables in the warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.checkpoints import new_scratch_path
from thermotide.datasets import INDICATOR_MART_SCHEMA, PUBLISHED_AT, UPDATE_ID, Dataset
from thermotide.functions.periods import year_of
from thermotide.sources.catalog import CatalogView
from thermotide.sources.csv_files import read_internal_csv, write_csv
from thermotide.sources.tables import (
    PartitionLayout,
    Table,
    observe_row_count,
    decade_layout,
)
from thermotide.sources.versions import Version, VersionStore


@dataclass(frozen=True)
class _Store:
    spark: SparkSession
    root: str

    def __post_init__(self):
        if not self.root:
            raise ValueError(
                f"The {type(self).__name__.lower()} location must be given."
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark))

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def superseded(self) -> list[str]:
        """List the :meth:`VersionStore.superseded` folders of every table in this store."""
        return [
            folder
            for name in self._names()
            for folder in self._versions(name).superseded()
        ]

    def _names(self) -> list[str]:
        return VersionStore(self.spark, self.root).children("")

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.location(name))


class Lake(_Store):
    """Stores normalised extracts as CSV, so staging can be reloaded without another download."""

    def replace(self, dataset: Dataset, df: DataFrame) -> int:
        """Atomically overwrite a dataset and return the number of rows written."""
        versions = self.versions(dataset)
        base = versions.current()
        folder = versions.new_folder()
        df, observation = observe_row_count(df)
        write_csv(df, versions.uri(folder))
        versions.publish(Version(base.number + 1, [folder], dataset.schema.jsonValue()))
        return observation.get["rows"]

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset as strings, taking column names from its header."""
        versions = self.versions(dataset)
        (folder,) = versions.published().folders
        return read_internal_csv(self.spark, versions.uri(folder))

    def versions(self, dataset: Dataset) -> VersionStore:
        return self._versions(dataset.name)


@dataclass(frozen=True)
class Warehouse(_Store):
    """Stores the staging tables, the marts and any other tables that the jobs write.

    With a ``catalog`` prefix, staging tables and marts are also registered as permanent views in
    the session catalog, in the databases ``<prefix>_staging`` and ``<prefix>_mart``.
    """

    catalog: str | None = None

    def table(
        self,
        name: str,
        schema: StructType,
        layout: PartitionLayout | None = None,
        view: CatalogView | None = None,
    ) -> Table:
        return Table(self.spark, self.location(name), schema, layout, view)

    def staging(self, dataset: Dataset, schema: StructType | None = None) -> Table:
        """Return the typed staging table as written by a full load: unpartitioned and unsorted.

        Loads that add extra columns pass a ``schema`` that includes them.
        """
        view = self._view("staging", dataset.staging_name, dataset.schema)
        return self.table(dataset.staging_name, schema or dataset.schema, view=view)

    def updatable_staging(self, dataset: Dataset) -> Table:
        """Return the staging table for upserts: partitioned by decade, with update lineage columns.

        The two lineage columns are null for rows written by a full load.
        """
        schema = StructType([*dataset.schema, UPDATE_ID, PUBLISHED_AT])
        layout = decade_layout(year_of(dataset))
        view = self.staging(dataset).view
        return self.table(dataset.staging_name, schema, layout, view)

    def mart(self, dataset: Dataset) -> Table:
        """Return a dataset's annual fact table, partitioned by decade and clustered by entity."""
        return self._mart(dataset.mart_name, dataset.mart_schema, "entity", "year")

    def indicator_mart(self) -> Table:
        """Return the annual fact table for additional indicators, laid out like the other marts."""
        sort_cols = ("entity", "indicator_name", "year")
        return self._mart("fact_indicators", INDICATOR_MART_SCHEMA, *sort_cols)

    def annual_table(self, name: str, schema: StructType) -> Table:
        """Return a table sorted by ``entity`` and ``year`` and partitioned like the marts."""
        return self.table(
            name, schema, decade_layout(F.col("year"), ("entity", "year"))
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite an unpartitioned table, then read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table using its stored schema."""
        schema = StructType.fromJson(self._versions(name).published().schema)
        return self.table(name, schema).read()

    def create_views(self) -> list[str]:
        """Register each table's current snapshot as a temp view and return the view names."""
        names = [
            name for name in self._names() if self._versions(name).current().number > 0
        ]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def _mart(self, name: str, schema: StructType, *sort_cols: str) -> Table:
        layout = decade_layout(F.col("year"), sort_cols, clustered=True)
        return self.table(name, schema, layout, self._view("mart", name, schema))

    def _view(self, layer: str, name: str, schema: StructType) -> CatalogView | None:
        return (
            CatalogView(f"{self.catalog}_{layer}", name, schema.names)
            if self.catalog
            else None
        )
