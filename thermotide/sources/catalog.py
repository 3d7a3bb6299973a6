"""Permanent views in the session catalog that expose a table's current version to other tools."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class CatalogView:
    """A permanent view over selected columns of a set of Parquet folders.

    Repointing the view is one atomic catalog update, so readers see either the old folders or the
    new ones. Column comments come from the files.
    """

    database: str
    name: str
    columns: Sequence[str]

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    def point_to(
        self, spark: SparkSession, location: str, folders: Sequence[str]
    ) -> None:
        """Create or repoint the view. Requires at least one folder, and each must contain a file."""
        view_name = f"{_quote_identifier(self.database)}.{_quote_identifier(self.name)}"
        path_glob = f"{location}/{{{','.join(folders)}}}"
        query = f"SELECT {', '.join(map(_quote_identifier, self.columns))} FROM parquet.{_quote_identifier(path_glob)}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}")
        command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
        spark.sql(f"{command} VIEW {view_name} AS {query}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
