"""Test helpers for comparing results, writing small input tables and injecting failures."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from thermotide import sql_text
from thermotide.datasets import (
    DATASETS,
    INDICATOR_READINGS_SCHEMA,
    LANDED_FILES_SCHEMA,
    Dataset,
)
from thermotide.sources.tables import Table
from thermotide.sources.versions import VersionStore


def build_extract_schema(dataset: Dataset) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in dataset.required_columns]
    )


SCHEMAS = {
    "indicator_readings": INDICATOR_READINGS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    **{dataset.staging_name: dataset.schema for dataset in DATASETS},
    **{dataset.feed_name: dataset.feed_schema for dataset in DATASETS},
    **{
        f"{dataset.name}_extract": build_extract_schema(dataset) for dataset in DATASETS
    },
}


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[tuple]], part: int = 0
) -> str:
    """Write one Parquet part file per input table; the file is empty unless rows are provided."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_dir / f"part-{part}.parquet",
        )
    return str(data_dir)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's reference SQL queries in DuckDB."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return pa.table(connection.sql(sql_text.statement(query_name)))


def run_reference_sql_by_entity(
    query_name: str, data_dir: str
) -> dict[str, list[tuple]]:
    """Group a reference query's sorted rows by the first column (entity), dropping that column."""
    rows_by_entity = defaultdict(list)
    for entity, *values in to_sorted_tuples(run_reference_sql(query_name, data_dir)):
        rows_by_entity[entity].append(tuple(values))
    return dict(rows_by_entity)


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a canonical order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return sorted(
        map(tuple, rows), key=lambda row: [_cell_sort_key(cell) for cell in row]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order. Floats may differ by the tolerance; NaN equals NaN."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    assert actual.schema.names == expected.schema.names, f"{actual.schema.names}"
    assert actual.schema.types == expected.schema.types, f"{actual.schema.types}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final AQE plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_files_by_partition(table: Table) -> dict[int, set[str]]:
    return {
        partition: set(table.read([partition]).inputFiles())
        for partition in table.partitions()
    }


def get_rewritten_partitions(before: Mapping[int, set[str]], table: Table) -> set[int]:
    """Return partitions whose files changed since a :func:`list_files_by_partition` snapshot."""
    after = list_files_by_partition(table)
    return {
        partition
        for partition in {*before, *after}
        if before.get(partition) != after.get(partition)
    }


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def opened_partitions() -> Iterator[dict[str, set[int | None]]]:
    """Track the partitions read from each table within the context, based on input files."""
    partitions_by_table = defaultdict(set)
    original_read = Table.read

    def read_and_track(table: Table, partitions=None) -> DataFrame:
        df = original_read(table, partitions)
        partition_values = (
            Path(file).parent.name.partition("=")[2] for file in df.inputFiles()
        )
        partitions_by_table[table.name].update(
            int(value) if value else None for value in partition_values
        )
        return df

    with mock.patch.object(Table, "read", read_and_track):
        yield partitions_by_table


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_after_change_of(table_name: str) -> Iterator[None]:
    """Raise :class:`Stopped` immediately after a new version of the table is published."""
    original_publish = VersionStore.publish

    def publish_and_stop(version_store: VersionStore, version) -> None:
        original_publish(version_store, version)
        if version_store.location.endswith(f"/{table_name}"):
            raise Stopped(table_name)

    with mock.patch.object(VersionStore, "publish", publish_and_stop):
        yield


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _cell_sort_key(cell) -> tuple:
    if cell is None:
        return (0,)
    if isinstance(cell, float):
        return (2,) if math.isnan(cell) else (1, round(cell, 7))
    return (1, cell)
