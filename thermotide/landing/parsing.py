"""Parse landed files into headers and records, resolving columns against each file's own header.

No shuffle is needed: each file is parsed in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from thermotide.datasets import (
    DATASETS,
    LANDED_FILES_SCHEMA,
    Dataset,
    field_with_comment,
)
from thermotide.functions import cells, csv_text
from thermotide.operators.selection import filter_without_pushdown

FILE_COLUMNS = ("file_id", "dataset", "object_key", "landed_at")


def select_by_dataset(build_expr: Callable[[Dataset], Column]) -> Column:
    """Select a dataset-specific expression based on each row's ``dataset`` column."""
    return F.coalesce(
        *(
            F.when(F.col("dataset") == dataset.name, build_expr(dataset))
            for dataset in DATASETS
        )
    )


def with_headers(files: DataFrame) -> DataFrame:
    """Filter to known datasets and add ``header``, ``required`` and ``missing`` array columns."""
    return (
        files.filter(F.col("dataset").isin([dataset.name for dataset in DATASETS]))
        .withColumn("header", csv_text.header(F.col("content")))
        .withColumn(
            "required",
            select_by_dataset(lambda dataset: F.lit(dataset.required_columns)),
        )
        .withColumn("missing", F.array_except("required", "header"))
    )


def header_fault() -> Column:
    """Return the header error for a file from :func:`with_headers`, or null if there is none."""
    return F.when(F.size("header") == 0, "no_header").when(
        F.size("missing") > 0, "missing_columns"
    )


def validate_records(files: DataFrame) -> DataFrame:
    """Return one row per ``record``, with ``record_no``, ``cells`` and any rejection ``reason``.

    Record 0 is the header. A file with a ``header_fault`` yields one row with a null ``record_no``.
    """
    column_indices = F.transform(
        "required", lambda name: F.array_position("header", name).cast("int") - 1
    )
    raw_records = F.when(
        F.col("header_fault").isNull(), csv_text.records(F.col("content"))
    )
    time_cell = select_by_dataset(lambda dataset: _get_cell(dataset, dataset.time))
    is_malformed = (F.size("cells") > F.col("width")) | csv_text.has_open_quote(
        F.col("record")
    )
    has_invalid_time = select_by_dataset(
        lambda dataset: cells.is_invalid_time(F.col("time_cell"), dataset.time_type)
    )
    reason = F.when(is_malformed, "malformed").when(
        is_data_record() & has_invalid_time, "bad_time"
    )
    return (
        with_headers(files)
        .withColumns(
            {
                "header_fault": header_fault(),
                "places": column_indices,
                "width": F.size("header"),
            }
        )
        .select(
            *FILE_COLUMNS,
            "header_fault",
            "places",
            "width",
            F.posexplode_outer(raw_records).alias("record_no", "record"),
        )
        .withColumn("cells", csv_text.split_raw_cells(F.col("record")))
        .withColumn("time_cell", time_cell)
        .withColumn("reason", reason)
    )


def is_data_record() -> Column:
    """Return a predicate matching the non-header records from :func:`validate_records`."""
    return F.col("record_no") > 0


def record_schema(dataset: Dataset) -> StructType:
    """Return the staging schema with lineage columns appended."""
    record_no = field_with_comment(
        "record_no", LongType(), "Place in the file, from 1 after the header"
    )
    lineage_fields = [
        LANDED_FILES_SCHEMA["object_key"],
        LANDED_FILES_SCHEMA["file_id"],
        record_no,
    ]
    return StructType([*dataset.schema, *lineage_fields])


def get_valid_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a dataset's records that pass validation, cast to its schema."""
    raw_columns = {name: _get_cell(dataset, name) for name in dataset.columns}
    typed_columns = {
        field.name: cells.cast_cell(F.col(field.name), field.dataType)
        for field in dataset.schema
    }
    records = validate_records(files.filter(F.col("dataset") == dataset.name))
    valid_records = filter_without_pushdown(
        records, is_data_record() & F.col("reason").isNull()
    )
    return (
        valid_records.withColumns(raw_columns)
        .withColumns(typed_columns)
        .select(*record_schema(dataset).names)
    )


def _get_cell(dataset: Dataset, column: str) -> Column:
    """Look up a staging column's cell by header position, or null if the record is too short."""
    return csv_text.unquoted(
        F.get("cells", F.get("places", dataset.columns.index(column)))
    )
