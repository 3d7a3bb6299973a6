"""Conform raw string data to a dataset's schema without dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import MISSING_LABEL, Dataset
from thermotide.functions import cells


class MissingColumnsError(ValueError):
    """Raised when the input is missing columns that the dataset requires."""

    def __init__(self, missing: Sequence[str], received: Sequence[str]):
        super().__init__(
            f"Missing required columns {list(missing)}; received {list(received)}"
        )
        self.missing = list(missing)
        self.received = list(received)


def require_columns(received: Sequence[str], required: Sequence[str]) -> None:
    """Raise if any required column is missing. Unlike in Spark, matching is case-sensitive."""
    missing = [name for name in required if name not in received]
    if missing:
        raise MissingColumnsError(missing, received)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, using the first occurrence of a duplicate name."""
    received = df.columns
    require_columns(received, names)
    by_position = df.toDF(*(f"_{position}" for position in range(len(received))))
    return by_position.select(
        *(F.col(f"_{received.index(name)}").alias(name) for name in names)
    )


def normalise(
    extract: DataFrame, dataset: Dataset, missing_label: str | None = MISSING_LABEL
) -> DataFrame:
    """Rename and cast an extract's columns to the staging schema. See :func:`conform`."""
    renamed = select_columns(extract, dataset.required_columns).toDF(*dataset.columns)
    return conform(renamed, dataset, missing_label)


def conform(
    df: DataFrame, dataset: Dataset, missing_label: str | None = MISSING_LABEL
) -> DataFrame:
    """Cast columns that already have their staging names to the dataset's types.

    Missing labels become ``missing_label``, and missing or malformed numbers become null. A missing
    column raises immediately; an invalid time value fails whichever job evaluates the result.
    """
    typed = [
        _cast_column(dataset, name, missing_label).alias(name)
        for name in dataset.columns
    ]
    return select_columns(df, dataset.columns).select(*typed)


def _cast_column(dataset: Dataset, name: str, missing_label: str | None) -> Column:
    raw = F.col(name).cast("string")
    value = cells.cast_cell(raw, dataset.schema[name].dataType, missing_label)
    if name != dataset.time:
        return value
    error = F.raise_error(
        F.format_string(f"Bad {name} in {dataset.name} data: '%s'", raw)
    )
    return F.coalesce(
        value, F.when(cells.is_invalid_time(raw, dataset.time_type), error)
    )
