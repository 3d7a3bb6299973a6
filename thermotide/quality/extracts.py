"""Profile a new extract before loading it: type coercion losses and differences from staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import Dataset
from thermotide.functions import cells
from thermotide.functions.measures import finite
from thermotide.operators.conform import select_columns

CELL_CLASSES = ("valid", "missing", "junk", "bad_time")
VALID, MISSING, JUNK, BAD_TIME = range(len(CELL_CLASSES))


def profile_coercion_losses(extract: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each column's counts by ``CELL_CLASSES`` and its most frequent unparseable value."""
    # Placeholders add nothing to the counts but give every column a row if the extract is empty.
    placeholders = extract.sparkSession.range(
        len(dataset.columns), numPartitions=1
    ).toDF("place")
    class_counts = [
        F.sum(F.when(F.col("class") == class_id, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for class_id, name in enumerate(CELL_CLASSES)
    ]
    most_frequent = F.min(
        F.when(F.col("class") == JUNK, F.struct(-F.col("count"), "junk"))
    )
    column_name = F.get(F.lit(dataset.required_columns), F.col("place").cast("int"))
    return (
        _count_cells_by_class(extract, dataset)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(column_name.alias("column_name"))
        .agg(*class_counts, most_frequent["junk"].alias("top_junk"))
    )


def count_revisions(
    staged: DataFrame, extract: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count the data points per entity that the extract adds, removes, revises or leaves unchanged.

    Rows with an invalid time are ignored, so that a malformed release can still be inspected.
    """
    compared_columns = [*dataset.key, dataset.headline]
    typed = _select_as_strings(extract, dataset).select(
        *(
            cells.cast_cell(F.col(name), dataset.schema[name].dataType).alias(name)
            for name in compared_columns
        )
    )

    def select_values(df: DataFrame, alias: str) -> DataFrame:
        # Null out values instead of filtering, so Spark does not re-parse each cell for the filter.
        value = F.when(F.col(dataset.time).isNotNull(), finite(dataset.headline))
        return df.select(*dataset.key, value.alias(alias))

    old, new = F.col("old"), F.col("new")
    return (
        select_values(staged, "old")
        .unionByName(select_values(typed, "new"), allowMissingColumns=True)
        .groupBy(*dataset.key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(old.isNotNull() | new.isNotNull())
        .groupBy("entity")
        .agg(
            F.count_if(old.isNull()).alias("added_count"),
            F.count_if(new.isNull()).alias("removed_count"),
            F.count_if(old != new).alias("revised_count"),
            F.count_if(old == new).alias("unchanged_count"),
            F.max(F.abs(new - old)).alias("max_revision"),
        )
    )


def _select_as_strings(extract: DataFrame, dataset: Dataset) -> DataFrame:
    selected = select_columns(extract, dataset.required_columns).toDF(*dataset.columns)
    return selected.select(*(F.col(name).cast("string") for name in dataset.columns))


def _count_cells_by_class(extract: DataFrame, dataset: Dataset) -> DataFrame:
    """Count cells by column index (``place``), ``class`` and any unparseable text (``junk``)."""
    classes = F.array(*(_classify_cell(dataset, name) for name in dataset.columns))
    junk_value = F.when(
        F.col("class") == JUNK, F.elt(F.col("place") + 1, *dataset.columns)
    )
    # A non-outer explode would make Spark recompute the array to check whether it is empty.
    return (
        _select_as_strings(extract, dataset)
        .withColumn("classes", classes)
        .select("*", F.posexplode_outer("classes").alias("place", "class"))
        .groupBy("place", "class", junk_value.alias("junk"))
        .count()
    )


def _classify_cell(dataset: Dataset, name: str) -> Column:
    cell = F.col(name)
    data_type = dataset.schema[name].dataType
    return (
        F.when(cells.is_missing(cell), MISSING)
        .when(cells.cast_cell(cell, data_type).isNotNull(), VALID)
        .when(cells.is_invalid_time(cell, data_type), BAD_TIME)
        .otherwise(JUNK)
    )
