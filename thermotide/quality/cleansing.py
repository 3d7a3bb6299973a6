"""Cleanse staged data: standardise spellings, quarantine invalid rows and write clean tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from thermotide.checkpoints import materialise
from thermotide.datasets import (
    ANOMALY,
    DATASETS,
    MISSING_LABEL,
    SEA_LEVEL,
    Dataset,
    field_with_comment,
)
from thermotide.functions.measures import LEVEL_SOURCE_COLUMNS, is_within, present
from thermotide.functions.periods import FIRST_YEAR, LAST_YEAR, year_of
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.operators.stack import stack_datasets
from thermotide.parallel import map_in_parallel
from thermotide.quality import gauges, names
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import Table, replace_together

log = logging.getLogger(__name__)

KEPT = "kept"
VERDICT = field_with_comment(
    "verdict", StringType(), "'kept', or why the row was set aside"
)
COUNTS_SCHEMA = StructType(
    [
        field_with_comment("dataset", StringType(), "The staging table's dataset"),
        VERDICT,
        field_with_comment("row_count", LongType(), "Rows with that verdict"),
    ]
)


def clean_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the table of valid rows with preferred entity spellings, in the staging schema."""
    return warehouse.table(f"clean_{dataset.name}", dataset.schema)


def quarantine_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the table of rejected rows, with their original staged values and verdict."""
    return warehouse.table(
        f"quarantined_{dataset.name}", StructType([*dataset.schema, VERDICT])
    )


def cleanse(warehouse: Warehouse, staged: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Overwrite the clean, quarantine and ``cleansing_counts`` tables and return all verdicts.

    Nothing is published until all writes have completed. Staging is not modified.
    """
    variants = names.find_spelling_variants(*staged.values())
    preferred_names = materialise_lookup(variants.select("entity", "preferred_entity"))

    def classify_rows(dataset: Dataset) -> DataFrame:
        return materialise(with_verdicts(staged[dataset], preferred_names, dataset))

    classified = dict(
        zip(
            DATASETS,
            map_in_parallel(warehouse.spark, classify_rows, DATASETS),
            strict=True,
        )
    )
    verdicts = stack_datasets(classified.get)
    counts_table = warehouse.table("cleansing_counts", COUNTS_SCHEMA)
    outputs = {
        counts_table: verdicts.groupBy("dataset", "verdict").agg(
            F.count("*").alias("row_count")
        )
    }
    for dataset, df in classified.items():
        valid_rows = df.filter(F.col("verdict") == KEPT).withColumn(
            "entity", F.col("clean_entity")
        )
        outputs[clean_table(warehouse, dataset)] = valid_rows
        outputs[quarantine_table(warehouse, dataset)] = df.filter(
            F.col("verdict") != KEPT
        )
    replace_together(outputs)
    log.info("Rows by verdict: %s", sorted(map(tuple, counts_table.read().collect())))
    return verdicts.select(
        "dataset", "entity", "clean_entity", "year", "day", "measure", "verdict"
    )


def with_verdicts(
    staged: DataFrame, preferred_names: DataFrame, dataset: Dataset
) -> DataFrame:
    """Add ``clean_entity``, ``measure`` and the first matching ``verdict`` to every staged row.

    In order: ``no_key``, ``no_value``, ``out_of_bounds``; ``repeat`` for all but the highest
    measure per clean entity and time; for sea levels ``spike`` and ``stuck``; otherwise ``kept``.
    """
    source_columns = LEVEL_SOURCE_COLUMNS if dataset is SEA_LEVEL else (ANOMALY,)
    checked = materialise(
        lookup_join(staged, preferred_names, ["entity"], "left")
        .select(
            *dataset.columns,
            F.coalesce("preferred_entity", "entity").alias("clean_entity"),
            F.coalesce(*map(present, source_columns)).alias("measure"),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("fault", _rejection_reason(dataset))
    )
    tiebreakers = [name for name in dataset.columns if name != dataset.time]
    best_row = F.min(F.struct(-F.col("measure"), *tiebreakers, "row", "measure")).alias(
        "best"
    )
    deduplicated = (
        checked.filter(F.col("fault").isNull())
        .groupBy("clean_entity", dataset.time)
        .agg(best_row)
    )
    deduplicated = deduplicated.select(
        F.col("clean_entity").alias("entity"),
        dataset.time,
        F.col("best.measure").alias("level"),
        "best.row",
    )
    outcome = F.lit(KEPT)
    if dataset is SEA_LEVEL:
        deduplicated = gauges.with_stuck_flags(gauges.with_spike_flags(deduplicated))
        outcome = F.when(F.col("is_spike"), "spike").when(F.col("is_stuck"), "stuck")
        outcome = outcome.otherwise(KEPT)
    return (
        checked.join(
            deduplicated.select("row", outcome.alias("outcome")), "row", "left"
        )
        .withColumn("verdict", F.coalesce("fault", "outcome", F.lit("repeat")))
        .drop("row", "fault", "outcome")
    )


def _rejection_reason(dataset: Dataset) -> Column:
    """Return the first row-level check that fails, or null if all pass."""
    year_in_range = year_of(dataset).between(FIRST_YEAR, LAST_YEAR)
    return (
        F.when((F.col("entity") == MISSING_LABEL) | F.isnull(dataset.time), "no_key")
        .when(F.isnull("measure"), "no_value")
        .when(
            ~year_in_range | ~is_within("measure", dataset.plausible_limit),
            "out_of_bounds",
        )
    )
