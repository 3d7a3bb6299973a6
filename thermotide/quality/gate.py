"""Data quality checks that a staging table must pass before its mart is rebuilt."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import ANOMALY, DATASETS, MISSING_LABEL, Dataset
from thermotide.functions.measures import is_within, present
from thermotide.functions.periods import FIRST_YEAR, LAST_YEAR, year_of
from thermotide.operators.stack import stack_datasets
from thermotide.parallel import map_in_parallel
from thermotide.plans.marts import build_mart
from thermotide.sources.stores import Warehouse

log = logging.getLogger(__name__)

MAX_OUT_OF_BOUNDS_PERCENT = 1
MAX_NULL_PERCENT = 5

# Columns subject to the null threshold. Codes are optional, and every sea-level series has gaps.
ESSENTIAL_COLUMNS = ("entity", "year", "day", ANOMALY)


class QualityError(ValueError):
    """Raised when a staging table fails its quality checks."""


def check_staging(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute each column's null count, out-of-bounds count and pass/fail result in one scan."""
    row_count = F.col("row_count")
    null_count = F.col("null_count")
    is_essential = F.col("column_name").isin(*ESSENTIAL_COLUMNS)
    nulls_ok = ~is_essential | (null_count * 100 <= row_count * MAX_NULL_PERCENT)
    bounds_ok = F.col("out_of_bounds") * 100 <= row_count * MAX_OUT_OF_BOUNDS_PERCENT
    column_counts = F.array(
        *(_column_quality_counts(dataset, name) for name in dataset.columns)
    )
    return (
        staged.agg(F.count("*").alias("row_count"), column_counts.alias("tallies"))
        .select("row_count", F.inline("tallies"))
        .select(
            F.lit(dataset.staging_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
            F.try_divide(null_count, row_count).alias("null_rate"),
            "out_of_bounds",
            ((row_count > 0) & bounds_ok & nulls_ok).alias("passed"),
        )
    )


def require_quality(staged: DataFrame, dataset: Dataset) -> None:
    """Raise :class:`QualityError` if any column fails its checks."""
    failed = check_staging(staged, dataset).filter(~F.col("passed")).collect()
    if failed:
        raise QualityError(
            f"Staging fails its checks: {[row.asDict() for row in failed]}"
        )


def build_passing_marts(
    warehouse: Warehouse, staged: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Validate both staging tables and rebuild only the marts of those that pass.

    Returns the stored ``staging_quality`` report, whether or not the checks pass.
    """

    def build(dataset: Dataset) -> int:
        return build_mart(warehouse, dataset, staged[dataset])

    checks = stack_datasets(lambda dataset: check_staging(staged[dataset], dataset))
    report = warehouse.store("staging_quality", checks)
    failed_datasets = {row.dataset for row in report.filter(~F.col("passed")).collect()}
    if failed_datasets:
        log.warning(
            "Staging fails its checks, so these marts are kept as they are: %s",
            failed_datasets,
        )
    passed_datasets = [
        dataset for dataset in DATASETS if dataset.name not in failed_datasets
    ]
    map_in_parallel(warehouse.spark, build, passed_datasets)
    return report.drop("dataset")


def _column_quality_counts(dataset: Dataset, name: str) -> Column:
    if name == dataset.time:
        is_null = F.isnull(name)
        in_bounds = year_of(dataset).between(FIRST_YEAR, LAST_YEAR)
    elif name in dataset.measures:
        is_null = F.isnull(present(name))
        in_bounds = is_within(name, dataset.plausible_limit)
    else:
        is_null = F.isnull(name) | (F.col(name) == MISSING_LABEL)
        in_bounds = F.lit(True)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(is_null).alias("null_count"),
        F.count_if(~is_null & ~in_bounds).alias("out_of_bounds"),
    )
