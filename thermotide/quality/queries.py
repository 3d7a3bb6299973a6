"""Predefined data quality reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotide.analysis.annual import CleanSeries
from thermotide.datasets import DATASETS, SEA_LEVEL
from thermotide.operators.stack import stack_datasets
from thermotide.plans.marts import MART_SPECS
from thermotide.quality import cleansing, extracts, gate, gauges, keys, names
from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Warehouse


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per extract column that are valid, missing, unparseable or fatal when cast.

    Loads silently cast unparseable values to null, so a switch to decimal commas would show up here.
    """
    inputs = Inputs(spark, data_dir)
    return stack_datasets(
        lambda dataset: extracts.profile_coercion_losses(
            inputs.extract(dataset), dataset
        )
    )


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full refresh: count added, removed, revised and unchanged points per series."""
    inputs = Inputs(spark, data_dir)
    return stack_datasets(
        lambda dataset: extracts.count_revisions(
            inputs.staged(dataset), inputs.extract(dataset), dataset
        )
    )


def staging_quality_gate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate staging row counts, null rates and bounds, and build only the marts that pass.

    A column fails if over 1% of its values are implausible or, for key and anomaly columns, over 5%
    are null. The report is returned whether or not the checks pass.
    """
    inputs = Inputs(spark, data_dir)
    staged_dfs = {dataset: inputs.staged(dataset) for dataset in DATASETS}
    return gate.build_passing_marts(warehouse or Warehouse.scratch(spark), staged_dfs)


def cleanse_staging(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write cleansed staging data with standardised entity names, and assign each row a verdict.

    Rows with a missing key or value, implausible values, duplicates, spikes and stuck-gauge
    readings are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    staged_dfs = {dataset: inputs.staged(dataset) for dataset in DATASETS}
    return cleansing.cleanse(warehouse or Warehouse.scratch(spark), staged_dfs)


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (entity, time) keys in staging, with identical or conflicting values."""
    inputs = Inputs(spark, data_dir)
    return stack_datasets(
        lambda dataset: keys.find_duplicate_keys(inputs.staged(dataset), dataset)
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each annual series' year range and gaps. Mart windows silently span these gaps."""
    inputs = Inputs(spark, data_dir)
    return stack_datasets(
        lambda dataset: keys.summarize_year_coverage(
            MART_SPECS[dataset].kept_rows(inputs.staged(dataset))
        )
    )


def entity_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged names that split a series by differing only in case, spacing or Unicode form.

    Each variant is listed with the most frequent spelling as a suggested mapping.
    """
    return names.find_spelling_variants(*map(Inputs(spark, data_dir).staged, DATASETS))


def entity_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names linked transitively by shared codes, to track renamed places across releases."""
    inputs = Inputs(spark, data_dir)
    return names.group_names_by_shared_codes(
        *map(inputs.staged, DATASETS), *map(inputs.extract, DATASETS)
    )


def series_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each year of the sea-level mart uses the blend or the fallback, or is dropped.

    For a dropped year, ``last_usable_day`` identifies an earlier reading that could have been used.
    """
    return gauges.fallback_outcomes(Inputs(spark, data_dir).staged(SEA_LEVEL))


def blend_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sea-level rows whose published blend is over 0.1 mm from the mean of the two series."""
    return gauges.find_inconsistent_blends(Inputs(spark, data_dir).staged(SEA_LEVEL))


def series_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's two sea-level series to estimate the discontinuity a fallback causes."""
    return gauges.measure_series_agreement(Inputs(spark, data_dir).staged(SEA_LEVEL))


def sea_level_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sea levels more than 200 mm from the centred 11-reading rolling median."""
    return gauges.find_spikes(CleanSeries(spark, data_dir).daily_levels())


def stuck_reading_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of four or more identical daily sea levels, which suggest a stuck gauge."""
    return gauges.find_stuck_runs(CleanSeries(spark, data_dir).daily_levels())
