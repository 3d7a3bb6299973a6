"""Data quality checks for the sea-level series: fallback usage, blend consistency and gauge faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.datasets import (
    BLENDED_LEVEL,
    CHURCH_WHITE_LEVEL,
    SEA_LEVEL,
    UHSLC_LEVEL,
)
from thermotide.functions.measures import is_finite, is_within, present
from thermotide.functions.periods import calendar_year
from thermotide.operators.order_statistics import summarise_with_quantiles
from thermotide.operators.selection import filter_without_pushdown
from thermotide.operators.series import daily_window, with_local_median

# Minimum number of consecutive identical readings that indicates a stuck gauge.
MIN_STUCK_RUN_LENGTH = 4


def fallback_outcomes(staged_df: DataFrame) -> DataFrame:
    """Report whether the mart uses the blend, uses the fallback or drops each entity and year."""
    has_blend = present(BLENDED_LEVEL).isNotNull()
    is_usable = has_blend | present(CHURCH_WHITE_LEVEL).isNotNull()
    last_day = F.max("day")
    last_blend_day, last_usable_day = (
        F.max(F.when(cond, F.col("day"))) for cond in (has_blend, is_usable)
    )
    outcome = (
        F.when(last_blend_day == last_day, "blend")
        .when(last_usable_day == last_day, "fallback")
        .otherwise("dropped")
    )
    return (
        staged_df.filter(F.col("day").isNotNull())
        .groupBy("entity", calendar_year().alias("year"))
        .agg(
            last_day.alias("last_day"),
            outcome.alias("outcome"),
            F.count("*").alias("row_count"),
            F.count_if(is_usable).alias("usable_count"),
            last_usable_day.alias("last_usable_day"),
        )
    )


def find_inconsistent_blends(
    staged_df: DataFrame, tolerance_mm: float = 0.1
) -> DataFrame:
    """Return rows whose published blend is not within tolerance of the mean of the two series."""
    return (
        staged_df.filter(
            is_finite(CHURCH_WHITE_LEVEL)
            & is_finite(UHSLC_LEVEL)
            & is_finite(BLENDED_LEVEL)
        )
        .withColumn("expected", (F.col(CHURCH_WHITE_LEVEL) + F.col(UHSLC_LEVEL)) / 2)
        .withColumn("difference", F.col(BLENDED_LEVEL) - F.col("expected"))
        .filter(F.abs("difference") > tolerance_mm)
        .select("entity", "day", BLENDED_LEVEL, "expected", "difference")
    )


def measure_series_agreement(staged_df: DataFrame) -> DataFrame:
    """Summarise UHSLC minus Church & White per entity, over rows where both are plausible."""
    limit = SEA_LEVEL.plausible_limit
    pairs_df = staged_df.filter(
        is_within(CHURCH_WHITE_LEVEL, limit) & is_within(UHSLC_LEVEL, limit)
    ).select(
        "entity", (F.col(UHSLC_LEVEL) - F.col(CHURCH_WHITE_LEVEL)).alias("difference")
    )
    aggregates = [
        F.count("*").alias("pair_count"),
        F.avg("difference").alias("mean_difference"),
        F.sqrt(F.avg(F.col("difference") * F.col("difference"))).alias(
            "rms_difference"
        ),
    ]
    quantiles = {"median_difference": 0.5}
    summary_df = summarise_with_quantiles(
        pairs_df, ["entity"], "difference", quantiles, aggregates
    )
    return summary_df.select(
        "entity", "pair_count", "mean_difference", *quantiles, "rms_difference"
    )


def with_spike_flags(
    daily_df: DataFrame,
    threshold_mm: float = 200.0,
    neighbours: int = 5,
    min_readings: int = 5,
) -> DataFrame:
    """Add the rolling ``local_median``, each level's ``deviation`` from it, and ``is_spike``."""
    median_df = with_local_median(daily_df, "level", daily_window("entity"), neighbours)
    deviation_df = median_df.withColumn(
        "deviation", F.col("level") - F.col("local_median")
    )
    is_spike = (F.col("support") >= min_readings) & (F.abs("deviation") > threshold_mm)
    return deviation_df.withColumn("is_spike", is_spike).drop("support")


def find_spikes(daily_df: DataFrame, threshold_mm: float = 200.0) -> DataFrame:
    """Return daily levels that deviate from the rolling median by more than ``threshold_mm``."""
    return filter_without_pushdown(
        with_spike_flags(daily_df, threshold_mm), F.col("is_spike")
    ).drop("is_spike")


def with_stuck_flags(
    daily_df: DataFrame, min_run_length: int = MIN_STUCK_RUN_LENGTH
) -> DataFrame:
    """Add ``is_stuck``, true for all but the first reading of each run in :func:`find_stuck_runs`."""
    is_long_run = (
        F.count("*").over(Window.partitionBy("entity", "run")) >= min_run_length
    )
    is_stuck = is_long_run & F.col("moved").eqNullSafe(False)
    return _with_run_ids(daily_df).withColumn("is_stuck", is_stuck).drop("moved", "run")


def find_stuck_runs(
    daily_df: DataFrame, min_run_length: int = MIN_STUCK_RUN_LENGTH
) -> DataFrame:
    """Return runs of at least ``min_run_length`` consecutive identical daily levels."""
    # The aggregation reuses the window's partitioning by entity, so it needs no extra shuffle.
    # Most runs have length one; filtering them first avoids building groups only to drop them.
    window = daily_window("entity")
    is_repeated = F.col("level").isin(
        F.lag("level").over(window), F.lead("level").over(window)
    )
    return (
        _with_run_ids(daily_df.withColumn("repeats", is_repeated))
        .filter(F.col("repeats") | F.lit(min_run_length <= 1))
        .groupBy("entity", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("day_count"),
            F.max("level").alias("level"),
        )
        .filter(F.col("day_count") >= min_run_length)
        .drop("run")
    )


def _with_run_ids(daily_df: DataFrame) -> DataFrame:
    window = daily_window("entity")
    flagged_df = daily_df.withColumn(
        "moved", F.col("level") != F.lag("level").over(window)
    )
    return flagged_df.withColumn("run", F.count_if("moved").over(window))
