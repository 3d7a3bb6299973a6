"""Summaries and transformations that apply to the annual series of both datasets.

``values`` always refers to the output of :func:`thermotide.analysis.annual.union_annual_values`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.datasets import TEMPERATURE, Dataset
from thermotide.functions.periods import decade, year_of
from thermotide.operators.series import by_year, change

SERIES_KEY = ("dataset", "entity")

# These match the baselines documented for the mart columns.
TEMPERATURE_BASELINE = (1951, 1980)
SEA_LEVEL_BASELINE = 1880

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def rebased(values: DataFrame) -> DataFrame:
    """Subtract each entity's baseline from its values.

    For temperature, the baseline is the mean over the baseline period. For sea level, it is the
    first level in or after the baseline year.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    year = F.col("year")
    is_temperature = F.col("dataset") == TEMPERATURE.name
    is_eligible = F.when(is_temperature, year.between(*TEMPERATURE_BASELINE)).otherwise(
        year >= SEA_LEVEL_BASELINE
    )
    in_baseline = is_eligible & (is_temperature | (year == F.col("baseline_year")))
    return (
        values.withColumn(
            "baseline_year", F.min(F.when(is_eligible, year)).over(series_window)
        )
        .withColumn(
            "baseline", F.avg(F.when(in_baseline, F.col("value"))).over(series_window)
        )
        .withColumn("rebased", F.col("value") - F.col("baseline"))
        .drop("value")
    )


def summarise_by_decade(values: DataFrame) -> DataFrame:
    """Aggregate each series by decade, with the change in mean between consecutive decades."""
    decade_window = Window.partitionBy(*SERIES_KEY).orderBy("decade")
    mean_change = F.when(
        change("decade", decade_window) == 10, change("mean_value", decade_window)
    )
    # Repartition by series key so the aggregation and the window share a single shuffle.
    return (
        values.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, decade(F.col("year")).alias("decade"))
        .agg(
            F.count("*").alias("year_count"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("mean_change", mean_change)
    )


def find_record_highs(values: DataFrame) -> DataFrame:
    """Return the years that exceed all prior values in their series, with the previous high."""
    year_window = by_year(*SERIES_KEY)
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.col("previous_high").isNull()
    return (
        values.withColumn("previous_high", F.max("value").over(preceding_window))
        .filter(is_first | (F.col("value") > F.col("previous_high")))
        .withColumn("previous_year", F.lag("year").over(year_window))
        .filter(~is_first)
        .withColumnRenamed("value", "record_value")
    )


def interpolate_gaps(values: DataFrame, max_gap_years: int = 5) -> DataFrame:
    """Fill gaps of at most ``max_gap_years`` years by linear interpolation."""
    year_window = by_year(*SERIES_KEY)
    span, offset = F.col("span"), F.col("offset")
    years_to_fill = F.when(span <= max_gap_years + 1, span - 1).otherwise(0)
    interpolated = (
        F.col("value") + (F.col("next_value") - F.col("value")) * offset / span
    )
    lead_cols = {
        "span": F.lead("year").over(year_window) - F.col("year"),
        "next_value": F.lead("value").over(year_window),
    }
    return (
        values.withColumns(lead_cols)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), years_to_fill)))
        .select(
            *SERIES_KEY,
            (F.col("year") + offset).alias("year"),
            F.when(offset > 0, interpolated)
            .otherwise(F.col("value"))
            .alias("annual_value"),
            (offset > 0).alias("is_filled"),
        )
    )


def estimate_reporting_entities(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows and estimate distinct entities per year, per decade and overall.

    HyperLogLog sketches are built once per year, then merged for the coarser grains.
    """
    year = F.col("year")
    periods = {"year": year, "decade": decade(year), "all": F.lit(0).cast("long")}
    grains = [
        F.struct(F.lit(grain).alias("grain"), period.alias("period"))
        for grain, period in periods.items()
    ]
    merged_sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself: without a union, its estimate depends on input row order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    return (
        staged_df.select(
            year_of(dataset).alias("year"), F.xxhash64("entity").alias("entity")
        )
        .filter(year.isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("entity", HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select("rows", "sketch", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(F.sum("rows").alias("row_count"), estimate.alias("entity_estimate"))
    )
