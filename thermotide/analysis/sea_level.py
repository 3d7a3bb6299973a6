"""Summary statistics and smoothing for the sea-level series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.datasets import BLENDED_LEVEL, CHURCH_WHITE_LEVEL
from thermotide.functions.measures import (
    LEVEL_SOURCE_COLUMNS,
    finite,
    coalesce_finite_level,
)
from thermotide.functions.periods import calendar_year
from thermotide.operators.series import join_as_of_year


def compute_yearly_statistics(staged_df: DataFrame) -> DataFrame:
    """Summarise readings per entity and year, including the year-end deviation from the mean."""
    latest = F.max(
        F.struct("day", *(finite(name).alias(name) for name in LEVEL_SOURCE_COLUMNS))
    )
    level = coalesce_finite_level()
    return (
        staged_df.filter(F.col("day").isNotNull())
        .groupBy("entity", calendar_year().alias("year"))
        .agg(
            F.count(level).alias("reading_count"),
            F.avg(level).alias("mean_level"),
            F.min(level).alias("min_level"),
            F.max(level).alias("max_level"),
            (
                F.coalesce(latest[BLENDED_LEVEL], latest[CHURCH_WHITE_LEVEL])
                - F.avg(level)
            ).alias("year_end_gap"),
        )
        .filter(F.col("reading_count") > 0)
    )


def acceleration(levels: DataFrame, min_years: int = 30) -> DataFrame:
    """Fit annual levels: linear for the mean rate, quadratic for acceleration and the 2000 rate.

    Time is centred on each entity's mean year to keep the fit well conditioned.
    """
    time = F.col("time")
    time_squared = F.col("time") * F.col("time")
    # Covariances of time (t), time squared (s) and level (l) for the normal equations.
    tt = F.var_pop(time)
    ts = F.covar_pop(time, time_squared)
    ss = F.var_pop(time_squared)
    tl = F.covar_pop(time, "level")
    sl = F.covar_pop(time_squared, "level")
    linear_coef = F.try_divide(tl * ss - sl * ts, tt * ss - ts * ts)
    quadratic_coef = F.try_divide(sl * tt - tl * ts, tt * ss - ts * ts)
    return (
        levels.withColumn(
            "time", F.col("year") - F.avg("year").over(Window.partitionBy("entity"))
        )
        .groupBy("entity")
        .agg(
            F.count("*").alias("year_count"),
            F.try_divide(tl, tt).alias("mean_rate"),
            (linear_coef + 2 * quadratic_coef * (2000 - F.avg("year"))).alias(
                "rate_in_2000"
            ),
            (2 * quadratic_coef).alias("acceleration"),
        )
        .filter(F.col("year_count") >= min_years)
    )


def deseasonalise(readings: DataFrame, min_months: int = 4) -> DataFrame:
    """Adjust monthly means by subtracting each calendar month's mean deviation from annual means."""
    year_window = Window.partitionBy("entity", F.year("month_start"))
    month_window = Window.partitionBy("entity", F.month("month_start"))
    departure = F.col("mean_level") - F.avg("mean_level").over(year_window)
    # Repartition the monthly means by entity so both windows share a single shuffle.
    return (
        readings.groupBy("entity", F.trunc("day", "month").alias("month_start"))
        .agg(F.avg("level").alias("mean_level"))
        .repartition("entity")
        .withColumn(
            "departure", F.when(F.count("*").over(year_window) >= min_months, departure)
        )
        .withColumn("seasonal_effect", F.avg("departure").over(month_window))
        .withColumn("adjusted_level", F.col("mean_level") - F.col("seasonal_effect"))
        .drop("departure")
    )


def compute_trailing_mean(readings: DataFrame, window_days: int = 365) -> DataFrame:
    """Average all readings over the trailing ``window_days`` days, for each day with readings."""
    window = (
        Window.partitionBy("entity")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, 0)
    )
    count = F.sum("count").over(window)
    mean = F.sum("total").over(window) / count
    return (
        readings.groupBy("entity", "day")
        .agg(F.count("*").alias("count"), F.sum("level").alias("total"))
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "entity", "day", count.alias("reading_count"), mean.alias("trailing_mean")
        )
    )


def with_latest_anomaly(readings: DataFrame, anomalies: DataFrame) -> DataFrame:
    """As-of join each reading to its entity's most recent annual anomaly, with no lookback limit."""
    column_mapping = {"year": "anomaly_year", "anomaly": "temperature_anomaly"}
    readings_with_year = readings.withColumn("year", calendar_year())
    return join_as_of_year(
        readings_with_year, anomalies, ["entity"], column_mapping
    ).drop("year")


def estimate_quantiles(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p01, p50 and p99 levels from mergeable sketches, with rank error 1/``accuracy``."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = F.percentile_approx("level", list(probabilities.values()), accuracy)
    return readings.groupBy("entity").agg(
        F.count("*").alias("reading_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )
