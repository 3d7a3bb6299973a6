"""Extreme value analysis of sea-level surges above the annual mean."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.periods import calendar_year
from thermotide.functions.vectorised import collect_series_arrays, make_series_udf

MIN_DAYS = 4
MIN_YEARS = 20
MIN_SPAN_MM = 0.001


def compute_annual_surges(daily_levels: DataFrame) -> DataFrame:
    """Compute the maximum minus the mean daily level for each entity and year."""
    return (
        daily_levels.groupBy("entity", calendar_year().alias("year"))
        .agg(
            F.count("*").alias("days"), (F.max("level") - F.avg("level")).alias("surge")
        )
        .filter(F.col("days") >= MIN_DAYS)
    )


def return_levels(daily_levels: DataFrame, period_years: int = 100) -> DataFrame:
    """Fit a Gumbel distribution to each entity's surges and compute the period's return level."""
    fit_udf = make_series_udf(gumbel_fit, "location double, scale double")
    reduced_variate = -math.log(-math.log(1 - 1 / period_years))
    has_variation = F.array_max("surge") - F.array_min("surge") > MIN_SPAN_MM
    return (
        collect_series_arrays(compute_annual_surges(daily_levels), "surge")
        .withColumn("year_count", F.size("year").cast("long"))
        .filter((F.col("year_count") >= MIN_YEARS) & has_variation)
        .withColumn("fit", fit_udf("surge"))
        .select("entity", "year_count", "fit.*")
        .withColumn(
            f"surge_{period_years}yr",
            F.col("location") + F.col("scale") * reduced_variate,
        )
    )


def gumbel_fit(maxima: np.ndarray) -> tuple[float, float]:
    """Estimate the maximum-likelihood location and scale using a bracketed Newton's method."""
    excess = maxima - maxima.min()
    low, high = 0.0, excess.mean()
    scale = high / 2
    for _ in range(100):
        weights = np.exp(-excess / scale)
        weights /= weights.sum()
        weighted_mean = weights @ excess
        residual = scale - excess.mean() + weighted_mean
        if not abs(residual) > 1e-13 * scale:
            break
        low, high = (low, scale) if residual > 0 else (scale, high)
        candidate = scale - residual / (
            1 + weights @ ((excess - weighted_mean) / scale) ** 2
        )
        scale = candidate if low < candidate <= high else (low + high) / 2
    return maxima.min() - scale * np.log(np.exp(-excess / scale).mean()), scale
