"""Predefined analytical queries over the staging tables in an input directory.

The queries build on the cleaned series from :mod:`thermotide.analysis.annual`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.analysis import correlation, sea_level, summaries, warming
from thermotide.analysis.annual import CleanSeries
from thermotide.datasets import DATASETS, SEA_LEVEL, TEMPERATURE
from thermotide.operators.stack import stack_datasets
from thermotide.plans.marts import annual_indicator_values, temperature_facts
from thermotide.sources.inputs import Inputs


def temperature_sea_level_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's temperature and sea-level correlation and slope in mm per degree.

    Returns one row for all years and one for 1993 to 2020. Metrics require at least three years.
    """
    return correlation.correlate_by_period(CleanSeries(spark, data_dir).pairs())


def detrended_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and sea level after removing their shared upward trend.

    Uses two methods: linear detrending and year-over-year differencing.
    """
    return correlation.correlate_detrended(CleanSeries(spark, data_dir).pairs())


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each entity's sea level with its temperature in earlier years.

    Returns one row per lag from 0 to 20 years, with ``is_best`` flagging the highest correlation.
    """
    series = CleanSeries(spark, data_dir)
    return correlation.correlate_by_lag(series.anomalies(), series.levels())


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and sea level over a trailing 30-year window."""
    return correlation.correlate_rolling(CleanSeries(spark, data_dir).pairs())


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations of temperature and sea level, which are robust to outliers."""
    return correlation.correlate_ranks(CleanSeries(spark, data_dir).pairs())


def correlation_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each entity's correlation using five-year blocks."""
    return correlation.bootstrap_confidence_interval(
        CleanSeries(spark, data_dir).pairs()
    )


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of an entity's indicators with at least ten overlapping years."""
    series = CleanSeries(spark, data_dir)
    is_extra_indicator = ~F.col("indicator_name").isin(
        [dataset.name for dataset in DATASETS]
    )
    extra_values = annual_indicator_values(
        series.indicator_readings().filter(is_extra_indicator)
    )
    values = (
        series.values().union(extra_values).toDF("series", "entity", "year", "value")
    )
    return correlation.correlate_series_pairs(values)


def warming_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by warming per decade from 1993 to 2020 and compare with the global rate."""
    return warming.rank_warming_rates(CleanSeries(spark, data_dir).anomalies())


def anomaly_spread_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly 5th, 50th and 95th anomaly percentiles as a band for the global series."""
    return warming.compute_yearly_percentiles(CleanSeries(spark, data_dir).anomalies())


def warming_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Kendall monotonic trend test and compute Sen's slope per temperature series.

    An absolute ``z_score`` above about 2 indicates a statistically significant trend.
    """
    return warming.run_mann_kendall_test(CleanSeries(spark, data_dir).anomalies())


def warming_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each entity's smoothed anomaly first and permanently reached 1, 1.5 and 2 degrees."""
    staged_df = Inputs(spark, data_dir).staged(TEMPERATURE)
    return warming.find_threshold_crossings(temperature_facts(staged_df))


def temperature_break_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' most likely change point (year and size) relative to the global series."""
    return warming.detect_change_points(CleanSeries(spark, data_dir).anomalies())


def annual_sea_level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly reading count, mean, range and year-end deviation from the mean."""
    return sea_level.compute_yearly_statistics(
        Inputs(spark, data_dir).staged(SEA_LEVEL)
    )


def sea_level_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sea-level rise rate and acceleration for entities with at least 30 years of data."""
    return sea_level.acceleration(CleanSeries(spark, data_dir).levels())


def deseasonalised_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust each entity's monthly sea levels so that months are comparable."""
    return sea_level.deseasonalise(CleanSeries(spark, data_dir).readings())


def trailing_year_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth sea-level readings with a trailing 365-day mean, regardless of sampling frequency."""
    return sea_level.compute_trailing_mean(CleanSeries(spark, data_dir).readings())


def readings_with_latest_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sea-level reading to its entity's most recent annual anomaly, if any."""
    series = CleanSeries(spark, data_dir)
    return sea_level.with_latest_anomaly(series.readings(), series.anomalies())


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of each entity's sea-level readings."""
    return sea_level.estimate_quantiles(CleanSeries(spark, data_dir).readings())


def rebased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase all series to common baselines: 1951 to 1980 for temperature, 1880 for sea level."""
    return summaries.rebased(CleanSeries(spark, data_dir).values())


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise both indicators per entity and decade, with the decade-over-decade change."""
    return summaries.summarise_by_decade(CleanSeries(spark, data_dir).values())


def record_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which an entity set a record high, along with the previous high."""
    return summaries.find_record_highs(CleanSeries(spark, data_dir).values())


def interpolate_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps of up to five years in the annual series and flag filled rows."""
    return summaries.interpolate_gaps(CleanSeries(spark, data_dir).values())


def approx_reporting_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting entities per year, per decade and overall."""
    inputs = Inputs(spark, data_dir)
    return stack_datasets(
        lambda dataset: summaries.estimate_reporting_entities(
            inputs.staged(dataset), dataset
        )
    )
