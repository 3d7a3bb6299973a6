"""Entry points that run the models on the staging tables in an input directory.

Functions that accept a warehouse write their fitted model and holdout error metrics to it. The
default is a new scratch warehouse in the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.analysis.annual import CleanSeries
from thermotide.datasets import SEA_LEVEL
from thermotide.models import forecasts, profiles, projection, reconstruction
from thermotide.models.calibration import calibrate_sparse_series
from thermotide.models.composite import composite_curve
from thermotide.models.extremes import return_levels
from thermotide.models.homogenisation import homogenise
from thermotide.models.robust_trend import fit_huber_trends
from thermotide.operators.neighbours import nearest_neighbours
from thermotide.plans.marts import annual_indicator_values
from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Warehouse


def similar_warming_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five nearest neighbours by their anomalies from 1993 to 2020.

    Uses cosine similarity of the mean-centred series. The search is approximate and may miss a few
    true neighbours.
    """
    return nearest_neighbours(_load_profiles(spark, data_dir), count=5)


def leading_warming_pattern(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each entity on the first principal component of the temperature profiles."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return profiles.fit_leading_pattern(_load_profiles(spark, data_dir), warehouse)


def warming_profile_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group entities into six k-means clusters by temperature profile."""
    return profiles.cluster_profiles(
        _load_profiles(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def homogenise_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the annual anomalies for level shifts that are absent from similar series.

    Such shifts come from instrument or site changes and could be mistaken for climate change.
    """
    return homogenise(CleanSeries(spark, data_dir).anomalies())


def temperature_forecast(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each entity's anomalies for 2011 to 2020 from the preceding 30 years.

    The output includes the actual values and the 30-year mean baseline for comparison.
    """
    result = forecasts.forecast_temperature(CleanSeries(spark, data_dir).anomalies())
    return result.report(
        warehouse or Warehouse.scratch(spark), "temperature_forecast_errors"
    )


def reconstruct_missing_anomalies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute each entity's missing annual anomalies from similar entities.

    A tenth of the observed years are held out and imputed as well, to measure accuracy.
    """
    anomalies = CleanSeries(spark, data_dir).anomalies()
    result = reconstruction.reconstruct_anomalies(
        anomalies, reconstruction.is_holdout_year()
    )
    return result.report(warehouse or Warehouse.scratch(spark), "reconstruction_errors")


def robust_sea_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust Huber trend to all of each entity's sea-level readings."""
    return fit_huber_trends(CleanSeries(spark, data_dir).readings())


def composite_sea_level_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all local sea-level series into one composite curve.

    Unlike a simple mean, the curve doesn't jump when a gauge with a different datum starts or ends.
    """
    return composite_curve(CleanSeries(spark, data_dir).levels())


def extreme_level_return_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's 100-year return level, relative to its annual mean sea level."""
    return return_levels(CleanSeries(spark, data_dir).daily_levels())


def sea_level_from_temperature_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict sea levels for 2011 to 2020 from temperature and time, training on earlier years.

    The output includes the actual levels and the last known level as of 2010 for comparison.
    """
    pairs = CleanSeries(spark, data_dir).pairs()
    warehouse = warehouse or Warehouse.scratch(spark)
    return forecasts.predict_sea_level(pairs, warehouse).report(
        warehouse, "sea_level_model_errors"
    )


def fallback_series_calibration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate Church-White sea levels from the sparse UHSLC series, holding out every fifth year.

    This recovers readings that the mart excludes because they have only a UHSLC value.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    result = calibrate_sparse_series(
        Inputs(spark, data_dir).staged(SEA_LEVEL), warehouse
    )
    return result.report(warehouse, "sparse_series_calibration_errors")


def sea_level_projection_2100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each entity's sea level to 2100 in three emission scenarios, with 90% intervals."""
    series = CleanSeries(spark, data_dir)
    is_emission = F.col("indicator_name") == projection.EMISSIONS_INDICATOR
    emissions = annual_indicator_values(series.indicator_readings().filter(is_emission))
    return projection.project_sea_level(series.anomalies(), series.levels(), emissions)


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.build_warming_profiles(CleanSeries(spark, data_dir).anomalies())
