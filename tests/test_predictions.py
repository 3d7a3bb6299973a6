"""Test that predictive models outperform their baselines on holdout data without data leakage."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    run_reference_sql_by_entity,
    to_sorted_tuples,
)
from tests.made_up import generate_edge_case_tables
from thermotide.analysis.annual import CleanSeries
from thermotide.datasets import BLENDED_LEVEL, CHURCH_WHITE_LEVEL, SEA_LEVEL
from thermotide.models.calibration import calibrate_sparse_series
from thermotide.models.forecasts import forecast_temperature, predict_sea_level
from thermotide.models.reconstruction import is_holdout_year, reconstruct_anomalies

MODELS = {
    "forecast": lambda series, _: forecast_temperature(series.anomalies()),
    "sea level": lambda series, warehouse: predict_sea_level(series.pairs(), warehouse),
    "calibration": lambda series, warehouse: calibrate_sparse_series(
        series.staged(SEA_LEVEL), warehouse
    ),
    "reconstruction": lambda series, _: reconstruct_anomalies(
        series.anomalies(), is_holdout_year()
    ),
}


@pytest.mark.parametrize(
    ("model", "share_of_baseline"),
    [
        ("forecast", 0.8),
        ("sea level", 0.8),
        ("calibration", 0.75),
        ("reconstruction", 0.9),
    ],
)
def test_holdout_mae_is_reported_and_beats_baseline(
    spark, warehouse, medium_dir, model, share_of_baseline
):
    result = MODELS[model](CleanSeries(spark, medium_dir), warehouse)
    predictions_pdf = result.rows.toPandas()
    actual, predicted = (
        predictions_pdf.filter(like=name).iloc[:, 0] for name in ("actual", "predicted")
    )
    baseline = predictions_pdf.filter(regex="baseline|uhslc").iloc[:, 0]
    assert result.tested == actual.count() >= 200
    assert result.model_error == pytest.approx((predicted - actual).abs().mean())
    assert result.baseline_error == pytest.approx((baseline - actual).abs().mean())
    assert result.model_error <= share_of_baseline * result.baseline_error


def assert_valid_predictions(result, expected, corrupted_result):
    """Assert that rows match `expected` and predictions are finite and match the corrupted run."""
    *base_columns, prediction_column = result.rows.columns
    assert expected
    assert_same_rows(result.rows.select(*base_columns), expected)
    assert all(math.isfinite(row[-1]) for row in to_sorted_tuples(result.rows))
    compared_columns = [*base_columns[:2], prediction_column]
    assert_same_rows(
        corrupted_result.rows.select(*compared_columns),
        result.rows.select(*compared_columns),
        tolerance=0,
    )


def corrupt_column(df, column: str, condition):
    return df.withColumn(column, F.when(condition, 9.0).otherwise(F.col(column)))


def test_forecast_ignores_future_anomalies_on_edge_cases(spark, odd_dir):
    expected = []
    for entity, series in run_reference_sql_by_entity(
        "annual_anomalies", odd_dir
    ).items():
        recent_anomalies, actual = [
            value for year, value in series if 1981 <= year <= 2010
        ], dict(series)
        if len(recent_anomalies) >= 20:
            baseline = np.mean(recent_anomalies)
            expected += [
                (entity, year, actual.get(year), baseline) for year in range(2011, 2021)
            ]
    anomalies_df = CleanSeries(spark, odd_dir).anomalies()
    corrupted_df = corrupt_column(anomalies_df, "anomaly", F.col("year") > 2010)
    assert_valid_predictions(
        forecast_temperature(anomalies_df), expected, forecast_temperature(corrupted_df)
    )


def test_sea_level_model_ignores_future_levels_on_edge_cases(spark, warehouse, odd_dir):
    expected = []
    for entity, pairs in run_reference_sql_by_entity("annual_pairs", odd_dir).items():
        recent_levels = [level for year, _, level in pairs if 1981 <= year <= 2010]
        if len(recent_levels) >= 20:
            holdout = [
                (year, level) for year, _, level in pairs if 2011 <= year <= 2020
            ]
            expected += [
                (entity, year, level, recent_levels[-1]) for year, level in holdout
            ]
    pairs = CleanSeries(spark, odd_dir).pairs()
    corrupted_result = predict_sea_level(
        corrupt_column(pairs, "level", F.col("year") > 2010), warehouse
    )
    assert_valid_predictions(
        predict_sea_level(pairs, warehouse), expected, corrupted_result
    )
    assert warehouse.read("sea_level_model").count() == len(
        {row[0] for row in expected}
    )


def test_calibration_ignores_blended_levels_and_holdout_years_on_edge_cases(
    spark, warehouse, odd_dir
):
    def null_if_out_of_range(level):
        return level if level is not None and abs(level) <= 1000 else None

    expected = [
        (entity, day, sparse_level, null_if_out_of_range(church_white_level))
        for entity, _, day, church_white_level, sparse_level, _ in generate_edge_case_tables()[
            "stg_sea_level"
        ]
        if day
        and null_if_out_of_range(sparse_level) is not None
        and (day.year % 5 == 0 or null_if_out_of_range(church_white_level) is None)
    ]
    staged_df = CleanSeries(spark, odd_dir).staged(SEA_LEVEL)
    corrupted_df = corrupt_column(
        staged_df, CHURCH_WHITE_LEVEL, F.year("day") % 5 == 0
    ).withColumn(BLENDED_LEVEL, F.lit(1.0))
    corrupted_result = calibrate_sparse_series(corrupted_df, warehouse)
    assert_valid_predictions(
        calibrate_sparse_series(staged_df, warehouse), expected, corrupted_result
    )
    assert warehouse.read("sparse_series_calibration").count() > 0


def test_reconstruction_ignores_holdout_years_on_edge_cases(spark, odd_dir):
    observed_series = {
        entity: dict(rows)
        for entity, rows in run_reference_sql_by_entity(
            "annual_anomalies", odd_dir
        ).items()
    }
    training_series = defaultdict(dict)
    values_by_year = defaultdict(list)
    for entity, series in observed_series.items():
        for year in (year for year in series if (year + len(entity)) % 10):
            training_series[entity][year] = series[year]
            values_by_year[year].append(series[year])
    yearly_means = {year: np.mean(values) for year, values in values_by_year.items()}
    expected = []
    for entity, series in training_series.items():
        offset = np.mean([value - yearly_means[year] for year, value in series.items()])
        missing_years = [
            year for year in yearly_means if 1850 <= year <= 2099 and year not in series
        ]
        if len(series) >= 30:
            actual = observed_series[entity]
            expected += [
                (entity, year, actual.get(year), yearly_means[year] + offset)
                for year in missing_years
            ]
    anomalies_df = CleanSeries(spark, odd_dir).anomalies()
    is_holdout = is_holdout_year()
    corrupted_result = reconstruct_anomalies(
        corrupt_column(anomalies_df, "anomaly", is_holdout), is_holdout
    )
    assert_valid_predictions(
        reconstruct_anomalies(anomalies_df, is_holdout), expected, corrupted_result
    )
