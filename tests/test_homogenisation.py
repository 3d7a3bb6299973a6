"""Test that homogenisation detects injected step changes and preserves real climate signals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_reference_sql, create_df, spark_settings
from thermotide.datasets import NON_PLACE_ENTITIES
from thermotide.functions.vectorised import make_series_udf
from thermotide.models import queries
from thermotide.models.homogenisation import homogenise
from thermotide.operators.matrices import sum_over_batches

YEARS = np.arange(1920, 2020)

# Step changes injected into the synthetic series, as {entity: {year: shift}}.
STEP_CHANGES = {
    "place 0": {1960: 0.8},
    "place 1": {1945: -0.6, 1990: 0.7},
    "place 5": {2005: -1.0},
}


@pytest.fixture(scope="module")
def result(spark):
    """Homogenise synthetic series from three regions with independent weather.

    The entire third region warms abruptly in 1975.
    """
    rng = np.random.default_rng(7)
    regional_signals = rng.normal(0, 0.3, (3, len(YEARS))) + 0.01 * (YEARS - 1920)
    regional_signals[2] += 0.8 * (YEARS >= 1975)
    rows = [("short", 2000, 0.1), ("short", 2001, 5.0), ("place 2", -40, 0.0)]
    for place_id in range(45):
        entity = f"place {place_id}"
        values = regional_signals[place_id % 3] + rng.normal(0, 0.08, len(YEARS))
        for year, shift in STEP_CHANGES.get(entity, {}).items():
            values += shift * (YEARS >= year)
        values[place_id] += 6 * (place_id == 7)
        is_observed = YEARS != 1921 + place_id
        rows += [
            (entity, *row)
            for row in zip(YEARS[is_observed], values[is_observed], strict=True)
        ]
    step_series = (
        regional_signals[0] + rng.normal(0, 0.08, len(YEARS)) + (YEARS >= 1990)
    )
    rows += [
        (entity, *row)
        for entity in NON_PLACE_ENTITIES[::3]
        for row in zip(YEARS, step_series, strict=True)
    ]
    return homogenise(
        create_df(spark, rows, "entity string, year bigint, anomaly double")
    ).toPandas()


def test_detected_breakpoints_match_injected_steps(result):
    breakpoints = set(
        result[result["is_break"]][["entity", "year"]].itertuples(index=False)
    )
    assert breakpoints == {
        (entity, year) for entity, steps in STEP_CHANGES.items() for year in steps
    }


def test_earlier_segments_are_adjusted_to_latest_segment(result):
    for row in result.itertuples():
        expected = sum(
            shift
            for year, shift in STEP_CHANGES.get(row.entity, {}).items()
            if year > row.year
        )
        assert row.adjustment == (pytest.approx(expected, abs=0.12) if expected else 0)
        assert row.homogenised_anomaly == row.temperature_anomaly + row.adjustment


def test_aggregates_and_short_series_are_not_tested_or_adjusted(result):
    untested = result[~result["is_tested"]]
    assert set(untested["entity"]) == {"World", "nan", "short"}
    assert not untested["adjustment"].any()


def test_slow_oscillations_cause_few_false_positives(spark):
    rng, rows = np.random.default_rng(8), []
    regional_signals = rng.normal(0, 0.3, (4, len(YEARS)))
    for place_id in range(200):
        oscillation = 0.2 * np.sin(
            2 * np.pi * (YEARS / rng.uniform(30, 90) + rng.random())
        )
        values = (
            regional_signals[place_id % 4]
            + oscillation
            + rng.normal(0, 0.1, len(YEARS))
        )
        rows += [(f"place {place_id}", *row) for row in zip(YEARS, values, strict=True)]
    result_df = homogenise(
        create_df(spark, rows, "entity string, year bigint, anomaly double")
    )
    assert result_df.where("is_break").select("entity").distinct().count() <= 10


@pytest.fixture
def long_series(spark):
    """Yield 32 MB of series in a single partition, with the Arrow batch size config unset."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with spark_settings(spark, {config_key: "64m"}):
        spark.conf.unset(config_key)
        yield spark.range(2000, numPartitions=1).select(
            F.array_repeat("id", 2000).alias("values")
        )


def test_series_udf_limits_batch_size(long_series):
    batch_size = make_series_udf(lambda values: (values.base.nbytes,), "bytes long")(
        "values"
    )
    assert 16_000 < long_series.agg(F.max(batch_size["bytes"])).first()[0] < 4 * 1024**2


def test_sum_over_batches_limits_batch_size(long_series):
    def measure_batch(batch):
        return np.array([len(batch), np.stack(batch["values"]).nbytes > 4 * 1024**2])

    assert sum_over_batches(long_series, measure_batch, (2,)).tolist() == [2000, 0]


def test_preserves_all_annual_anomalies_on_edge_cases(spark, odd_dir):
    homogenised_df = queries.homogenise_temperature_series(spark, odd_dir).where(
        "abs(adjustment) < 20"
    )
    anomalies_df = homogenised_df.select("entity", "year", "temperature_anomaly")
    assert_same_rows(anomalies_df, run_reference_sql("annual_anomalies", odd_dir))
