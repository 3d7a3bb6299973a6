"""Test sea-level model fits against slow but simple reference solvers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    create_df,
    run_reference_sql_by_entity,
    to_sorted_tuples,
)
from thermotide.analysis.annual import CleanSeries
from thermotide.datasets import NON_PLACE_ENTITIES
from thermotide.models import queries
from thermotide.models.composite import composite_curve
from thermotide.models.projection import project_sea_level
from thermotide.models.robust_trend import fit_huber_trends
from thermotide.plans.marts import annual_indicator_values

LEVELS_SCHEMA = "entity string, year bigint, level double"


def ternary_search_argmin(objective, low: float, high: float) -> float:
    for _ in range(70):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (low, right) if objective(left) < objective(right) else (left, high)
    return low


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 20, abs_residuals**2 / 2, 20 * (abs_residuals - 10)
    ).mean()


def min_huber_loss(time: np.ndarray, level: np.ndarray) -> float:
    def loss_at_rate(rate: float) -> float:
        detrended = level - rate * time
        return huber_loss(
            detrended
            - ternary_search_argmin(
                lambda intercept: huber_loss(detrended - intercept), -1e5, 1e5
            )
        )

    return loss_at_rate(ternary_search_argmin(loss_at_rate, -1e4, 1e4))


@pytest.mark.parametrize("crowded_rows", [10, 100_000], ids=["in passes", "in tasks"])
def test_robust_trends_minimise_huber_loss(spark, odd_dir, crowded_rows):
    series = run_reference_sql_by_entity("readings", odd_dir)
    noise = np.random.default_rng(2).normal(0, 5000, 15).round().tolist()
    series["Wild"] = [(date(1990 + n, 1, 1), level) for n, level in enumerate(noise)]
    rows = [
        (entity, *reading)
        for entity, readings in series.items()
        for reading in readings
    ]
    readings_df = create_df(spark, rows, "entity string, day date, level double")
    trends = to_sorted_tuples(fit_huber_trends(readings_df, crowded_rows))
    assert {row[0] for row in trends} == set(series) - {"Lone Gauge"}
    for entity, count, level_in_2000, rate, loss in trends:
        time = np.array(
            [(day - date(2000, 1, 1)).days / 365.25 for day, _ in series[entity]]
        )
        level = np.array([level for _, level in series[entity]])
        assert count == len(level)
        assert loss == pytest.approx(huber_loss(level - level_in_2000 - rate * time))
        assert loss <= min_huber_loss(time, level) * (1 + 1e-7) + 1e-7


@pytest.mark.parametrize("matrix_years", [0, 1000], ids=["by passes", "by matrix"])
def test_composite_matches_least_squares_solution(spark, odd_dir, matrix_years):
    series = run_reference_sql_by_entity("annual_levels", odd_dir)
    # Exclude Lone Gauge because its years do not overlap with any other gauge.
    places = [
        entity for entity in series if entity not in (*NON_PLACE_ENTITIES, "Lone Gauge")
    ]
    rows = [
        (entity, year, level) for entity in places for year, level in series[entity]
    ]
    counts = Counter(year for _, year, _ in rows)
    reference_year = min(counts, key=lambda year: (-counts[year], year))
    effects = [*(year for year in counts if year != reference_year), *places]
    design = np.array(
        [[effect in row[:2] for effect in effects] for row in rows], dtype=float
    )
    coefficients = dict(
        zip(effects, np.linalg.lstsq(design, [row[2] for row in rows])[0], strict=True)
    )
    expected = [
        (year, count, coefficients.get(year, 0.0)) for year, count in counts.items()
    ]
    curve_df = composite_curve(CleanSeries(spark, odd_dir).levels(), matrix_years)
    assert_same_rows(curve_df, expected, tolerance=1e-8)


def test_composite_aligns_long_chain_of_short_overlapping_series(spark):
    rows = [
        (f"gauge {n}", n + step, 1000.0 * n + 2 * step)
        for n in range(400)
        for step in (0, 1)
    ]
    curve_df = composite_curve(create_df(spark, rows, LEVELS_SCHEMA)).drop(
        "entity_count"
    )
    assert_same_rows(curve_df, [(year, 2.0 * (year - 1)) for year in range(401)])


def fit_gumbel_by_search(surges: np.ndarray) -> tuple[float, float]:
    def estimate_location(scale: float) -> float:
        return surges.min() - scale * math.log(
            np.exp((surges.min() - surges) / scale).mean()
        )

    def negative_log_likelihood(scale: float) -> float:
        standardised = (surges - estimate_location(scale)) / scale
        return math.log(scale) + (standardised + np.exp(-standardised)).mean()

    scale = ternary_search_argmin(negative_log_likelihood, 1e-3, np.ptp(surges))
    return estimate_location(scale), scale


def test_return_levels_match_maximum_likelihood_gumbel_fit(spark, odd_dir):
    expected = []
    for entity, daily_levels in run_reference_sql_by_entity(
        "daily_levels", odd_dir
    ).items():
        levels_by_year = defaultdict(list)
        for day, level in daily_levels:
            levels_by_year[day.year].append(level)
        surges = np.array(
            [
                max(levels) - np.mean(levels)
                for levels in levels_by_year.values()
                if len(levels) >= 4
            ]
        )
        if len(surges) >= 20 and np.ptp(surges) > 0.001:
            location, scale = fit_gumbel_by_search(surges)
            return_level_100yr = location - scale * math.log(-math.log(0.99))
            expected.append((entity, len(surges), location, scale, return_level_100yr))
    assert len(expected) > 3
    assert_same_rows(
        queries.extreme_level_return_periods(spark, odd_dir), expected, 1e-6
    )


def test_projection_extrapolates_data_generating_model(spark):
    """With constant emissions, warming is 0.02 °C/year and sea level rises 3 mm/year per degree."""

    def true_anomaly(year: int) -> float:
        return 0.02 * (year - 1950)

    def true_level(year: int) -> float:
        return 3 * sum(map(true_anomaly, range(1950, year + 1)))

    training_years = range(1950, 2024)
    rng = np.random.default_rng(3)
    offsets = {"Low": -100.0, "High": 50.0}
    anomalies = [
        (name, year, true_anomaly(year)) for name in offsets for year in training_years
    ]
    levels = [
        (
            name,
            year,
            offset + true_level(year) + rng.normal() if year != 1990 else -9999.0,
        )
        for name, offset in offsets.items()
        for year in training_years
    ]
    projected_df = project_sea_level(
        create_df(spark, anomalies, "entity string, year bigint, anomaly double"),
        create_df(spark, [*levels, ("Short", 2000, 1.0)], LEVELS_SCHEMA),
        create_df(
            spark,
            [(year, 7.0) for year in training_years],
            "year bigint, annual_value double",
        ),
    )
    rows = {row[:3]: row for row in projected_df.collect()}
    assert len(rows) == (len(offsets) + 1) * 3 * len(range(2030, 2101, 10))
    assert {row.entity for row in rows.values() if row.is_pooled} == {"Short"}
    pooled = rows["Short", "constant_emissions", 2100]
    assert (
        pooled.lower_level
        < 1.0 + true_level(2100) - true_level(2000)
        < pooled.upper_level
    )
    for name, offset in offsets.items():
        cuts, constant, growth = (
            rows[name, scenario, 2100]
            for scenario in ("rapid_cuts", "constant_emissions", "continued_growth")
        )
        near_term = rows[name, "constant_emissions", 2030]
        assert constant.global_anomaly == pytest.approx(true_anomaly(2100))
        assert constant.lower_level < offset + true_level(2100) < constant.upper_level
        assert (
            near_term.upper_level - near_term.lower_level
            < constant.upper_level - constant.lower_level
            < 20
        )
        assert cuts.projected_level < constant.projected_level < growth.projected_level


def load_projection_inputs(spark, data_dir: str) -> list:
    series = CleanSeries(spark, data_dir)
    emissions_df = series.indicator_readings().where("indicator_name = 'co2_emissions'")
    return [series.anomalies(), series.levels(), annual_indicator_values(emissions_df)]


def test_prediction_intervals_cover_90_percent_of_holdout_levels(spark, large_dir):
    inputs = load_projection_inputs(spark, large_dir)
    projected_df = project_sea_level(*(df.where("year <= 1999") for df in inputs))
    holdout = (
        projected_df.join(inputs[1], ["entity", "year"])
        .where("year IN (2010, 2020)")
        .toPandas()
    )
    holdout["held"] = holdout["level"].between(
        holdout["lower_level"], holdout["upper_level"]
    )
    coverage = holdout.groupby(["scenario", "year"])["held"].mean()
    assert len(coverage) == 6 and coverage.between(0.85, 0.95).all(), coverage.to_dict()


def test_adding_many_single_year_entities_drops_no_projections(spark, medium_dir):
    anomalies_df, levels_df, emissions_df = load_projection_inputs(spark, medium_dir)
    single_year_df = create_df(
        spark, [(f"new {n}", 2020, 1.0) for n in range(5000)], anomalies_df.schema
    )
    projected_df = project_sea_level(
        anomalies_df.union(single_year_df), levels_df, emissions_df
    )
    entity_count = (
        levels_df.where("year BETWEEN 1850 AND 2099")
        .select("entity")
        .distinct()
        .count()
    )
    assert projected_df.dropna().count() == entity_count * 3 * len(
        range(2030, 2101, 10)
    )
