"""Test approximate and resampled statistics against brute-force calculations."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import run_reference_sql_by_entity, to_sorted_tuples
from tests.made_up import generate_edge_case_tables
from thermotide.analysis import nonparametric, queries, sea_level, summaries
from thermotide.datasets import TEMPERATURE


def assert_quantiles_are_close(levels, count, *estimates):
    assert count == len(levels) and list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
        ranks = np.flatnonzero(np.sort(levels) == estimate) + 1
        assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_level_quantiles_on_edge_cases(spark, odd_dir):
    readings = run_reference_sql_by_entity("readings", odd_dir)
    rows = to_sorted_tuples(queries.approx_level_quantiles(spark, odd_dir))
    assert [row[0] for row in rows] == list(readings)
    for entity, *stats in rows:
        assert_quantiles_are_close([level for _, level in readings[entity]], *stats)


def test_level_quantiles_when_series_exceeds_sketch_capacity(spark):
    level = (F.col("id") * 7919 % 200_003).cast("double").alias("level")
    readings_df = spark.range(200_003).select(F.lit("World").alias("entity"), level)
    ((_, *stats),) = to_sorted_tuples(sea_level.estimate_quantiles(readings_df))
    assert_quantiles_are_close(np.arange(200_003), *stats)


def test_reporting_entity_counts_on_edge_cases(spark, odd_dir):
    tables = generate_edge_case_tables()
    entities_by_period = defaultdict(list)
    for dataset in ("temperature", "sea_level"):
        for entity, _, time, *_ in tables[f"stg_{dataset}"]:
            if time is not None:
                year = getattr(time, "year", time)
                for period in (("year", year), ("decade", year // 10 * 10), ("all", 0)):
                    entities_by_period[dataset, *period].append(entity)
    expected = [
        (*period, len(names), len(set(names)))
        for period, names in entities_by_period.items()
    ]
    assert to_sorted_tuples(
        queries.approx_reporting_entities(spark, odd_dir)
    ) == to_sorted_tuples(expected)


def test_high_cardinality_entity_estimates_are_accurate_and_ignore_duplicates(spark):
    def estimate_entity_counts(df):
        return to_sorted_tuples(
            summaries.estimate_reporting_entities(df, TEMPERATURE).drop("row_count")
        )

    staged_df = spark.range(120_000).selectExpr(
        "string(id) AS entity", "1999 + id % 2 AS year"
    )
    estimates = estimate_entity_counts(staged_df)
    for grain, _, estimate in estimates:
        assert estimate == pytest.approx(
            120_000 if grain == "all" else 60_000, rel=0.05
        )
    assert (
        estimate_entity_counts(staged_df.union(staged_df).repartition(3)) == estimates
    )


def bootstrap_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    size = len(x)
    block_starts = np.random.default_rng(0).integers(
        size, size=(20_000, size // 5 + 1, 1)
    )
    indices = (block_starts + np.arange(5)).reshape(len(block_starts), -1)[
        :, :size
    ] % size
    a, b = (
        values[indices] - values[indices].mean(axis=1, keepdims=True)
        for values in (x, y)
    )
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def test_confidence_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, odd_dir
):
    pairs = run_reference_sql_by_entity("annual_pairs", odd_dir)
    rows = to_sorted_tuples(queries.correlation_confidence_interval(spark, odd_dir))
    assert [row[:2] for row in rows] == [
        (e, len(p)) for e, p in pairs.items() if len(p) >= 30
    ]
    for entity, _, lower, upper in rows:
        _, anomalies, levels = np.array(pairs[entity]).T
        if entity == "Flat":
            assert (lower, upper) == (None, None)
            continue
        bounds = np.percentile(
            bootstrap_correlations(anomalies, levels), [0.5, 6, 94, 99.5]
        )
        assert bounds[0] - 1e-12 <= lower <= bounds[1] + 1e-12
        assert bounds[2] - 1e-12 <= upper <= bounds[3] + 1e-12
    assert (
        to_sorted_tuples(queries.correlation_confidence_interval(spark, odd_dir))
        == rows
    )


@pytest.mark.parametrize("size", [10, 12, 61])
def test_sen_slope_search_matches_median_pairwise_slope(size):
    rng = np.random.default_rng(size)
    years = np.sort(rng.choice(np.arange(1850, 2100), size, replace=False))
    values = rng.normal(size=size).round(1)
    points = zip(years, values, strict=True)
    slopes = [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)]
    actual = nonparametric.sen_slope(years, values, listed_length=0)
    assert actual == pytest.approx(np.median(slopes), abs=1e-12)
