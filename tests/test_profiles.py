"""Test temperature profile neighbours, leading pattern and clusters against NumPy references."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    create_df,
    run_reference_sql_by_entity,
    to_sorted_tuples,
)
from thermotide.analysis.annual import CleanSeries
from thermotide.models import profiles, queries
from thermotide.operators.neighbours import nearest_neighbours

YEARS = range(1993, 2021)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def brute_force_profiles(data_dir: str) -> dict[str, np.ndarray]:
    vectors = {}
    for entity, series in run_reference_sql_by_entity(
        "annual_anomalies", data_dir
    ).items():
        values = np.array([dict(series).get(year, np.nan) for year in YEARS])
        observed = values[~np.isnan(values)]
        if len(observed) >= 20 and len(set(observed)) > 1:
            vectors[entity] = np.nan_to_num(values - observed.mean())
    return vectors


def validate_and_compute_recall(
    neighbours_df, vectors: dict[str, np.ndarray], count: int
) -> float:
    """Validate ranks and cosine similarities, and return recall against the exact neighbours."""
    unit_vectors = {
        name: vector / np.linalg.norm(vector) for name, vector in vectors.items()
    }
    matrix = np.array(list(unit_vectors.values()))
    count = min(count, len(unit_vectors) - 1)
    neighbours, hits = defaultdict(list), []
    for entity, rank, neighbour, similarity in to_sorted_tuples(neighbours_df):
        neighbours[entity].append((-similarity, neighbour))
        assert rank == len(neighbours[entity]) and neighbour != entity
        assert abs(similarity - unit_vectors[entity] @ unit_vectors[neighbour]) < 1e-12
    for entity, unit_vector in unit_vectors.items():
        assert (
            neighbours[entity] == sorted(set(neighbours[entity]))
            and len(neighbours[entity]) == count
        )
        kth_similarity = np.sort(matrix @ unit_vector)[-count - 1]
        hits += [-negated >= kth_similarity - 1e-9 for negated, _ in neighbours[entity]]
    return np.mean(hits)


def test_similar_entities_have_high_recall(spark, data_dir):
    neighbours_df = queries.similar_warming_entities(spark, data_dir)
    assert (
        validate_and_compute_recall(neighbours_df, brute_force_profiles(data_dir), 5)
        >= 0.95
    )


@pytest.mark.parametrize("size", [3, 1500])
def test_neighbour_recall_on_random_vectors_with_duplicates(spark, size):
    noise = np.random.default_rng(1).normal(size=(size, 28))
    noise[: size // 3] = noise[0]
    vectors = {f"place {index}": vector for index, vector in enumerate(noise)}
    rows = [
        *((name, vector.tolist()) for name, vector in vectors.items()),
        ("zero", [0.0] * 28),
    ]
    neighbours_df = nearest_neighbours(
        create_df(spark, rows, "entity string, vector array<double>"), 5, tile_rows=30
    )
    assert validate_and_compute_recall(neighbours_df, vectors, 5) >= 0.95


def test_leading_pattern_matches_first_singular_vector(spark, warehouse, data_dir):
    vectors = brute_force_profiles(data_dir)
    pattern = np.linalg.svd(np.array(list(vectors.values())))[2][0]
    pattern *= np.sign(pattern[np.abs(pattern).argmax()])
    expected = [
        (entity, vector @ pattern, (vector @ pattern) ** 2 / (vector @ vector))
        for entity, vector in vectors.items()
    ]
    profiles_df = profiles.build_warming_profiles(
        CleanSeries(spark, data_dir).anomalies()
    )
    assert_same_rows(profiles.fit_leading_pattern(profiles_df, warehouse), expected)
    assert_same_rows(
        warehouse.read("warming_pattern"), zip(YEARS, pattern, strict=True)
    )


def squared_centroid_distances(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in labels])
    return ((vectors - centroids) ** 2).sum(axis=1)


def test_clustering_beats_recent_warming_baseline_and_is_deterministic(
    spark, warehouse, data_dir
):
    expected = brute_force_profiles(data_dir)
    vectors = np.array(list(expected.values()))
    profiles_df = profiles.build_warming_profiles(
        CleanSeries(spark, data_dir).anomalies()
    )
    rows = to_sorted_tuples(profiles.cluster_profiles(profiles_df, warehouse))
    entities, labels, distances = map(np.array, zip(*rows, strict=True))
    assert list(entities) == list(expected) and set(labels) == set(range(6))
    assert distances == pytest.approx(squared_centroid_distances(vectors, labels))
    baseline_labels = (
        vectors[:, 14:].sum(axis=1).argsort().argsort() * 6 // len(vectors)
    )
    assert (
        distances.sum()
        <= 0.95 * squared_centroid_distances(vectors, baseline_labels).sum()
    )
    assert warehouse.read("warming_families").count() == 6 * len(YEARS)
    assert_same_rows(
        profiles.cluster_profiles(profiles_df.repartition(3), warehouse), rows
    )


def test_clustering_separates_rare_outliers_from_duplicate_profiles(spark, warehouse):
    outlier = F.array(*(F.sin(year * F.col("id") + 1) for year in YEARS))
    vector = F.when(F.col("id") < 20, outlier).otherwise(F.array_repeat(F.lit(0.1), 28))
    profiles_df = spark.range(30_000).select(
        F.format_string("%05d", "id").alias("entity"), vector
    )
    profiles_df = profiles_df.toDF("entity", "vector")
    _, labels, distances = zip(
        *to_sorted_tuples(profiles.cluster_profiles(profiles_df, warehouse)),
        strict=True,
    )
    vectors = np.array([vector for _, vector in to_sorted_tuples(profiles_df)])
    assert set(labels) == set(range(6))
    assert sum(distances) <= 0.9 * np.square(vectors - vectors.mean(axis=0)).sum()
