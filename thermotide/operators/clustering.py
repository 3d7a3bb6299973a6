"""K-means clustering with k-means|| initialisation (Bahmani et al., 2012).

MLlib runs only a single random initialisation, which can converge to a poor local optimum. Here a
few Spark passes sample candidates from all vectors, favouring those far from earlier candidates,
and weight each by the number of vectors nearest to it. K-means is restarted many times on these
weighted candidates, and the lowest-cost result is refined by further passes over all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.operators.matrices import sample_vectors, sum_over_batches

SAMPLING_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 30
NUM_RESTARTS = 20

# Refinement stops when a pass lowers the total squared distance by less than this fraction.
TOLERANCE = 2e-3


def k_means(points: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``cluster`` column to rows with an ``entity`` and a ``vector``.

    There are ``count`` clusters unless there are fewer distinct vectors. ``points`` is read once
    per pass, so materialise it. Its partitioning doesn't affect the result.
    """
    sample_size = count * CANDIDATES_PER_CLUSTER
    candidates = sample_vectors(points, sample_size, seed)
    if not len(candidates):
        return points.withColumn("cluster", F.lit(0))
    for sampling_round in range(1, SAMPLING_ROUNDS):
        candidates = _oversample_candidates(
            points, candidates, sample_size, seed + sampling_round
        )

    def compute_global_totals(centres: np.ndarray) -> np.ndarray:
        def sum_batch(batch: pd.DataFrame) -> np.ndarray:
            return _cluster_totals(
                np.stack(batch["vector"]), np.ones(len(batch)), centres
            )

        return sum_over_batches(
            points.select("vector"), sum_batch, (len(centres), centres.shape[1] + 2)
        )

    weights = compute_global_totals(candidates)[:, 0]
    rng = np.random.default_rng(seed)
    initialisations = (
        _init_k_means_plus_plus(candidates, weights, count, rng)
        for _ in range(NUM_RESTARTS)
    )
    runs = [
        _run_lloyd(init, partial(_cluster_totals, candidates, weights))
        for init in initialisations
    ]
    centres, _ = min(runs, key=lambda run: run[1])
    for attempt in range(count):
        centres, _ = _run_lloyd(centres, compute_global_totals)
        reseeded = _oversample_candidates(
            points, centres, count - len(centres), seed + SAMPLING_ROUNDS + attempt
        )
        if len(reseeded) == len(centres):
            break
        centres = reseeded
    return points.withColumn(
        "cluster", _reduce_distances(np.argmin, centres).cast("int")
    )


def _oversample_candidates(
    points: DataFrame, centres: np.ndarray, max_samples: int, seed: int
) -> np.ndarray:
    """Append vectors sampled in proportion to their squared distance from the nearest centre."""
    sampled = (
        sample_vectors(points, max_samples, seed, _reduce_distances(np.min, centres))
        if max_samples
        else []
    )
    return np.vstack([centres, *sampled])


def _reduce_distances(
    reduce_fn: Callable[..., np.ndarray], centres: np.ndarray
) -> Column:
    """Apply ``reduce_fn`` to the squared distances from each row's ``vector`` to all centres."""

    def reduce_batch(vectors: pd.Series) -> pd.Series:
        distances = _squared_distances(np.stack(vectors), centres)
        return pd.Series(reduce_fn(distances, axis=1), dtype=float)

    return F.pandas_udf(reduce_batch, "double")("vector")


def _run_lloyd(
    centres: np.ndarray, compute_totals: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm and return the centres of non-empty clusters and the final cost."""
    previous_cost = math.inf
    while True:
        totals = compute_totals(centres)
        totals = totals[totals[:, 0] > 0]
        centres = totals[:, 2:] / totals[:, :1]
        cost = totals[:, 1].sum()
        if cost >= previous_cost * (1 - TOLERANCE):
            return centres, cost
        previous_cost = cost


def _cluster_totals(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and vectors."""
    distances = _squared_distances(vectors, centres)
    member_weights = (
        distances.argmin(axis=1) == np.arange(len(centres))[:, None]
    ) * weights
    return member_weights @ np.column_stack(
        [np.ones(len(vectors)), distances.min(axis=1), vectors]
    )


def _init_k_means_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++ (Arthur and Vassilvitskii, 2007).

    Returns fewer than ``count`` if there are too few distinct candidates.
    """
    centres, sampling_weights = [], weights
    while len(centres) < count and sampling_weights.any():
        centres.append(
            rng.choice(candidates, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            candidates, np.array(centres)
        ).min(axis=1)
    return np.array(centres)


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.square(vectors - centre).sum(axis=1) for centre in centres]
    )
