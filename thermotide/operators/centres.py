"""A centroid index over unit vectors, for approximate nearest neighbour search without a full scan.

The number of nearest centroids that a search must probe is not hard-coded. It is calibrated by
running an exact search over all vectors for a small sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.operators.matrices import sample_vectors, sum_over_batches
from thermotide.operators.selection import top_n_per_group

SAMPLE_QUERIES = 400

# Spark passes that refine each level's centroids. Imprecise centroids only cost a few more probes.
REFINEMENT_PASSES = 2

# Number of similarities computed per block. Together with their ranks they take 4 MB.
BLOCK_CELLS = 250_000


@dataclass(frozen=True)
class CentroidIndex:
    """A two-level index of about sqrt(n) centroids for n vectors, in about n^(1/4) regions.

    A vector is assigned to the nearest centroid of its nearest region (its ``home``), which takes
    O(n^(1/4)) comparisons. Ten billion 28-dimensional vectors need 22 MB of centroids.

    Attributes:
        regions: The coarse centroid of each region, as rows of unit length.
        directions: The fine centroids, as rows of unit length.
        parents: The region ID of each fine centroid.
    """

    regions: np.ndarray
    directions: np.ndarray
    parents: np.ndarray

    @classmethod
    def place(
        cls, points: DataFrame, point_count: int
    ) -> tuple[CentroidIndex, np.ndarray]:
        """Fit each level by spherical k-means on all rows with an ``entity`` and a unit ``vector``.

        Returns the index and the number of vectors assigned to each centroid, which is never zero.
        """
        seeds = sample_vectors(points, math.isqrt(point_count), seed=0)
        coarse_seeds = seeds[: math.isqrt(len(seeds))]
        regions = cls._within(seeds[:1], coarse_seeds)._moved(points).directions
        index = cls._within(regions, seeds)._moved(points)
        sizes = index._sums(points)[:, 0]
        pruned = replace(index, directions=index.directions[sizes > 0])
        return replace(pruned, parents=index.parents[sizes > 0]), sizes[sizes > 0]

    def __len__(self) -> int:
        return len(self.directions)

    def nearest(self, count: int) -> Column:
        """Return the IDs of the ``count`` centroids nearest to each row's ``vector``."""
        directions = self.directions

        def find_nearest(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(top_k_indices(np.stack(vectors), directions, count)))

        return F.pandas_udf(find_nearest, "array<bigint>")("vector")

    def home(self) -> Column:
        """Return the ID of the centroid that each row's ``vector`` is assigned to."""

        def assign_centroids(vectors: pd.Series) -> pd.Series:
            return pd.Series(self.homes(np.stack(vectors)))

        return F.pandas_udf(assign_centroids, "bigint")("vector")

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        non_empty_regions = np.unique(self.parents)
        regions = non_empty_regions[
            top_k_indices(vectors, self.regions[non_empty_regions], 1)[:, 0]
        ]
        assignments = np.empty(len(vectors), np.int64)
        for region in np.unique(regions):
            (children,), mask = np.nonzero(self.parents == region), regions == region
            assignments[mask] = children[
                top_k_indices(vectors[mask], self.directions[children], 1)[:, 0]
            ]
        return assignments

    def visits(self, points: DataFrame, count: int) -> np.ndarray:
        """Count, for each centroid, the vectors that have it among their ``count`` nearest."""

        def count_probes(batch: pd.DataFrame) -> np.ndarray:
            nearest_ids = top_k_indices(
                np.stack(batch["vector"]), self.directions, count
            )
            return np.bincount(nearest_ids.ravel(), minlength=len(self))

        return sum_over_batches(points.select("vector"), count_probes, (len(self),))

    def probes_needed(self, points: DataFrame, k: int, recall: float) -> int:
        """Estimate how many centroids to probe to reach ``recall`` on the top ``k`` matches."""
        queries = sample_vectors(points, SAMPLE_QUERIES, seed=1)
        scan = partial(_match_sample_queries, trials=queries, centres=self, count=k)
        vectors = points.select("vector")
        candidates = vectors.mapInPandas(
            scan, "trial int, similarity double, probes int"
        )
        exact = top_n_per_group(
            candidates, "trial", [F.desc("similarity"), F.col("probes")], k
        )
        # Skip each query's best match, which is the query itself.
        (num_probes,) = (
            exact.where(F.col("place") > 1).agg(F.percentile("probes", recall)).first()
        )
        # No cluster is empty, so k probes always yield at least k matches.
        return min(len(self), max(k, math.ceil(num_probes or 0)))

    @classmethod
    def _within(cls, regions: np.ndarray, directions: np.ndarray) -> CentroidIndex:
        return cls(regions, directions, top_k_indices(directions, regions, 1)[:, 0])

    def _moved(self, points: DataFrame) -> CentroidIndex:
        index = self
        for _ in range(REFINEMENT_PASSES):
            # Add a small multiple of the old direction so an empty cluster keeps its centroid.
            sums = index._sums(points)[:, 1:] + index.directions * 1e-6
            index = replace(
                index, directions=sums / np.linalg.norm(sums, axis=1)[:, None]
            )
        return index

    def _sums(self, points: DataFrame) -> np.ndarray:
        """Return one row per centroid: the count of its assigned vectors, followed by their sum."""
        shape = (len(self), self.directions.shape[1] + 1)

        def sum_by_centroid(batch: pd.DataFrame) -> np.ndarray:
            vectors = np.stack(batch["vector"])
            sums = np.zeros(shape)
            np.add.at(
                sums,
                self.homes(vectors),
                np.column_stack([np.ones(len(vectors)), vectors]),
            )
            return sums

        return sum_over_batches(points.select("vector"), sum_by_centroid, shape)


def top_k_indices(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the unordered indices of each unit query vector's ``count`` closest candidates."""
    count = min(count, len(candidates))
    block_size = max(1, BLOCK_CELLS // len(candidates))
    indices = np.empty((len(queries), count), dtype=np.int64)
    for start in range(0, len(queries), block_size):
        similarities = queries[start : start + block_size] @ candidates.T
        indices[start : start + block_size] = similarities.argpartition(-count, axis=1)[
            :, -count:
        ]
    return indices


def _match_sample_queries(
    batches: Iterator[pd.DataFrame],
    trials: np.ndarray,
    centres: CentroidIndex,
    count: int,
) -> Iterator[pd.DataFrame]:
    """Yield each sample query's top matches per batch, with the probe count needed to find each."""
    centroid_ranks = (-trials @ centres.directions.T).argsort(axis=1).argsort(
        axis=1
    ) + 1
    for batch in batches:
        candidates = np.stack(batch["vector"])
        top_k = top_k_indices(trials, candidates, count)
        query_ids = np.repeat(np.arange(len(trials)), top_k.shape[1])
        matches = candidates[top_k.ravel()]
        yield pd.DataFrame(
            {
                "trial": query_ids,
                "similarity": (trials[query_ids] * matches).sum(axis=1),
                "probes": centroid_ranks[query_ids, centres.homes(matches)],
            }
        )
