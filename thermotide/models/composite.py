"""Build a composite sea-level curve from local series with different datums and time spans.

Each level is modelled as an entity offset plus the composite level for that year. For a given
curve the optimal offset is a mean, so the offsets can be eliminated within each task. This leaves
one linear equation per year, regardless of the number of entities:

    entity_count * curve - overlap @ curve = departure

``departure`` is the sum of the year's levels, each centred on its entity's mean.
``overlap @ curve`` sums, over the year's entities, the mean of the curve in each entity's years.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import NON_PLACE_ENTITIES
from thermotide.functions.linear_algebra import array_sum
from thermotide.functions.vectorised import collect_series_arrays
from thermotide.operators.matrices import (
    conjugate_gradients,
    align_to_grid,
    sum_over_batches,
)
from thermotide.sources.in_memory import create_local_df

# Up to this many distinct years, the dense overlap matrix (8 MB at most) is built in one pass.
# Above it the solver is matrix-free, and each matrix-vector product takes a pass over the data.
MAX_MATRIX_YEARS = 1000

MatVec = Callable[[np.ndarray], np.ndarray]


def composite_curve(
    levels: DataFrame, max_matrix_years: int = MAX_MATRIX_YEARS
) -> DataFrame:
    """Compute the least-squares ``composite_level`` for each year.

    The curve is anchored at zero in the year with the most entities. Aggregate entities such as
    the world are excluded. Years not connected to the anchor year through shared entities are not
    identifiable and are omitted.
    """
    series = materialise(
        collect_series_arrays(
            levels.where(~F.col("entity").isin(*NON_PLACE_ENTITIES)), "level"
        )
    )
    by_year = (
        series.withColumn("mean", array_sum(F.col("level")) / F.size("level"))
        .select("mean", F.inline(F.arrays_zip("year", "level")))
        .groupBy("year")
        .agg(
            F.count("*").alias("entity_count"),
            F.sum(F.col("level") - F.col("mean")).alias("departure"),
        )
    )
    equations = sorted(by_year.collect())
    curve = _solve(series, equations, max_matrix_years) if equations else []
    curve_df = create_local_df(
        levels.sparkSession, curve, "year bigint, composite_level double"
    )
    return by_year.drop("departure").join(curve_df, "year")


def _solve(
    series: DataFrame, equations: list[tuple], max_matrix_years: int
) -> list[tuple[int, float]]:
    years, counts, departures = map(np.array, zip(*equations, strict=True))
    overlap = (
        _dense_matvec if len(years) <= max_matrix_years else _distributed_matvec
    )(series, years)
    is_anchor = years == years[counts.argmax()]
    is_connected = _connected_years(overlap, is_anchor)
    is_free = is_connected & ~is_anchor
    curve = conjugate_gradients(
        lambda x: is_free * (counts * x - overlap(x)), is_free * departures, counts
    )
    return list(
        zip(years[is_connected].tolist(), curve[is_connected].tolist(), strict=True)
    )


def _dense_matvec(series: DataFrame, years: np.ndarray) -> MatVec:
    def compute_overlap(batch: pd.DataFrame) -> np.ndarray:
        has_year = (
            ~np.isnan(align_to_grid(batch["year"], batch["year"], years))
        ).astype(float)
        return has_year.T @ (has_year / has_year.sum(axis=1, keepdims=True))

    return sum_over_batches(
        series.select("year"), compute_overlap, (len(years), len(years))
    ).dot


def _distributed_matvec(series: DataFrame, years: np.ndarray) -> MatVec:
    def matvec(curve: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: pd.DataFrame) -> np.ndarray:
            total = np.zeros(len(years))
            for entity_years in batch["year"]:
                indices = np.searchsorted(years, entity_years)
                total[indices] += curve[indices].mean()
            return total

        return sum_over_batches(series.select("year"), multiply_batch, years.shape)

    return matvec


def _connected_years(overlap: MatVec, start_mask: np.ndarray) -> np.ndarray:
    """Find the years linked to ``start_mask`` by shared entities, using breadth-first search."""
    visited, frontier = start_mask.copy(), start_mask
    while frontier.any():
        frontier = (overlap(frontier.astype(float)) > 0) & ~visited
        visited |= frontier
    return visited
