"""Compute small matrices as sums over any number of entities, such as year-by-year covariances.

Each task computes products for its own batches and Spark adds up the partial sums. Only the total
is collected, and its size depends on the year range, not on the data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.functions.periods import FIRST_YEAR, LAST_YEAR
from thermotide.functions.vectorised import limit_arrow_batch_size

# The column axis of year-indexed matrices.
YEARS = np.arange(FIRST_YEAR, LAST_YEAR + 1)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pd.DataFrame], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the results, arrays of the given shape."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sum = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        (indices,) = partial_sum.nonzero()
        yield pd.DataFrame({"cell": indices, "part": partial_sum[indices]})

    limit_arrow_batch_size(df.sparkSession)
    partial_sums = df.mapInPandas(sum_partition, "cell bigint, part double")
    sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["total"].to_numpy()
    return total


def gram_matrix(vectors: DataFrame, column: str, width: int) -> np.ndarray:
    """Return the sum of the outer products of an array column with itself."""

    def compute_batch_gram(batch: pd.DataFrame) -> np.ndarray:
        matrix = np.stack(batch[column])
        return matrix.T @ matrix

    return sum_over_batches(vectors.select(column), compute_batch_gram, (width, width))


def sample_vectors(
    points: DataFrame, size: int, seed: int, weight: Column | None = None
) -> np.ndarray:
    """Sample at most ``size`` distinct vectors in proportion to ``weight``, returned as rows.

    A hash of ``entity`` assigns each point to one of ``size`` buckets and gives it an exponentially
    distributed sort key. Only the vector with the smallest key in each bucket is collected, so the
    driver receives at most ``size`` rows regardless of the number of tasks.
    """
    entity_hash = F.xxhash64("entity", F.lit(seed))
    uniform = (F.shiftrightunsigned(F.xxhash64(entity_hash), 11) + 1) / 2.0**53
    sort_key = F.try_divide(-F.log(uniform), F.lit(1.0) if weight is None else weight)
    bucketed = points.select(
        F.pmod(entity_hash, F.lit(size)).alias("race"), sort_key.alias("time"), "vector"
    )
    sampled = (
        bucketed.groupBy("race").agg(F.min_by("vector", "time")).dropna().collect()
    )
    return np.array(list(dict.fromkeys(tuple(vector) for _, vector in sorted(sampled))))


def top_eigenpairs(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues and their eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric)
    eigenvalues = eigenvalues[::-1][:count]
    eigenvectors = eigenvectors[:, ::-1][:, :count]
    max_rows = np.abs(eigenvectors).round(12).argmax(axis=0)
    return eigenvalues, eigenvectors * np.sign(
        eigenvectors[max_rows, np.arange(len(eigenvalues))]
    )


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, where ``matvec`` multiplies by a positive definite matrix.

    ``diagonal`` approximates the matrix's diagonal and is a preconditioner to speed up convergence.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = residual @ direction
    tolerance = error * 1e-28
    while error > tolerance:
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution


def align_to_grid(years: pd.Series, values: pd.Series, grid: np.ndarray) -> np.ndarray:
    """Pivot a batch of series into a matrix with one column per ``grid`` year; NaN if missing."""
    rows = np.repeat(np.arange(len(years)), [len(x) for x in years])
    matrix = np.full((len(years), len(grid)), np.nan)
    years, values = np.concatenate(list(years)), np.concatenate(list(values))
    in_grid = np.isin(years, grid)
    matrix[rows[in_grid], np.searchsorted(grid, years[in_grid])] = values[in_grid]
    return matrix
