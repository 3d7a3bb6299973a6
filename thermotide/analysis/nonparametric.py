"""NumPy helpers that compute rank and bootstrap statistics per annual series in Spark tasks."""

from __future__ import annotations

import math
import zlib

import numpy as np

# Maximum series length for enumerating all pairwise slopes. Above it, bisection finds the median.
MAX_PAIRWISE_LENGTH = 1500

# Inversion counting splits arrays recursively down to this size, then compares all pairs at once.
_COMPARISON_BLOCK_SIZE = 256


def kendall_tau(x: np.ndarray, y: np.ndarray) -> tuple[float]:
    """Return Kendall's tau-b, or NaN if either series is constant."""
    num_pairs = math.comb(len(x), 2)
    denominator = math.sqrt(
        (num_pairs - _count_tied_pairs(x)) * (num_pairs - _count_tied_pairs(y))
    )
    return (_kendall_score(x, y) / denominator if denominator else math.nan,)


def mann_kendall(years: np.ndarray, values: np.ndarray) -> tuple[float, int, float]:
    """Return Sen's slope, the Mann-Kendall S statistic and its tie-corrected variance."""

    def variance_term(n):
        return n * (n - 1.0) * (2 * n + 5)

    variance = (
        variance_term(len(values)) - variance_term(_tie_sizes(values)).sum()
    ) / 18
    return sen_slope(years, values), _kendall_score(years, values), variance


def sen_slope(
    years: np.ndarray, values: np.ndarray, listed_length: int = MAX_PAIRWISE_LENGTH
) -> float:
    """Return the median pairwise slope of a series sorted by year."""
    time = years.astype(float) - years[0]
    if len(time) <= listed_length:
        i, j = np.triu_indices(len(time), 1)
        return np.median((values[j] - values[i]) / (time[j] - time[i]))

    def find_kth_slope(k: int) -> float:
        # A pair's slope is below mid if and only if it is an inversion in values - mid * time.
        high = np.ptp(values)
        low = -high
        for _ in range(64):
            mid = (low + high) / 2
            low, high = (
                (low, mid)
                if _count_inversions(values - mid * time) > k
                else (mid, high)
            )
        return low

    num_pairs = math.comb(len(time), 2)
    return (find_kth_slope((num_pairs - 1) // 2) + find_kth_slope(num_pairs // 2)) / 2


def block_bootstrap(
    name: str, x: np.ndarray, y: np.ndarray, block: int, resamples: int, coverage: float
) -> tuple[float, float]:
    """Return a percentile interval for Pearson's correlation using the circular block bootstrap.

    The RNG is seeded from ``name``, so results do not depend on which task processes the series.
    """
    n = len(x)
    num_blocks, remainder = divmod(n, block)
    rng = np.random.default_rng(zlib.crc32(name.encode()))
    # Dense ranks are integers, so their sums detect constant resamples without rounding error.
    i, j = (np.unique(series, return_inverse=True)[1] for series in (x, y))
    x, y = x - np.median(x), y - np.median(y)
    terms = np.stack([x, y, x * x, y * y, x * y, i, j, i * i, j * j], axis=1)
    block_sums = np.cumsum(
        [np.roll(terms, -offset, axis=0) for offset in range(block)], axis=0
    )
    sums = block_sums[-1][rng.integers(n, size=(num_blocks, resamples))].sum(axis=0)
    if remainder:
        sums += block_sums[remainder - 1][rng.integers(n, size=resamples)]
    si, sj, sii, sjj = sums[:, 5:].T
    sx, sy, sxx, syy, sxy = sums[(n * sii > si * si) & (n * sjj > sj * sj), :5].T
    if not len(sx):
        return math.nan, math.nan
    correlations = (n * sxy - sx * sy) / np.sqrt((n * sxx - sx**2) * (n * syy - sy**2))
    return tuple(
        np.quantile(correlations.clip(-1, 1), [(1 - coverage) / 2, (1 + coverage) / 2])
    )


def _kendall_score(x: np.ndarray, y: np.ndarray) -> int:
    """Count concordant minus discordant pairs by sorting instead of enumerating (Knight, 1966)."""
    untied = (
        math.comb(len(x), 2)
        - _count_tied_pairs(x)
        - _count_tied_pairs(y)
        + _count_tied_pairs(x + 1j * y)
    )
    return untied - 2 * _count_inversions(y[np.lexsort((y, x))])


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs in which the earlier value is strictly greater than the later one."""
    if len(values) <= _COMPARISON_BLOCK_SIZE:
        return int(np.count_nonzero(np.triu(values[:, None] > values)))
    left, right = np.array_split(values, 2)
    split_inversions = np.searchsorted(np.sort(right), left).sum()
    return _count_inversions(left) + int(split_inversions) + _count_inversions(right)


def _tie_sizes(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_counts=True)[1]


def _count_tied_pairs(values: np.ndarray) -> int:
    sizes = _tie_sizes(values)
    return int((sizes * (sizes - 1)).sum()) // 2
