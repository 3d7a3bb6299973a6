"""Regression-based change point detection for one annual series, run in NumPy in Spark tasks."""

from __future__ import annotations

import numpy as np

from thermotide.operators.matrices import align_to_grid

# Minimum number of years between a change point and any other, or either end of the series.
MIN_SEGMENT = 5

# Minimum F statistic and shift (in degrees Celsius) for a change point. The F threshold is well
# above the usual 10, as a false positive does more harm than missing a small shift.
MIN_STATISTIC = 25.0
MIN_SHIFT = 0.2

# Values more than this many degrees Celsius from the rolling median are treated as spikes.
SPIKE_LIMIT = 1.0

PLACES = 6


def readjust(
    years: np.ndarray,
    yearly_means: np.ndarray,
    departures: np.ndarray,
    adjustment: np.ndarray,
    panel_years: np.ndarray,
    panel_values: np.ndarray,
) -> tuple[np.ndarray | None]:
    """Return a series' adjustment for all significant change points, or None if none are new.

    Departures from the yearly means are regressed on those means, on the median of a panel of
    similar series, and on the known change points, which are where ``adjustment`` changes.
    """
    size, indices = len(years), np.arange(len(years))
    covariates = [
        np.ones(size),
        yearly_means,
        _yearly_median(panel_years, panel_values, years),
    ]
    target = _clip_spikes(departures)
    known_change_points = list(np.flatnonzero(np.diff(adjustment)) + 1)
    change_points = known_change_points.copy()
    while True:
        design = np.column_stack(
            [*covariates, *(indices < point for point in change_points)]
        )
        is_candidate = (
            np.abs(indices[:, None] - [0, *change_points, size]).min(axis=1)
            >= MIN_SEGMENT
        )
        change_point = _find_change_point(target, design, is_candidate)
        if change_point is None:
            break
        change_points.append(change_point)
    if change_points == known_change_points:
        return (None,)
    shifts = np.linalg.lstsq(design, target)[0][len(covariates) :].round(PLACES)
    # Keep every shift non-zero, or the next pass could detect the same change point again.
    shifts[shifts == 0] = 10.0**-PLACES
    return ((design[:, len(covariates) :] @ -shifts).round(PLACES) + 0.0,)


def _find_change_point(
    target: np.ndarray, design: np.ndarray, is_candidate: np.ndarray
) -> int | None:
    """Return the index of the change point that most improves the fit; None if not significant."""
    basis, singular_values, _ = np.linalg.svd(design, full_matrices=False)
    basis = basis[:, singular_values > 1e-9 * singular_values[0]]
    residual = target - basis @ (basis.T @ target)
    # For a step before each index: its dot product with the residual, and the squared norm of its
    # component orthogonal to the design matrix.
    dot_products = np.cumsum(residual) - residual
    squared_norms = np.arange(len(target)) - (
        (np.cumsum(basis, axis=0) - basis) ** 2
    ).sum(axis=1)
    shift = dot_products / np.maximum(squared_norms, 1e-6)
    explained = np.where(
        is_candidate & (np.abs(shift) >= MIN_SHIFT), dot_products * shift, 0
    )
    best = explained.argmax()
    step = np.arange(len(target)) < best
    new_residual = residual - shift[best] * (step - basis @ (basis.T @ step))
    noise = _long_run_variance(new_residual, fitted_terms=basis.shape[1] + 1)
    return best if explained[best] > MIN_STATISTIC * noise else None


def _long_run_variance(residual: np.ndarray, fitted_terms: int) -> float:
    """Return the variance, inflated for autocorrelation so that drift isn't mistaken for a step."""
    rss = max(residual @ residual, 1e-10)
    autocorrelation = np.clip(residual[1:] @ residual[:-1] / rss, 0, 0.9)
    return (
        rss
        / (len(residual) - fitted_terms)
        * (1 + autocorrelation)
        / (1 - autocorrelation)
    )


def _clip_spikes(values: np.ndarray) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(values, 2, mode="reflect"), 5
    )
    rolling_median = np.median(windows, axis=1)
    return values.clip(rolling_median - SPIKE_LIMIT, rolling_median + SPIKE_LIMIT)


def _yearly_median(
    years: np.ndarray, values: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Return the yearly median of several mean-centred series; 0 for years with no data."""
    panel = np.sort(align_to_grid(years, [x - x.mean() for x in values], grid), axis=0)
    count = (~np.isnan(panel)).sum(axis=0)
    column = np.arange(len(grid))
    return np.nan_to_num(
        (panel[(count - 1) // 2, column] + panel[count // 2, column]) / 2
    )
