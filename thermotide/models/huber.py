"""NumPy helpers for linear regression with Huber loss inside Spark tasks.

The loss is convex. Each iteration tries several damping factors and keeps the best. They
interpolate between Newton's method, which converges quickly, and iteratively reweighted least
squares (IRLS), which never increases the loss. An iteration needs only sums over the points, so a
series can be processed in one task or split across many.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The loss is quadratic for residuals up to this many mm, and linear beyond that.
HUBER_DELTA_MM = 20.0

# Scale factor for the outliers' IRLS Hessian contribution in each trial.
DAMPING_FACTORS = np.array([1.0, 0.3, 0.1, 1e-2, 1e-3, 1e-5, 1e-8])

# The fit has converged when the relative decrease in loss falls below this.
TOLERANCE = 1e-12


class SolverState(NamedTuple):
    """The best line so far, its total loss, and the next trial lines (None once converged)."""

    intercept: float
    slope: float
    loss: float
    trials: np.ndarray | None


def fit_line(time: np.ndarray, level: np.ndarray) -> tuple[float, float, float]:
    """Fit a line to a complete series and return its intercept, slope and total Huber loss."""
    centred = time - time.mean()
    slope = centred @ level / (centred @ centred)
    trials = np.tile([level.mean() - slope * time.mean(), slope], len(DAMPING_FACTORS))
    loss = np.inf
    while trials is not None:
        intercept, slope, loss, trials = take_step(
            trials, *sum_up(time, level, trials), loss
        )
    return intercept, slope, loss


def sum_up(
    time: np.ndarray, level: np.ndarray, trials: np.ndarray
) -> tuple[np.ndarray]:
    """Compute nine partial sums over the points for each (intercept, slope) pair in ``trials``.

    These are the loss, two negative gradient terms, and three Hessian terms each for the inliers
    (within ``HUBER_DELTA_MM``) and the reweighted outliers.
    """
    powers = np.stack([np.ones_like(time), time, time * time], axis=1)
    residual = level - trials.reshape(-1, 2) @ powers[:, :2].T
    abs_error = np.abs(residual)
    clipped = np.minimum(abs_error, HUBER_DELTA_MM)
    weight = HUBER_DELTA_MM / np.maximum(abs_error, HUBER_DELTA_MM)
    loss = (clipped * (abs_error - clipped / 2)).sum(axis=1)
    neg_grad = (weight * residual) @ powers[:, :2]
    inlier_hessian = (weight == 1) @ powers
    outlier_hessian = (weight * (weight < 1)) @ powers
    return (np.column_stack([loss, neg_grad, inlier_hessian, outlier_hessian]).ravel(),)


def take_step(trials: np.ndarray, sums: np.ndarray, last_loss: float) -> SolverState:
    """Select the lowest-loss trial from the sums over all points and compute the next trials."""
    sums = sums.reshape(len(DAMPING_FACTORS), -1)
    best_index = np.nan_to_num(sums[:, 0], nan=np.inf).argmin()
    coefficients = trials.reshape(-1, 2)[best_index]
    (loss,), neg_grad, inlier_hessian, outlier_hessian = np.split(
        sums[best_index], [1, 3, 6]
    )
    if not loss < last_loss * (1 - TOLERANCE):
        return SolverState(*coefficients, loss, None)
    h0, h1, h2 = (inlier_hessian + DAMPING_FACTORS[:, None] * outlier_hessian).T
    # Solve by Cramer's rule. A trial with a numerically singular Hessian takes a zero step.
    det = np.where(h0 * h2 > h1 * h1, h0 * h2 - h1 * h1, np.inf)
    steps = (
        np.stack(
            [neg_grad[0] * h2 - neg_grad[1] * h1, neg_grad[1] * h0 - neg_grad[0] * h1]
        )
        / det
    )
    return SolverState(*coefficients, loss, (coefficients + steps.T).ravel())
