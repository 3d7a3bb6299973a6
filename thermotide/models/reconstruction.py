"""Impute the missing years of a temperature series from entities with similar behaviour.

Departures from the yearly mean are modelled by a few principal components (regional patterns) of
the year-by-year covariance matrix. An entity's component scores are estimated from its observed
years and used to impute the rest (probabilistic PCA; Tipping and Bishop, 1999).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.analysis.annual import with_departures, compute_yearly_means
from thermotide.checkpoints import materialise
from thermotide.functions.vectorised import collect_series_arrays, make_series_udf
from thermotide.models.evaluation import Evaluation, evaluate
from thermotide.operators.joins import lookup_join
from thermotide.operators.matrices import (
    YEARS,
    top_eigenpairs,
    align_to_grid,
    sum_over_batches,
)

MIN_VISIBLE_YEARS = 30

# Lower bound on the fraction of variance attributed to noise, however well the components fit.
MIN_NOISE_SHARE = 0.1


def is_holdout_year() -> Column:
    """Return a predicate that holds out 10% of each series, in years that vary by entity."""
    return F.pmod(F.pmod("year", 10) + F.length("entity"), 10) == 0


def reconstruct_anomalies(
    anomalies: DataFrame, holdout: Column, patterns: int = 8
) -> Evaluation:
    """Impute each entity's missing years, treating rows that match ``holdout`` as missing.

    Only years observed for other entities are imputed. ``patterns`` is the model's rank. The
    baseline is the yearly mean plus the entity's mean departure.
    """
    anomalies = materialise(anomalies)
    training = anomalies.where(~holdout)
    held_out = anomalies.where(holdout)
    means = compute_yearly_means(training)
    series = collect_series_arrays(with_departures(training, means), "departure")
    series = materialise(series.where(F.size("year") >= MIN_VISIBLE_YEARS))
    impute_udf = make_series_udf(
        partial(_impute_series, *_fit_patterns(series, patterns)),
        "offset double, year array<bigint>, regional array<double>",
    )
    baseline = F.col("yearly_mean") + F.col("offset")
    imputed = (
        series.withColumn("filled", impute_udf("year", "departure"))
        .select("entity", "filled.*")
        .select("entity", "offset", F.inline(F.arrays_zip("year", "regional")))
    )
    measures = {
        "actual_anomaly": F.col("anomaly"),
        "baseline_anomaly": baseline,
        "predicted_anomaly": baseline + F.col("regional"),
    }
    results = lookup_join(imputed, means, ["year"]).join(
        held_out, ["entity", "year"], "left"
    )
    results = results.withColumns(measures).select("entity", "year", *measures)
    return evaluate("reconstruction", results, *measures)


def _fit_patterns(series: DataFrame, count: int) -> tuple[np.ndarray, float]:
    """Return the component loadings, as columns over ``YEARS``, and the noise variance."""

    def compute_products_and_counts(batch: pd.DataFrame) -> np.ndarray:
        centred = align_to_grid(
            batch["year"], [x - x.mean() for x in batch["departure"]], YEARS
        )
        values = np.nan_to_num(centred)
        observed = (~np.isnan(centred)).astype(float)
        return np.stack([values.T @ values, observed.T @ observed])

    products, counts = sum_over_batches(
        series, compute_products_and_counts, (2, len(YEARS), len(YEARS))
    )
    # Adding 3 shrinks covariances estimated from only a few entities towards zero.
    covariance = products / (counts + 3)
    eigenvalues, eigenvectors = top_eigenpairs(covariance, count)
    total_variance = covariance.trace()
    unexplained = max(
        total_variance - eigenvalues.sum(), MIN_NOISE_SHARE * total_variance, 1e-9
    )
    noise = unexplained / max(np.count_nonzero(counts.diagonal()), 1)
    return eigenvectors * np.sqrt(eigenvalues.clip(0)), noise


def _impute_series(
    patterns: np.ndarray, noise: float, years: np.ndarray, departures: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return a series' mean departure, its missing years and the regional term for those years."""
    offset = departures.mean()
    is_observed = np.isin(YEARS, years)
    loadings = patterns[is_observed]
    centred = departures[np.isin(years, YEARS)] - offset
    scores = np.linalg.solve(
        loadings.T @ loadings + noise * np.eye(patterns.shape[1]), loadings.T @ centred
    )
    return offset, YEARS[~is_observed], patterns[~is_observed] @ scores
