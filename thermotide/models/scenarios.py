"""Project global warming to 2100 under emission scenarios.

Warming is assumed to be linear in cumulative emissions (Matthews et al., 2009). Spark aggregates
both to yearly means over all entities, so the regression has at most 250 points. Every year is
included, weighted by the number of entities that cover it.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.periods import FIRST_YEAR, LAST_YEAR

HORIZON_YEAR = 2100

# The regression window spans at least this many of the most recent years.
MIN_YEARS = 30

# Entity count at which a year gets half the weight of a fully covered year.
HALF_COVERAGE = 5

# The present year is this quantile of the observation years, so outlier years can't shift it.
PRESENT_SHARE = 0.998

# Annual emissions growth rate for each scenario, starting from the recent mean.
SCENARIOS = {"rapid_cuts": -0.06, "constant_emissions": 0.0, "continued_growth": 0.015}


class YearlyMeans(NamedTuple):
    years: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @property
    def present(self) -> int:
        cum_counts = np.cumsum(self.counts)
        return int(
            self.years[np.searchsorted(cum_counts, PRESENT_SHARE * cum_counts[-1])]
        )

    def until(self, year: int) -> YearlyMeans:
        return YearlyMeans(*(column[self.years <= year] for column in self))


class Climate(NamedTuple):
    """The global climate of one year.

    Attributes:
        warming: Mean anomaly, in degrees Celsius.
        heat: Cumulative warming since the present year, in degree-decades.
        heat_error: Standard error of ``heat``; 0 for past years.
        decades: Decades since the present year.
    """

    year: int
    warming: float
    heat: float
    heat_error: float
    decades: float


def means_by_year(annual: DataFrame, value_column: str) -> YearlyMeans:
    """Return the mean and row count for each year from ``FIRST_YEAR`` to ``LAST_YEAR``."""
    in_range = annual.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    means = in_range.groupBy("year").agg(F.avg(value_column), F.count("*")).collect()
    years, values, counts = np.array(sorted(means), dtype=float).reshape(-1, 3).T
    is_finite = np.isfinite(values)
    return YearlyMeans(
        years[is_finite].astype(int), values[is_finite], counts[is_finite]
    )


def build_past_climate(warming: YearlyMeans) -> list[Climate]:
    """Return the climate of every supported year, interpolating gaps and extending edge values."""
    years = np.arange(FIRST_YEAR, LAST_YEAR + 1)
    present = warming.present
    observed = np.interp(years, warming.years, warming.values)
    heat = (np.cumsum(observed) - observed[years <= present].sum()) / 10
    return _to_climates(
        years, observed, heat, np.zeros(len(years)), (years - present) / 10
    )


def project_future_climates(
    warming: YearlyMeans, emissions: YearlyMeans, scenarios: Mapping[str, float]
) -> dict[str, list[Climate]]:
    """Project each scenario's climate for every year after the present, up to ``HORIZON_YEAR``.

    Emissions may be in any unit. If none are positive, they are assumed to have been constant.
    """
    present = warming.present
    if not (emissions.values > 0).any():
        emissions = YearlyMeans(np.array([present]), np.ones(1), np.ones(1))
    years = np.arange(FIRST_YEAR, LAST_YEAR + 1)
    future = np.arange(present + 1, HORIZON_YEAR + 1)
    scaled_emissions = (
        np.interp(years, emissions.years, emissions.values) / emissions.values.max()
    )
    cumulative = np.cumsum(scaled_emissions) - scaled_emissions[years <= present].sum()
    fit_mask = warming.years >= min(emissions.years[0], present - MIN_YEARS + 1)
    weights = warming.counts / (warming.counts + HALF_COVERAGE)
    coeffs, covariance = _fit_weighted_line(
        cumulative[warming.years[fit_mask] - FIRST_YEAR],
        warming.values[fit_mask],
        weights[fit_mask],
    )

    def project_scenario(growth: float) -> list[Climate]:
        projected = np.cumsum(
            scaled_emissions[years <= present][-5:].mean()
            * (1 + growth) ** (future - present)
        )
        design = np.column_stack([projected, np.ones(len(future))])
        cum_design = np.cumsum(design, axis=0) / 10
        std_error = np.sqrt(np.abs((cum_design @ covariance * cum_design).sum(axis=1)))
        return _to_climates(
            future,
            design @ coeffs,
            cum_design @ coeffs,
            std_error,
            (future - present) / 10,
        )

    return {name: project_scenario(growth) for name, growth in scenarios.items()}


def _fit_weighted_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the weighted least squares slope and intercept, and their covariance matrix."""
    design = np.column_stack([x, np.ones(len(x))])
    inverse = np.linalg.pinv(design.T * weights @ design)
    coeffs = inverse @ (design.T * weights @ y)
    return coeffs, inverse * (weights @ (y - design @ coeffs) ** 2) / max(len(x) - 2, 1)


def _to_climates(*columns: np.ndarray) -> list[Climate]:
    return [
        Climate(*row)
        for row in zip(*(column.tolist() for column in columns), strict=True)
    ]
