"""Per-entity linear regression with partial pooling across entities."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise_with_metrics
from thermotide.functions.linear_algebra import invert_matrix


@dataclass(frozen=True)
class PooledRegression:
    """Weighted least squares of ``target`` on a few features, with an intercept per entity.

    This is ridge regression that shrinks each entity's coefficients towards the pooled coefficients
    instead of zero, so short or flat series still get a reasonable fit. Fitting needs only sums, so
    it takes one partially aggregated pass regardless of how many rows an entity has.

    Attributes:
        target: The column to predict.
        shrinkage: Regularisation strength per feature column: the feature's sum of squared
            deviations at which the entity's own estimate and the pooled one have equal weight.
    """

    target: str
    shrinkage: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        return list(self.shrinkage)

    def fit(self, df: DataFrame, weight: Column | None = None) -> DataFrame:
        """Fit the model and return one row of parameters per entity.

        Each row has the entity's total ``weight``, ``mean_<name>`` for the target and each feature,
        the ``per_<feature>`` coefficients, and the terms used by :meth:`prediction_variance`.
        """
        moments_df, totals = self._moments(df, F.lit(1.0) if weight is None else weight)
        return (
            moments_df.withColumns(self._inverse_of_normal_matrix())
            .withColumns(self._coefficients(self._common_coefficients(totals)))
            .withColumn("residual_variance", self._residual_variance())
            .drop(*totals)
        )

    def prediction(self) -> Column:
        """Predict the target for rows that have the features and their entity's fitted columns."""
        terms = (F.col(f"per_{name}") * _centred(name) for name in self.features)
        return sum(terms, F.col(f"mean_{self.target}"))

    def prediction_variance(self) -> Column:
        """Return the variance of a new observation around :meth:`prediction`."""
        pairs = product(self.features, repeat=2)
        leverage = sum(
            F.col(_inverse_column_name(a, b)) * _centred(a) * _centred(b)
            for a, b in pairs
        )
        return F.col("residual_variance") * (1 + 1 / F.col("weight") + leverage)

    def _moments(
        self, df: DataFrame, weight: Column
    ) -> tuple[DataFrame, dict[str, float]]:
        """Compute per-entity means and centred cross-products, plus the cross-product totals."""
        columns = [*self.features, self.target]
        row_weight = F.col("_weight")
        total_weight = F.sum(row_weight)
        sums = {name: F.sum(row_weight * F.col(name)) for name in columns}
        cross_products = {
            _spread_column_name(a, b): F.sum(row_weight * F.col(a) * F.col(b))
            - sums[a] * sums[b] / total_weight
            for a, b in combinations_with_replacement(columns, 2)
        }
        moments_df = (
            df.withColumn("_weight", weight)
            .filter(row_weight > 0)
            .groupBy("entity")
            .agg(
                total_weight.alias("weight"),
                *(
                    (sums[name] / total_weight).alias(f"mean_{name}")
                    for name in columns
                ),
                *(expr.alias(name) for name, expr in cross_products.items()),
            )
        )
        # Exclude entities whose sums overflow so they don't corrupt the pooled coefficients.
        is_finite = F.abs(_spread_column_name(self.target, self.target)) < math.inf
        totals = {
            name: F.sum(F.when(is_finite, F.col(name))) for name in cross_products
        }
        moments_df, metrics = materialise_with_metrics(moments_df, **totals)
        return moments_df, {name: metrics[name] or 0.0 for name in cross_products}

    def _common_coefficients(self, totals: Mapping[str, float]) -> dict[str, float]:
        xtx = [
            [totals[_spread_column_name(a, b)] for b in self.features]
            for a in self.features
        ]
        xty = [totals[_spread_column_name(a, self.target)] for a in self.features]
        return dict(
            zip(self.features, np.linalg.lstsq(xtx, xty)[0].tolist(), strict=True)
        )

    def _inverse_of_normal_matrix(self) -> dict[str, Column]:
        def build_entry(a: str, b: str) -> Column:
            return F.col(_spread_column_name(a, b)) + (
                self.shrinkage[a] if a == b else 0
            )

        inverse = invert_matrix(
            [[build_entry(a, b) for b in self.features] for a in self.features]
        )
        upper_triangle = combinations_with_replacement(enumerate(self.features), 2)
        return {
            _inverse_column_name(a, b): inverse[i][j]
            for (i, a), (j, b) in upper_triangle
        }

    def _coefficients(self, pooled_coefs: Mapping[str, float]) -> dict[str, Column]:
        rhs = {
            name: F.col(_spread_column_name(name, self.target))
            + self.shrinkage[name] * pooled_coefs[name]
            for name in self.features
        }
        return {
            f"per_{a}": sum(
                F.col(_inverse_column_name(a, b)) * rhs[b] for b in self.features
            )
            for a in self.features
        }

    def _residual_variance(self) -> Column:
        coefs = {
            self.target: F.lit(-1.0),
            **{a: F.col(f"per_{a}") for a in self.features},
        }
        pairs = product(coefs, repeat=2)
        squared_error = sum(
            coefs[a] * coefs[b] * F.col(_spread_column_name(a, b)) for a, b in pairs
        )
        degrees_of_freedom = F.col("weight") - len(self.features) - 1
        return F.greatest(squared_error, F.lit(0.0)) / F.greatest(
            degrees_of_freedom, F.lit(1.0)
        )


def _spread_column_name(a: str, b: str) -> str:
    return "spread_" + "_".join(sorted((a, b)))


def _inverse_column_name(a: str, b: str) -> str:
    return "inverse_" + "_".join(sorted((a, b)))


def _centred(name: str) -> Column:
    return F.col(name) - F.col(f"mean_{name}")
