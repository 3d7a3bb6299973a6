"""Bivariate statistics.

Results that are undefined for a constant series are null rather than an error or rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def moments(
    x: Column | str, y: Column | str, window: WindowSpec | None = None
) -> Column:
    """Build a struct of the moments for correlation and regression, per group or over ``window``.

    ``x`` and ``y`` must be null in the same rows. Spark computes only the fields that are used.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    # Unlike the variance, comparing min and max detects a constant series exactly.
    return F.struct(
        (apply_window(F.min(x)) < apply_window(F.max(x))).alias("x_varies"),
        (apply_window(F.min(y)) < apply_window(F.max(y))).alias("y_varies"),
        apply_window(F.avg(x)).alias("x_mean"),
        apply_window(F.avg(y)).alias("y_mean"),
        apply_window(F.var_pop(x)).alias("x_variance"),
        apply_window(F.var_pop(y)).alias("y_variance"),
        apply_window(F.covar_pop(x, y)).alias("covariance"),
    )


def pearson(stats: Column) -> Column:
    """Compute the Pearson correlation from :func:`moments`."""
    stddev_product = F.sqrt(stats["x_variance"]) * F.sqrt(stats["y_variance"])
    return F.when(
        stats["x_varies"] & stats["y_varies"],
        F.try_divide(stats["covariance"], stddev_product),
    )


def slope(stats: Column) -> Column:
    """Compute the least-squares slope of y on x from :func:`moments`."""
    return F.when(
        stats["x_varies"], F.try_divide(stats["covariance"], stats["x_variance"])
    )


def predict_linear(stats: Column, x: Column | float) -> Column:
    """Predict y at ``x`` using the least-squares line from :func:`moments`."""
    return stats["y_mean"] + slope(stats) * (x - stats["x_mean"])


def median_of_sorted(sorted_values: Column, count: Column) -> Column:
    """Return the median of the first ``count`` sorted values, averaging the middle two if even."""
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2
