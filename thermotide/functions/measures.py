"""Validity checks, fallbacks and rounding for measure columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotide.datasets import BLENDED_LEVEL, CHURCH_WHITE_LEVEL

# Sea-level columns in order of precedence. The sparse UHSLC series is never used as a fallback.
LEVEL_SOURCE_COLUMNS = (BLENDED_LEVEL, CHURCH_WHITE_LEVEL)


def present(name: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.when(~F.isnan(name), F.col(name))


def is_finite(name: str) -> Column:
    """Check for finite values with a predicate that can be pushed down to Parquet scans."""
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(name), F.col(name))


def is_within(name: str, limit: float) -> Column:
    """Check whether the value is between ``-limit`` and ``limit`` inclusive. False for NaN."""
    return F.col(name).between(-limit, limit)


def coalesce_finite_level() -> Column:
    """Return the first finite sea level: the blended series, then the Church and White series."""
    return F.coalesce(*map(finite, LEVEL_SOURCE_COLUMNS))


def round_half_up(name: str, decimals: int) -> Column:
    """Round the measure with ties away from zero, matching ``F.round`` exactly.

    ``F.round`` converts through a decimal string, which is slow. Floating-point arithmetic gives
    the same double unless the value is very large or near a tie, so only those values use it.
    """
    scale = 10.0**decimals
    scaled = F.col(name) * scale
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.49) & (F.abs(scaled) < 1e12)
    # Adding zero normalises -0.0 to 0.0.
    return F.when(use_fast_path, nearest / scale + 0.0).otherwise(
        F.round(name, decimals)
    )
