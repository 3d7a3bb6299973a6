"""Transform staged rows into annual facts and build the mart tables.

The order of steps in each transformation matters. Rounding always comes last, so that means and
changes are computed from the values as published.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import (
    ANOMALY,
    BLENDED_LEVEL,
    MISSING_LABEL,
    SEA_LEVEL,
    TEMPERATURE,
    Dataset,
)
from thermotide.functions.measures import (
    LEVEL_SOURCE_COLUMNS,
    finite,
    present,
    round_half_up,
)
from thermotide.operators.series import (
    by_year,
    change,
    rolling_mean,
    trailing_mean,
    year_end_value,
)
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import Table

log = logging.getLogger(__name__)

SMOOTHING_ROWS = 5
TEMPERATURE_PLACES = 6
SEA_LEVEL_PLACES = 4

# An annual series has a few hundred rows. Above this threshold it is skewed by duplicate years.
SKEWED_SERIES_ROWS = 20_000


def valid_measurements(staged: DataFrame) -> DataFrame:
    """Select year, entity and anomaly from temperature rows that have both a year and a value."""
    is_valid = (
        F.col("year").isNotNull() & F.col(ANOMALY).isNotNull() & ~F.isnan(ANOMALY)
    )
    return staged.filter(is_valid).select("year", "entity", ANOMALY)


def temperature_facts(staged: DataFrame) -> DataFrame:
    """Return each valid measurement with its entity's trailing mean over up to five rows.

    The window counts rows, not years: it spans gaps, and duplicate years count separately.
    """
    return _smooth_anomalies(valid_measurements(staged))


def _smooth_anomalies(measured: DataFrame) -> DataFrame:
    smoothed = trailing_mean(
        measured,
        ["entity"],
        "year",
        ANOMALY,
        SMOOTHING_ROWS,
        crowded_rows=SKEWED_SERIES_ROWS,
    )
    return smoothed.select(
        "year",
        "entity",
        round_half_up(ANOMALY, TEMPERATURE_PLACES).alias("temperature_anomaly"),
        round_half_up("trailing_mean", TEMPERATURE_PLACES).alias("anomaly_5yr_avg"),
    )


def year_end_levels(staged: DataFrame) -> DataFrame:
    """Return each entity's year-end ``level``: the blended value, or Church & White if missing."""
    return year_end_value(
        staged, ["entity"], [present(name) for name in LEVEL_SOURCE_COLUMNS], "level"
    )


def sea_level_facts(staged: DataFrame) -> DataFrame:
    """Return each year-end level and its change since the entity's previous year with a level.

    Levels are cumulative, so the last reading describes a year better than a sum or a mean would.
    """
    return _with_changes(year_end_levels(staged))


def _with_changes(levels: DataFrame) -> DataFrame:
    changes = levels.withColumn("change", change("level", by_year("entity")))
    return changes.select(
        "year",
        "entity",
        round_half_up("level", SEA_LEVEL_PLACES).alias(BLENDED_LEVEL),
        round_half_up("change", SEA_LEVEL_PLACES).alias("yoy_change_mm"),
    )


class MartSpec(NamedTuple):
    """Specification for deriving a mart from staged rows. Entities are computed independently.

    Attributes:
        kept_rows: Returns one row per fact, with its ``entity``, ``year`` and unrounded value.
        value: The name of the value column.
        derive: Transforms those rows into facts.
        look_back: The number of preceding values of the same entity that a fact depends on.
    """

    kept_rows: Callable[[DataFrame], DataFrame]
    value: str
    derive: Callable[[DataFrame], DataFrame]
    look_back: int

    def facts(self, staged: DataFrame) -> DataFrame:
        return self.derive(self.kept_rows(staged))


MART_SPECS = {
    TEMPERATURE: MartSpec(
        valid_measurements, ANOMALY, _smooth_anomalies, look_back=SMOOTHING_ROWS - 1
    ),
    SEA_LEVEL: MartSpec(year_end_levels, "level", _with_changes, look_back=1),
}


def annual_indicator_values(readings: DataFrame) -> DataFrame:
    """Return the finite year-end reading per indicator, entity and year as ``annual_value``."""
    filled = readings.fillna({"entity": MISSING_LABEL})
    return year_end_value(
        filled, ["indicator_name", "entity"], [finite("reading")], "annual_value"
    )


def indicator_facts(readings: DataFrame) -> DataFrame:
    """Return annual values of additional indicators, with the marts' trailing mean and change."""
    window = by_year("entity", "indicator_name")
    # Partitioning by entity alone satisfies the window and co-locates an entity's indicators.
    return (
        annual_indicator_values(readings)
        .repartition("entity")
        .withColumns(
            {
                "avg_5yr": rolling_mean("annual_value", window, SMOOTHING_ROWS),
                "yoy_change": change("annual_value", window),
            }
        )
    )


def build_mart(
    warehouse: Warehouse, dataset: Dataset, staged: DataFrame | None = None
) -> int:
    """Create or replace a mart from ``staged``, defaulting to the warehouse's staging table.

    Returns the number of rows in the mart. A failed build leaves the existing mart in place.
    """
    if staged is None:
        staged = warehouse.staging(dataset).read()
    return _replace(warehouse.mart(dataset), MART_SPECS[dataset].facts(staged))


def build_indicator_mart(warehouse: Warehouse, readings: DataFrame) -> int:
    """Create or replace the mart of additional indicators and return its row count."""
    return _replace(warehouse.indicator_mart(), indicator_facts(readings))


def _replace(mart: Table, facts: DataFrame) -> int:
    count = mart.replace(facts)
    log.info("%s: replaced by %d rows", mart.name, count)
    return count
