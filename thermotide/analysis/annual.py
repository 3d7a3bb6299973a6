"""Cleaned time series used as input to all analyses.

Staging data can contain duplicate keys, sentinel values and any number of rows per day. Except
for :func:`readings`, these functions aggregate it to one value per entity and year or day,
pre-aggregating skewed entities before any shuffle. The size of each series is then bounded by
its date range, regardless of the entity's input row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import ANOMALY, SEA_LEVEL, TEMPERATURE, WORLD
from thermotide.functions.measures import (
    LEVEL_SOURCE_COLUMNS,
    finite,
    coalesce_finite_level,
    is_within,
)
from thermotide.operators.joins import (
    lookup_join,
    materialise_lookup,
    disable_broadcast,
)
from thermotide.operators.series import year_end_value
from thermotide.operators.skew import aggregate_within_series
from thermotide.operators.stack import stack_datasets
from thermotide.sources.inputs import Inputs


def annual_anomalies(temperature: DataFrame) -> DataFrame:
    """Return the maximum plausible ``anomaly`` per entity and year."""
    is_valid = F.col("year").isNotNull() & is_within(
        ANOMALY, TEMPERATURE.plausible_limit
    )
    return (
        temperature.filter(is_valid)
        .groupBy("entity", "year")
        .agg(F.max(ANOMALY).alias("anomaly"))
    )


def annual_levels(sea_level: DataFrame) -> DataFrame:
    """Return the finite ``level`` from the latest day per entity and year."""
    return year_end_value(
        sea_level, ["entity"], [finite(name) for name in LEVEL_SOURCE_COLUMNS], "level"
    )


def annual_pairs(temperature: DataFrame, sea_level: DataFrame) -> DataFrame:
    """Inner join the annual ``anomaly`` and ``level`` on entity and year."""
    # Both sides are already partitioned by the join key, so a sort-merge join adds no shuffle.
    levels = disable_broadcast(annual_levels(sea_level))
    return annual_anomalies(temperature).join(levels, ["entity", "year"])


def union_annual_values(temperature: DataFrame, sea_level: DataFrame) -> DataFrame:
    """Union annual anomalies and levels in long format: ``dataset``, entity, year and ``value``."""
    series = {
        TEMPERATURE: annual_anomalies(temperature),
        SEA_LEVEL: annual_levels(sea_level),
    }
    return stack_datasets(
        lambda dataset: series[dataset].toDF("entity", "year", "value")
    )


def readings(sea_level: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all rows with a non-null day and a finite ``level``. Rows per entity are unbounded."""
    df = sea_level.select(
        *extra_cols, "entity", "day", coalesce_finite_level().alias("level")
    )
    return df.filter(F.col("day").isNotNull() & F.col("level").isNotNull())


def daily_levels(sea_level: DataFrame) -> DataFrame:
    """Return the maximum finite ``level`` per entity and day: blended, else Church and White."""
    level = F.coalesce(*(F.max(finite(name)) for name in LEVEL_SOURCE_COLUMNS))
    dated_df = sea_level.filter(F.col("day").isNotNull())
    daily_df = aggregate_within_series(
        dated_df, ["entity"], "day", level.alias("level")
    )
    return daily_df.filter(F.col("level").isNotNull())


def join_world_anomaly(df: DataFrame, anomalies: DataFrame, how: str) -> DataFrame:
    """Join the global anomaly on ``year`` as ``world_anomaly``."""
    world_df = anomalies.filter(F.col("entity") == WORLD)
    lookup = materialise_lookup(
        world_df.select("year", F.col("anomaly").alias("world_anomaly"))
    )
    return lookup_join(df, lookup, ["year"], how)


def compute_yearly_means(anomalies: DataFrame) -> DataFrame:
    """Build a lookup of the ``yearly_mean`` anomaly across all entities, keyed by ``year``."""
    return materialise_lookup(
        anomalies.groupBy("year").agg(F.avg("anomaly").alias("yearly_mean"))
    )


def with_departures(anomalies: DataFrame, yearly_means: DataFrame) -> DataFrame:
    """Add ``departure``: each anomaly minus its year's mean from :func:`compute_yearly_means`."""
    joined_df = lookup_join(anomalies, yearly_means, ["year"])
    return joined_df.withColumn("departure", F.col("anomaly") - F.col("yearly_mean"))


class CleanSeries(Inputs):
    """Reads cleaned time series from the staging tables in an input directory."""

    def anomalies(self) -> DataFrame:
        return annual_anomalies(self.staged(TEMPERATURE))

    def levels(self) -> DataFrame:
        return annual_levels(self.staged(SEA_LEVEL))

    def pairs(self) -> DataFrame:
        return annual_pairs(self.staged(TEMPERATURE), self.staged(SEA_LEVEL))

    def values(self) -> DataFrame:
        return union_annual_values(self.staged(TEMPERATURE), self.staged(SEA_LEVEL))

    def readings(self) -> DataFrame:
        return readings(self.staged(SEA_LEVEL))

    def daily_levels(self) -> DataFrame:
        return daily_levels(self.staged(SEA_LEVEL))
