"""Queries for the dashboard's charts, all of which read from the stored marts.

Year filters apply to precomputed facts, so a range's first means and changes reflect earlier years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import (
    BLENDED_LEVEL,
    HEMISPHERES,
    REPORTING_PERIOD,
    SEA_LEVEL,
    TEMPERATURE,
    WORLD,
    Dataset,
)
from thermotide.functions.periods import (
    CATCH_ALL_BUCKET,
    DECADE_BUCKETS,
    buckets_between,
    year_bucket,
)
from thermotide.operators.joins import lookup_join
from thermotide.operators.stack import stack_datasets
from thermotide.sources.stores import Warehouse

# Inclusive start and end years, or None for all years.
YearRange = tuple[int, int] | None


def read_mart(
    warehouse: Warehouse,
    dataset: Dataset,
    years: YearRange = None,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Read a mart, scanning only the decade partitions that overlap ``years``.

    Spark can't infer the decade from a filter on year, so partitions are pruned explicitly.
    """
    df = warehouse.mart(dataset).read(buckets_between(*years) if years else None)
    if years:
        df = df.filter(F.col("year").between(*years))
    return df if entities is None else df.filter(F.col("entity").isin(list(entities)))


def read_marts(
    warehouse: Warehouse, years: YearRange = None, entities: Sequence[str] | None = None
) -> DataFrame:
    """Return the union of :func:`read_mart` for both datasets."""
    return stack_datasets(
        lambda dataset: read_mart(warehouse, dataset, years, entities)
    )


def global_temperature(warehouse: Warehouse, years: YearRange = None) -> DataFrame:
    """Return the smoothed global temperature anomaly by year."""
    df = read_mart(warehouse, TEMPERATURE, years, [WORLD])
    return df.select("year", "anomaly_5yr_avg").orderBy("year")


def hemisphere_temperature(warehouse: Warehouse, years: YearRange = None) -> DataFrame:
    """Return each hemisphere's smoothed anomaly by year, in long format."""
    df = read_mart(warehouse, TEMPERATURE, years, HEMISPHERES)
    return df.select("year", "entity", "anomaly_5yr_avg").orderBy("year", "entity")


def hemisphere_bars(warehouse: Warehouse, years: YearRange = None) -> DataFrame:
    """Pivot hemisphere anomalies to one row per year for the bar chart, averaging duplicates."""
    return (
        read_mart(warehouse, TEMPERATURE, years, HEMISPHERES)
        .groupBy("year")
        .pivot("entity", list(HEMISPHERES))
        .avg("anomaly_5yr_avg")
        .toDF("year", "northern", "southern")
        .orderBy("year")
    )


def global_sea_level(warehouse: Warehouse, years: YearRange = None) -> DataFrame:
    """Return global sea level by year. It is already cumulative, so no running sum is needed."""
    return (
        read_mart(warehouse, SEA_LEVEL, years, [WORLD])
        .select("year", BLENDED_LEVEL)
        .orderBy("year")
    )


def both_indicators(
    warehouse: Warehouse,
    years: YearRange = REPORTING_PERIOD,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the full outer join of temperature and sea level on year and entity."""
    join_keys = ["year", "entity"]
    temperature_df = read_mart(warehouse, TEMPERATURE, years, entities)
    sea_level_df = read_mart(warehouse, SEA_LEVEL, years, entities)
    # Spark can't split a hot key in a full outer join, and temperature may have many rows per key.
    unmatched_df = lookup_join(
        sea_level_df,
        temperature_df.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    joined_df = lookup_join(temperature_df, sea_level_df, join_keys, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def partition_profile(facts_df: DataFrame) -> DataFrame:
    """Return the row count, entity count and year range per mart bucket, including empty ones."""
    bucket = F.explode(F.lit([CATCH_ALL_BUCKET, *DECADE_BUCKETS])).alias("year_bucket")
    all_buckets_df = facts_df.sparkSession.range(1, numPartitions=1).select(bucket)
    return (
        facts_df.select(
            year_bucket(F.col("year")).alias("year_bucket"), "year", "entity"
        )
        .unionByName(all_buckets_df, allowMissingColumns=True)
        .groupBy("year_bucket")
        .agg(
            F.count("year").alias("row_count"),
            F.count_distinct("entity").alias("entity_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
