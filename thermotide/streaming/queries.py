"""Entry points that run the streaming jobs over a folder of input tables.

Each streams all available input into a scratch warehouse in the session's shared folder and returns
the job's output. Results are independent of arrival order, batching and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Warehouse
from thermotide.streaming import wiring


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage files as they land, keeping the latest accepted version of each path.

    Returns each path's accepted and rejected file counts, current file ID and staged row count.
    """
    return wiring.landed_files(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each sea-level update exactly once, deduplicating replays however late they arrive."""
    return wiring.distinct_updates(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_fact_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the temperature mart for the years that the feed covers.

    Revising or nulling a year's value also recomputes the means for subsequent years.
    """
    return wiring.temperature_mart(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_fact_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the sea-level mart for the years that the feed covers.

    A year is deleted if an update leaves its last day without a level.
    """
    return wiring.sea_level_mart(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest temperature and sea level per entity and year from both feeds."""
    return wiring.side_by_side(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor both feeds by publication day for volume, missing keys, missing values and lateness."""
    return wiring.feed_health(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_publication_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each entity's sea-level updates, splitting on gaps of more than 30 minutes.

    Once a session ends, the series is considered stable and can be rebuilt from ``earliest_day``.
    """
    return wiring.publication_sessions(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()


def stream_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each sea-level update above its entity's maximum level in staging."""
    return wiring.record_alerts(
        Inputs(spark, data_dir), Warehouse.scratch(spark)
    ).catch_up()
