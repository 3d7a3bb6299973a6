"""Maintain tables from the update feeds. Arrival order, batching and replays don't affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructType

from thermotide.datasets import (
    ANOMALY,
    ENTITY,
    SEA_LEVEL,
    TEMPERATURE,
    YEAR,
    Dataset,
    field_with_comment,
)
from thermotide.functions.measures import LEVEL_SOURCE_COLUMNS, present
from thermotide.functions.periods import calendar_year
from thermotide.operators.changes import PRECEDENCE_COLUMNS, Delta, has_complete_key
from thermotide.plans.incremental import apply_updates
from thermotide.sources.stores import Warehouse
from thermotide.streaming.job import StreamJob
from thermotide.streaming.replays import deduplicate_stream

LATEST_SCHEMA = StructType(
    [
        ENTITY,
        YEAR,
        field_with_comment(
            "temperature_anomaly", DoubleType(), "The year's newest anomaly, in °C"
        ),
        field_with_comment(
            "last_day", DateType(), "The year's latest day with a sea-level update"
        ),
        field_with_comment(
            "level", DoubleType(), "The newest sea level of that day, in mm"
        ),
    ]
)


def append_exactly_once(
    updates: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> StreamJob:
    """Build a job that appends each update exactly once to a Parquet table named after the feed."""
    location = warehouse.location(dataset.feed_name)

    def read_output() -> DataFrame:
        return warehouse.spark.read.schema(dataset.feed_schema).parquet(location)

    writer = (
        deduplicate_stream(updates)
        .writeStream.format("parquet")
        .option("path", location)
    )
    return StreamJob(warehouse, dataset.feed_name, writer, read_output)


def maintain_mart(
    updates: DataFrame, warehouse: Warehouse, dataset: Dataset
) -> StreamJob:
    """Build a job that applies each micro-batch to staging and the mart, creating them if needed.

    The tables are the only state. Writes are idempotent, so Spark can safely retry a batch.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_updates(warehouse, dataset, batch_df)

    mart = warehouse.mart(dataset).prepare()
    return StreamJob(
        warehouse, mart.name, updates.writeStream.foreachBatch(apply_batch), mart.read
    )


def maintain_side_by_side(
    temperature: DataFrame, sea_level: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains ``latest_side_by_side`` for (entity, year) keys in both feeds.

    Each micro-batch upserts only the changed keys and rewrites only their decade partitions.
    """
    table = warehouse.annual_table("latest_side_by_side", LATEST_SCHEMA).prepare()

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        delta = Delta.of(batch_df, TEMPERATURE)
        if not delta.is_empty:
            unchanged_rows = delta.untouched(table.read(delta.buckets))
            table.replace_partitions(
                unchanged_rows.unionByName(delta.rows), delta.buckets
            )

    writer = combine_latest_updates(temperature, sea_level).writeStream.outputMode(
        "update"
    )
    return StreamJob(warehouse, table.name, writer.foreachBatch(upsert), table.read)


def combine_latest_updates(temperature: DataFrame, sea_level: DataFrame) -> DataFrame:
    """Return the latest update from each feed for every (entity, year) key present in both.

    A stream-stream join would keep every update in state. Aggregating the union keeps one row per key.
    """
    key_columns = TEMPERATURE.key
    anomaly = present(ANOMALY).alias("temperature_anomaly")
    level = F.coalesce(*map(present, LEVEL_SOURCE_COLUMNS)).alias("level")
    temperatures = temperature.filter(has_complete_key(key_columns)).select(
        *key_columns, F.struct(*PRECEDENCE_COLUMNS, anomaly).alias("temperature")
    )
    sea_levels = sea_level.filter(has_complete_key(SEA_LEVEL.key)).select(
        "entity",
        calendar_year().alias("year"),
        F.struct(F.col("day").alias("last_day"), *PRECEDENCE_COLUMNS, level).alias(
            "sea_level"
        ),
    )
    return (
        temperatures.unionByName(sea_levels, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            F.max("temperature").alias("temperature"),
            F.max("sea_level").alias("sea_level"),
        )
        .filter(F.col("temperature").isNotNull() & F.col("sea_level").isNotNull())
        .select(
            *key_columns,
            "temperature.temperature_anomaly",
            "sea_level.last_day",
            "sea_level.level",
        )
    )
