"""Sessionise sea-level updates. Once an entity's session has ended, its series can be rebuilt.

Without a watermark, Spark's ``session_window`` would emit all sessions in every batch and sort all
of an entity's updates in one task. Instead, updates are pre-aggregated into 30-minute tumbling
windows, which bounds the rows per entity, and merged only with the stored sessions they can affect.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampType

from thermotide.checkpoints import materialise_with_metrics
from thermotide.datasets import ENTITY, field_with_comment
from thermotide.functions.periods import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_divide,
)
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import PartitionLayout, Table
from thermotide.streaming.job import StreamJob
from thermotide.streaming.replays import deduplicate_stream

# An inactivity gap longer than this starts a new session.
SESSION_GAP = 30 * MICROS_PER_MINUTE

# Partition sessions by the period in which they end to avoid rewriting closed sessions.
STORAGE_PERIOD = 30 * 24 * MICROS_PER_HOUR

SESSION_SCHEMA = StructType(
    [
        ENTITY,
        field_with_comment(
            "first_published_at", TimestampType(), "When the burst began"
        ),
        field_with_comment(
            "last_published_at", TimestampType(), "Its latest update so far"
        ),
        field_with_comment("update_count", LongType(), "Distinct updates in it"),
        field_with_comment(
            "earliest_day", DateType(), "From which day on it revises the series"
        ),
    ]
)


def session_table(warehouse: Warehouse) -> Table:
    period = floor_divide(F.unix_micros("last_published_at"), STORAGE_PERIOD)
    layout = PartitionLayout("period", period, ("entity", "first_published_at"))
    return warehouse.table("publication_sessions", SESSION_SCHEMA, layout)


def publication_sessions(updates: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains the :func:`session_table`. A late update may merge two sessions."""
    table = session_table(warehouse).prepare()
    valid_updates = updates.filter(F.col("entity").isNotNull())
    deduplicated = deduplicate_stream(
        valid_updates.select("update_id", "entity", "published_at", "day")
    )
    writer = deduplicated.writeStream.foreachBatch(partial(extend_sessions, table))
    return StreamJob(warehouse, table.name, writer, table.read)


def extend_sessions(table: Table, updates: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of new updates into the stored sessions, unless already committed."""
    single_update_sessions = updates.select(
        "entity",
        F.col("published_at").alias("first_published_at"),
        F.col("published_at").alias("last_published_at"),
        F.lit(1).alias("update_count"),
        F.col("day").alias("earliest_day"),
    )
    start_micros = F.unix_micros("first_published_at")
    # Even a retried batch must be fully consumed, or Spark won't commit the stream's state.
    partial_sessions, metrics = materialise_with_metrics(
        _aggregate_sessions(
            single_update_sessions, floor_divide(start_micros, SESSION_GAP)
        ),
        earliest=F.min(start_micros),
    )
    if metrics["earliest"] is None or table.progress("batch_id") == batch_id:
        return
    first_period = (metrics["earliest"] - SESSION_GAP) // STORAGE_PERIOD
    affected_partitions = {
        period for period in table.partitions() if period >= first_period
    }
    merged = merge_sessions(
        table.read(affected_partitions).unionByName(partial_sessions)
    )
    table.replace_partitions(merged, affected_partitions, {"batch_id": batch_id})


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each entity's full or partial sessions that are at most ``SESSION_GAP`` apart."""
    entity_window = Window.partitionBy("entity").orderBy("first_published_at")
    preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = F.max("last_published_at").over(preceding_window)
    gap_micros = F.unix_micros("first_published_at") - F.unix_micros(previous_end)
    with_start_flags = sessions.withColumn("starts", gap_micros > SESSION_GAP)
    with_session_ids = with_start_flags.withColumn(
        "session", F.count_if("starts").over(entity_window)
    )
    return _aggregate_sessions(with_session_ids, F.col("session"))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("entity", group_key.alias("_group"))
        .agg(
            F.min("first_published_at").alias("first_published_at"),
            F.max("last_published_at").alias("last_published_at"),
            F.sum("update_count").alias("update_count"),
            F.min("earliest_day").alias("earliest_day"),
        )
        .drop("_group")
    )
