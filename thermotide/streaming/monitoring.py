"""Monitor the update feeds with daily health metrics and record-high alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from thermotide.analysis.annual import readings
from thermotide.checkpoints import materialise_with_metrics
from thermotide.datasets import (
    DAY,
    ENTITY,
    PUBLISHED_AT,
    UPDATE_ID,
    Dataset,
    field_with_comment,
)
from thermotide.functions.measures import present
from thermotide.functions.periods import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_divide,
    to_utc_date,
)
from thermotide.operators.changes import has_complete_key
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.operators.stack import stack_datasets
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import PartitionLayout, Table
from thermotide.streaming.job import StreamJob
from thermotide.streaming.replays import deduplicate_stream

LATENESS_THRESHOLD = MICROS_PER_HOUR

HEALTH_SCHEMA = StructType(
    [
        field_with_comment("dataset", StringType(), "The feed's dataset"),
        field_with_comment(
            "published_day", DateType(), "UTC day on which the updates were published"
        ),
        field_with_comment("update_count", LongType(), "Distinct updates"),
        field_with_comment(
            "keyless_count", LongType(), "Those without an entity or a time"
        ),
        field_with_comment("blank_count", LongType(), "Those without a headline value"),
        field_with_comment(
            "late_count", LongType(), "Those that took more than an hour to arrive"
        ),
        field_with_comment(
            "max_lag_seconds", LongType(), "The longest that one took to arrive"
        ),
    ]
)
ALERT_SCHEMA = StructType(
    [
        UPDATE_ID,
        ENTITY,
        DAY,
        field_with_comment("level", DoubleType(), "The incoming sea level, in mm"),
        field_with_comment(
            "staged_high", DoubleType(), "The entity's highest staged level, in mm"
        ),
        PUBLISHED_AT,
    ]
)


def feed_health(feeds: Mapping[Dataset, DataFrame], warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains distinct update counts and data quality metrics in ``feed_health``.

    The table has only one row per feed and publication day, so every batch overwrites it in full.
    """
    table = warehouse.table("feed_health", HEALTH_SCHEMA).prepare()

    def select_quality_indicators(dataset: Dataset) -> DataFrame:
        return feeds[dataset].select(
            "update_id",
            to_utc_date("published_at").alias("published_day"),
            (~has_complete_key(dataset.key)).alias("is_keyless"),
            present(dataset.headline).isNull().alias("is_blank"),
            (F.unix_micros("received_at") - F.unix_micros("published_at")).alias("lag"),
        )

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    daily_metrics = (
        deduplicate_stream(
            stack_datasets(select_quality_indicators), ["dataset", "update_id"]
        )
        .groupBy("dataset", "published_day")
        .agg(
            F.count("*").alias("update_count"),
            F.count_if("is_keyless").alias("keyless_count"),
            F.count_if("is_blank").alias("blank_count"),
            F.count_if(F.col("lag") > LATENESS_THRESHOLD).alias("late_count"),
            floor_divide(F.max("lag"), MICROS_PER_SECOND).alias("max_lag_seconds"),
        )
    )
    writer = daily_metrics.writeStream.outputMode("complete").foreachBatch(
        overwrite_table
    )
    return StreamJob(warehouse, table.name, writer, table.read)


def alert_table(warehouse: Warehouse) -> Table:
    """Return the alert table, partitioned by publication week."""
    week = floor_divide(F.unix_micros("published_at"), 7 * 24 * MICROS_PER_HOUR)
    return warehouse.table("record_alerts", ALERT_SCHEMA, PartitionLayout("week", week))


def record_alerts(
    updates: DataFrame, staged: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that alerts on sea-level updates above their entity's maximum staged level.

    The maximums are computed once per run. Replays are deduplicated against the :func:`alert_table`,
    which is far smaller than the feed, so the stream is stateless.
    """
    table = alert_table(warehouse).prepare()
    max_level = F.max("level").alias("staged_high")
    staged_highs = materialise_lookup(readings(staged).groupBy("entity").agg(max_level))

    def write_alerts(batch_df: DataFrame, _batch_id: int) -> None:
        is_record_high = F.col("level") > F.col("staged_high")
        append_new_alerts(
            table, lookup_join(batch_df, staged_highs, ["entity"], where=is_record_high)
        )

    incoming = readings(
        updates.filter(has_complete_key(["entity"])), "update_id", "published_at"
    )
    writer = incoming.writeStream.foreachBatch(write_alerts)
    return StreamJob(
        warehouse, table.name, writer, lambda: table.read().drop("published_at")
    )


def append_new_alerts(table: Table, alerts: DataFrame) -> None:
    """Append alerts that are not already in the table.

    A replay has the same publication week as the original, so only those partitions are read.
    """
    alerts, metrics = materialise_with_metrics(
        alerts.distinct(), weeks=F.collect_set(table.layout.value)
    )
    if metrics["weeks"]:
        table.append(
            alerts.join(table.read(metrics["weeks"]), "update_id", "left_anti")
        )
