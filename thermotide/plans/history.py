"""SCD Type 2 history of published annual anomalies, used to reproduce past dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from thermotide.checkpoints import materialise
from thermotide.datasets import (
    ANOMALY,
    ENTITY,
    PUBLISHED_AT,
    TEMPERATURE,
    UPDATE_ID,
    YEAR,
    field_with_comment,
)
from thermotide.functions.measures import present
from thermotide.operators.changes import Delta, has_complete_key
from thermotide.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    dispatch_by_group_size,
    with_sliced_window,
    rank_distinct_values,
)
from thermotide.plans.feed_ledger import unapplied_batches
from thermotide.plans.incremental import DEFAULT_BATCHES
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import Table

KEY = TEMPERATURE.key
PUBLICATION_KEY = [*KEY, "published_at"]

LOG_SCHEMA = StructType(
    [ENTITY, YEAR, PUBLISHED_AT, UPDATE_ID, TEMPERATURE.schema[ANOMALY]]
)
HISTORY_SCHEMA = StructType(
    [
        ENTITY,
        YEAR,
        field_with_comment(
            "version", LongType(), "Counts the values of this entity and year from 1"
        ),
        UPDATE_ID,
        TEMPERATURE.schema[ANOMALY],
        field_with_comment(
            "valid_from", TimestampType(), "When this value was first published"
        ),
        field_with_comment(
            "valid_to",
            TimestampType(),
            "When the next one was; null while it is current",
        ),
    ]
)


def history_table(warehouse: Warehouse) -> Table:
    return warehouse.annual_table("temperature_history", HISTORY_SCHEMA)


def record_revisions(
    warehouse: Warehouse, feed: DataFrame, batches: int = DEFAULT_BATCHES
) -> None:
    """Apply updates received since the last run to the :func:`history_table` in batches.

    Each batch is appended to a log, from which the versions of the affected keys are rebuilt. The
    history alone is not enough: a late-arriving update between two equal values turns the second,
    previously a no-op, into a new version.
    """
    publication_log = warehouse.annual_table(
        "temperature_publications", LOG_SCHEMA
    ).prepare()
    history = history_table(warehouse).prepare()
    for batch_df in unapplied_batches(warehouse, history, feed, batches):
        valid_df = batch_df.filter(has_complete_key(KEY))
        delta = Delta.of(valid_df.select(*KEY).distinct(), TEMPERATURE)
        if delta.is_empty:
            continue
        publication_log.append(valid_df)
        rebuilt_df = versions(delta.touched(publication_log.read(delta.buckets)))
        unchanged_df = delta.untouched(history.read(delta.buckets))
        history.replace_partitions(unchanged_df.unionByName(rebuilt_df), delta.buckets)


def versions(
    updates_df: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Build validity intervals from updates with complete keys, deduplicating replays.

    Among updates with the same key and publication time, the highest ID is kept. It starts a new
    version if it is the first for its key or changes the value. The comparison is null-safe.
    """
    publications = updates_df.groupBy(*PUBLICATION_KEY).agg(
        F.max("update_id").alias("update_id"),
        F.max_by(present(ANOMALY), "update_id").alias(ANOMALY),
    )
    return dispatch_by_group_size(
        publications, KEY, _versions_by_window, _versions_in_slices, crowded_rows
    )


def snapshot_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the anomalies that were current at ``as_of``, in a schema the mart spec accepts."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history_df.filter((F.col("valid_from") <= as_of) & not_expired).select(
        *KEY, ANOMALY
    )


def _versions_by_window(publications: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY).orderBy("published_at")
    changes_df = publications.withColumn("opens", _is_new_version(window)).filter(
        "opens"
    )
    return _to_history_schema(
        changes_df, F.row_number().over(window), F.lead("published_at").over(window)
    )


def _versions_in_slices(publications: DataFrame) -> DataFrame:
    flagged_df = with_sliced_window(
        publications, KEY, ["published_at"], 1, "opens", _is_new_version
    )
    changes_df = materialise(flagged_df.filter("opens"))
    # Order from newest to oldest so that lag returns the version that supersedes each row.
    with_age_df = changes_df.withColumn("age", -F.unix_micros("published_at"))
    intervals_df = with_sliced_window(
        with_age_df, KEY, ["age"], 1, "end", F.lag("published_at").over
    )
    ranked_df = intervals_df.join(
        rank_distinct_values(changes_df, KEY, "published_at"), PUBLICATION_KEY
    )
    return _to_history_schema(ranked_df, F.col("rows_below") + 1, F.col("end"))


def _is_new_version(series: WindowSpec) -> Column:
    is_first = F.lag("update_id").over(series).isNull()
    return is_first | ~F.col(ANOMALY).eqNullSafe(F.lag(ANOMALY).over(series))


def _to_history_schema(
    changes_df: DataFrame, version: Column, valid_to: Column
) -> DataFrame:
    columns = {
        "version": version,
        "valid_from": F.col("published_at"),
        "valid_to": valid_to,
    }
    return changes_df.withColumns(columns).to(HISTORY_SCHEMA)
