"""Skew handling for ordered operations on groups that are too large for one task.

Most jobs don't need this: they aggregate to one row per entity and year or day before the shuffle,
which bounds the group size. These helpers are for steps that must keep every row. They
range-partition a skewed group into ordered slices, process each slice independently, and combine
only the slices' boundary rows or totals.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.operators.joins import lookup_join

# Groups with more rows than this are skewed and never processed in a single task. The threshold is
# slightly above the length of a daily series over the 250 years the marts are partitioned for.
SKEW_THRESHOLD_ROWS = 100_000

# Maximum number of skewed groups to track individually. Above it, all groups are treated as skewed.
LISTED_GROUPS = 1000

# Target row count for a task that holds all of its rows in memory.
TASK_ROWS = 500_000

SLICE_COLUMN = "_slice"

Transform = Callable[[DataFrame], DataFrame]


def dispatch_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    crowded: Transform,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Apply the ``crowded`` transform to skewed groups and the cheaper ``ordinary`` to the rest.

    Both transforms must give the same result for a group. Skew detection runs eagerly, as one
    partially aggregated pass over the key columns. If no group is skewed, the query plan is just
    that of ``ordinary``.
    """
    key_hash = F.xxhash64(*keys)
    sizes_df = rows.groupBy(key_hash.alias("group")).count()
    skewed_groups = sizes_df.filter(F.col("count") > crowded_rows).take(
        LISTED_GROUPS + 1
    )
    if not skewed_groups:
        return ordinary(rows)
    if len(skewed_groups) > LISTED_GROUPS:
        return crowded(rows)
    is_skewed = key_hash.isin([row.group for row in skewed_groups])
    return ordinary(rows.filter(~is_skewed)).unionByName(
        crowded(rows.filter(is_skewed))
    )


def aggregate_within_series(
    rows: DataFrame, keys: Sequence[str], time: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``time``, co-locating each series in a partition of bounded size.

    Most series have about one row per timestamp. Aggregating them before the shuffle would save
    little and hold a whole file split in memory, so only skewed series are pre-aggregated. The
    partition count is based on rows, as Spark sizes by compressed bytes and readings compress well.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(rows.count() / TASK_ROWS))

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, time).agg(*aggregates)

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *keys)

    return dispatch_by_group_size(
        rows,
        keys,
        lambda df: aggregate(repartition(df)),
        lambda df: repartition(aggregate(df)),
    )


def range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized, ordered slices numbered in ``SLICE_COLUMN``.

    A unique row ID breaks ties so that long runs of duplicates are also split. Each task sorts its
    rows before assigning IDs, so a retry sends the same rows to each slice.
    """
    return (
        rows.sortWithinPartitions(*dict.fromkeys([*order_by, *rows.columns]))
        .withColumn("_serial", F.monotonically_increasing_id())
        .repartitionByRange(_slice_count(rows), *order_by, "_serial")
        .withColumn(SLICE_COLUMN, F.spark_partition_id())
        .drop("_serial")
    )


def with_sliced_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    name: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add column ``name`` from a window function that reads at most ``lookback`` preceding rows.

    The per-slice result is correct for all but the first ``lookback`` rows, which can only depend
    on the last ``lookback`` rows of the group's earlier slices. Those rows are recomputed in a
    second pass over just the boundary rows of all slices.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    sliced_df = materialise(
        range_partition(rows, [*keys, *order_by])
        .repartitionById(_slice_count(rows), SLICE_COLUMN)
        .withColumns(
            {
                name: window_fn(slice_window),
                "_position": F.row_number().over(slice_window),
                "_is_near_end": F.lead(SLICE_COLUMN, lookback)
                .over(slice_window)
                .isNull(),
            }
        )
    )
    is_near_start = F.col("_position") <= lookback
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN, "_position")
    boundary_df = sliced_df.filter(is_near_start | F.col("_is_near_end"))
    recomputed_df = boundary_df.withColumn(name, window_fn(group_window)).filter(
        is_near_start
    )
    return (
        sliced_df.filter(~is_near_start)
        .unionByName(recomputed_df)
        .select(*rows.columns, name)
    )


def rank_distinct_values(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank each group's distinct values in ascending order, for groups of any size.

    Returns the keys, the value, ``ties`` (rows with that value), ``rows_below`` (rows with a
    smaller value) and ``group_rows``. Running counts are computed per slice, then offset by the
    totals of the preceding slices.
    """
    counts_df = rows.groupBy(*keys, value).agg(F.count("*").alias("ties"))
    sliced_df = materialise(range_partition(counts_df, [*keys, value]))
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum("ties").alias("_rows"))
        .select(
            *keys,
            SLICE_COLUMN,
            (
                F.sum("_rows").over(group_window.orderBy(SLICE_COLUMN)) - F.col("_rows")
            ).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(value)
    )
    return (
        lookup_join(sliced_df, offsets_df, [*keys, SLICE_COLUMN])
        .withColumn("rows_below", F.col("_offset") + running_count - F.col("ties"))
        .drop(SLICE_COLUMN, "_offset")
    )


def _slice_count(rows: DataFrame) -> int:
    """Return an explicit count so Spark doesn't coalesce slices of well-compressed duplicates."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
