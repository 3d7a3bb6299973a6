"""Test that daily levels and stuck-run detection use bounded task memory at any input size."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, get_physical_plan
from thermotide.analysis.annual import daily_levels
from thermotide.datasets import BLENDED_LEVEL, CHURCH_WHITE_LEVEL
from thermotide.operators import skew
from thermotide.quality.gauges import find_stuck_runs

EPOCH = date(1970, 1, 1)


def staged(spark, num_entities: int, flood: int = 0):
    """Build ten daily readings per entity, with the last four stuck at 6.

    To simulate skew, `flood` adds that many "World" rows, cycling through the same ten days.
    """
    row_id = F.col("id")
    day = (F.col("id") % 10).cast("int")
    entity = F.when(
        row_id < num_entities * 10, F.floor(row_id / 10).cast("string")
    ).otherwise("World")
    return spark.range(num_entities * 10 + flood, numPartitions=2).select(
        entity.alias("entity"),
        F.date_from_unix_date(day).alias("day"),
        F.least(day, F.lit(6.0)).alias(BLENDED_LEVEL),
        F.lit(None).cast("double").alias(CHURCH_WHITE_LEVEL),
    )


def test_daily_levels_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000, raising=False)
    partition_sizes = (
        daily_levels(staged(spark, 5000))
        .groupBy(F.spark_partition_id())
        .count()
        .toPandas()
    )
    assert (
        partition_sizes["count"].sum() == 50_000
        and partition_sizes["count"].max() < 2000
    )


def test_skewed_entity_has_same_runs_as_other_entities(spark):
    runs_df = find_stuck_runs(
        daily_levels(staged(spark, 20, flood=2 * skew.SKEW_THRESHOLD_ROWS))
    )
    expected_run = (EPOCH + timedelta(6), EPOCH + timedelta(9), 4, 6.0)
    assert_same_rows(
        runs_df, [(entity, *expected_run) for entity in ["World", *map(str, range(20))]]
    )


def test_non_repeating_levels_are_filtered_before_run_aggregation(spark):
    post_window_plan = get_physical_plan(
        find_stuck_runs(daily_levels(staged(spark, 3)))
    ).partition("Window")[0]
    assert "Filter" in post_window_plan.rpartition("Aggregate")[2]


@pytest.mark.parametrize("min_levels", [1, 2, 4])
def test_find_stuck_runs_respects_minimum_length(spark, min_levels):
    rng = Random(5)
    days = [EPOCH + timedelta(3 * i) for i in range(200)]
    rows = [
        (entity, day, float(rng.randrange(2))) for entity in ("A", None) for day in days
    ]
    rows.append(("Lone", EPOCH, 1.0))
    runs = [list(run) for _, run in groupby(rows, lambda row: row[::2])]
    expected = [(*run[0][:2], run[-1][1], len(run), run[0][2]) for run in runs]
    actual_df = find_stuck_runs(
        create_df(spark, rows, "entity string, day date, level double"), min_levels
    )
    assert_same_rows(actual_df, [run for run in expected if run[3] >= min_levels])
