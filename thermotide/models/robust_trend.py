"""Fit each entity's sea-level trend by Huber regression, which is robust to outliers.

A normal-sized series is fitted in a single task. A skewed entity's series stays distributed across
tasks in chunks, and each iteration of its fit is a Spark aggregation over those chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.functions.statistics import predict_linear, moments, slope
from thermotide.functions.vectorised import make_series_udf
from thermotide.models import huber
from thermotide.operators.joins import (
    broadcast_if_small,
    estimate_lookup_bytes,
    lookup_join,
    materialise_lookup,
)
from thermotide.operators.skew import SKEW_THRESHOLD_ROWS, dispatch_by_group_size

MIN_YEARS = 10

_LINE_SCHEMA = "level_in_2000 double, mm_per_year double, loss double"
_STATE_COLUMNS = ["entity", "reading_count", "loss", "trials"]


def fit_huber_trends(
    readings: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Fit the line minimising ``mean_loss`` for each entity with at least ``MIN_YEARS`` years."""
    years_since_2000 = F.datediff("day", F.lit("2000-01-01").cast("date")) / 365.25
    with_time = readings.withColumn("time", years_since_2000)
    trends = dispatch_by_group_size(
        with_time, ["entity"], _fit_per_entity, _fit_distributed, skew_threshold
    )
    return trends.withColumn("mean_loss", F.col("loss") / F.col("reading_count")).drop(
        "loss"
    )


def _summarise(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``reading_count`` and ``aggregates`` per entity with at least ``MIN_YEARS`` years."""
    year_count = F.size(F.collect_set(F.year("day")))
    return (
        readings.groupBy("entity")
        .agg(
            F.count("*").alias("reading_count"), year_count.alias("years"), *aggregates
        )
        .filter(F.col("years") >= MIN_YEARS)
        .drop("years")
    )


def _fit_per_entity(readings: DataFrame) -> DataFrame:
    series = _summarise(
        readings, F.collect_list(F.struct("time", "level")).alias("points")
    )
    line = make_series_udf(huber.fit_line, _LINE_SCHEMA)("points.time", "points.level")
    return series.withColumn("line", line).select("entity", "reading_count", "line.*")


def _fit_distributed(readings: DataFrame) -> DataFrame:
    chunks = materialise(_chunk_readings(readings))
    stats = moments("time", "level")
    least_squares = F.array(predict_linear(stats, 0), slope(stats))
    trials = F.flatten(F.array_repeat(least_squares, len(huber.DAMPING_FACTORS)))
    initial_state = _summarise(readings, trials.alias("trials")).withColumn(
        "loss", F.lit(math.inf)
    )
    active = materialise_lookup(initial_state)
    converged = []
    while True:
        state, metrics = materialise_with_metrics(
            _run_iteration(chunks, active),
            unfinished=F.count("trials"),
            size=estimate_lookup_bytes(_STATE_COLUMNS),
        )
        converged.append(state.filter(F.col("trials").isNull()).drop("trials"))
        if not metrics["unfinished"]:
            return reduce(DataFrame.union, converged)
        active = broadcast_if_small(
            state.filter(F.col("trials").isNotNull()), metrics["size"]
        )


def _chunk_readings(readings: DataFrame) -> DataFrame:
    """Collect readings into arrays, one row per entity per Arrow batch, without a shuffle."""

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_entity = pa.table(batch).group_by("entity", use_threads=False)
            chunks = by_entity.aggregate([("time", "list"), ("level", "list")])
            yield from chunks.select(["entity", "time_list", "level_list"]).to_batches()

    schema = "entity string, time_list array<double>, level_list array<double>"
    return readings.select("entity", "time", "level").mapInArrow(group_batches, schema)


def _run_iteration(chunks: DataFrame, state: DataFrame) -> DataFrame:
    partial_sums_udf = make_series_udf(huber.sum_up, "sums array<double>")
    step_udf = make_series_udf(huber.take_step, f"{_LINE_SCHEMA}, trials array<double>")
    ordered_totals = F.sort_array(F.collect_list(F.struct("place", "total")))
    return (
        lookup_join(chunks, state, ["entity"])
        .withColumn(
            "sums", partial_sums_udf("time_list", "level_list", "trials")["sums"]
        )
        .select(*_STATE_COLUMNS, F.posexplode_outer("sums").alias("place", "part"))
        .groupBy(*_STATE_COLUMNS, "place")
        .agg(F.sum("part").alias("total"))
        .groupBy(*_STATE_COLUMNS)
        .agg(ordered_totals["total"].alias("totals"))
        .withColumn("step", step_udf("trials", "totals", "loss"))
        .select("entity", "reading_count", "step.*")
    )
