"""Detect and correct level shifts in temperature series caused by instrument or site changes.

Similar entities share the same climate signal, so a shift in only one of them is an artefact.
Similarity is measured on year-over-year differences, which a shift barely affects. Each series is
regressed on a reference panel of its neighbours, and significant shifts are removed. Adjusted
neighbours may reveal further change points, so series whose panel has changed are retested until
an iteration finds none.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.analysis.annual import with_departures, compute_yearly_means
from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.datasets import NON_PLACE_ENTITIES
from thermotide.functions.vectorised import collect_series_arrays, make_series_udf
from thermotide.models.step_search import SPIKE_LIMIT, readjust
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.operators.matrices import YEARS, top_eigenpairs, sum_over_batches
from thermotide.operators.neighbours import nearest_neighbours
from thermotide.operators.selection import filter_without_pushdown
from thermotide.sources.in_memory import create_empty_df

log = logging.getLogger(__name__)

PANEL_SIZE = 8
SIMILARITY_DIMENSIONS = 8

# Shorter series are neither tested nor used in reference panels.
MIN_YEARS = 30


def homogenise(anomalies: DataFrame) -> DataFrame:
    """Return each annual anomaly with its ``adjustment`` and resulting ``homogenised_anomaly``.

    Earlier segments are aligned to the latest, so current readings never change. ``is_break`` flags
    the first year after each shift. Short series, series without neighbours, and aggregates such as
    the world (not measured by a single instrument) are returned unchanged with ``is_tested`` false.
    """
    anomalies = materialise(anomalies)
    departures = with_departures(anomalies, compute_yearly_means(anomalies))
    series = materialise(collect_series_arrays(departures, "anomaly", "departure"))
    is_testable = (F.size("year") >= MIN_YEARS) & ~F.col("entity").isin(
        *NON_PLACE_ENTITIES
    )
    edges = materialise(_find_similar_entities(series.where(is_testable)))
    tested = edges.where(F.col("entity") == F.col("neighbour"))
    flagged = series.join(
        tested.select("entity", F.lit(True).alias("is_tested")), "entity", "left"
    )
    return _explode_series(
        _with_adjustments(flagged, _adjust_until_stable(series, edges))
    )


def _find_similar_entities(series: DataFrame) -> DataFrame:
    """Build a nearest-neighbour edge list from the principal components of the yearly changes.

    Self-edges are included so that one join fetches both an entity's series and its panel.
    """

    def compute_gram(batch: pd.DataFrame) -> np.ndarray:
        matrix = _yearly_changes(batch["year"], batch["departure"])
        return matrix.T @ matrix

    gram = sum_over_batches(
        series.select("year", "departure"), compute_gram, (len(YEARS),) * 2
    )
    _, eigenvectors = top_eigenpairs(gram, SIMILARITY_DIMENSIONS)

    def project(years: pd.Series, departures: pd.Series) -> pd.Series:
        return pd.Series(
            list((_yearly_changes(years, departures) @ eigenvectors).round(9))
        )

    vector = F.pandas_udf(project, "array<double>")("year", "departure")
    vectors = series.select("entity", vector.alias("vector"))
    self_edge = F.when(F.col("neighbour_rank") == 1, F.col("entity"))
    neighbour = F.explode(F.array_compact(F.array("neighbour", self_edge)))
    return nearest_neighbours(vectors, PANEL_SIZE).select(
        "entity", neighbour.alias("neighbour")
    )


def _yearly_changes(years: pd.Series, departures: pd.Series) -> np.ndarray:
    """Return each series' clipped first differences on the ``YEARS`` grid, wrapping other years."""
    rows = np.repeat(
        np.arange(len(years)), [len(entity_years) for entity_years in years]
    )
    matrix = np.zeros((len(years), len(YEARS)))
    years, diffs = np.concatenate(list(years)), np.diff(
        np.concatenate(list(departures))
    )
    is_consecutive = (np.diff(rows) == 0) & (np.diff(years) == 1)
    indices = rows[1:][is_consecutive], (years[1:][is_consecutive] - YEARS[0]) % len(
        YEARS
    )
    np.add.at(matrix, indices, diffs[is_consecutive].clip(-SPIKE_LIMIT, SPIKE_LIMIT))
    return matrix


def _adjust_until_stable(series: DataFrame, edges: DataFrame) -> DataFrame:
    """Iterate to convergence and return the ``adjustment`` for each series that needs one.

    The loop always terminates because change points are never discarded and have a minimum spacing.
    """
    schema = StructType.fromDDL("entity string, adjustment array<double>")
    adjustments = create_empty_df(series.sparkSession, schema)
    active_edges = edges
    neighbour_edges = edges.where(F.col("entity") != F.col("neighbour"))
    while True:
        detected = _detect_change_points(
            _with_adjustments(series, adjustments), active_edges
        )
        updates, metrics = materialise_with_metrics(detected, series=F.count("*"))
        log.info("Homogenisation adjusted %d series", metrics["series"])
        if not metrics["series"]:
            return adjustments
        unchanged = adjustments.join(updates, "entity", "left_anti")
        adjustments = materialise_lookup(unchanged.unionByName(updates))
        updated_neighbours = updates.select(F.col("entity").alias("neighbour"))
        affected = lookup_join(
            neighbour_edges, updated_neighbours, ["neighbour"], "left_semi"
        )
        active_edges = materialise_lookup(edges.join(affected, "entity", "left_semi"))


def _with_adjustments(series: DataFrame, adjustments: DataFrame) -> DataFrame:
    zeros = F.array_repeat(F.lit(0.0), F.size("year"))
    joined = series.join(adjustments, "entity", "left")
    return joined.withColumn("adjustment", F.coalesce("adjustment", zeros))


def _detect_change_points(series: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the updated ``adjustment`` for each entity in ``edges`` that has new change points."""
    neighbour_series = series.withColumnRenamed("entity", "neighbour")
    is_self_edge = F.col("entity") == F.col("neighbour")
    yearly_mean = F.zip_with(
        "anomaly", "departure", lambda anomaly, departure: anomaly - departure
    )
    target = F.struct("year", yearly_mean.alias("mean"), "departure", "adjustment")
    # Single precision is sufficient for the reference panel and halves its shuffle size.
    adjusted = F.zip_with("departure", "adjustment", lambda a, b: (a + b).cast("float"))
    reference = F.struct("year", adjusted.alias("value"))
    readjust_udf = make_series_udf(readjust, "adjustment array<double>")
    result = readjust_udf(
        "own.year",
        "own.mean",
        "own.departure",
        "own.adjustment",
        "panel.year",
        "panel.value",
    )
    adjustments = (
        lookup_join(edges, neighbour_series, ["neighbour"])
        .groupBy("entity")
        .agg(
            F.first(F.when(is_self_edge, target), ignorenulls=True).alias("own"),
            F.collect_list(F.when(~is_self_edge, reference)).alias("panel"),
        )
        .select("entity", result["adjustment"].alias("adjustment"))
    )
    return filter_without_pushdown(adjustments, F.col("adjustment").isNotNull())


def _explode_series(series: DataFrame) -> DataFrame:
    adjustment = F.get("adjustment", "position")
    previous_adjustment = F.get("adjustment", F.col("position") - 1)
    return series.select(
        "*", F.posexplode("anomaly").alias("position", "value")
    ).select(
        "entity",
        F.get("year", "position").alias("year"),
        F.col("value").alias("temperature_anomaly"),
        adjustment.alias("adjustment"),
        (F.col("value") + adjustment).alias("homogenised_anomaly"),
        F.coalesce(adjustment != previous_adjustment, F.lit(False)).alias("is_break"),
        F.col("is_tested").isNotNull().alias("is_tested"),
    )
