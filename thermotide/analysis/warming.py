"""Trend, distribution and change-point analysis of the temperature series.

``anomalies`` always means the result of :func:`thermotide.analysis.annual.annual_anomalies`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.analysis.annual import join_world_anomaly
from thermotide.analysis.nonparametric import mann_kendall
from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.datasets import NON_PLACE_ENTITIES, REPORTING_PERIOD, WORLD
from thermotide.functions.measures import present
from thermotide.functions.statistics import moments, slope
from thermotide.functions.vectorised import collect_series_arrays, make_series_udf
from thermotide.operators.order_statistics import (
    rank_descending,
    summarise_with_quantiles,
)
from thermotide.operators.series import find_best_split

# Warming thresholds used in climate targets, in degrees Celsius.
THRESHOLDS = (1.0, 1.5, 2.0)


def rank_warming_rates(
    anomalies: DataFrame, years: tuple[int, int] = REPORTING_PERIOD, min_years: int = 20
) -> DataFrame:
    """Rank entities by warming per decade and add each one's excess over the world rate."""
    rate = slope(F.col("trend")) * 10
    # The epsilon stops floating-point error from rounding an exact half down.
    rounded_rate = F.round(rate + F.signum(rate) * 1e-12, 6)
    rates, metrics = materialise_with_metrics(
        anomalies.filter(F.col("year").between(*years))
        .groupBy("entity")
        .agg(
            F.count("*").alias("year_count"), moments("year", "anomaly").alias("trend")
        )
        .filter(F.col("year_count") >= min_years)
        .select("entity", "year_count", rounded_rate.alias("degrees_per_decade")),
        world=F.max(F.when(F.col("entity") == WORLD, F.col("degrees_per_decade"))),
    )
    excess = F.col("degrees_per_decade") - F.lit(metrics["world"]).cast("double")
    ranked = rank_descending(rates, "degrees_per_decade", "warming_rank")
    return ranked.withColumn("excess_over_world", excess)


def compute_yearly_percentiles(anomalies: DataFrame) -> DataFrame:
    """Compute exact yearly percentiles across places and count places above the world anomaly."""
    anomalies = materialise(anomalies)
    places = join_world_anomaly(
        anomalies.filter(~F.col("entity").isin(*NON_PLACE_ENTITIES)), anomalies, "left"
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    counts = [
        F.count("*").alias("entity_count"),
        F.sum((F.col("anomaly") > F.col("world_anomaly")).cast("long")).alias(
            "above_world_count"
        ),
    ]
    summary = summarise_with_quantiles(places, ["year"], "anomaly", quantiles, counts)
    return summary.select("year", "entity_count", *quantiles, "above_world_count")


def run_mann_kendall_test(anomalies: DataFrame, min_years: int = 10) -> DataFrame:
    """Run the Mann-Kendall monotonic trend test and compute the outlier-robust Sen's slope."""
    mann_kendall_udf = make_series_udf(
        mann_kendall, "sen_slope double, s_statistic bigint, variance double"
    )
    s_statistic = F.col("test.s_statistic")
    z_score = F.when(
        s_statistic != 0,
        (s_statistic - F.signum(s_statistic)) / F.sqrt("test.variance"),
    ).otherwise(0.0)
    return (
        collect_series_arrays(anomalies, "anomaly")
        .withColumn("year_count", F.size("year").cast("long"))
        .filter(F.col("year_count") >= min_years)
        .withColumn("test", mann_kendall_udf("year", "anomaly"))
        .select(
            "entity",
            "year_count",
            "test.sen_slope",
            s_statistic,
            z_score.alias("z_score"),
        )
    )


def find_threshold_crossings(
    facts: DataFrame, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Find each entity's first and sustained crossing of each threshold in the temperature mart."""
    is_reached = F.coalesce(F.col("peak") >= F.col("threshold"), F.lit(False))
    window = Window.partitionBy("entity", "threshold")
    last_unreached_year = F.max(F.when(~is_reached, F.col("year"))).over(window)
    is_sustained = F.col("last_miss").isNull() | (F.col("year") > F.col("last_miss"))
    return (
        facts.groupBy("entity", "year")
        .agg(F.max(present("anomaly_5yr_avg")).alias("peak"))
        .withColumn(
            "threshold",
            F.explode(F.lit([float(threshold) for threshold in thresholds])),
        )
        .withColumn("last_miss", last_unreached_year)
        .groupBy("entity", "threshold")
        .agg(
            F.count_if(is_reached).alias("year_count"),
            F.min(F.when(is_reached, F.col("year"))).alias("first_year"),
            F.min(F.when(is_sustained, F.col("year"))).alias("lasting_since"),
        )
    )


def detect_change_points(anomalies: DataFrame, min_segment_size: int = 10) -> DataFrame:
    """Find each series' most likely change point relative to the world series.

    An abrupt shift can indicate, for example, a change of instruments.
    """
    joined = join_world_anomaly(
        anomalies.filter(F.col("entity") != WORLD), anomalies, "inner"
    )
    differences = joined.withColumn(
        "difference", F.col("anomaly") - F.col("world_anomaly")
    )
    splits = find_best_split(differences, ["entity"], "difference", min_segment_size)
    return splits.select("entity", "year_count", "break_year", "shift")
