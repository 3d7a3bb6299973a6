"""Principal component analysis and clustering of temperature profile vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import REPORTING_PERIOD
from thermotide.functions.linear_algebra import array_sum, dot
from thermotide.operators.clustering import k_means
from thermotide.operators.matrices import gram_matrix, top_eigenpairs
from thermotide.sources.in_memory import create_local_df
from thermotide.sources.stores import Warehouse

PROFILE_YEARS = range(REPORTING_PERIOD[0], REPORTING_PERIOD[1] + 1)


def build_warming_profiles(anomalies: DataFrame, min_years: int = 20) -> DataFrame:
    """Build a ``vector`` of each entity's mean-centred anomalies over the reporting period.

    Missing years are filled with 0. Entities with too few years or a constant series are excluded.
    """
    entries = F.sort_array(F.collect_list(F.struct("year", "anomaly")))
    is_usable = (F.count("*") >= min_years) & (F.min("anomaly") < F.max("anomaly"))
    mean = array_sum(F.col("rows.anomaly")) / F.size("rows")
    vector = F.transform(
        F.sequence(*(F.lit(year).cast("long") for year in REPORTING_PERIOD)),
        lambda year: F.coalesce(
            F.try_element_at("by_year", year) - F.col("mean"), F.lit(0.0)
        ),
    )
    return (
        anomalies.filter(F.col("year").between(*REPORTING_PERIOD))
        .groupBy("entity")
        .agg(entries.alias("rows"), is_usable.alias("usable"))
        .filter("usable")
        .withColumns({"by_year": F.map_from_entries("rows"), "mean": mean})
        .select("entity", vector.alias("vector"))
    )


def fit_leading_pattern(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute each entity's score and explained variance ratio on the first principal component.

    The component's loadings are stored as ``warming_pattern``.
    """
    profiles = materialise(profiles)
    _, eigenvectors = top_eigenpairs(
        gram_matrix(profiles, "vector", len(PROFILE_YEARS)), 1
    )
    component = eigenvectors[:, 0].tolist()
    loading_rows = zip(PROFILE_YEARS, component, strict=True)
    loadings = create_local_df(
        warehouse.spark, loading_rows, "year bigint, loading double"
    )
    warehouse.store("warming_pattern", loadings)
    vector = F.col("vector")
    return profiles.withColumn("score", dot(vector, F.lit(component))).select(
        "entity",
        "score",
        F.try_divide(F.col("score") * F.col("score"), dot(vector, vector)).alias(
            "explained_share"
        ),
    )


def cluster_profiles(
    profiles: DataFrame, warehouse: Warehouse, count: int = 6
) -> DataFrame:
    """Return each entity's k-means ``cluster`` and its squared distance from the centroid.

    The centroids are stored as ``warming_families``, one row per cluster and year.
    """
    assignments = k_means(materialise(profiles), count)
    means = warehouse.store(
        "warming_families",
        assignments.select("cluster", F.posexplode("vector").alias("position", "value"))
        .groupBy(
            "cluster", (F.col("position") + PROFILE_YEARS[0]).cast("long").alias("year")
        )
        .agg(
            F.avg("value").alias("mean_departure"), F.count("*").alias("entity_count")
        ),
    )
    yearly_means = F.sort_array(F.collect_list(F.struct("year", "mean_departure")))
    centroids = means.groupBy("cluster").agg(
        yearly_means["mean_departure"].alias("centre")
    )
    offset = F.col("offset")
    # There are only ``count`` centroids, so they are small enough to broadcast.
    return (
        assignments.join(F.broadcast(centroids), "cluster")
        .withColumn(
            "offset", F.zip_with("vector", "centre", lambda value, mean: value - mean)
        )
        .select("entity", "cluster", dot(offset, offset).alias("squared_distance"))
    )
