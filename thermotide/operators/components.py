"""Connected components of a graph given as a DataFrame of edges.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). It converges in a polylogarithmic number of passes, even for long chains. A node's edges
are reduced by an aggregation and a join, and are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    The roots themselves have no row.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialise(_clean_edges(edges))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return _clean_edges(
        lookup_join(edges, min_neighbours, ["node"])
        .select(src, "least")
        .toDF("node", "root")
    )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    is_invalid_leaf = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_invalid_leaf.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
