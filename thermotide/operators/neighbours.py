"""Approximate nearest-neighbour search by cosine similarity, without a cross join.

Each vector is indexed as a candidate under its nearest centroid, and probes its few nearest
centroids as a query. Candidates and queries are grouped into tiles of bounded size, and each tile
keeps the top-k matches per query. A true neighbour may be missed, but similarities are exact.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.functions.linear_algebra import dot
from thermotide.operators.centres import CentroidIndex, top_k_indices
from thermotide.operators.joins import lookup_join
from thermotide.operators.selection import top_n_per_group, filter_without_pushdown
from thermotide.sources.in_memory import create_local_df, create_empty_df

log = logging.getLogger(__name__)

# Each centroid's rows are split into tiles of about this many candidates and this many queries.
TILE_ROWS = 20_000

RESULT_SCHEMA = (
    "entity string, neighbour_rank bigint, neighbour string, similarity double"
)


def nearest_neighbours(
    vectors_df: DataFrame, count: int, recall: float = 0.98, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find up to ``count`` nearest neighbours for each ``entity`` with a non-zero ``vector``.

    The output follows ``RESULT_SCHEMA``. ``recall`` is the approximate fraction of returned rows
    that are true nearest neighbours. Ties in similarity are broken by name.
    """
    points_df = materialise(_normalise_vectors(vectors_df))
    # Fetch one extra match because each entity also matches itself.
    k = count + 1
    # Identical vectors share one query, and at most k of them are needed as candidates.
    candidates_df, metrics = materialise_with_metrics(
        top_n_per_group(points_df, "point", [F.col("entity")], k), size=F.count("*")
    )
    if metrics["size"] == 0:
        return create_empty_df(
            vectors_df.sparkSession, StructType.fromDDL(RESULT_SCHEMA)
        )
    matches_df = _search(candidates_df, metrics["size"], k, recall, tile_rows)
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("place", "neighbour", "similarity"))
    )
    top_k_df = (
        top_n_per_group(
            matches_df, "point", [F.desc("similarity"), F.col("neighbour")], k
        )
        .groupBy("point")
        .agg(sorted_matches.alias("matches"))
    )
    neighbours = F.filter(
        "matches", lambda match: match["neighbour"] != F.col("entity")
    )
    return (
        lookup_join(points_df.drop("vector"), top_k_df, ["point"])
        .select(
            "entity",
            F.posexplode(F.slice(neighbours, 1, count)).alias("position", "match"),
        )
        .withColumn("neighbour_rank", F.col("position").cast("long") + 1)
        .select("entity", "neighbour_rank", "match.neighbour", "match.similarity")
    )


def _normalise_vectors(vectors_df: DataFrame) -> DataFrame:
    """L2-normalise the non-zero vectors and add a ``point`` hash that identifies duplicates."""
    vector, norm = F.col("vector"), F.col("length")
    with_norm_df = vectors_df.withColumn("length", F.sqrt(dot(vector, vector)))
    return (
        filter_without_pushdown(with_norm_df, norm > 0)
        .select("entity", F.transform(vector, lambda x: x / norm).alias("vector"))
        .withColumn("point", F.md5(vector.cast("string")))
    )


def _search(
    candidates_df: DataFrame, num_candidates: int, k: int, recall: float, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` matches for each distinct point in every tile it probes."""
    index, candidate_counts = CentroidIndex.place(candidates_df, num_candidates)
    num_probes = index.probes_needed(candidates_df, k, recall)
    log.info(
        "%d vectors probe %d of %d centres", num_candidates, num_probes, len(index)
    )

    queries_df = candidates_df.where(F.col("place") == 1)
    # If all queries fit in one tile, so do those of any centroid, so skip counting them.
    query_counts = (
        index.visits(queries_df, num_probes)
        if num_candidates > tile_rows
        else candidate_counts
    )
    part_counts = (
        np.ceil(np.array([candidate_counts, query_counts]) / tile_rows)
        .clip(1)
        .astype(int)
    )
    tiling_df = create_local_df(
        candidates_df.sparkSession,
        zip(range(len(index)), *part_counts.tolist(), strict=True),
        "centre bigint, candidate_parts bigint, query_parts bigint",
    )

    def assign_tiles(
        df: DataFrame, centroid_ids: Column, side: str, other_side: str
    ) -> DataFrame:
        """Salt each row on its own side and replicate it for every salt value of the other side."""
        salt = F.pmod(F.xxhash64("entity"), F.col(f"{side}_parts"))
        other_salts = F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)
        return (
            df.withColumn("centres", centroid_ids)
            .withColumn("centre", F.explode_outer("centres"))
            .join(F.broadcast(tiling_df), "centre")
            .withColumn(f"{side}_part", salt)
            .withColumn(f"{other_side}_part", F.explode(other_salts))
        )

    def search_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        return _top_k_in_tile(tile_pdf, k)

    tile_keys = ["centre", "candidate_part", "query_part"]
    tiled_candidates_df = assign_tiles(
        candidates_df, F.array(index.home()), "candidate", "query"
    )
    tiled_queries_df = assign_tiles(
        queries_df, index.nearest(num_probes), "query", "candidate"
    )
    return (
        tiled_candidates_df.select(*tile_keys, "entity", "vector")
        .unionByName(
            tiled_queries_df.select(*tile_keys, "point", "vector"),
            allowMissingColumns=True,
        )
        .groupBy(*tile_keys)
        .applyInPandas(search_tile, "point string, neighbour string, similarity double")
    )


def _top_k_in_tile(pdf: pd.DataFrame, k: int) -> pd.DataFrame:
    queries = pdf[pdf["point"].notna()]
    candidates = pdf[pdf["point"].isna()].sort_values("entity")
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    top_k = top_k_indices(query_vectors, candidate_vectors, k)
    return pd.DataFrame(
        {
            "point": np.repeat(queries["point"].to_numpy(), top_k.shape[1]),
            "neighbour": candidates["entity"].to_numpy()[top_k.ravel()],
            # Sum in a fixed order so that identical vectors tie exactly.
            "similarity": (query_vectors[:, None, :] * candidate_vectors[top_k])
            .sum(axis=2)
            .ravel(),
        }
    )
