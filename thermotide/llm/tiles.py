"""Exact verification of candidate groups, partitioned into tiles of bounded size.

Each tile compares two blocks of a group using matrix multiplication. It emits a link count per leaf
and a spanning forest instead of every matching pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm import lsh_forest, minhash
from thermotide.llm.lsh_forest import NODE_KEYS, LSHForestConfig
from thermotide.operators.joins import lookup_join, materialise_lookup

# Approximate upper bounds on block size.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000


def load() -> Column:
    """Return an aggregate for the number of blocks needed, based on leaf count and total ``size``."""
    return F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)


def assign_single_tile(members: DataFrame) -> DataFrame:
    """Assign all members to a single tile, for groups that fit in one block."""
    return members.withColumns(
        {name: F.lit(0).cast("long") for name in ("block", "low", "high")}
    )


def in_many_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition members into blocks and replicate each row to every tile that uses its block.

    Within a node's group, leaves with the same ``home`` are not compared. The largest ``home``
    therefore gets dedicated blocks, which are paired only with the remaining blocks.
    """
    home_loads = members.groupBy(*NODE_KEYS, "home").agg(load().alias("load"))
    largest_home = F.max(F.when(F.col("tree") >= 0, F.struct("load", "home")))
    block_counts = home_loads.groupBy(*NODE_KEYS).agg(
        largest_home["home"].alias("main_home"),
        F.ceil(F.zeroifnull(largest_home["load"])).alias("main_blocks"),
        F.ceil(F.sum("load") - F.zeroifnull(largest_home["load"])).alias(
            "mixed_blocks"
        ),
    )
    is_main = F.col("home") == F.col("main_home")
    id_hash = F.xxhash64("id")
    n_main = F.col("main_blocks")
    n_mixed = F.col("mixed_blocks")
    block_id = F.when(is_main, n_mixed + F.pmod(id_hash, n_main)).otherwise(
        F.pmod(id_hash, n_mixed)
    )
    n_paired_blocks = F.when(is_main, n_mixed).otherwise(n_mixed + n_main)
    return (
        lookup_join(
            members, materialise_lookup(block_counts.filter(n_mixed > 0)), NODE_KEYS
        )
        .withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*members.columns, "block", "low", "high")
    )


def verify_candidates(
    tiled_df: DataFrame, config: LSHForestConfig, depth: int
) -> DataFrame:
    """Verify candidate pairs and return one row per tile and linked leaf.

    Each row has the leaf's ``id``, its ``links`` count and component ``root`` within the tile, and
    the ``tree``.
    """
    tile_keys = [*NODE_KEYS, "low", "high"]
    tiles = tiled_df.select(
        *tile_keys, "block", "id", "home", "copies", "paths", "text"
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, config, depth),
        "id long, root long, links long, tree int",
    )


def _verify_tile(tile: pa.Table, config: LSHForestConfig, depth: int) -> pa.Table:
    tile = tile.sort_by("id")
    is_candidate = _candidate_pairs(tile, depth)
    adjacency = np.zeros_like(is_candidate)
    left = np.flatnonzero(is_candidate.any(axis=1))
    right = np.flatnonzero(is_candidate.any(axis=0))
    if len(left):
        shingles = minhash.shingle(tile["text"].combine_chunks(), config.shingle_words)
        similarities = minhash.jaccard_similarities(shingles, left, right)
        adjacency[np.ix_(left, right)] = similarities >= config.threshold
    adjacency &= is_candidate
    adjacency = adjacency | adjacency.T
    ids = tile["id"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    result = pa.table(
        {"id": ids, "root": ids[_component_roots(adjacency)], "links": link_counts}
    )
    return result.append_column("tree", tile["tree"]).filter(link_counts > 0)


def _candidate_pairs(tile: pa.Table, depth: int) -> np.ndarray:
    """Return a mask of the row pairs to compare. Each pair is assigned to only one tile."""
    blocks = tile["block"].to_numpy()
    homes = tile["home"].to_numpy()
    tree, low, high = (tile[name][0].as_py() for name in ("tree", "low", "high"))
    is_candidate = (blocks == low)[:, None] & (blocks == high)
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    if tree >= 0:
        is_candidate &= homes[:, None] != homes
        nodes = lsh_forest.path_prefixes(
            lsh_forest.path_matrix(tile["paths"].combine_chunks()), depth
        )
        for earlier_tree_nodes in nodes.T[:tree]:
            is_candidate &= earlier_tree_nodes[:, None] != earlier_tree_nodes
    return is_candidate


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component. ``adjacency`` must be symmetric."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
