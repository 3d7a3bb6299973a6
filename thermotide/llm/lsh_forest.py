"""Candidate search in a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie over one band of the signatures. Paths are packed into integers, so
sorting them orders the trie's leaves, and a node is a range of paths with a common prefix. Two
texts are a candidate pair if they share a node in any tree. The prefix starts at full length and is
shortened until a pair exactly at the threshold reaches the target recall. More similar pairs are
more likely to be found, so the recall bound holds per pair, regardless of the rest of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.llm.minhash import LEVELS
from thermotide.operators.joins import lookup_join

# Key columns that identify a candidate group.
NODE_KEYS = ("tree", "node")


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity and recall settings for the LSH forest."""

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    target_recall: float = 0.99999

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be in (0, 1]."
            )
        if self.recall(depth=1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}."
            )

    def recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @property
    def depth(self) -> int:
        """The maximum prefix length that meets the target recall."""
        depth = LEVELS
        while self.recall(depth) < self.target_recall:
            depth -= 1
        return depth


def path_matrix(paths: pa.Array) -> np.ndarray:
    """Convert a signature column to a matrix with one row per text and one column per tree."""
    return paths.flatten().to_numpy().reshape(len(paths), -1)


def path_prefixes(paths: np.ndarray, depth: int) -> np.ndarray:
    """Return the prefix that identifies each path's node at ``depth``."""
    return paths >> _suffix_bits(depth)


def _suffix_bits(depth: int) -> int:
    return 8 * (LEVELS - depth)


def neighbourhoods(leaves: DataFrame, depth: int) -> DataFrame:
    """Group the leaves so that every candidate pair shares at least one group.

    Near-duplicates collide in most trees and would be compared in each. To avoid this, two rounds
    of label propagation set each leaf's ``home`` to the minimum id within two hops, and each label
    forms a group (``tree`` is -1). A node forms an additional group only if its leaves have
    different labels. Leaves with no collisions are omitted.

    Returns ``id``, ``size``, ``home``, and the group keys ``tree`` and ``node``.
    """
    leaf_window = Window.partitionBy("id")
    leaf_buckets = leaves.select(
        "id", "size", F.posexplode("paths").alias("tree", "path")
    ).select(
        "id", "size", "tree", F.shiftright("path", _suffix_bits(depth)).alias("node")
    )
    members = leaf_buckets.withColumn("home", F.col("id"))
    for join_type in ("inner", "left"):
        joined = lookup_join(
            members, _find_multi_component_nodes(members), NODE_KEYS, join_type
        )
        min_label = F.min(F.coalesce("least", "home")).over(leaf_window)
        members = materialise(joined.withColumn("home", min_label).drop("least"))

    home_groups = members.select("id", "size", "home").distinct()
    home_groups = home_groups.withColumns({"tree": F.lit(-1), "node": F.col("home")})
    return home_groups.unionByName(
        lookup_join(
            members, _find_multi_component_nodes(members), NODE_KEYS, "left_semi"
        )
    )


def _find_multi_component_nodes(members: DataFrame) -> DataFrame:
    """Return nodes whose leaves have multiple ``home`` labels, with the minimum as ``least``."""
    label_ranges = members.groupBy(*NODE_KEYS).agg(
        F.min("home").alias("least"), F.max("home").alias("greatest")
    )
    return label_ranges.filter(F.col("least") < F.col("greatest")).drop("greatest")
