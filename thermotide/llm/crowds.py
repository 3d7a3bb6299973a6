"""Prune skewed LSH candidate groups in linear time without losing near-duplicate matches.

Skew comes from templates and boilerplate. These documents differ mostly in *unshared* shingles
(``private``), which occur in no other document of a skewed group. A document with too many of them
cannot match any of the others. Documents with the same shared shingles and the same number of
unshared ones are *equivalent*: they are equally similar to any third document, so one
representative (``twin``) can replace the whole equivalence class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.llm.batches import lengths_to_offsets, slices
from thermotide.llm.lsh_forest import LSHForestConfig
from thermotide.llm.minhash import DIGEST_TYPE, Shingles, shingle
from thermotide.operators.joins import lookup_join

# Approximate maximum number of shingles that one task scans for unshared shingles.
SHINGLES_PER_PARTITION = 1_000_000

_SHINGLE_PARTITION_SCHEMA = (
    "part long, hashes array<long>, holders array<long>, is_private array<boolean>"
)


def prune_skewed_groups(
    skewed_leaves: DataFrame, shingle_count: int, config: LSHForestConfig
) -> DataFrame:
    """Filter the leaves of all skewed groups to those that could match another such leaf.

    Each row has the leaf's ``id``, the minimum ID of its equivalence class within its ``home``
    (``twin``), the total copies in that class (``twin_copies``), and its number of matches with the
    rest of the class (``twin_links``). A leaf with a null ``home`` forms a singleton class.
    """
    unshared_stats = _count_unshared_shingles(
        skewed_leaves, math.ceil(shingle_count / SHINGLES_PER_PARTITION), config
    )
    passthrough_columns = ("home", "copies", "size")
    # Digests are XOR-based, so XORing in the unshared digest leaves that of the shared shingles.
    leaves = (
        skewed_leaves.select("id", "digest", *passthrough_columns)
        .unionByName(unshared_stats, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(F.max(name).alias(name) for name in passthrough_columns),
            F.zeroifnull(F.sum("private")).alias("private"),
            F.struct(F.bit_xor("digest.plain"), F.bit_xor("digest.scrambled")).alias(
                "shared"
            ),
        )
    )
    size = F.col("size")
    unshared_count = F.col("private")
    leaves = materialise(
        leaves.filter((size - unshared_count) / size >= config.threshold)
    )

    class_key = ["home", "alone", "shared", "size", "private"]
    leaves = leaves.withColumn("alone", F.when(F.isnull("home"), F.col("id")))
    representatives = leaves.groupBy(*class_key).agg(
        F.min("id").alias("twin"), F.sum("copies").alias("twin_copies")
    )
    meets_threshold = (size - unshared_count) / (
        size + unshared_count
    ) >= config.threshold
    match_count = F.when(
        meets_threshold, F.col("twin_copies") - F.col("copies")
    ).otherwise(0)
    joined = lookup_join(leaves, representatives, class_key)
    return materialise(
        joined.select("id", "twin", "twin_copies", match_count.alias("twin_links"))
    )


def _count_unshared_shingles(
    skewed_leaves: DataFrame, num_partitions: int, config: LSHForestConfig
) -> DataFrame:
    """Return the unshared shingle count (``private``) and ``digest`` per hash range and ``id``."""

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles = shingle(batch["text"], config.shingle_words)
            doc_ids = np.repeat(batch["id"].to_numpy(), shingles.sizes)
            hashes, *metadata = _deduplicate_hashes(
                shingles.hashes, doc_ids, np.ones(len(doc_ids), bool)
            )
            partition_ids = (
                (hashes >> np.uint64(32)).astype(np.int64) * num_partitions
            ) >> 32
            partition_ids, sizes = np.unique(partition_ids, return_counts=True)
            offsets = pa.array(lengths_to_offsets(sizes), pa.int32())
            columns = (hashes.view(np.int64), *metadata)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, pa.array(column))
                for column in columns
            ]
            yield pa.record_batch(
                [partition_ids, *list_arrays],
                ["part", "hashes", "holders", "is_private"],
            )

    partitioned = skewed_leaves.select("id", "text").mapInArrow(
        partition_shingles, _SHINGLE_PARTITION_SCHEMA
    )
    return partitioned.groupBy("part").applyInArrow(
        _aggregate_by_document, f"id long, private long, digest {DIGEST_TYPE}"
    )


def _deduplicate_hashes(
    hashes: np.ndarray, doc_ids: np.ndarray, is_unshared: np.ndarray
) -> tuple:
    """Deduplicate and sort hashes, marking any that occur more than once as shared."""
    unique_hashes, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return (
        unique_hashes,
        doc_ids[first_indices],
        is_unshared[first_indices] & (counts == 1),
    )


def _aggregate_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate one hash range's unshared shingles by document.

    Batches are merged incrementally, so even a shingle found in every document is stored only once.
    """
    merged = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    for batch in batches:
        list_arrays = batch.select(["hashes", "holders", "is_private"]).columns
        columns = (
            column.flatten().to_numpy(zero_copy_only=False) for column in list_arrays
        )
        merged = _deduplicate_hashes(*map(np.concatenate, zip(merged, columns)))
    hashes, doc_ids = (column[merged[2]] for column in merged[:2])
    unique_ids, counts = np.unique(doc_ids, return_counts=True)
    unshared_shingles = Shingles(hashes[np.argsort(doc_ids)].view(np.uint64), counts)
    yield pa.record_batch(
        {"id": unique_ids, "private": counts, "digest": unshared_shingles.digests()}
    )
