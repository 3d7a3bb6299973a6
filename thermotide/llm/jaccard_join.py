"""Self-join documents on the Jaccard similarity of their word shingles.

1. Compute a digest and signature per document, and collapse exact duplicates into one leaf.
2. Bucket the leaves into candidate groups with an LSH forest.
3. Prune skewed groups losslessly, using the shingles that occur in only one of their texts.
4. Compute exact similarities in tiles of bounded size.
5. Merge the tiles' spanning forests into similarity classes with connected components.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.llm import crowds, lsh_forest, minhash, tiles
from thermotide.llm.batches import apply_in_batches
from thermotide.llm.columns import text_or_empty, expand_struct
from thermotide.llm.lsh_forest import NODE_KEYS, LSHForestConfig
from thermotide.operators.components import connected_components
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.operators.skew import dispatch_by_group_size


def similarity_classes(
    documents: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer ``key``, ``class_id`` and ``n_links``.

    Two documents are linked if their similarity is at least the configured threshold. ``n_links``
    counts the linked documents, including exact duplicates. Each class is a connected component,
    identified by its minimum key. There are no false positives; the target recall bounds the
    probability of missing any given link.

    Text is split on whitespace and lower-cased. A text shorter than a shingle forms one shingle, so
    it matches only the same word sequence, and null and blank texts match each other. Rows with a
    null key are excluded. Rows with the same key count as one document, using the text with the
    smallest hash. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull()).withColumn(
        "version", F.xxhash64("text")
    )
    signatures = materialise(_compute_signatures(texts, config))
    leaves = materialise(_collapse_exact_duplicates(signatures))
    matches = _verify_candidates(
        _find_candidates(texts, leaves, config.depth), config, config.depth
    )

    components = connected_components(matches.select("id", "root"))
    leaf_stats = (
        leaves.select("id", "digest", (F.col("copies") - 1).alias("links"))
        .unionByName(matches.select("id", "links"), allowMissingColumns=True)
        .unionByName(components.toDF("id", "root"), allowMissingColumns=True)
    )
    classes = leaf_stats.groupBy("id").agg(
        F.max("digest").alias("digest"),
        F.coalesce(F.min("root"), "id").alias("class_id"),
        F.sum("links").alias("n_links"),
    )
    members = lookup_join(
        signatures.select("id", "digest"), classes.drop("id"), ["digest"]
    )
    return members.select(F.col("id").alias(key), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    config: LSHForestConfig = LSHForestConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key in each of the :func:`similarity_classes`.

    All columns are preserved. Rows with a null key belong to no class and are all kept. As long as
    the keys to drop are few enough to broadcast, only rows with duplicate keys are shuffled.
    """

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key).orderBy(F.xxhash64(text_or_empty(text)))
        rank_col = "_" + max(df.columns, key=len)
        ranked = df.filter(F.col(key).isNotNull()).withColumn(
            rank_col, F.row_number().over(key_window)
        )
        return (
            ranked.filter(ranked[-1] == 1)
            .drop(rank_col)
            .union(df.filter(F.col(key).isNull()))
        )

    classes = similarity_classes(documents, config, key, text)
    keys_to_drop = materialise_lookup(
        classes.filter(F.col(key) != F.col("class_id")).select(key)
    )
    deduplicated = dispatch_by_group_size(
        documents, [key], lambda df: df, deduplicate_by_key, crowded_rows=1
    )
    return lookup_join(deduplicated, keys_to_drop, [key], "left_anti")


def _compute_signatures(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return ``version``, ``paths`` and the shingle set's ``digest`` and ``size`` per ``id``."""

    def compute_batch_signatures(batch: pa.Array) -> pa.Array:
        shingles = minhash.shingle(batch, config.shingle_words)
        paths = pa.array(minhash.compute_tree_paths(shingles, config.trees).ravel())
        paths = pa.FixedSizeListArray.from_arrays(paths, config.trees).cast(
            pa.list_(pa.int64())
        )
        fields = [shingles.digests(), pa.array(shingles.sizes), paths]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "paths"])

    schema = f"digest {minhash.DIGEST_TYPE}, size long, paths array<long>"
    signature = apply_in_batches(compute_batch_signatures, F.col("text"), schema)
    min_version = F.min(F.struct("version", "digest", "size", "paths")).alias("first")
    return (
        expand_struct(texts, signature)
        .groupBy("id")
        .agg(min_version)
        .select("id", "first.*")
    )


def _collapse_exact_duplicates(signatures: DataFrame) -> DataFrame:
    representative = F.min(F.struct("id", "version", "size", "paths")).alias("first")
    leaves = signatures.groupBy("digest").agg(
        representative, F.count("*").alias("copies")
    )
    return leaves.select("digest", "copies", "first.*")


def _find_candidates(texts: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    """Return colliding leaves with ``text``, ``home`` and ``small`` and ``crowded`` group lists."""
    members = materialise(lsh_forest.neighbourhoods(leaves, depth))
    skew_flags = members.groupBy(*NODE_KEYS).agg((tiles.load() > 1).alias("is_crowded"))
    # The lists are bounded: a leaf is in at most one group per tree, plus its ``home`` group.
    group = F.struct(*NODE_KEYS)
    is_skewed = F.col("is_crowded")
    leaf_groups = lookup_join(members, skew_flags, NODE_KEYS).groupBy("id", "home")
    leaf_groups = leaf_groups.agg(
        F.collect_list(F.when(~is_skewed, group)).alias("small"),
        F.collect_list(F.when(is_skewed, group)).alias("crowded"),
    )
    candidate_texts = texts.join(materialise_lookup(leaf_groups), "id").dropDuplicates(
        ["id", "version"]
    )
    return candidate_texts.join(leaves, ["id", "version"])


def _verify_candidates(
    candidates: DataFrame, config: LSHForestConfig, depth: int
) -> DataFrame:
    """Return rows of ``id``, a ``root`` in its class and ``links`` that sum to the leaf's total."""
    is_skewed = F.size("crowded") > 0
    candidates, metrics = materialise_with_metrics(
        candidates, shingles=F.sum(F.when(is_skewed, F.col("size")))
    )

    def explode_groups(df: DataFrame, groups_col: str) -> DataFrame:
        return df.select("*", F.inline(groups_col)).drop("small", "crowded")

    small_tiles = tiles.assign_single_tile(explode_groups(candidates, "small"))
    if not metrics["shingles"]:
        return materialise(tiles.verify_candidates(small_tiles, config, depth))

    skewed = candidates.filter(is_skewed)
    is_home_group = F.col("tree") < 0
    skewed_home = F.when(F.array_min("crowded.tree") < 0, F.col("home"))
    equivalents = crowds.prune_skewed_groups(
        skewed.withColumn("home", skewed_home), metrics["shingles"], config
    )
    # In ``home`` groups one leaf represents its equivalents. Elsewhere each has its own candidates.
    is_representative = F.col("id") == F.col("twin")
    pruned = explode_groups(skewed.join(equivalents, "id"), "crowded").filter(
        is_representative | ~is_home_group
    )
    copy_count = F.when(is_home_group, F.col("twin_copies")).otherwise(F.col("copies"))
    skewed_tiles = tiles.in_many_tiles(pruned.withColumn("copies", copy_count))
    matches = materialise(
        tiles.verify_candidates(
            small_tiles.union(skewed_tiles.select(small_tiles.columns)), config, depth
        )
    )

    representative_links = (
        matches.filter(is_home_group).groupBy("id").sum("links").toDF("twin", "links")
    )
    link_count = F.col("twin_links") + F.zeroifnull(
        F.when(~is_representative, F.col("links"))
    )
    inferred = lookup_join(equivalents, representative_links, ["twin"], "left").select(
        "id", "twin", link_count
    )
    return matches.drop("tree").union(materialise(inferred.filter(inferred[2] > 0)))
