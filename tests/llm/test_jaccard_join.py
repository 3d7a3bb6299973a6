"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, to_sorted_tuples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    read_input_rows,
    generate_text,
)
from thermotide.llm import lsh_forest, minhash, queries, tiles
from thermotide.llm.jaccard_join import drop_near_duplicates, similarity_classes
from thermotide.llm.lsh_forest import LSHForestConfig
from thermotide.operators import joins


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_similarity_classes(documents) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in documents}
    classes, link_counts = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts.update((left_id, right_id))
            merged_class = classes[left_id] | classes[right_id]
            classes |= dict.fromkeys(merged_class, merged_class)
    return [
        (doc_id, min(classes[doc_id]), link_counts[doc_id])
        for doc_id in sorted(shingles)
    ]


def build_corpus() -> list[tuple]:
    """Build a test corpus for near-duplicate detection.

    Covers exact duplicates, a cluster near the similarity threshold, a transitive chain,
    a shared passage, templated texts and edge cases.
    """
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 600).split()
    passage = generate_text(3, 60)
    texts = [replace_random_words(base_text, seed, seed % 4) for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 400, 10)]
    texts += [f"{passage} {generate_text(100 + seed, 25)}" for seed in range(30)]
    for seed, n_extra_words in ((8, 1), (9, 8), (10, 8)):
        texts += [
            f"{generate_text(seed, 44)} stamp{n // 2} {generate_text(n // 2, n_extra_words)}"
            for n in range(24)
        ]
    texts += [generate_text(9, 44)]
    texts += [generate_text(4, 50)] * 20 + [
        generate_text(4, 50).upper().replace(" ", "\n ")
    ]
    texts += [
        " ".join(generate_text(5, 104).split()[:n_words]) for n_words in (104, 84)
    ]
    texts += [
        " ".join(generate_text(6, 104).split()[:n_words]) for n_words in (104, 83)
    ]
    texts += [
        generate_text(7, 30_000),
        replace_random_words(generate_text(7, 30_000), 1, 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = np.random.default_rng(0).permutation(len(texts)) * 2**40 - 7
    return list(zip(doc_ids.tolist(), texts))


@pytest.mark.parametrize(
    "is_cramped", [False, True], ids=["roomy", "in small tiles, shuffled"]
)
def test_classes_and_link_counts_match_brute_force(spark, monkeypatch, is_cramped):
    if is_cramped:
        monkeypatch.setattr(tiles, "BLOCK_TEXTS", 9)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    classes_df = similarity_classes(
        create_df(spark, build_corpus(), DOCUMENTS_SCHEMA).repartition(3)
    )
    assert to_sorted_tuples(classes_df) == brute_force_similarity_classes(
        build_corpus()
    )


def test_pairs_are_counted_once_regardless_of_home_bucket(spark, monkeypatch):
    def assign_hashed_neighbourhoods(leaves, depth: int):
        home_bucket = F.greatest(F.xxhash64("id") % 60, F.lit(0))
        nodes = F.transform(
            "paths", lambda path: F.shiftright(path, 8 * (minhash.LEVELS - depth))
        )
        buckets = F.posexplode(F.array_prepend(nodes, home_bucket)).alias(
            "place", "node"
        )
        members_df = leaves.select("id", "size", home_bucket.alias("home"), buckets)
        return members_df.withColumn("tree", F.col("place") - 1).drop("place")

    monkeypatch.setattr(lsh_forest, "neighbourhoods", assign_hashed_neighbourhoods)
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 9)
    documents = [
        (doc_id, text) for doc_id, text in build_corpus() if len(text or "") < 5000
    ]
    classes_df = similarity_classes(
        create_df(spark, documents, DOCUMENTS_SCHEMA), LSHForestConfig(trees=12)
    )
    assert to_sorted_tuples(classes_df) == brute_force_similarity_classes(documents)


def test_finds_links_in_cluster_without_unique_shingles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_TEXTS", 2)
    words = generate_text(2, 90).split()
    documents = [
        (start, " ".join((words * 2)[start : start + 90])) for start in range(0, 90, 10)
    ]
    classes_df = similarity_classes(create_df(spark, documents, DOCUMENTS_SCHEMA))
    assert to_sorted_tuples(classes_df) == brute_force_similarity_classes(documents)


def test_texts_sharing_template_or_passage_reduce_to_one_candidate(spark, monkeypatch):
    tiling_spy = mock.Mock(wraps=tiles.in_many_tiles)
    monkeypatch.setattr(tiles, "in_many_tiles", tiling_spy)
    templated_texts = [f"{generate_text(1, 100)} stamp{n}" for n in range(5000)]
    shared_passage_texts = [
        f"{generate_text(2, 60)} only{n} {generate_text(10 + n, 20)}"
        for n in range(5000)
    ]
    classes_df = similarity_classes(
        create_df(
            spark, enumerate(templated_texts + shared_passage_texts), DOCUMENTS_SCHEMA
        )
    )
    assert to_sorted_tuples(classes_df) == [
        (n, 0, 4999) if n < 5000 else (n, n, 0) for n in range(10_000)
    ]
    assert to_sorted_tuples(tiling_spy.call_args.args[0].select("id", "copies")) == [
        (0, 5000)
    ]


def test_finds_all_links_in_sample_documents(spark, medium_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_input_rows(medium_dir, "documents")
    ]
    assert to_sorted_tuples(
        queries.near_duplicate_classes(spark, medium_dir)
    ) == brute_force_similarity_classes(documents)


def test_keeps_one_row_per_class_despite_column_name_collisions(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, replace_random_words(text, 1, 1)),
        (1, text),
        (1, text),
        (2, other_text),
        (None, other_text),
        (None, None),
    ]
    rows += [(4, None), (5, "")]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    for name in ("id", "class_id", "n_links", "version", "_class_id", "a.b"):
        docs_df = docs_df.withColumn(name, F.lit("mine"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in to_sorted_tuples(deduplicated_df)] == to_sorted_tuples(
        [*rows[2:6], (4, None)]
    )


@pytest.mark.parametrize("limit", [10**6, -1], ids=["keys broadcast", "keys shuffled"])
def test_shuffles_texts_only_when_duplicate_keys_exceed_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rows = [(doc_id, generate_text(doc_id // 2, 50)) for doc_id in range(6)] + [
        (None, generate_text(0, 50))
    ]
    deduplicated_df = drop_near_duplicates(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert ("hashpartitioning" in get_physical_plan(deduplicated_df)) == (limit < 0)
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(rows[::2])


def test_rows_with_same_key_count_as_one_document(spark):
    docs_df = create_df(
        spark,
        [(1, generate_text(1, 50)), (1, generate_text(2, 50))] * 2,
        DOCUMENTS_SCHEMA,
    )
    assert to_sorted_tuples(similarity_classes(docs_df)) == [(1, 1, 0)]


def test_empty_input_produces_no_classes(spark):
    assert similarity_classes(create_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_lower_thresholds_use_shorter_prefixes():
    configs = [LSHForestConfig(threshold=threshold) for threshold in (0.95, 0.8, 0.6)]
    assert [config.depth for config in configs] == [8, 5, 2]
    assert all(
        config.recall(config.depth) >= config.target_recall for config in configs
    )


def test_large_near_duplicate_cluster_does_not_mask_other_links(spark):
    word_lists = [generate_text(seed, 104).split() for seed in range(100, 2100)]
    text_variants = [
        [" ".join(words[:end]) for words in word_lists] for end in (104, 84)
    ]
    left_paths, right_paths = (
        minhash.compute_tree_paths(minhash.shingle(pa.array(texts), 5), 32)
        for texts in text_variants
    )
    # Pick a pair at the threshold with no full path in common, so only a shorter prefix matches.
    pair_index = np.flatnonzero((left_paths != right_paths).all(axis=1))[0]
    pair = [(doc_id, texts[pair_index]) for doc_id, texts in enumerate(text_variants)]
    template = generate_text(1, 300)
    cluster = [(doc_id, f"{template} stamp{doc_id}") for doc_id in range(2, 3002)]
    actual = to_sorted_tuples(
        similarity_classes(create_df(spark, pair + cluster, DOCUMENTS_SCHEMA))
    )
    assert actual[:2] == brute_force_similarity_classes(pair) == [(0, 0, 1), (1, 0, 1)]
    assert actual[2:] == [(doc_id, 2, 2999) for doc_id, _ in cluster]


def test_prefix_collision_rate_matches_recall_model():
    word_lists = [generate_text(seed, 104).split() for seed in range(400)]
    text_variants = (
        pa.array(" ".join(words[:end]) for words in word_lists) for end in (104, 84)
    )
    left_paths, right_paths = (
        minhash.compute_tree_paths(minhash.shingle(texts, 5), 32)
        for texts in text_variants
    )
    for depth in (1, 5, 8):
        matches = lsh_forest.path_prefixes(
            left_paths, depth
        ) == lsh_forest.path_prefixes(right_paths, depth)
        assert matches.mean() == pytest.approx(0.8**depth, abs=0.015)


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(threshold=0.1, trees=2)
