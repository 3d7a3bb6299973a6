"""Tests for bit-sliced top-k search against a brute-force integer reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, create_df, to_sorted_tuples
from tests.llm.samples import run_reference_sql
from thermotide.llm import queries, top_k_search
from thermotide.llm.bit_slices import Segment
from thermotide.llm.top_k_search import build_index, quantise, search

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_rows, k: int) -> list[tuple]:
    def quantise_vector(vector):
        return [math.floor(256 * value) for value in vector]

    results = []
    for query_id, query in query_rows:
        scored = [
            (
                -sum(
                    a * b
                    for a, b in zip(quantise_vector(query), quantise_vector(vector))
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


def run_search(spark, rows, query_rows, k: int) -> list[tuple]:
    embeddings = (
        create_df(spark, rows, EMBEDDINGS_SCHEMA)
        .withColumn("id", F.lit("mine"))
        .repartition(4)
    )
    index = build_index(quantise(embeddings))
    return to_sorted_tuples(
        search(index, quantise(create_df(spark, query_rows, EMBEDDINGS_SCHEMA)), k)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    rows=st.integers(1, 200),
    dimensions=st.integers(1, 9),
    bits=st.sampled_from([1, 2, 8, 28]),
    k=st.integers(1, 7),
)
def test_segment_returns_top_k_inner_products(seed, rows, dimensions, bits, k):
    rng = np.random.default_rng(seed)
    vectors, query_vectors = (
        rng.integers(-(2**bits), 2**bits, (n, dimensions)) for n in (rows, 4)
    )
    ids = rng.permutation(rows)
    candidate_mask = rng.random((4, rows)) < 0.8
    actual = zip(*Segment.of(ids, vectors).top(query_vectors, candidate_mask, k))
    expected = [
        (query_index, vec_id, -score)
        for query_index, query in enumerate(query_vectors)
        for score, vec_id in sorted(
            (-query @ vector, vec_id)
            for vec_id, vector in zip(ids, vectors)
            if candidate_mask[query_index, vec_id]
        )[:k]
    ]
    assert sorted(actual) == sorted(expected)


def test_search_on_sample_embeddings_matches_reference_sql(spark, large_dir):
    embeddings = queries.read_table(spark, large_dir, "embeddings").toArrow()
    expected = run_reference_sql("top_inner_products", embeddings=embeddings)
    assert_same_table(queries.top_inner_products(spark, large_dir).toArrow(), expected)


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k_search, "INDEX_BLOCK_BYTES", 3000)
    vectors = np.random.default_rng(1).normal(size=(300, 6))
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    rows += [rows[0], (300, [0.0] * 6), (301, []), (302, [9.0])]
    rows += [(303, [1.0] * 40), (304, [1e5] * 6)]
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
    ]
    invalid_rows += [(None, [9.0])]
    query_rows = rows[:20] + rows[-5:]
    actual = run_search(
        spark, rows + invalid_rows, query_rows + query_rows[:2] + invalid_rows, 5
    )
    assert actual == brute_force_top_k(rows, query_rows, 5)


def test_handles_fewer_than_k_candidates_and_clamps_scores_to_int64(spark):
    rows = [(1, [1e30]), (2, [1e30]), (3, [-1e30])]
    assert run_search(spark, rows, rows[:1], 5) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, -(2**63)),
    ]


@pytest.mark.parametrize(("rows", "asking"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_results_without_candidates_or_queries(spark, rows, asking):
    assert run_search(spark, [(1, [1.0])] * rows, [(1, [1.0])] * asking, 5) == []
