"""Tests for the language model: exact counts, normalisation and gains on held-out texts."""

from __future__ import annotations

import math
import pickle
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    create_df,
    to_sorted_tuples,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    run_reference_sql,
    generate_text,
)
from thermotide.llm import queries, stored_weights
from thermotide.llm.language_model import score_texts, train_language_model
from thermotide.llm.word_counts import hash_endings, tokenise

SMALL_MODEL_PARAMS = {"classes": 6, "table_rows": 2048, "rounds": 2}
WORDS = [f"w{number}" for number in range(12)]


def generate_interleaved_text(seed: int) -> str:
    """Interleave two cyclic sequences, so each word is determined by the one two positions back."""
    first, second = Random(seed).sample(range(12), 2)
    return " ".join(
        WORDS[(start + step) % 12] for step in range(40) for start in (first, second)
    )


@pytest.fixture(scope="module")
def chains(spark):
    return create_df(
        spark,
        [(seed, generate_interleaved_text(seed)) for seed in range(2000)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(chains):
    return train_language_model(chains, **SMALL_MODEL_PARAMS)


def test_sample_documents_have_exact_counts_and_beat_unigram_baseline(
    spark, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir).toArrow()
    documents = queries.read_table(spark, medium_dir, "documents").toArrow()
    assert_same_table(
        scores.drop_columns("score"),
        run_reference_sql("unigram_scores", documents=documents),
    )
    held_out = scores.to_pandas().query("held_out")
    assert held_out.score.sum() > 0.96 * held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_counts_are_exact_for_edge_case_rows_and_tail_words(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 200) for seed in range(30))] * 2
    docs_df = create_df(
        spark, [*enumerate(texts), (3, texts[3]), (None, "no id")], DOCUMENTS_SCHEMA
    )
    expected = run_reference_sql("unigram_scores", documents=docs_df.toArrow())
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    flagged_df = docs_df.withColumns(
        {"held_out": is_held_out, "score": F.lit("x"), "row": F.lit(0)}
    )
    model = train_language_model(
        flagged_df.where("NOT held_out"), head_words=20, **SMALL_MODEL_PARAMS
    )
    assert 0 < len(model.counts.head) <= 20 < model.counts.tail.count()
    scores = score_texts(
        flagged_df, model, keep=["doc_id", "held_out", "score"]
    ).toArrow()
    assert_same_table(scores.drop_columns("score"), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_skip_gram_features_distinguish_ordered_from_shuffled_text(spark, model):
    words = generate_interleaved_text(9999).split()
    rows = [(0, " ".join(words)), (1, " ".join(Random(0).sample(words, len(words))))]
    ordered, shuffled = sorted(
        score_texts(create_df(spark, rows, DOCUMENTS_SCHEMA), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_next_token_probabilities_sum_to_one(model):
    vocabulary = model.vocabulary
    counts = model.counts
    assert np.exp(vocabulary.log_shares).sum(axis=1) == pytest.approx(1, rel=1e-5)
    oov_words = pa.array(f"new{number}" for number in range(500))
    _, first_indices = np.unique(
        hash_endings(oov_words, len(vocabulary.ending_units)), return_index=True
    )
    word_counts = dict(zip(vocabulary.words.to_pylist(), vocabulary.counts))
    total_mass = 0.0
    for word in [*word_counts, *oov_words.take(first_indices).to_pylist()]:
        tokens = tokenise(pa.array([f"w1 w5 {word}"]))
        (events,) = vocabulary.events(
            tokens, vocabulary.places(tokens), model.weights.table_rows
        )
        log_gain = model.weights.log_gains(events, vocabulary.log_shares)[2]
        total_mass += (word_counts.get(word, 0) + 1) * math.exp(log_gain)
    assert total_mass / (counts.tokens + counts.distinct + 36) == pytest.approx(
        1, abs=1e-4
    )


def test_model_is_independent_of_input_partitioning(chains, model):
    retrained_model = train_language_model(chains.repartition(7), **SMALL_MODEL_PARAMS)
    assert retrained_model.weights.values == pytest.approx(
        model.weights.values, abs=1e-6
    )


def test_weight_table_grows_with_token_count_up_to_size_limit(spark):
    def train_weights(n_docs: int, **options):
        docs_df = spark.range(n_docs).withColumn("text", F.lit(generate_text(1, 1023)))
        return train_language_model(
            docs_df, key="id", classes=6, rounds=1, **options
        ).weights

    assert [train_weights(n_docs).table_rows for n_docs in (10, 2048)] == [2**15, 2**16]
    assert train_weights(2048, max_table_bytes=4_800_000).values.nbytes == 4_800_000


def test_pickled_weights_round_trip_and_omit_unused_rows(model):
    serialised = pickle.dumps(model.weights)
    weights = pickle.loads(serialised)
    assert np.array_equal(weights.values, model.weights.values)
    assert np.array_equal(weights.uses, model.weights.uses)
    assert len(serialised) < weights.values.nbytes / 2


def test_driver_does_not_load_weight_table(chains):
    tracemalloc.start()
    try:
        model = train_language_model(chains, table_rows=2**17, rounds=2)
        assert score_texts(chains, model).where("score > base_score").count() == 2000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < model.weights.values.nbytes / 2


def test_model_is_identical_when_arrow_cannot_access_storage(
    chains, model, monkeypatch
):
    expected_df = score_texts(chains, model)
    weights = model.weights
    monkeypatch.setattr(stored_weights, "_arrow_reaches", lambda folder: False)
    retrained_model = train_language_model(chains, **SMALL_MODEL_PARAMS)
    assert np.array_equal(retrained_model.weights.values, weights.values)
    assert_same_rows(score_texts(chains, retrained_model), expected_df, tolerance=0)


def test_model_trained_on_empty_input_treats_all_words_as_unknown(spark):
    empty_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    model = train_language_model(empty_df, **SMALL_MODEL_PARAMS)
    assert to_sorted_tuples(score_texts(empty_df, model)) == []
    scored_df = score_texts(
        create_df(spark, [(1, "two words")], DOCUMENTS_SCHEMA), model
    )
    assert_same_rows(
        scored_df, [(1, 3, 0, 0, 0.0, -3 * math.log10(36))], tolerance=1e-5
    )
