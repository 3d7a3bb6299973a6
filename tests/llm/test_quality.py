"""Tests for the quality classifier: held-out accuracy, scoring formula and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, to_sorted_tuples
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
)
from thermotide.llm import queries
from thermotide.llm.quality import drop_low_quality, fit_quality_model, with_quality
from thermotide.llm.text_statistics import FEATURE_NAMES, statistics
from thermotide.operators import joins

LABELS_SCHEMA = "doc_id long, quality int"

HIGH_QUALITY_TEXTS = [
    generate_text(seed, 40 + 9 * seed).capitalize() + "." for seed in range(40)
]
# Synthetic low-quality text.
LOW_QUALITY_TEXTS = [
    generate_text(seed, 60).upper().replace(" ", "!! ") for seed in range(10)
]
LOW_QUALITY_TEXTS += [
    generate_text(seed, 60).replace(" ", " ### ") for seed in range(10)
]
LABEL_ROWS = list(
    enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))
)


@pytest.fixture
def documents(spark):
    return create_df(
        spark,
        enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS),
        DOCUMENTS_SCHEMA,
    ).repartition(3)


def test_meets_minimum_recall_on_held_out_labels(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(large_dir, "labels")
    }
    rows = queries.quality_scores(spark, large_dir).collect()
    assert len(rows) == len(read_input_rows(large_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.97)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


@pytest.mark.parametrize(
    "limit", [10**6, -1], ids=["labels broadcast", "labels shuffled"]
)
def test_scores_match_reference_formula(spark, documents, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    features = statistics(
        pa.array(
            [
                text or ""
                for text in HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS
            ]
        )
    )
    positives = features[: len(HIGH_QUALITY_TEXTS)]
    negatives = features[len(HIGH_QUALITY_TEXTS) : len(LABEL_ROWS)]
    pooled = sum(
        np.cov(samples.T, bias=True) * len(samples)
        for samples in (positives, negatives)
    ) / len(LABEL_ROWS)
    diagonal = np.diag(features[: len(LABEL_ROWS)].var(axis=0).clip(0.01))

    def log_joint(samples: np.ndarray) -> np.ndarray:
        covariance = (
            0.1 * (0.6 * np.cov(samples.T, bias=True) + 0.4 * pooled) + 0.9 * diagonal
        )
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    labels = create_df(
        spark,
        [*LABEL_ROWS, LABEL_ROWS[0], (None, 1), (60, None), (61, 7), (999, 0)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(documents, labels, poolings=[0.4], shrinkages=[0.9])
    scores = [
        score for _, _, score, _ in to_sorted_tuples(with_quality(documents, model))
    ]
    expected = np.exp(
        log_joint(positives) - np.logaddexp(log_joint(positives), log_joint(negatives))
    )
    assert scores == pytest.approx(expected, rel=1e-6, abs=1e-300)


def test_cross_validation_selects_best_shrinkage_regardless_of_order(spark, medium_dir):
    documents_df = queries.read_table(spark, medium_dir, "documents")
    labels_df = queries.read_table(spark, medium_dir, "labels")

    def fit_inverse_factor(*shrinkages: float) -> np.ndarray:
        return (
            fit_quality_model(documents_df, labels_df, [0.3], shrinkages)
            .classes[1]
            .inverse_factor
        )

    # With full shrinkage the classes share a covariance, and a linear boundary can't enclose high-quality texts.
    assert fit_inverse_factor(1.0, 0.03) == pytest.approx(fit_inverse_factor(0.03))
    assert fit_inverse_factor(0.03, 1.0) == pytest.approx(fit_inverse_factor(0.03))


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = queries.read_table(spark, small_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, input_dir)
            for input_dir in (small_dir, tmp_path)
        )
    )


def test_text_statistics_match_hand_computed_values():
    features = dict(
        zip(FEATURE_NAMES, statistics(pa.array(["other", "Go go go go,\n4 $.", ""]))[1])
    )
    assert np.expm1(
        [features.pop("words"), features.pop("word_length")]
    ) == pytest.approx([6, 2])
    char_feature_names = (
        "upper_case digits sentence_marks clause_marks symbols line_ends".split()
    )
    expected = dict.fromkeys(char_feature_names, 1 / 17) | {
        "short_words": 5 / 6,
        "distinct_words": 5 / 6,
        "commonest_word": 1 / 6,
        "stuttered_words": 1 / 6,
        "repeated_pairs": 0,
    }
    assert {
        name: np.sin(value) ** 2 for name, value in features.items()
    } == pytest.approx(expected)


def test_filter_preserves_high_quality_rows_and_scores_full_text(spark, documents):
    model = fit_quality_model(documents, create_df(spark, LABEL_ROWS, LABELS_SCHEMA))
    rows = [
        (1, HIGH_QUALITY_TEXTS[9]),
        (1, HIGH_QUALITY_TEXTS[9]),
        (None, HIGH_QUALITY_TEXTS[8]),
        (2, HIGH_QUALITY_TEXTS[9] + " ### x" * 50_000),
    ]
    df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumn("score", F.lit("mine"))
    assert to_sorted_tuples(drop_low_quality(df, model)) == to_sorted_tuples(
        (*row, "mine") for row in rows[:3]
    )
    assert with_quality(df, model).dtypes[2:] == [
        ("score", "double"),
        ("predicted", "int"),
    ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), (LABEL_ROWS[:2], 0.75), (LABEL_ROWS[-2:], 0.25)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, documents, marks, score
):
    model = fit_quality_model(documents, create_df(spark, marks, LABELS_SCHEMA))
    assert {
        round(row.score, 9) for row in with_quality(documents, model).collect()
    } == {score}


def test_empty_input_returns_no_scores(spark):
    empty_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert (
        with_quality(
            empty_df,
            fit_quality_model(empty_df, create_df(spark, LABEL_ROWS, LABELS_SCHEMA)),
        ).count()
        == 0
    )
