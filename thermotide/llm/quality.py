"""Classify text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad texts are each modelled as a Gaussian over text statistics. Spark aggregates the
moments of all labelled texts, so fitting collects only a few small matrices regardless of corpus
size. Covariance shrinkage is tuned by cross-validation on the same labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.llm.batches import apply_in_batches
from thermotide.llm.columns import text_or_empty, expand_struct
from thermotide.llm.text_statistics import FEATURE_NAMES, statistics
from thermotide.operators import joins

# Hyperparameter grid for cross-validation, ordered so that ties favour stronger regularisation.
POOLINGS = (0.9, 0.6, 0.3, 0.1, 0.0)
SHRINKAGES = (0.3, 0.1, 0.03, 0.01)
FOLDS = 5

# Variance floor, so that a feature that is constant in training cannot dominate predictions.
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional density, with its covariance's inverse Cholesky factor precomputed."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of a good text, and the (bad, good) class densities if both exist."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    poolings: Sequence[float] = POOLINGS,
    shrinkages: Sequence[float] = SHRINKAGES,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on every document that ``labels`` marks as 0 (bad) or 1 (good).

    Each class covariance is shrunk towards the pooled covariance by a value from ``poolings``, then
    towards the diagonal of overall variances by a value from ``shrinkages``. A grid search selects
    the pair with the lowest squared error over ``FOLDS`` folds. Duplicate texts are assigned to the
    same fold to prevent leakage.

    Null keys and other label values are ignored. Labels are deduplicated but documents are not, and
    a document with both labels counts towards both classes. Unless both classes are present, the
    model always predicts the smoothed proportion of good texts, which is 0.5 with no labels.
    """
    param_grid = list(product(poolings, shrinkages))
    if not param_grid or not all(
        0 <= pooling <= 1 and 0 < shrinkage <= 1 for pooling, shrinkage in param_grid
    ):
        raise ValueError(
            "poolings must be in [0, 1] and shrinkages in (0, 1], and neither empty."
        )
    labels_df = labels.select(key_col, label_col).toDF("id", "label")
    texts_df = documents.select(key_col, text_or_empty(text_col)).toDF("id", "text")
    examples_df = materialise(_build_training_examples(texts_df, labels_df))
    moments = _moments_by_fold(examples_df)
    errors = _validation_errors(examples_df, moments, param_grid)
    # Round so that floating-point summation order across tasks cannot affect tie-breaking.
    return _fit_from_moments(moments.sum(axis=0), *param_grid[errors.round(6).argmin()])


def with_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted`` (1 if score >= 0.5).

    Rows are scored independently, and null text is treated as empty. Existing columns with either
    name are replaced.
    """
    scored_df = expand_struct(
        documents, F.struct(_score(model, text_col).alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that :func:`with_quality` predicts to be good, leaving columns unchanged."""
    return documents.filter(_score(model, text_col) >= 0.5)


def _score(model: QualityModel, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(statistics(texts)))

    return apply_in_batches(score_batch, text_or_empty(text_col), "double")


def _build_training_examples(texts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the feature vector (``point``), ``label`` and ``fold`` of each labelled text."""
    labels_df = labels_df.filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    ).distinct()
    labels_df, metrics = materialise_with_metrics(
        labels_df, size=joins.estimate_lookup_bytes(labels_df.columns)
    )
    labels_df = joins.broadcast_if_small(labels_df, metrics["size"])
    # If the labels can be broadcast, join first to extract features only for labelled texts.
    # Otherwise extract first, so the join shuffles feature vectors instead of raw text.
    if metrics["size"] <= joins.BROADCAST_BYTES:
        examples_df = _extract_features(joins.lookup_join(texts_df, labels_df, ["id"]))
    else:
        examples_df = joins.lookup_join(_extract_features(texts_df), labels_df, ["id"])
    fold = F.pmod(F.xxhash64("point"), F.lit(FOLDS)).alias("fold")
    return examples_df.select("point", F.col("label").cast("int"), fold)


def _extract_features(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``point``, a feature vector of text statistics."""
    features = apply_in_batches(
        lambda texts: _to_list_array(statistics(texts)), F.col("text"), "array<double>"
    )
    return expand_struct(df, F.struct(features.alias("point"))).drop("text")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    rows = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
    return rows.cast(pa.list_(pa.float64()))


def _moments_by_fold(examples_df: DataFrame) -> np.ndarray:
    """Sum feature outer products by fold and label. Prepending a 1 also yields counts and sums."""
    width = len(FEATURE_NAMES) + 1
    terms_df = examples_df.withColumn("point", F.array_prepend("point", 1.0))
    terms_df = terms_df.select("*", F.posexplode("point").alias("row", "value"))
    products = [F.sum(F.col("value") * F.col("point")[i]) for i in range(width)]
    moments = np.zeros((FOLDS, 2, width, width))
    for fold, label, row, *sums in (
        terms_df.groupBy("fold", "label", "row").agg(*products).collect()
    ):
        moments[fold, label, row] = sums
    return moments


def _validation_errors(
    examples_df: DataFrame,
    moments: np.ndarray,
    param_grid: Sequence[tuple[float, float]],
) -> np.ndarray:
    """Return the out-of-fold sum of squared errors for each hyperparameter pair."""
    train_moments_by_fold = (
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    )
    models = [
        [_fit_from_moments(train, *params) for params in param_grid]
        for train in train_moments_by_fold
    ]

    def compute_squared_errors(batch: pa.Array) -> pa.Array:
        features = batch.field("point").flatten().to_numpy().reshape(len(batch), -1)
        labels, folds = (batch.field(name).to_numpy() for name in ("label", "fold"))
        scores = np.empty((len(batch), len(param_grid)))
        for fold, candidates in enumerate(models):
            held_out = features[folds == fold]
            scores[folds == fold] = np.stack(
                [model.probabilities(held_out) for model in candidates], 1
            )
        return _to_list_array(np.square(scores - labels[:, None]))

    errors_df = examples_df.select(
        apply_in_batches(compute_squared_errors, F.struct("*"), "array<double>").alias(
            "error"
        )
    )
    sums = (F.zeroifnull(F.sum(F.col("error")[i])) for i in range(len(param_grid)))
    return np.array(errors_df.agg(*sums).first())


def _fit_from_moments(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    overall_variances = np.diag(_mean_and_covariance(moments.sum(axis=0))[1])
    diagonal_cov = np.diag(np.maximum(overall_variances, _MIN_VARIANCE))
    shrunk_covs = [
        (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
        + shrinkage * diagonal_cov
        for class_cov in covariances
    ]
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, shrunk_covs)))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalised = moments / moments[0, 0]
    mean = normalised[0, 1:]
    return mean, normalised[1:, 1:] - np.outer(mean, mean)
