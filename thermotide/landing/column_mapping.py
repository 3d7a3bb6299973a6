"""Infer the column mapping of a landed file from its values, regardless of header names.

A naive Bayes classifier is trained on files with intact headers, using the proportion of a column's
values that have each trait as features. It scores every column against each role (a required column
or "extra"), and roles are then assigned greedily by descending likelihood.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import DATASETS, Dataset
from thermotide.functions.linear_algebra import array_sum
from thermotide.landing.column_traits import EXTRA_ROLE, extract_column_features
from thermotide.landing.parsing import select_by_dataset
from thermotide.sources.in_memory import create_local_df

# Proportions are discretised into bins: exactly 0, four equal-width intervals, and exactly 1.
NUM_BINS = 6

# Additive smoothing pseudocount, so that one unseen bin cannot zero out a role's likelihood.
SMOOTHING = 0.1

# A file with fewer recognised columns is treated as unrelated content, such as an error page.
MIN_RECOGNISED_COLUMNS = 2


def map_columns(files: DataFrame) -> DataFrame:
    """Map the columns of each file with records to the required columns their values best match.

    ``mapped_column`` is null for an extra column, and the mapping is one-to-one within a file.
    ``confidence`` is the model's probability for the assigned role. Files with ``header_intact``
    are also mapped: a mismatch there suggests mislabelled values. A dataset with no intact files
    has no training data, so its columns are returned unmapped with null confidence.
    """
    features = materialise(
        extract_column_features(files).withColumn("steps", F.transform("shares", _step))
    )
    scored = features.join(
        F.broadcast(fit_role_classifier(features)), "dataset", "left"
    ).withColumn("likelihoods", F.transform("weights", _likelihood))
    assigned_role = F.coalesce("claimed_role", F.lit(EXTRA_ROLE))

    def get_required_column(dataset: Dataset) -> Column:
        return F.get(F.lit(dataset.required_columns), assigned_role - 1)

    return scored.join(_assign_roles(scored), ["file_id", "position"], "left").select(
        "file_id",
        "dataset",
        (F.col("position") + 1).cast("long").alias("column_no"),
        "found_name",
        select_by_dataset(get_required_column).alias("mapped_column"),
        (F.get("likelihoods", assigned_role) / array_sum(F.col("likelihoods"))).alias(
            "confidence"
        ),
        F.col("role").isNotNull().alias("header_intact"),
    )


def fit_role_classifier(features: DataFrame) -> DataFrame:
    """Fit ``weights``, the log-likelihoods by role, feature and bin, returning one row per dataset.

    Counts are aggregated in Spark, so at most roles * features * bins rows are collected per dataset.
    """
    count_rows = (
        features.filter(F.col("role").isNotNull())
        .select("dataset", "role", F.posexplode("steps").alias("trait", "step"))
        .groupBy("dataset", "role", "trait", "step")
        .count()
        .collect()
    )
    model_rows = []
    for dataset in DATASETS:
        dataset_counts = [row[1:] for row in count_rows if row.dataset == dataset.name]
        if dataset_counts:
            role_idx, feature_idx, bin_idx, counts = np.array(dataset_counts).T
            smoothed_counts = np.full(
                (len(dataset.columns) + 1, feature_idx.max() + 1, NUM_BINS), SMOOTHING
            )
            smoothed_counts[role_idx, feature_idx, bin_idx] += counts
            model_rows.append(
                (
                    dataset.name,
                    np.log(
                        smoothed_counts / smoothed_counts.sum(axis=2, keepdims=True)
                    ).tolist(),
                )
            )
    schema = "dataset string, weights array<array<array<double>>>"
    return create_local_df(features.sparkSession, model_rows, schema)


def _step(share: Column) -> Column:
    return (
        F.when(share == 1, NUM_BINS - 1)
        .otherwise(F.ceil(share * (NUM_BINS - 2)))
        .cast("int")
    )


def _likelihood(weights_of_role: Column) -> Column:
    return F.exp(array_sum(F.zip_with(weights_of_role, "steps", F.get)))


def _assign_roles(scored: DataFrame) -> DataFrame:
    """Return each matched column's ``claimed_role``. Only roles more likely than "extra" qualify."""
    candidate = F.struct("likelihood", "position", "claimed_role")
    return (
        scored.select(
            "*", F.posexplode("likelihoods").alias("claimed_role", "likelihood")
        )
        .filter(F.col("likelihood") > F.get("likelihoods", EXTRA_ROLE))
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(candidate), asc=False).alias("claims"))
        .withColumn("granted", _match_greedily(F.col("claims")))
        .select(
            "file_id",
            F.inline(
                F.when(F.size("granted") >= MIN_RECOGNISED_COLUMNS, F.col("granted"))
            ),
        )
    )


def _match_greedily(candidates: Column) -> Column:
    """Accept each candidate in order if its column and role are both still unassigned."""

    def add_if_unassigned(matches: Column, candidate: Column) -> Column:
        column_assigned = F.array_contains(matches["position"], candidate["position"])
        role_assigned = F.array_contains(
            matches["claimed_role"], candidate["claimed_role"]
        )
        with_candidate = F.concat(matches, F.array(candidate))
        return F.when(column_assigned | role_assigned, matches).otherwise(
            with_candidate
        )

    return F.aggregate(candidates, F.slice(candidates, 1, 0), add_if_unassigned)
