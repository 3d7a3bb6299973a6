"""Soft domain membership from a naive Bayes classifier over hashed words, all in Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.columns import (
    let,
    array_literal,
    text_or_empty,
    total,
    sample_training_rows,
    expand_struct,
)


@dataclass(frozen=True)
class DomainModel:
    """Per-domain log priors, based on word counts, and log likelihoods for each hash bucket."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    log_likelihoods: tuple[tuple[float, ...], ...]
    buckets: int


def fit_domain_model(
    labelled_df: DataFrame,
    domains: Iterable[str],
    label: str = "domain",
    text: str = "text",
    num_buckets: int = 4096,
    sample_rows: int = 20_000,
) -> DomainModel:
    """Fit a naive Bayes classifier on about ``sample_rows`` rows labelled with one of ``domains``.

    Rows with other or null labels are ignored. Domains with no training words are omitted from the
    model. Only one count per domain and bucket is collected to the driver.
    """
    examples = labelled_df.select(F.col(label).cast("string"), text).toDF(
        "domain", "text"
    )
    examples = sample_training_rows(
        examples.filter(F.col("domain").isin(*domains)), sample_rows
    )
    words = examples.select("domain", F.explode(_words("text")).alias("word"))
    bucket_counts = words.groupBy(
        "domain", _hash_bucket(F.col("word"), num_buckets)
    ).count()

    counts: dict[str, list[int]] = {}
    for domain, bucket, count in sorted(bucket_counts.collect()):
        counts.setdefault(domain, [0] * num_buckets)[bucket] = count
    domain_sizes = [sum(row) for row in counts.values()]
    log_likelihoods = tuple(
        tuple(round(math.log((count + 1) / (size + num_buckets)), 4) for count in row)
        for row, size in zip(counts.values(), domain_sizes)
    )
    log_priors = tuple(math.log(size / sum(domain_sizes)) for size in domain_sizes)
    return DomainModel(tuple(counts), log_priors, log_likelihoods, num_buckets)


def with_posteriors(
    documents: DataFrame, model: DomainModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` (word count) and ``posteriors`` (one probability per model domain).

    Words are not independent, so the log likelihood is divided by the square root of the word
    count. This keeps mixed and ambiguous texts spread across several domains. Null or blank texts
    get the priors. Existing columns with either name are replaced.
    """

    def log_joint(
        bucket_ids: Column, log_prior: float, log_likelihoods: Iterable[float]
    ) -> Column:
        lookup_table = array_literal(log_likelihoods)
        log_likelihood = F.aggregate(
            bucket_ids, F.lit(0.0), lambda acc, bucket: acc + lookup_table[bucket]
        )
        return log_prior + log_likelihood / F.sqrt(
            F.greatest(F.size(bucket_ids), F.lit(1))
        )

    def compute_posteriors(bucket_ids: Column) -> Column:
        domain_params = zip(model.log_priors, model.log_likelihoods)
        scores = F.array(
            *(log_joint(bucket_ids, *params) for params in domain_params)
        ).cast("array<double>")
        return F.struct(
            F.size(bucket_ids).cast("long").alias("n_tokens"),
            let(scores, _softmax).alias("posteriors"),
        )

    bucket_ids = F.transform(
        _words(text), lambda word: _hash_bucket(word, model.buckets)
    )
    return expand_struct(documents, let(bucket_ids, compute_posteriors))


def _words(text: str) -> Column:
    return F.regexp_extract_all(text_or_empty(text), F.lit(r"\S+"), 0)


def _hash_bucket(word: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(word), F.lit(num_buckets))


def _softmax(scores: Column) -> Column:
    exp_scores = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    return let(
        exp_scores,
        lambda values: F.transform(values, lambda value: value / total(values)),
    )
