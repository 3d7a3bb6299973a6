"""Predefined queries that apply each text operator to a full input table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.llm import (
    domains,
    jaccard_join,
    language_model,
    main_text,
    mixing,
    quality,
    sentence_pieces,
    top_k_search,
    url_filter,
)
from thermotide.llm.columns import text_or_empty
from thermotide.llm.piece_model import load_piece_model
from thermotide.sources.in_memory import create_local_df

PIECE_MODEL = "piece_bpe_32k.model"

# Target fraction of tokens per language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies it."""
    pages = read_table(spark, sf_dir, "pages")
    weights = main_text.fit_weights(main_text.label_by_markup(pages))
    return main_text.with_main_text(pages, weights).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model trained on six of seven folds."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=7)
    )
    model = language_model.train_language_model(documents.filter(~F.col("held_out")))
    return language_model.score_texts(documents, model, keep=["doc_id", "held_out"])


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    vectors = top_k_search.quantise(read_table(spark, sf_dir, "embeddings"))
    queries = vectors.filter(F.col("id") % 50 == 0)
    matches = top_k_search.search(top_k_search.build_index(vectors), queries, k=5)
    return matches.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = url_filter.with_verdicts(read_table(spark, sf_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, flagging lossless round trips."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    documents = read_table(spark, sf_dir, "documents")
    is_lossless = (F.col("decoded") == text_or_empty("text")).alias("round_trip")
    encoded_df = sentence_pieces.encode(documents, model, with_decoded=True)
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "decoded", is_lossless)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two thirds of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out)
    scored_df = quality.with_quality(
        documents, quality.fit_quality_model(documents, labels)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and match count (5-word shingle Jaccard >= 0.8)."""
    return jaccard_join.similarity_classes(read_table(spark, sf_dir, "documents"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that the token mix matches ``LANGUAGE_WEIGHTS``."""
    documents = read_table(spark, sf_dir, "documents")
    model = domains.fit_domain_model(documents, LANGUAGE_WEIGHTS, label="lang")
    memberships = domains.with_posteriors(documents, model)
    memberships = materialise(
        memberships.select("doc_id", "source", "n_tokens", "posteriors")
    )
    mixture = mixing.fit_mixture(
        memberships, [LANGUAGE_WEIGHTS[name] for name in model.domains]
    )
    domain_names = F.lit(list(model.domains)).cast("array<string>")
    rates_df = mixing.with_sampling_rates(memberships, mixture, draw_by=["doc_id"])
    return rates_df.withColumn("domains", domain_names)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
