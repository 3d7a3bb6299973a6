"""Corpus preprocessing pipeline: quality filtering, deduplication, mixing and tokenisation.

Each stage takes a Spark session, the previous stage's output, and the input table directory,
which it may use for training data. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.llm import domains, jaccard_join, mixing, quality, sentence_pieces
from thermotide.llm.columns import stored, text_or_empty
from thermotide.llm.piece_model import load_piece_model
from thermotide.llm.queries import (
    LANGUAGE_WEIGHTS,
    PIECE_MODEL,
    read_table,
    resolve_tokenizer_path,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    training_df, labels_df = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.drop_low_quality(
        docs, quality.fit_quality_model(training_df, labels_df)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ID. Rows with a null ID are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample and upsample documents so each language's token share matches its weight.

    Languages are predicted from the text, so a document's own ``lang`` may be null or wrong.
    """
    training_df = read_table(spark, sf_dir, "documents")
    model = domains.fit_domain_model(training_df, LANGUAGE_WEIGHTS, label="lang")
    return mixing.mix_documents(docs, model, LANGUAGE_WEIGHTS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` decoding check."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL))
    encoded_df = sentence_pieces.encode(docs, model, with_decoded=True)
    is_lossless = F.col("decoded") == text_or_empty("text")
    return encoded_df.withColumn("round_trip", is_lossless).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
