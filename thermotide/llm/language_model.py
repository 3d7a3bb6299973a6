"""Train the maximum-entropy language model on a whole corpus, and score texts with it.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Texts are partitioned into
rounds and shards. In each round, every shard runs gradient descent from the stored weights. Spark
averages the updates per block and stores the result, so no weights are collected to the driver.
Partitioning is based on a row hash, so retries and the input layout do not affect the model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.llm.batches import (
    apply_in_batches,
    broadcast_large,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slices,
)
from thermotide.llm.columns import text_or_empty, expand_struct
from thermotide.llm.maxent import FEATURES, Vocabulary, Weights
from thermotide.llm.stored_weights import CHANGES_SCHEMA, StoredWeights
from thermotide.llm.word_counts import SLICE_BYTES, WordCounts, count_words, tokenise

# Target tokens per shard, subject to the bounds on the number of shards per round.
SHARD_TOKENS = 4_000_000
FEWEST_SHARDS, MOST_SHARDS = 4, 16_384

# Training tokens per weight row, and the minimum number of rows, for each feature.
TOKENS_PER_ROW = 32
MIN_TABLE_ROWS = 2**15

# Number of weight rows per block when averaging updates.
_BLOCK_ROWS = 512

_HEAD_SCORES_SCHEMA = (
    "n_tokens long, log_counts double, gain double, tail array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The exact counts of the training tokens, and the model that was fitted to them."""

    counts: WordCounts
    vocabulary: Vocabulary
    stored: StoredWeights

    @cached_property
    def weights(self) -> Weights:
        """The full weight table, loaded on the driver for inspection. Not required for scoring."""
        return self.stored.portable(self.counts.tail.sparkSession).load()


def train_language_model(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    classes: int = 32,
    table_rows: int | None = None,
    head_words: int = 2**18,
    rounds: int = 3,
    learning_rate: float = 1.0,
    max_table_bytes: int = 2**27,
) -> LanguageModel:
    """Train the model for one epoch over all tokens.

    Unless ``table_rows`` (per feature) is set, it scales with the token count until the weights
    reach ``max_table_bytes``. Each training task works on a copy of the weights, and ``head_words``
    words are broadcast. Null text is treated as empty, and duplicate rows each count. The key may
    be null and is only used for partitioning. Empty input gives a uniform distribution.
    """
    max_rows = (
        _max_rows_for_bytes(max_table_bytes, classes)
        if table_rows is None
        else table_rows
    )
    if classes % 2 or not 0 < classes < max_rows:
        raise ValueError("classes must be even, positive and less than table_rows.")
    spark = documents.sparkSession
    texts = documents.select(
        F.xxhash64(key, text).alias("lot"), text_or_empty(text).alias("text")
    )
    counts = count_words(texts, head_words, endings=classes**2 // 2)
    if table_rows is None:
        table_rows = min(max(counts.tokens // TOKENS_PER_ROW, MIN_TABLE_ROWS), max_rows)
    vocabulary = Vocabulary.of(counts, classes)
    weights = StoredWeights(table_rows, classes)

    for round_index in range(rounds):
        num_shards = math.ceil(counts.tokens / rounds / SHARD_TOKENS)
        num_shards = min(max(num_shards, FEWEST_SHARDS), MOST_SHARDS)
        shard_id = F.pmod(F.xxhash64("lot"), F.lit(num_shards)).cast("int")
        sharded = texts.filter(
            F.pmod("lot", F.lit(rounds)) == round_index
        ).repartitionById(num_shards, shard_id)
        model_broadcast = broadcast_large(spark, (vocabulary, weights.portable(spark)))
        updates = _train_shards(
            sharded.sortWithinPartitions("lot"), model_broadcast, learning_rate
        )
        with _shuffle_cleanup(spark):
            mean_updates = updates.groupBy("block").applyInArrow(
                _average_updates, CHANGES_SCHEMA
            )
            weights = weights.changed_by(mean_updates, num_shards)
        model_broadcast.destroy()
    return LanguageModel(counts, vocabulary, weights)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return each row's ``keep`` columns plus the following, replacing any with the same name:

    - ``n_tokens``, the token count including the end token, and ``n_known``, the in-vocabulary count;
    - ``train_tokens``, the number of tokens in training;
    - ``base_score``, the text's log10 probability under the add-one unigram model;
    - ``score``, its log10 probability under the maximum-entropy model.

    Null text is treated as empty and has only the end token. Duplicate rows are each scored. Head
    words are looked up within the task; only tail words are joined to their counts.
    """
    spark = documents.sparkSession
    model_broadcast = broadcast_large(
        spark, (model.vocabulary, model.stored.portable(spark))
    )

    def score_head(texts: pa.Array) -> pa.Array:
        vocabulary, stored_weights = model_broadcast.value
        return _score_head(texts, vocabulary, stored_weights.load())

    head_scores = apply_in_batches(
        score_head, F.col("text"), _HEAD_SCORES_SCHEMA, SLICE_BYTES
    )
    df = documents.select(
        F.struct(*keep).alias("kept"), text_or_empty(text).alias("text")
    )
    df = expand_struct(df, head_scores).drop("text")
    df = materialise(df.withColumn("row", F.monotonically_increasing_id()))

    tail_words = df.select("row", F.explode("tail").alias("word")).join(
        model.counts.tail, "word"
    )
    tail_scores = tail_words.groupBy("row").agg(
        F.count("*").alias("tail_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("tail_counts"),
    )
    num_tokens = F.col("n_tokens")
    smoothed_total = model.counts.tokens + model.counts.distinct
    log_counts = F.col("log_counts") + F.zeroifnull("tail_counts")
    num_oov_buckets = model.vocabulary.classes**2
    scores = F.struct(
        num_tokens,
        (F.col("head_known") + F.zeroifnull("tail_known")).alias("n_known"),
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        (log_counts - num_tokens * math.log10(smoothed_total + 1)).alias("base_score"),
        (
            log_counts
            - num_tokens * math.log10(smoothed_total + num_oov_buckets)
            + F.col("gain")
        ).alias("score"),
    )
    df = df.withColumn("head_known", num_tokens - F.size("tail")).drop("tail")
    scored = df.join(tail_scores, "row", "left").select("kept", scores.alias("scores"))
    score_names = scored.schema["scores"].dataType.names
    passthrough_cols = [
        F.col("kept")[name].alias(name)
        for name in keep
        if name.lower() not in score_names
    ]
    return scored.select(*passthrough_cols, "scores.*")


def _max_rows_for_bytes(table_bytes: int, classes: int) -> int:
    """Return the number of float32 weight rows per feature that fit in ``table_bytes``."""
    return table_bytes // (len(FEATURES) * max(classes, 1) * 4)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make queries built in this context delete their shuffle files on completion, to save disk."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key, "false")
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


def _train_shards(
    shards: DataFrame, model_broadcast: Broadcast, learning_rate: float
) -> DataFrame:
    """Train on each partition and return its usage counts and weight deltas per block."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, stored_weights = model_broadcast.value
        # Load through a copy so the table is freed with the task, not retained by an idle worker.
        initial = replace(stored_weights).load()
        weights = initial.copy()
        for batch in slices(batches, SLICE_BYTES):
            tokens = tokenise(batch["text"])
            for events in vocabulary.events(
                tokens, vocabulary.places(tokens), weights.table_rows
            ):
                weights.learn(events, vocabulary.log_shares, learning_rate)
        for block in range(0, len(initial.uses), _BLOCK_ROWS):
            rows = slice(block, block + _BLOCK_ROWS)
            usage_counts = weights.uses[rows] - initial.uses[rows]
            if usage_counts.any():
                yield _build_update_batch(
                    block, usage_counts, weights.values[rows] - initial.values[rows]
                )

    return shards.mapInArrow(train_partition, CHANGES_SCHEMA)


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average one block's deltas across shards, weighting each row by the shard's usage count."""
    total_usage = weighted_sum = 0.0
    for batch in slices(batches):
        for update in batch.to_pylist():
            usage_counts = np.frombuffer(update["uses"], np.float32).astype(np.float64)[
                :, None
            ]
            delta = np.frombuffer(update["change"], np.float16).reshape(
                len(usage_counts), -1
            )
            total_usage = total_usage + usage_counts
            weighted_sum = weighted_sum + usage_counts * delta
    yield _build_update_batch(
        update["block"], total_usage, weighted_sum / np.maximum(total_usage, 1)
    )


def _build_update_batch(
    block: int, usage_counts: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "uses": [usage_counts.astype(np.float32).tobytes()],
            "change": [delta.astype(np.float16).tobytes()],
        }
    )


def _score_head(texts: pa.Array, vocabulary: Vocabulary, weights: Weights) -> pa.Array:
    """Return each text's partial scores and the tail words whose counts still need a join."""
    tokens = tokenise(texts)
    vocab_indices = vocabulary.places(tokens)
    text_indices = lengths_to_parent_indices(tokens.per_text)
    batches = vocabulary.events(tokens, vocab_indices, weights.table_rows)
    gains = np.concatenate(
        [weights.log_gains(events, vocabulary.log_shares) for events in batches]
    )
    log_counts = np.zeros(len(vocab_indices))
    log_counts[vocab_indices >= 0] = np.log10(
        vocabulary.counts[vocab_indices[vocab_indices >= 0]] + 1
    )
    is_tail = (vocab_indices < 0)[tokens.codes]
    tail_offsets = pa.array(
        lengths_to_offsets(np.bincount(text_indices[is_tail], minlength=len(texts))),
        pa.int32(),
    )
    fields = {
        "n_tokens": tokens.per_text,
        "log_counts": np.bincount(text_indices, log_counts[tokens.codes]),
        "gain": np.bincount(text_indices, gains) / math.log(10),
        "tail": pa.ListArray.from_arrays(
            tail_offsets, tokens.distinct.take(tokens.codes[is_tail])
        ),
    }
    return pa.record_batch(fields).to_struct_array()
