"""Exact corpus word counts, split into a bounded head on the driver and a distributed tail.

Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is added to each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.functions.vectorised import limit_arrow_batch_size
from thermotide.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    mix64,
    slices,
    split_words,
    to_utf8_buffer,
)

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""

# Larger slices produce fewer duplicate words across the partial counts.
SLICE_BYTES = 4 * 1024**2

# Longer words stay in the tail, so that the head's size is bounded in bytes as well.
_HEAD_WORD_BYTES = 64
_ENDING_BYTES = 3
_LEVELS_PER_DOUBLING = 8
_COUNT_MERGE_THRESHOLD = 8


@dataclass(frozen=True)
class WordCounts:
    """Word counts: the most frequent in ``head``, by descending count, and the rest in ``tail``.

    Both have the columns ``word``, ``ending`` (suffix hash bucket) and ``count``. ``ending_mass``
    is the sum of ``count + 1`` per bucket.
    """

    head: pa.Table
    tail: DataFrame
    ending_mass: np.ndarray
    tokens: int
    distinct: int


def tokenise(texts: pa.Array) -> EncodedWords:
    """Split each text into dictionary-encoded tokens and append the end token."""
    words = split_words(pc.ascii_lower(texts))
    codes = np.insert(
        words.codes, lengths_to_offsets(words.per_text)[1:], len(words.distinct)
    )
    dictionary = pa.concat_arrays(
        [words.distinct.cast(pa.string()), pa.array([END_TOKEN])]
    )
    return EncodedWords(dictionary, codes, words.per_text + 1)


def hash_endings(words: pa.Array, endings: int) -> np.ndarray:
    """Hash the last few bytes of each word into one of ``endings`` buckets."""
    data, offsets = to_utf8_buffer(words)
    packed = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        in_bounds = np.diff(offsets) >= i
        packed[in_bounds] = (packed[in_bounds] << np.uint64(8)) | data[
            offsets[1:][in_bounds] - i
        ]
    return (mix64(packed) % np.uint64(endings)).astype(np.int32)


def count_words(texts: DataFrame, max_head_words: int, endings: int) -> WordCounts:
    """Count the tokens in column ``text``, collecting at most ``max_head_words`` to the driver."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        merged = pa.concat_tables(tables).group_by("word", use_threads=False)
        merged = merged.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        ending = pa.array(hash_endings(merged["word"].combine_chunks(), endings))
        return (
            merged.select(["word", "count"])
            .append_column("ending", ending)
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slices(batches, SLICE_BYTES):
            words = tokenise(batch["text"])
            buffer.append(
                pa.table({"word": words.distinct, "count": np.bincount(words.codes)})
            )
            if len(buffer) == _COUNT_MERGE_THRESHOLD:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    limit_arrow_batch_size(texts.sparkSession)
    partial = texts.select("text").mapInArrow(
        count_partition, "word string, count long, ending int"
    )
    counts = partial.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    level_col = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    level_col = F.when(F.octet_length("word") <= _HEAD_WORD_BYTES, level_col).otherwise(
        -1
    )
    counts = materialise(counts.withColumn("level", level_col))

    ending_mass = np.zeros(endings, np.int64)
    words_per_level = {}
    marginals = counts.groupingSets([["ending"], ["level"]], "ending", "level")
    for ending, level, n_words, n_tokens in marginals.agg(
        F.count("*"), F.sum("count")
    ).collect():
        if level is None:
            ending_mass[ending] = n_words + n_tokens
        else:
            words_per_level[level] = n_words
    in_head = F.col("level") > _find_cutoff_level(words_per_level, max_head_words)
    head = counts.filter(in_head).drop("level").toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    n_distinct = sum(words_per_level.values())
    tail = counts.filter(~in_head).drop("level")
    return WordCounts(
        head, tail, ending_mass, int(ending_mass.sum()) - n_distinct, n_distinct
    )


def _find_cutoff_level(words_per_level: dict[int, int], capacity: int) -> int:
    for level in sorted(words_per_level, reverse=True):
        capacity -= words_per_level[level]
        if capacity < 0:
            return level
    return -1
