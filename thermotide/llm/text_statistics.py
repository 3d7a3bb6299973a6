"""Language-agnostic text features, transformed to be approximately normally distributed."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermotide.llm.batches import (
    decode_code_points,
    lengths_to_parent_indices,
    split_words,
    to_utf8_buffer,
)

FEATURE_NAMES = (
    "words",
    "word_length",
    "upper_case",
    "digits",
    "sentence_marks",
    "clause_marks",
    "symbols",
    "line_ends",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_pairs",
)

_KINDS = _LETTER, _UPPER, _DIGIT, _SENTENCE, _CLAUSE, _SYMBOL, _LINE_END, _SPACE = (
    range(8)
)

# Common prose punctuation in Latin and East Asian scripts.
_SENTENCE_MARKS = ".?!…。？！"
_CLAUSE_MARKS = ",;:'\"()-–—‘’“”«»¿¡、，；："

_SHORT_WORD_LENGTH = 3


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute a feature matrix with one row per text and one column per ``FEATURE_NAMES`` entry.

    Counts are log-transformed, and ratios use the variance-stabilising arcsine square root
    transform. An empty text yields a row of zeros.
    """
    words = split_words(texts)
    text_indices = lengths_to_parent_indices(words.per_text)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]

    def average_over_words(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(words.per_text, 1)

    vocab_size = max(len(words.distinct), 1)
    word_keys = text_indices * vocab_size + words.codes
    distinct_keys, term_counts = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, distinct_keys // vocab_size, term_counts - 1)
    bigram_keys = np.sort(
        (word_keys[:-1] * vocab_size + words.codes[1:])[
            text_indices[:-1] == text_indices[1:]
        ]
    )

    ratios = [
        *_character_shares(texts).T[_UPPER:_SPACE],
        average_over_words(
            text_indices[(word_lengths > 1) & (word_lengths <= _SHORT_WORD_LENGTH)]
        ),
        average_over_words(distinct_keys // vocab_size),
        max_repeats / np.maximum(words.per_text, 1),
        average_over_words(text_indices[1:][word_keys[1:] == word_keys[:-1]]),
        average_over_words(
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // vocab_size**2
        ),
    ]
    counts = [words.per_text, average_over_words(text_indices, word_lengths)]
    return np.vstack([np.log1p(counts), np.arcsin(np.sqrt(ratios))]).T


def _character_shares(texts: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = decode_code_points(to_utf8_buffer(texts)[0])
    code_point_counts = np.bincount(code_points)
    distinct_points = np.flatnonzero(code_point_counts)
    char_classes = np.zeros(len(code_point_counts), np.uint8)
    char_classes[distinct_points] = [
        _classify_character(chr(point)) for point in distinct_points
    ]
    bin_indices = (
        lengths_to_parent_indices(lengths) * len(_KINDS) + char_classes[code_points]
    )
    counts = np.bincount(bin_indices, minlength=len(texts) * len(_KINDS)).reshape(
        len(texts), -1
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if character in _SENTENCE_MARKS:
        return _SENTENCE
    if character in _CLAUSE_MARKS:
        return _CLAUSE
    if character.isupper():
        return _UPPER
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)
