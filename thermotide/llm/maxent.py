"""Numerical routines for a hashed maximum-entropy language model (Mikolov et al., 2011).

The model predicts a token's *unit*: the word itself for the most frequent words, otherwise its
suffix. Units are grouped into classes by frequency, and the softmax is factored (Goodman, 2001):

    P(word | history) = P(class | history) * P(unit | class, history) * P(word | unit)

In both softmaxes, the logits are the unigram log probabilities plus one hashed weight row per
context feature. With all-zero weights, the model reduces to an add-one smoothed unigram model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermotide.llm.batches import EncodedWords, lengths_to_offsets, mix64
from thermotide.llm.word_counts import WordCounts, hash_endings

# Context features as (token representation, lags): two bigrams, a trigram and a skip-gram.
FEATURES = (("unit", (1,)), ("word", (1,)), ("word", (1, 2)), ("unit", (2,)))

BATCH_TOKENS = 1024

# Logits are clipped to this magnitude so their exponentials stay within float32 range.
_LOGIT_LIMIT = 60.0

# Pseudo-count added to each row's update count to damp its first gradient steps.
_PRIOR_USES = 16.0

# Row access is random, so align the table to minimise the cache lines each row spans.
_ALIGNMENT_BYTES = 128


class SoftmaxEvents(NamedTuple):
    """Softmax events, two per token: predicting its class (node 0), then its unit in that class.

    ``rows`` holds the weight row index for each feature and event.
    """

    nodes: np.ndarray
    outcomes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words with their counts and units, the suffix units, and unigram logits."""

    words: pa.Array
    counts: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: WordCounts, num_classes: int) -> Vocabulary:
        """Build ``num_classes`` classes of ``num_classes`` units, with one unseen word per unit."""
        num_suffixes = len(counts.ending_mass)
        head_counts = counts.head["count"].to_numpy()
        units = counts.head["ending"].to_numpy().copy()
        top_word_ids = np.arange(min(num_classes**2 - num_suffixes, len(units)))
        unit_counts = np.ones(num_classes**2)
        unit_counts[:num_suffixes] += counts.ending_mass
        np.subtract.at(unit_counts, units[top_word_ids], head_counts[top_word_ids] + 1)
        units[top_word_ids] = num_suffixes + top_word_ids
        unit_counts[units[top_word_ids]] += head_counts[top_word_ids] + 1

        sort_order = np.argsort(-unit_counts, kind="stable")
        ranks = np.argsort(sort_order)
        counts_by_class = unit_counts[sort_order].reshape(num_classes, num_classes)
        node_counts = np.vstack([counts_by_class.sum(axis=1), counts_by_class])
        log_priors = np.log(
            node_counts / node_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        words = counts.head["word"].combine_chunks()
        return cls(words, head_counts, ranks[units], ranks[:num_suffixes], log_priors)

    @property
    def classes(self) -> int:
        return self.log_shares.shape[1]

    def places(self, tokens: EncodedWords) -> np.ndarray:
        """Return the vocabulary index of each distinct token, or -1 if it is out of vocabulary."""
        # Arrow rehashes the value set on every call, so use the smaller side as the value set.
        codes = pc.index_in(self.words, tokens.distinct).fill_null(-1).to_numpy()
        vocab_indices = np.full(len(tokens.distinct), -1, np.int32)
        vocab_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return vocab_indices

    def events(
        self, tokens: EncodedWords, vocab_indices: np.ndarray, table_rows: int
    ) -> Iterator[SoftmaxEvents]:
        """Yield batches of softmax events in token order."""
        units = self.ending_units[hash_endings(tokens.distinct, len(self.ending_units))]
        units[vocab_indices >= 0] = self.word_units[vocab_indices[vocab_indices >= 0]]
        word_ids = np.where(vocab_indices >= 0, vocab_indices, len(self.words) + units)
        token_ids = {"unit": units[tokens.codes], "word": word_ids[tokens.codes]}
        starts = lengths_to_offsets(tokens.per_text)[:-1]
        contexts = np.stack(
            [_hash_context(token_ids[kind], lags, starts) for kind, lags in FEATURES]
        )
        contexts = _fast_divmod(contexts, np.uint32(table_rows - self.classes))[1].view(
            np.int32
        )
        contexts += np.arange(len(FEATURES), dtype=np.int32)[:, None] * table_rows
        all_classes, all_members = _fast_divmod(token_ids["unit"], self.classes)

        for batch_start in range(0, len(tokens.codes), BATCH_TOKENS):
            batch = slice(batch_start, batch_start + BATCH_TOKENS)
            classes = all_classes[batch]
            members = all_members[batch]
            # Use intp, since NumPy would cast any other index dtype on every access.
            nodes = np.concatenate([np.zeros_like(classes), classes + 1], dtype=np.intp)
            rows = np.concatenate([contexts[:, batch]] * 2, axis=1, dtype=np.intp)
            rows += nodes
            yield SoftmaxEvents(nodes, np.concatenate([classes, members]), rows)


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """A faster ``np.divmod``: NumPy vectorises division by a scalar, but not the remainder."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _hash_context(
    values: np.ndarray, lags: tuple[int, ...], starts: np.ndarray
) -> np.ndarray:
    """Hash the values at the given lags for each token, padding with 0 before a text's start."""
    key = np.zeros(len(values), np.uint64)
    lagged = values.astype(np.uint32) + np.uint32(1)
    for lag in range(1, max(lags) + 1):
        lagged = np.roll(lagged, 1)
        lagged[starts] = 0
        if lag in lags:
            key = (key << np.uint64(32)) | lagged
    return mix64(key).astype(np.uint32)


@dataclass(frozen=True)
class Weights:
    """The hashed weight table for all features, with the update count of each row."""

    values: np.ndarray
    uses: np.ndarray

    @classmethod
    def zeros(cls, table_rows: int, num_classes: int) -> Weights:
        num_rows = len(FEATURES) * table_rows
        buffer = np.zeros(num_rows * num_classes + _ALIGNMENT_BYTES, np.float32)
        offset = -buffer.ctypes.data % _ALIGNMENT_BYTES // buffer.itemsize
        return cls(
            buffer[offset : offset + num_rows * num_classes].reshape(
                num_rows, num_classes
            ),
            np.zeros(num_rows),
        )

    @property
    def table_rows(self) -> int:
        return len(self.values) // len(FEATURES)

    def copy(self) -> Weights:
        parts = [(slice(None), self.values, self.uses)]
        return Weights._of_parts(self.table_rows, self.values.shape[1], parts)

    def __reduce__(self) -> tuple:
        """Pickle only the updated rows, as zero-copy contiguous slices. All other rows are zero."""
        boundaries = np.flatnonzero(np.diff(self.uses > 0, prepend=False, append=False))
        row_slices = [
            slice(start, end) for start, end in boundaries.reshape(-1, 2).tolist()
        ]
        parts = [(rows, self.values[rows], self.uses[rows]) for rows in row_slices]
        return Weights._of_parts, (self.table_rows, self.values.shape[1], parts)

    @classmethod
    def _of_parts(
        cls, table_rows: int, num_classes: int, parts: Iterable[tuple]
    ) -> Weights:
        weights = cls.zeros(table_rows, num_classes)
        for rows, values, update_counts in parts:
            weights.values[rows], weights.uses[rows] = values, update_counts
        return weights

    def log_gains(self, events: SoftmaxEvents, log_priors: np.ndarray) -> np.ndarray:
        """Return each token's log-likelihood ratio between this model and the unigram model."""
        exp_logits, normalisers = _exp_logits(self._read(events), events, log_priors)
        target_scores = exp_logits[np.arange(len(exp_logits)), events.outcomes]
        log_ratios = (
            np.log(target_scores)
            - np.log(normalisers)
            - log_priors[events.nodes, events.outcomes]
        )
        return log_ratios.reshape(2, -1).sum(axis=0)

    def learn(
        self, events: SoftmaxEvents, log_priors: np.ndarray, learning_rate: float
    ) -> None:
        """Take one gradient descent step on the batch's log loss, updating only the rows it reads.

        A row's step size decays with the square root of its update count. It is also damped by the
        row's count within the batch, since duplicate updates would otherwise add up and overshoot.
        """
        feature_weights = list(self._read(events))
        errors, normalisers = _exp_logits(feature_weights, events, log_priors)
        errors[np.arange(len(errors)), events.outcomes] -= normalisers

        prev_counts = self.uses.take(events.rows)
        np.add.at(self.uses, events.rows.ravel(), 1.0)
        batch_counts = (self.uses.take(events.rows) - prev_counts).astype(np.float32)
        damping = (
            np.sqrt(prev_counts.astype(np.float32) + _PRIOR_USES) / learning_rate
            + batch_counts
        )
        for rows, current, steps, counts in zip(
            events.rows, feature_weights, -1 / (damping * normalisers), batch_counts
        ):
            _scatter_add(
                self.values, rows, current, np.einsum("ij,i->ij", errors, steps), counts
            )

    def _read(self, events: SoftmaxEvents) -> Iterator[np.ndarray]:
        return (self.values.take(rows, axis=0) for rows in events.rows)


def _exp_logits(
    feature_weights: Iterable[np.ndarray], events: SoftmaxEvents, log_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's exponentiated logits and their sum, the softmax normaliser."""
    logits = log_priors.take(events.nodes, axis=0)
    for weights in feature_weights:
        logits += weights
    exp_logits = np.exp(
        np.clip(logits, -_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
    )
    return exp_logits, np.einsum("ij->i", exp_logits)


def _scatter_add(
    table: np.ndarray,
    rows: np.ndarray,
    current: np.ndarray,
    updates: np.ndarray,
    counts: np.ndarray,
) -> None:
    """A faster ``np.add.at(table, rows, updates)``, given the rows' ``current`` values.

    ``counts`` gives the number of occurrences of each index in ``rows``. One update per distinct
    row is applied as a whole-row write. Only the remaining updates are scatter-added, as pairs of
    floats viewed as complex64, since adding a pair costs no more than adding a single element.
    """
    (duplicate_indices,), last_writers = (counts > 1).nonzero(), np.empty(
        len(table), np.int16
    )
    duplicate_rows = rows.take(duplicate_indices)
    last_writers.put(duplicate_rows, duplicate_indices)
    overwritten = duplicate_indices[
        last_writers.take(duplicate_rows) != duplicate_indices
    ]
    row_dtype = np.dtype((np.void, table.strides[0]))
    current += updates
    table.view(row_dtype).put(rows, current.view(row_dtype))

    pairs = updates.take(overwritten, axis=0).view(np.complex64)
    flat_indices = (rows[overwritten] * pairs.shape[1])[:, None] + np.arange(
        pairs.shape[1]
    )
    np.add.at(table.view(np.complex64).ravel(), flat_indices.ravel(), pairs.ravel())
