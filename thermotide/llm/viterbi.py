"""Vectorised Viterbi segmentation of batches of words.

Words of equal length are processed as a batch, one character position at a time. The hashes of all
substrings ending at that position are looked up in the sorted piece keys, and a vectorised argmax
selects each word's backpointer.

A unigram model scores an arc by its piece's log probability. BPE scores are merge priorities, so
summing them is meaningless. However, the BPE segmentation is the only one in which no merge would
cross the boundary between adjacent pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A BPE arc therefore scores 0 if it can follow the previous piece and negative
infinity otherwise, and the same recurrence yields exactly the pieces that merging would.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from thermotide.llm.batches import (
    decode_code_points,
    lengths_to_offsets,
    to_utf8_buffer,
)
from thermotide.llm.piece_model import HASH_BASE, PieceModel

# Characters per batch, and the number of slots in the piece-pair compatibility cache (a prime).
_LATTICE_CELLS = 2**17
_PAIR_CACHE_SIZE = 1_048_573


class Segmenter:
    """Segments words into the pieces of a given model."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def segment(self, words: pa.Array) -> pa.Array:
        """Return the piece ids of each UTF-8 word, with byte fallback for unknown characters."""
        data, byte_offsets = to_utf8_buffer(words)
        is_char_start = (data & 0xC0) != 0x80
        byte_to_char_offset = lengths_to_offsets(is_char_start)
        offsets = byte_to_char_offset[byte_offsets]
        code_points = decode_code_points(data)
        lengths = np.diff(offsets)

        piece_ending_at = np.empty(len(code_points), np.int32)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            batch_size = max(_LATTICE_CELLS // length, 1)
            for batch_start in range(0, len(starts), batch_size):
                char_indices = (
                    np.arange(length)[:, None]
                    + starts[batch_start : batch_start + batch_size]
                )
                piece_ending_at[char_indices] = self._best_paths(
                    code_points[char_indices]
                )

        pieces = piece_ending_at[byte_to_char_offset[1:] - 1]
        is_unknown = pieces == self.model.unknown_id
        should_emit = is_unknown | (is_char_start & (pieces >= 0))
        ids = np.where(is_unknown, self.model.byte_ids[data], pieces)[should_emit]
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(should_emit)[byte_offsets], ids
        )

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each position of each word's best path, or -1 if none.

        The input and output both have one row per character position and one column per word.
        """
        length, n_words = code_points.shape
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self.model.unknown_id, np.int32)
        backpointer = np.zeros((length + 1, n_words), np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(end - self.model.longest, 0), end)
            hashes[starts] = hashes[starts] * np.uint64(HASH_BASE) + (
                code_points[end - 1] + 1
            )
            pieces = self.model.probe(hashes[starts])
            pieces[-1, pieces[-1] < 0] = self.model.unknown_id
            path_scores = best_scores[starts] + self._arc_scores(
                last_piece[starts], pieces
            )
            best_arcs = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_arcs, word_indices],
                pieces[best_arcs, word_indices],
            )
            backpointer[end] = starts.start + best_arcs

        path = np.full((length, n_words), -1, np.int32)
        ends = np.full(n_words, length)
        while len(word_indices):
            path[ends - 1, word_indices] = last_piece[ends, word_indices]
            ends = backpointer[ends, word_indices]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return path

    def _arc_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        is_valid = pieces >= 0
        if self.model.merges is None:
            return np.where(is_valid, self.model.scores[pieces], -np.inf)
        is_valid[is_valid.copy()] = self._may_follow(
            prev_pieces[is_valid], pieces[is_valid]
        )
        return np.where(is_valid, 0.0, -np.inf)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoise :meth:`_stay_apart`. Each cache entry is a pair key with the result as its low bit."""
        vocab_size = len(self.model.scores)
        pair_keys = left.astype(np.int64) * vocab_size + right
        entries = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        is_cache_miss = (entries >> 1) != pair_keys
        if is_cache_miss.any():
            distinct_keys, inverse_indices = np.unique(
                pair_keys[is_cache_miss], return_inverse=True
            )
            new_entries = 2 * distinct_keys + self._stay_apart(
                *np.divmod(distinct_keys, vocab_size)
            )
            self._verdicts[distinct_keys % _PAIR_CACHE_SIZE] = new_entries
            entries[is_cache_miss] = new_entries[inverse_indices]
        return (entries & 1) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of adjacent pieces and check that no cross-boundary merge takes priority."""
        model, merges = self.model, self.model.merges
        is_compatible = np.ones(len(left), bool)
        active = np.flatnonzero(
            (left != model.unknown_id) & (right != model.unknown_id)
        )
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_index = (left[active], left_step[active])
            right_index = (right[active], right_step[active])
            left_score = merges.scores[left_index]
            right_score = merges.scores[right_index]
            last = merges.lasts[left_index]
            first = merges.firsts[right_index]
            boundary_piece = model.probe(
                model.keys[last] * model.shifts[first] + model.keys[first]
            )
            boundary_score = np.where(
                boundary_piece >= 0, model.scores[boundary_piece], -np.inf
            )
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[active[is_merged]] = False
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_compatible
