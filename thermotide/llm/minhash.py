"""Compute word shingles, MinHash signatures and exact Jaccard similarities for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from thermotide.llm.batches import (
    split_batch,
    lengths_to_offsets,
    lengths_to_parent_indices,
    mix64,
    split_words,
)

# A tree path uses one byte per level, so it fits in a 64-bit integer.
LEVELS = 8

DIGEST_TYPE = "struct<plain: long, scrambled: long>"

# Number of shingles compared per matrix multiplication.
_SHINGLE_BLOCK_SIZE = 2048


class Shingles(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, concatenated into one array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def digests(self) -> pa.Array:
        """Return two XOR digests per shingle set: of its raw hashes and of their ``mix64`` values."""
        starts = lengths_to_offsets(self.sizes)[:-1]
        hash_variants = (self.hashes, mix64(self.hashes))
        xor_digests = [
            np.bitwise_xor.reduceat(hashes, starts).view(np.int64)
            for hashes in hash_variants
        ]
        return pa.StructArray.from_arrays(xor_digests, ["plain", "scrambled"])


def shingle(texts: pa.Array, width: int) -> Shingles:
    """Hash lower-cased shingles of ``width`` words. A shorter or empty text yields one shingle."""
    shingle_sets = [
        hashes for chunk in split_batch(texts) for hashes in _shingle_sets(chunk, width)
    ]
    return Shingles(
        np.concatenate(shingle_sets), np.array([len(hashes) for hashes in shingle_sets])
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    starts = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + width * lengths_to_parent_indices(
        words.per_text
    )
    padded[positions] = word_hashes[words.codes]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        shingle_hashes = mix64(
            shingle_hashes + padded[shift : shift + len(shingle_hashes)]
        )

    counts = np.maximum(words.per_text - width + 1, 1)
    return [
        _distinct(shingle_hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def compute_tree_paths(shingles: Shingles, num_trees: int) -> np.ndarray:
    """Pack a byte from each of ``LEVELS`` MinHash values per text and tree, root in the high byte."""
    values = shingles.hashes.astype(np.uint32) | np.uint32(1)
    seeds = mix64(np.arange(1, num_trees * LEVELS + 1, dtype=np.uint64))
    starts = lengths_to_offsets(shingles.sizes)[:-1]
    permuted = np.empty_like(values)
    signatures = np.empty((len(starts), len(seeds)), np.uint64)
    for column, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
        np.multiply(values, multiplier, out=permuted)
        signatures[:, column] = np.minimum.reduceat(permuted, starts)
    return mix64(signatures).astype(np.uint8).view(np.int64)


def jaccard_similarities(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return exact Jaccard similarities of the texts indexed by ``left`` to others in ``right``."""
    intersections = np.zeros((len(left), len(right)))
    for rows, columns in _shared_shingles(shingles):
        incidence = np.zeros((len(shingles.sizes), columns[-1] + 1), np.float32)
        incidence[rows, columns] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (
        shingles.sizes[left, None] + shingles.sizes[right] - intersections
    )


def _shared_shingles(shingles: Shingles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text, shingle) indices of shared shingles, in blocks of ``_SHINGLE_BLOCK_SIZE``."""
    text_indices = lengths_to_parent_indices(shingles.sizes).astype(np.int32)[
        np.argsort(shingles.hashes)
    ]
    is_duplicate = np.append(False, np.diff(np.sort(shingles.hashes)) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    text_indices = text_indices[is_shared]
    is_first = ~is_duplicate[is_shared]
    for start, end in pairwise(
        [*np.flatnonzero(is_first)[::_SHINGLE_BLOCK_SIZE], len(text_indices)]
    ):
        yield text_indices[start:end], np.cumsum(is_first[start:end]) - 1
