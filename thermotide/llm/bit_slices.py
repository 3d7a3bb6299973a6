"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

A bitmap stores one bit per row, packed into 64-bit words. An integer attribute is stored as an
array of bitmaps, called *slices*, ordered from least to most significant bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


@dataclass(frozen=True)
class Segment:
    """Vectors sorted by ``ids``, stored in ``slices[bit, dimension]`` as deltas from ``floors``."""

    ids: np.ndarray
    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Segment:
        order = np.argsort(ids, kind="stable")
        min_values = vectors.min(axis=0)
        deltas = (vectors[order] - min_values).view(np.uint64).T
        return cls(
            ids[order],
            min_values,
            np.stack([pack_bits(plane) for plane in _to_bit_planes(deltas)]),
        )

    def top(
        self, queries: np.ndarray, allowed_mask: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, row IDs and scores for each query's top ``k`` allowed rows."""
        sums = _weighted_sum(self.slices, queries)
        query_indices, row_indices = _select_top_k(sums, pack_bits(allowed_mask), k)

        # Use Python integers to avoid overflow: intermediate terms can far exceed the final score.
        bigint_queries = queries.astype(object)
        complement_correction = np.minimum(bigint_queries, 0).sum(axis=1) * (
            2 ** len(self.slices) - 1
        )
        scores = (bigint_queries @ self.floors.astype(object) + complement_correction)[
            query_indices
        ]
        bits = (
            sums[:, query_indices, row_indices // 64]
            >> (row_indices % 64).astype(np.uint64)
        ) & np.uint64(1)
        scores += np.array(
            [2**bit for bit in range(len(sums))], object
        ) @ bits.astype(object)
        limits = np.iinfo(np.int64)
        return (
            query_indices,
            self.ids[row_indices],
            np.clip(scores, limits.min, limits.max).astype(np.int64),
        )


def _to_bit_planes(values: np.ndarray) -> list[np.ndarray]:
    bit_width = max(int(values.max()).bit_length(), 1)
    return [(values & np.uint64(1 << bit)) != 0 for bit in range(bit_width)]


def _weighted_sum(slices: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute each row's inner product as ``[bit, query]`` slices, up to a per-query constant.

    Each set bit of a query component adds that dimension's slices, shifted by the bit position.
    Negative components add the complemented slices. Queries with fewer set bits are padded with an
    all-zero bitmap.
    """
    bit_width, num_dims, num_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((bit_width, 1, num_words), np.uint64)], axis=1
    )
    component_indices = np.arange(num_dims) + num_dims * (queries < 0)
    operand_indices = [
        np.sort(np.where(is_set, component_indices, 2 * num_dims), axis=1).T[
            : is_set.sum(axis=1).max()
        ]
        for is_set in _to_bit_planes(np.abs(queries).view(np.uint64))
    ]
    sums = []
    carries = [np.zeros((1, len(queries), num_words), np.uint64)]
    while carries or len(sums) < bit_width + len(operand_indices) - 1:
        bit = len(sums)
        shifts = range(max(bit - bit_width + 1, 0), min(bit + 1, len(operand_indices)))
        terms = [operands[bit - shift][operand_indices[shift]] for shift in shifts]
        sum_bitmap, carries = _carry_save_add(np.concatenate(terms + carries))
        sums.append(sum_bitmap)
    return np.stack(sums)


def _carry_save_add(terms: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of the same bit position, three at a time; return the sum bitmap and carries."""
    carries = []
    while len(terms) > 2:
        chunk_size = len(terms) // 3
        a, b, c = (terms[i * chunk_size : (i + 1) * chunk_size] for i in range(3))
        carry = a & b
        b ^= a
        carry |= np.bitwise_and(b, c, out=a)
        c ^= b
        carries.append(carry)
        terms = terms[2 * chunk_size :]
    if len(terms) == 2:
        carries.append(terms[:1] & terms[1:])
    return np.bitwise_xor.reduce(terms, axis=0), carries


def _select_top_k(
    sums: np.ndarray, allowed_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest sums per query.

    Scan from the most significant slice down, selecting or eliminating candidate rows. Remaining
    candidates have equal sums and fill any remaining slots in row order.
    """
    selected = np.zeros_like(allowed_mask)
    candidates = allowed_mask
    for bitmap in sums[::-1]:
        tentative = selected | (candidates & bitmap)
        within_k = (np.bitwise_count(tentative).sum(axis=1) <= k)[:, None]
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~bitmap, bitmap)
    top_k_mask = unpack_bits(selected)
    for query_mask, tie_mask in zip(top_k_mask, unpack_bits(candidates)):
        query_mask[np.flatnonzero(tie_mask)[: k - np.count_nonzero(query_mask)]] = True
    return np.divmod(np.flatnonzero(top_k_mask), top_k_mask.shape[1])
