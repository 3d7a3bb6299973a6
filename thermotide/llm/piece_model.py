"""Load a SentencePiece model into arrays for batched segmentation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# The base of the polynomial hash of a piece's code points, modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class MergeHistories:
    """The BPE merges that build each piece from its characters, indexed by piece id and step.

    ``scores`` holds the score of the next merge, or negative infinity after the final one.
    ``firsts`` and ``lasts`` hold the ids of the leftmost and rightmost pieces before that merge.
    """

    scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """Arrays indexed by piece id, plus ``sorted_keys``, the hashes of pieces reachable from text."""

    surfaces: pa.Array
    scores: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    sorted_keys: np.ndarray
    sorted_ids: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    longest: int
    joinable_bytes: np.ndarray
    adds_space: bool
    merges: MergeHistories | None

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning -1 where there is no match."""
        indices = np.searchsorted(self.sorted_keys[:-1], keys)
        return np.where(self.sorted_keys[indices] == keys, self.sorted_ids[indices], -1)


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a lossless unigram or BPE model: one with byte fallback and no text normalisation."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_cls = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normaliser = proto.normalizer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
        or normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or any(
            piece.type in (piece_cls.USER_DEFINED, piece_cls.UNUSED)
            for piece in proto.pieces
        )
    ):
        raise ValueError(
            f"{path} is not a lossless unigram or BPE model of plain pieces."
        )

    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in proto.pieces]
    piece_types = np.array([piece.type for piece in proto.pieces])
    scores = np.array([piece.score for piece in proto.pieces])
    piece_to_id = {
        texts[piece_id]: int(piece_id)
        for piece_id in np.flatnonzero(piece_types == piece_cls.NORMAL)
    }
    scores[trainer.unk_id] = (
        scores[piece_types == piece_cls.NORMAL].min() - _UNKNOWN_PENALTY
    )

    surfaces = [
        text.encode() if kind == piece_cls.NORMAL else b""
        for text, kind in zip(texts, piece_types)
    ]
    joinable_bytes = np.zeros((256, 256), bool)
    for pair in {pair for surface in surfaces for pair in pairwise(surface)}:
        joinable_bytes[pair] = True
    joinable_bytes[:, 0x80:0xC0] = True
    byte_ids = np.array(
        [texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()

    reachable_ids = list(piece_to_id.values())
    merges = None
    if trainer.model_type == trainer.BPE:
        reachable_ids, merges = _build_merge_histories(
            piece_to_id, scores.tolist(), trainer.unk_id
        )
    keys = np.array([_hash_piece(text) for text in texts], np.uint64)
    sorted_ids = np.array(reachable_ids, np.int32)[np.argsort(keys[reachable_ids])]
    return PieceModel(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=scores,
        keys=keys,
        shifts=np.uint64(HASH_BASE)
        ** np.array([len(text) for text in texts], np.uint64),
        sorted_keys=keys[sorted_ids],
        sorted_ids=sorted_ids,
        byte_ids=byte_ids,
        unknown_id=trainer.unk_id,
        longest=max(map(len, piece_to_id)),
        joinable_bytes=joinable_bytes,
        adds_space=normaliser.add_dummy_prefix,
        merges=merges,
    )


def _hash_piece(text: str) -> int:
    key = 0
    for character in text:
        key = (key * HASH_BASE + ord(character) + 1) % 2**64
    return key


def _build_merge_histories(
    piece_to_id: Mapping[str, int], scores: Sequence[float], unknown_id: int
) -> tuple[list[int], MergeHistories]:
    """Return reachable piece ids and merge histories, merging by highest score, then leftmost."""
    shape = (len(scores), max(map(len, piece_to_id)))
    boundary_ids = np.full((2, *shape), unknown_id, np.int32)
    histories = MergeHistories(np.full(shape, -np.inf, np.float32), *boundary_ids)
    piece_to_score = {text: scores[piece_id] for text, piece_id in piece_to_id.items()}
    reachable_ids = []
    for text, piece_id in piece_to_id.items():
        symbols = list(text)
        for step in range(len(text)):
            histories.firsts[piece_id, step] = piece_to_id.get(symbols[0], unknown_id)
            histories.lasts[piece_id, step] = piece_to_id.get(symbols[-1], unknown_id)
            pair_scores = [
                piece_to_score.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            merge_index = pair_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
            histories.scores[piece_id, step] = best_score
        if len(symbols) == 1:
            reachable_ids.append(piece_id)
    return reachable_ids, histories
