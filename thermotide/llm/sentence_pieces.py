"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle.

Texts are split at byte boundaries that no piece can span, which for most models means between words.
Each task segments only the distinct words and keeps the results in a size-limited cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.functions.vectorised import limit_arrow_batch_size
from thermotide.llm.batches import (
    apply_in_batches,
    broadcast,
    to_binary_array,
    lengths_to_offsets,
    slices,
    to_utf8_buffer,
)
from thermotide.llm.columns import text_or_empty, expand_struct
from thermotide.llm.piece_model import SPACE_MARK, PieceModel
from thermotide.llm.viterbi import Segmenter

_SLICE_BYTES = 4 * 1024**2
_CACHE_BYTES = 16 * 1024**2

# Matches the surrogates that errors="surrogateescape" produces for invalid UTF-8 bytes.
_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    df: DataFrame, model: PieceModel, text: str = "text", with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching SentencePiece's encoding of the full text.

    ``with_decoded`` also decodes the ids in the same pass and adds the result as ``decoded``. It
    equals the input text, except that SentencePiece treats its space marker (U+2581) as a space.

    Null or empty text yields no tokens. Rows are encoded independently, and existing columns with
    the output names are replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    broadcast_model = broadcast(df.sparkSession, model)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(broadcast_model.value)
        for texts in slices(batches, _SLICE_BYTES):
            ids = encoder.encode(texts)
            fields = {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            }
            if with_decoded:
                fields["decoded"] = _decode(ids, broadcast_model.value)
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return expand_struct(df, F.arrow_udf(encode_batches, schema)(text_or_empty(text)))


def decode(df: DataFrame, model: PieceModel, token_ids: str = "token_ids") -> DataFrame:
    """Decode token ids to text, adding or replacing the ``decoded`` column.

    A null list is treated as empty, and control ids produce no text. Null or out-of-vocabulary ids
    decode as the unknown piece. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_model = broadcast(df.sparkSession, model)
    ids = F.coalesce(F.col(token_ids).cast("array<long>"), F.array())
    decoded = apply_in_batches(
        lambda batch: _decode(batch, broadcast_model.value), ids, "string"
    )
    return df.withColumn("decoded", decoded)


class _Encoder:
    """Per-task batch encoder that caches the token ids of each word."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._segmenter = Segmenter(model)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._model.adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_boundary[1:-1] = ~self._model.joinable_bytes.ravel()[byte_pairs]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        text_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return pa.ListArray.from_arrays(pa.array(text_offsets, pa.int32()), ids.values)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._segmenter.segment(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def _decode(token_ids: pa.Array, model: PieceModel) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = to_utf8_buffer(model.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
    ]
    if model.adds_space:
        # Strip the prefix space added by encoding. It never comes from a byte or unknown piece.
        has_prefix = np.diff(offsets) > 0
        starts = offsets[:-1][has_prefix]
        first_ids = ids[np.searchsorted(piece_offsets, starts, side="right") - 1]
        is_regular_piece = ~np.isin(
            first_ids, [model.unknown_id, model.byte_ids[ord(" ")]]
        )
        has_prefix[has_prefix.copy()] = is_regular_piece & (data[starts] == ord(" "))
        data = np.delete(data, offsets[:-1][has_prefix])
        offsets = offsets - lengths_to_offsets(has_prefix)
    text_bytes = to_binary_array(data, offsets)
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (raw.decode(errors="surrogateescape") for raw in text_bytes.to_pylist())
        sanitised = [
            _SURROGATE_ESCAPE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            for text in texts
        ]
        return pa.array(sanitised, pa.string())
