"""Helpers for processing size-limited Arrow batches with NumPy and converting memory layouts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thermotide.functions.vectorised import limit_arrow_batch_size

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Intermediate arrays are tens of times larger than the input text.
MAX_SLICE_BYTES = 1024**2

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(
    batches: Iterable[Batch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Batch]:
    """Apply :func:`split_batch` to every batch in a task and yield the slices."""
    for batch in batches:
        yield from split_batch(batch, max_bytes)
    # Python workers are reused, so release Arrow's pooled memory to make it available to later tasks.
    pa.default_memory_pool().release_unused()


def split_batch(batch: Batch, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[Batch]:
    """Recursively halve a batch until each slice fits in ``max_bytes`` or has only one row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. It must return one result per row."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in slices(batches, max_bytes):
            yield func(batch_slice)

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, result_type)(column)


class _PickleByValue:
    """Pickles an object together with its class, which executors may not have installed."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _StreamingPickle(_PickleByValue):
    """Passes arrays as out-of-band buffers, which the outer pickler writes directly to its file."""

    def __reduce__(self) -> tuple:
        buffers: list[pickle.PickleBuffer] = []
        payload = cloudpickle.dumps(
            self.value, protocol=5, buffer_callback=buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (payload,)


def broadcast_large(spark: SparkSession, model: Any) -> Broadcast:
    """Like :func:`broadcast`, but without a second copy of the model's arrays in memory."""
    return spark.sparkContext.broadcast(_StreamingPickle(model))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous UTF-8 byte buffer and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`to_utf8_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words of a batch of texts; ``codes`` index ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    parent_indices = lengths_to_parent_indices(
        pc.list_value_length(token_lists).to_numpy()
    )[is_word]
    words = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    word_counts = np.bincount(parent_indices, minlength=len(texts))
    return EncodedWords(words.dictionary, words.indices.to_numpy(), word_counts)
