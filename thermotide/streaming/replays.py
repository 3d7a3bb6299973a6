"""Deduplicate streaming updates, regardless of how often or how late they are replayed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    updates: DataFrame, keys: Sequence[str] = ("update_id",)
) -> DataFrame:
    """Keep the first row for each value of ``keys``, tracking seen keys in the state store.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a key to the same task. Deduplicating
    within each Arrow batch first limits the skew caused by heavily replayed keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select(list(keys)).to_pandas().duplicated()
            yield batch.filter(pa.array(~is_duplicate))

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        list(keys)
    )
