"""Join a large, possibly skewed table to a lookup table with one row per key.

A lookup is broadcast only after its size has been measured. Otherwise both sides are shuffled, in
a way that lets adaptive query execution (AQE) split a hot key across many tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise_with_metrics

# Maximum size of a lookup that is explicitly broadcast.
BROADCAST_BYTES = 64 * 1024**2

# Per-value overhead in a join's hash table, on top of the value's string length.
_OVERHEAD_BYTES = 32


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality of ``keys``, and on ``where`` if given.

    AQE splits a hot key only if both sides come straight from a shuffle and nothing downstream
    relies on the join's partitioning. A lookup that was just grouped by the same keys has no
    shuffle of its own, so a plain join would not be split. Null-safe equality partitions by
    different expressions than the grouping does, which meets both conditions.
    """
    aliases = {key: f"_lookup_{key}_{uuid.uuid4().hex[:8]}" for key in keys}
    keys_match = reduce(
        and_, (F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys)
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_lookup_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates the size of ``columns`` in a join's hash table."""
    text = F.concat_ws("", *(F.col(name).cast("string") for name in columns))
    return F.coalesce(
        F.sum(F.octet_length(text) + _OVERHEAD_BYTES * len(columns)), F.lit(0)
    )


def disable_broadcast(lookup: DataFrame) -> DataFrame:
    """Keep Spark from broadcasting a large lookup just because its files compress well."""
    return lookup.hint("merge")


def broadcast_if_small(lookup: DataFrame, measured_bytes: int) -> DataFrame:
    """Broadcast ``lookup`` to avoid a shuffle if :func:`estimate_lookup_bytes` found it small."""
    return (
        F.broadcast(lookup)
        if measured_bytes <= BROADCAST_BYTES
        else disable_broadcast(lookup)
    )


def materialise_lookup(lookup: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join and broadcast it if within ``BROADCAST_BYTES``."""
    lookup, metrics = materialise_with_metrics(
        lookup, size=estimate_lookup_bytes(lookup.columns)
    )
    return broadcast_if_small(lookup, metrics["size"])
