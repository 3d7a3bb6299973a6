"""Change feed operations: deduplicate updates, upsert them, and split a feed into batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise_with_metrics
from thermotide.datasets import Dataset
from thermotide.functions.periods import year_bucket, year_of
from thermotide.operators.joins import (
    broadcast_if_small,
    estimate_lookup_bytes,
    lookup_join,
)
from thermotide.operators.selection import max_row_per_group

# For each key, the update with the greatest values here wins, regardless of arrival order.
PRECEDENCE_COLUMNS = ("published_at", "update_id")


@dataclass(frozen=True)
class Delta:
    """Materialised rows to be written to a table, with statistics on their range and size.

    Attributes:
        rows: The incoming rows, each with the dataset's complete key.
        buckets: The decade buckets that they fall into; empty if there are no rows.
        first_year: The earliest year; None if there are no rows.
        key_bytes: The measured size of the keys, used to decide whether to broadcast them.
    """

    rows: DataFrame
    dataset: Dataset
    buckets: list[int]
    first_year: int | None
    key_bytes: int

    @classmethod
    def of(cls, df: DataFrame, dataset: Dataset) -> Delta:
        df, metrics = materialise_with_metrics(
            df,
            buckets=F.collect_set(year_bucket(year_of(dataset))),
            first_year=F.min(year_of(dataset)),
            key_bytes=estimate_lookup_bytes(dataset.key),
        )
        return cls(df, dataset, **metrics)

    @property
    def is_empty(self) -> bool:
        return not self.buckets

    def touched(self, target: DataFrame) -> DataFrame:
        """Return the ``target`` rows whose key is in this delta."""
        return self._filter(target, "left_semi")

    def untouched(self, target: DataFrame) -> DataFrame:
        """Return the ``target`` rows whose key is not in this delta."""
        return self._filter(target, "left_anti")

    def _filter(self, target: DataFrame, how: str) -> DataFrame:
        """Join on entity and year, with time as an additional join condition.

        Shuffling by the full key would scatter each year's readings across all files. The files
        would compress poorly, and later jobs could not pre-aggregate by year before shuffling.
        """
        time = F.col(self.dataset.time)
        year = year_of(self.dataset).alias("_year")
        times_by_year = self.rows.groupBy("entity", year).agg(
            F.collect_set(time).alias("_times")
        )
        lookup = broadcast_if_small(times_by_year, self.key_bytes)
        time_matches = time.isNull() | F.array_contains("_times", time)
        joined = lookup_join(
            target.select("*", year), lookup, ["entity", "_year"], how, time_matches
        )
        return joined.drop("_year")


def has_complete_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true for rows with no null key column."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def deduplicate_updates(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest-precedence update for each key, dropping those with incomplete keys."""
    return max_row_per_group(
        updates.filter(has_complete_key(keys)), keys, PRECEDENCE_COLUMNS
    )


def merge_updates(target: DataFrame, updates: Delta) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows of a key unless one of them is newer.

    Both sides have the ``PRECEDENCE_COLUMNS``, which are null in rows that were never updated.
    Merging is commutative and idempotent, so late and replayed updates are safe.
    """
    was_updated = F.col("update_id").isNotNull()
    unchanged = updates.untouched(target.filter(~was_updated))
    candidates = target.filter(was_updated).unionByName(updates.rows)
    return unchanged.unionByName(
        max_row_per_group(candidates, updates.dataset.key, PRECEDENCE_COLUMNS)
    )


def split_by_arrival_time(updates: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split a feed into at most ``count`` equal ``received_at`` intervals, earliest first."""
    if count < 1:
        raise ValueError(f"A feed can't be cut into {count} batches.")
    received = F.col("received_at")
    bounds = updates.agg(F.unix_micros(F.min(received)), F.unix_micros(F.max(received)))
    first, last = bounds.first()
    if first is None:
        return
    interval = (last - first) // count + 1
    for start in range(first, last + 1, interval):
        end = min(start + interval - 1, last)
        yield updates.filter(
            received.between(_timestamp_literal(start), _timestamp_literal(end))
        )


def _timestamp_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))
