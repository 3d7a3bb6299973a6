"""Incrementally repair a mart after staged rows have changed, without a full rebuild.

A changed row affects its own fact and subsequent means and differences, across gaps of any length,
but no earlier facts. Each affected entity is therefore recomputed from the decade of its earliest
change onwards, and only the decade partitions whose facts differ are rewritten.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import Dataset
from thermotide.functions.periods import (
    CATCH_ALL_BUCKET,
    DECADE_BUCKETS,
    FIRST_YEAR,
    LAST_YEAR,
    decade,
    year_bucket,
    year_of,
)
from thermotide.operators.changes import Delta
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.plans.marts import MART_SPECS
from thermotide.sources.tables import Table

log = logging.getLogger(__name__)

_YEAR_UPPER_BOUND = LAST_YEAR + 1


@dataclass(frozen=True)
class RepairScope:
    """The range of each affected entity's series that a repair must recompute.

    Attributes:
        entities: Each affected ``entity`` and the decade of its earliest change, ``first_changed``.
        first_decade: The earliest of those decades. Out-of-range years are first clamped to
            between ``FIRST_YEAR`` and ``LAST_YEAR + 1``.
    """

    dataset: Dataset
    entities: DataFrame
    first_decade: int

    @classmethod
    def of(cls, delta: Delta) -> RepairScope:
        """Build the repair scope for a non-empty delta."""
        year = F.least(
            F.greatest(year_of(delta.dataset), F.lit(FIRST_YEAR)),
            F.lit(_YEAR_UPPER_BOUND),
        )
        first_changes = delta.rows.groupBy("entity").agg(
            F.min(decade(year)).alias("first_changed")
        )
        first_year = min(max(delta.first_year, FIRST_YEAR), _YEAR_UPPER_BOUND)
        return cls(
            delta.dataset,
            materialise_lookup(first_changes),
            first_year - first_year % 10,
        )

    @property
    def buckets(self) -> list[int]:
        """The buckets in which any fact may change. The catch-all holds the latest years too."""
        return [
            CATCH_ALL_BUCKET,
            *(bucket for bucket in DECADE_BUCKETS if bucket >= self.first_decade),
        ]

    def all_values(self, staged: DataFrame) -> DataFrame:
        """Return the input values for all facts of the affected entities.

        Rows are reduced before the join, so that any shuffle moves only one row per fact.
        """
        values = MART_SPECS[self.dataset].kept_rows(staged)
        return lookup_join(values, self.entities, ["entity"], "left_semi")

    def values_since(self, staging: Table, carried: Table) -> DataFrame:
        """Return :meth:`all_values` from ``first_decade`` onwards, plus earlier carried values."""
        prior_buckets = sorted(
            bucket for bucket in carried.partitions() if bucket < self.first_decade
        )
        prior_values = lookup_join(
            carried.read(prior_buckets[-1:]), self.entities, ["entity"], "left_semi"
        )
        return self.all_values(staging.read(self.buckets)).unionByName(
            prior_values.drop("through")
        )

    def reached_facts(self, facts: DataFrame) -> DataFrame:
        return self._filter_facts(facts, "left_semi")

    def other_facts(self, facts: DataFrame) -> DataFrame:
        return self._filter_facts(facts, "left_anti")

    def _filter_facts(self, facts: DataFrame, how: str) -> DataFrame:
        bucket = year_bucket(F.col("year"))
        in_scope = (bucket >= F.col("first_changed")) | (bucket == CATCH_ALL_BUCKET)
        return lookup_join(facts, self.entities, ["entity"], how, in_scope)


def repair_mart(mart: Table, values: DataFrame, reach: RepairScope) -> list[int]:
    """Recompute a mart's in-scope facts from ``values`` and return the rewritten buckets."""
    recomputed = materialise(
        reach.reached_facts(MART_SPECS[reach.dataset].derive(values))
    )
    changed_buckets = find_changed_buckets(
        reach.reached_facts(mart.read(reach.buckets)), recomputed
    )
    if changed_buckets:
        unaffected = reach.other_facts(mart.read(changed_buckets))
        replacements = recomputed.filter(
            year_bucket(F.col("year")).isin(changed_buckets)
        )
        mart.replace_partitions(unaffected.unionByName(replacements), changed_buckets)
    log.info("%s: rewrote buckets %s", mart.name, changed_buckets)
    return changed_buckets


def find_changed_buckets(old: DataFrame, new: DataFrame) -> list[int]:
    """Return the buckets (at most 26) in which two multisets of facts differ.

    Buckets are compared by the sum of their 64-bit row hashes to avoid shuffling the rows.
    """

    def hash_rows(facts: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(*old.columns).cast("decimal(20, 0)")
        return facts.select(year_bucket(F.col("year")), row_hash * sign).toDF(
            "bucket", "hash"
        )

    hash_diffs = (
        hash_rows(old, -1).union(hash_rows(new, 1)).groupBy("bucket").agg(F.sum("hash"))
    )
    return sorted(
        bucket for bucket, hash_diff in hash_diffs.collect() if hash_diff != 0
    )
