"""Tests that a delta matches only its keys and keeps each entity-year's unchanged rows in one partition."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, spark_settings
from thermotide.datasets import SEA_LEVEL
from thermotide.operators import joins
from thermotide.operators.changes import Delta

KEYS_SCHEMA = "entity string, day date"
DAYS = [date(year, month, 1) for year in (1999, 2000) for month in range(1, 13)]
STORED_KEYS = [
    (entity, day) for entity in ("A", "B", None) for day in (*DAYS, None)
] * 2
CHANGED_KEYS = [
    ("A", DAYS[0]),
    ("A", DAYS[0]),
    ("A", DAYS[5]),
    (None, DAYS[13]),
    ("B", None),
]


@pytest.fixture
def delta(spark):
    return Delta.of(
        create_df(spark, [*CHANGED_KEYS, ("C", DAYS[1])], KEYS_SCHEMA), SEA_LEVEL
    )


@pytest.mark.parametrize("limit", [-1, 10_000])
def test_matches_only_on_full_composite_key(spark, delta, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    stored_df = create_df(spark, STORED_KEYS, KEYS_SCHEMA)
    assert_same_rows(
        delta.touched(stored_df), [row for row in STORED_KEYS if row in CHANGED_KEYS]
    )
    assert_same_rows(
        delta.untouched(stored_df),
        [row for row in STORED_KEYS if row not in CHANGED_KEYS],
    )


def test_shuffle_join_keeps_each_entity_year_in_one_partition(
    spark, delta, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unchanged_df = delta.untouched(create_df(spark, STORED_KEYS, KEYS_SCHEMA))
        partition_assignments = (
            unchanged_df.select("entity", F.year("day"), F.spark_partition_id())
            .distinct()
            .collect()
        )
    assert len(partition_assignments) == len({row[:2] for row in partition_assignments})
