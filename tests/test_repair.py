"""Test that a repair looks up values for affected entities without sorting readings by entity."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import assert_same_rows, create_df, get_physical_plan, spark_settings
from thermotide.datasets import SEA_LEVEL
from thermotide.operators import joins
from thermotide.operators.changes import Delta
from thermotide.plans.repair import RepairScope

YEARS = range(2000, 2010)
YEAR_ENDS = [("A", year, 12.0) for year in YEARS]


@pytest.fixture
def staged(spark, warehouse):
    rows = [
        (entity, entity, date(year, month, 1), None, None, float(month))
        for entity in "AB"
        for year in YEARS
        for month in range(1, 13)
    ]
    return warehouse.store("readings", create_df(spark, rows, SEA_LEVEL.schema))


def get_first_entity_values(staged_df):
    return RepairScope.of(
        Delta.of(staged_df.filter("entity = 'A'"), SEA_LEVEL)
    ).all_values(staged_df)


def test_small_entity_set_is_broadcast_regardless_of_changed_row_count(
    staged, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    values_df = get_first_entity_values(staged)
    assert "BroadcastHashJoin" in get_physical_plan(values_df)
    assert_same_rows(values_df, YEAR_ENDS)


def test_large_entity_set_is_joined_after_annual_aggregation(staged, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with spark_settings(
        staged.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        values_df = get_first_entity_values(staged)
        assert (
            "partial_max" in get_physical_plan(values_df).partition("SortMergeJoin")[2]
        )
        assert_same_rows(values_df, YEAR_ENDS)
