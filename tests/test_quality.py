"""Test quality gate thresholds, failure handling, and reports on extracts that fail to load."""

from __future__ import annotations

from datetime import date

import pytest

from tests.helpers import (
    assert_same_table,
    run_reference_sql,
    create_df,
    to_sorted_tuples,
    write_tables,
)
from thermotide.datasets import ANOMALY, SEA_LEVEL, TEMPERATURE
from thermotide.quality import gate, queries

VALID_ROW = ("A", "nan", 2000, 1.0)


@pytest.mark.parametrize(
    ("faulty", "count", "failing"),
    [
        (("A", "A", 2100, 10.5), 1, []),
        (("A", "A", 2100, 10.0), 2, ["year"]),
        (("nan", "A", 2000, float("nan")), 5, []),
        (("nan", "A", 2000, float("nan")), 6, ["entity", ANOMALY]),
    ],
)
def test_thresholds_are_inclusive(spark, faulty, count, failing):
    staged_df = create_df(
        spark, [faulty] * count + [VALID_ROW] * (100 - count), TEMPERATURE.schema
    )
    report = gate.check_staging(staged_df, TEMPERATURE).collect()
    assert [row.column_name for row in report if not row.passed] == failing


def test_only_passing_datasets_have_their_marts_rebuilt(spark, warehouse):
    def run_gated_build(value: float):
        reading = ("A", "A", date(2000, 1, 1), None, None, value)
        staged_dfs = {
            TEMPERATURE: create_df(
                spark, [("A", "A", 2000, value)], TEMPERATURE.schema
            ),
            SEA_LEVEL: create_df(spark, [reading], SEA_LEVEL.schema),
        }
        return gate.build_passing_marts(warehouse, staged_dfs)

    assert run_gated_build(1.0).filter("passed").count() == 10
    assert to_sorted_tuples(
        run_gated_build(50.0).filter("NOT passed").select("column_name")
    ) == [(ANOMALY,)]
    assert to_sorted_tuples(warehouse.mart(TEMPERATURE).read()) == [
        (2000, "A", 1.0, 1.0)
    ]
    assert to_sorted_tuples(warehouse.mart(SEA_LEVEL).read()) == [
        (2000, "A", 50.0, None)
    ]


@pytest.mark.parametrize(
    "report", [queries.coercion_loss_report, queries.release_revisions]
)
def test_extract_reports_handle_malformed_years_and_dates(spark, tmp_path, report):
    # Synthetic values, deliberately malformed for this test.
    years = ["1987.5", "inf", "soon", "soon", "later", "2000"]
    days = ["2020-02-30", "15/04/1880", "NA", "2000-1-1"]
    tables = {
        "stg_temperature": [VALID_ROW],
        "temperature_extract": [("A", None, year, "2") for year in years],
        "sea_level_extract": [("A", None, day, "b", "a", "1") for day in days],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_same_table(
        report(spark, data_dir).toArrow(), run_reference_sql(report.__name__, data_dir)
    )
