"""Tests for cleansing and its output tables, with a hand-written case for every verdict."""

from __future__ import annotations

import math
from datetime import date
from unittest import mock

import pytest

from tests.helpers import Stopped, assert_same_rows, create_df, to_sorted_tuples
from thermotide.datasets import SEA_LEVEL, TEMPERATURE
from thermotide.quality.cleansing import clean_table, cleanse, quarantine_table
from thermotide.sources.tables import Table

TEMPERATURE_CASES = [
    ("Peru", "PE", 2000, 1.0, "repeat"),
    ("PERU ", "P2", 2000, 2.0, "kept"),
    ("Peru", "PE", 2000, 10.5, "out_of_bounds"),
    ("Peru", "PE", 2001, 3.0, "kept"),
    ("Peru", "PE", 2001, 3.0, "repeat"),
    ("Peru", "PE", 1849, 1.0, "out_of_bounds"),
    ("Peru", "PE", 1849, math.nan, "no_value"),
    ("Peru", "PE", None, None, "no_key"),
    ("nan", "PE", 2000, 1.0, "no_key"),
]
LEVEL_CASES = [(1.0, "kept"), (900.0, "spike"), (5.0, "kept")]
LEVEL_CASES += [(5.0, "stuck")] * 3 + [(6.0, "kept")] * 3
SEA_LEVEL_CASES = [
    ("peru" if day % 2 else "Peru", "PE", date(2000, 1, day), level, 7.0, None, verdict)
    for day, (level, verdict) in enumerate(LEVEL_CASES, 1)
]


def staged(spark, temperature_cases=TEMPERATURE_CASES) -> dict:
    cases = {TEMPERATURE: temperature_cases, SEA_LEVEL: SEA_LEVEL_CASES}
    return {
        dataset: create_df(spark, [row[:-1] for row in cases[dataset]], dataset.schema)
        for dataset in cases
    }


def test_every_row_is_kept_with_canonical_name_or_quarantined(spark, warehouse):
    verdicts = cleanse(warehouse, staged(spark))
    assert verdicts.count() == len(TEMPERATURE_CASES + SEA_LEVEL_CASES)
    counts = verdicts.groupBy("dataset", "verdict").count()
    assert_same_rows(warehouse.read("cleansing_counts"), counts)
    for dataset, rows in (
        (TEMPERATURE, TEMPERATURE_CASES),
        (SEA_LEVEL, SEA_LEVEL_CASES),
    ):
        expected_clean = [("Peru", *row[1:-1]) for row in rows if row[-1] == "kept"]
        assert_same_rows(clean_table(warehouse, dataset).read(), expected_clean)
        expected_quarantined = [row for row in rows if row[-1] != "kept"]
        assert_same_rows(
            quarantine_table(warehouse, dataset).read(), expected_quarantined
        )


def test_failed_run_leaves_output_unchanged_and_rerun_overwrites_it(spark, warehouse):
    cleanse(warehouse, staged(spark))
    output_table = clean_table(warehouse, TEMPERATURE)
    original_write = Table._write

    def failing_write(table: Table, df):
        if table.name == "quarantined_sea_level":
            raise Stopped(table.name)
        return original_write(table, df)

    with pytest.raises(Stopped), mock.patch.object(Table, "_write", failing_write):
        cleanse(warehouse, staged(spark, TEMPERATURE_CASES[:1]))
    assert output_table.read().count() == 2
    cleanse(warehouse, staged(spark, TEMPERATURE_CASES[:1]))
    assert to_sorted_tuples(output_table.read()) == [TEMPERATURE_CASES[0][:-1]]
