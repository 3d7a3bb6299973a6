"""Tests for loading landed files and mapping their columns. All test data is synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    to_sorted_tuples,
)
from tests.made_up import timestamp_at
from thermotide.datasets import LANDED_FILES_SCHEMA, SEA_LEVEL, TEMPERATURE
from thermotide.landing import loads, queries
from thermotide.landing.column_mapping import map_columns
from thermotide.operators.stack import stack_datasets
from thermotide.plans.marts import build_mart
from thermotide.sources.inputs import Inputs


@pytest.fixture
def files(spark, odd_dir):
    return Inputs(spark, odd_dir).landed_files()


def get_expected_rejections(odd_dir: str) -> list[tuple]:
    verdicts = to_sorted_tuples(run_reference_sql("landed_load_verdicts", odd_dir))
    return [
        (file_id, verdict)
        for file_id, _, verdict, _ in verdicts
        if verdict != "accepted"
    ]


def test_strict_load_reports_rejections_and_stages_mart_input(
    warehouse, files, odd_dir
):
    rejected_df = loads.load_last_good_versions(warehouse, files)
    assert_same_rows(
        rejected_df.select("file_id", "verdict"), get_expected_rejections(odd_dir)
    )
    build_mart(warehouse, TEMPERATURE)
    assert to_sorted_tuples(warehouse.mart(TEMPERATURE).read()) == [
        (1995, 'a,"b"\r\nc', 1.0, 1.0)
    ]


def test_lenient_load_stores_or_quarantines_each_record_exactly_once(
    warehouse, files, odd_dir
):
    quarantine = loads.load_with_quarantine(warehouse, files)
    key_columns = ["file_id", "record_no"]
    loaded_df = stack_datasets(
        lambda dataset: loads.landed_records(warehouse, dataset).read()
    )
    output_keys_df = loaded_df.select(key_columns).union(
        quarantine.records.select(key_columns)
    )
    assert_same_rows(
        output_keys_df, run_reference_sql("landed_records", odd_dir).select(key_columns)
    )
    assert to_sorted_tuples(
        quarantine.records.where("reason = 'malformed'").select("record")
    ) == [
        ('"never closed,A,1991,1\nA,A,1992,1\n',),
        ("A,A,1988,1,surplus",),
    ]
    unreadable_files = [
        row
        for row in get_expected_rejections(odd_dir)
        if row[1] in ("no_header", "missing_columns")
    ]
    assert_same_rows(quarantine.files.select("file_id", "reason"), unreadable_files)


def generate_sea_level_columns(rng: Random) -> dict[str | None, list[str]]:
    """Generate one file's cells, keyed by required column (None for an extra notes column)."""
    long_series = [round(rng.uniform(20, 200), 1) for _ in range(24)]
    sparse_series = [round(level + rng.uniform(-9, 9), 1) for level in long_series[:12]]
    blended_series = [
        round((a + b) / 2, 2) for a, b in zip(long_series, sparse_series, strict=False)
    ]
    columns = [
        [f'"Bay, {rng.choice(["north", "south"])}"'] * 24,
        ["".join(rng.choices("ABCDEF", k=5))] * 24,
        [f"{1990 + n}-6-15" for n in range(24)],
        [*map(str, long_series[:23]), "junk"],
        [*map(str, sparse_series), *["", "NA"] * 6],
        [*map(str, blended_series + long_series[12:])],
        [*[""] * 20, *["gauge moved"] * 4],
    ]
    return dict(zip([*SEA_LEVEL.required_columns, None], columns, strict=True))


def test_maps_renamed_and_reordered_columns(spark):
    rng, files, expected = Random(2), [], []
    for file_id in range(30):
        columns = generate_sea_level_columns(rng)
        column_order = rng.sample(list(columns), len(columns))
        header = (
            [name or "note" for name in column_order]
            if file_id < 20
            else list("abcdefg")
        )
        records = zip(*(columns[name] for name in column_order), strict=True)
        content = "\n".join(",".join(cells) for cells in [header, *records])
        files.append((file_id, "sea_level", f"{file_id}.csv", timestamp_at(0), content))
        expected += [
            (file_id, column_no, name) for column_no, name in enumerate(column_order, 1)
        ]
    files += [
        (30, "sea_level", "null.csv", timestamp_at(0), None),
        (31, "sea_level", "header.csv", timestamp_at(0), "a,b\n"),
        (32, "temperature", "unlearnt.csv", timestamp_at(0), "a,b\n1,2"),
        (33, "sea_level", "error.csv", timestamp_at(0), "<html>\n<p>Not found</p>"),
    ]
    expected += [(32, 1, None), (32, 2, None), (33, 1, None)]
    mapping_df = map_columns(create_df(spark, files, LANDED_FILES_SCHEMA))
    assert_same_rows(
        mapping_df.select("file_id", "column_no", "mapped_column"), expected
    )


def test_unrenamed_columns_in_changed_header_map_to_same_name(spark, large_dir):
    """Files with a changed header are excluded from training, so these columns are held out."""
    mapping_pdf = queries.column_mapping_by_content(spark, large_dir).toPandas()
    required_columns = TEMPERATURE.required_columns + SEA_LEVEL.required_columns
    holdout_pdf = mapping_pdf[
        ~mapping_pdf["header_intact"] & mapping_pdf["found_name"].isin(required_columns)
    ]
    assert len(holdout_pdf) > 30
    assert (holdout_pdf["mapped_column"] == holdout_pdf["found_name"]).mean() >= 0.95
    assert not mapping_pdf.dropna().duplicated(["file_id", "mapped_column"]).any()
    assert mapping_pdf["confidence"].between(0, 1).all()


def test_columns_are_unmapped_when_no_file_has_intact_header(spark):
    landed_file = (
        1,
        "temperature",
        "a.csv",
        timestamp_at(0),
        "place,when\nWorld,2000\n",
    )
    mapping_df = map_columns(create_df(spark, [landed_file], LANDED_FILES_SCHEMA))
    actual_df = mapping_df.select("found_name", "mapped_column", "confidence")
    assert to_sorted_tuples(actual_df) == [("place", None, None), ("when", None, None)]
