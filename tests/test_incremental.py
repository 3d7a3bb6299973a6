"""Test that incremental jobs match a full rebuild, limit I/O, and are resumable and idempotent."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    Stopped,
    assert_same_rows,
    run_reference_sql,
    build_extract_schema,
    list_files_by_partition,
    create_df,
    opened_partitions,
    get_rewritten_partitions,
    stopping_after_change_of,
    to_sorted_tuples,
)
from tests.made_up import timestamp_at
from thermotide.datasets import SEA_LEVEL, TEMPERATURE
from thermotide.operators import joins
from thermotide.operators.changes import split_by_arrival_time, has_complete_key
from thermotide.plans import history, incremental
from thermotide.plans.marts import MART_SPECS, build_mart, temperature_facts
from thermotide.sources.inputs import Inputs

DENSE_ROWS = [("Dense", "D", year, year / 1000) for year in range(1950, 2010)]
SPARSE_ROWS = [
    ("Sparse", "S", year, year / 1000) for year in (1840, 1861, 1902, 1975, 2031, 2105)
]


def start(warehouse, dataset, staging_data):
    if isinstance(staging_data, list):
        staging_data = create_df(warehouse.spark, staging_data, dataset.schema)
    warehouse.staging(dataset).replace(staging_data)
    build_mart(warehouse, dataset)
    return list_files_by_partition(warehouse.mart(dataset))


def create_temperature_feed(spark, *updates):
    """Build an update feed from (published minute, received minute, entity, year, value) tuples."""
    rows = [
        (
            published,
            timestamp_at(published),
            timestamp_at(received),
            entity,
            None,
            year,
            value,
        )
        for published, received, entity, year, value in updates
    ]
    return create_df(spark, rows, TEMPERATURE.feed_schema)


def assert_mart_matches_rebuild(warehouse, dataset):
    rebuilt_df = MART_SPECS[dataset].facts(warehouse.staging(dataset).read())
    assert_same_rows(warehouse.mart(dataset).read(), rebuilt_df, tolerance=0)


@pytest.mark.parametrize(
    ("entity", "year", "value", "rewritten"),
    [
        ("Dense", 1972, 5.0, {1970}),
        ("Dense", 1978, None, {1970, 1980}),
        ("Dense", 1972, 1.972, set()),
        ("Sparse", 1902, 5.0, {1900, 1970, 2030, -1}),
        ("Sparse", 2031, None, {2030, -1}),
        ("Sparse", 1700, 5.0, {-1, 1860, 1900, 1970}),
        ("Sparse", 2200, 5.0, {-1}),
        ("New", 2044, 5.0, {2040}),
    ],
)
def test_update_rewrites_only_affected_partitions(
    spark, warehouse, entity, year, value, rewritten
):
    files_before = start(warehouse, TEMPERATURE, DENSE_ROWS + SPARSE_ROWS)
    update_df = create_temperature_feed(spark, (1, 1, entity, year, value))
    incremental.apply_updates(warehouse, TEMPERATURE, update_df)
    assert_mart_matches_rebuild(warehouse, TEMPERATURE)
    assert (
        get_rewritten_partitions(files_before, warehouse.mart(TEMPERATURE)) == rewritten
    )


def test_update_prunes_partitions_before_earliest_change(spark, warehouse):
    start(warehouse, TEMPERATURE, DENSE_ROWS + SPARSE_ROWS)
    prior_updates_df = create_temperature_feed(
        spark, (1, 1, "Sparse", 1861, None), (2, 2, "Sparse", 1911, 3.0)
    )
    incremental.apply_updates(warehouse, TEMPERATURE, prior_updates_df)
    changes = [
        (3, 3, "New", 1995, 5.0),
        (4, 4, "Sparse", 2001, 4.0),
        (5, 5, "Dense", 1990, 0.1),
    ]
    with opened_partitions() as scanned:
        incremental.apply_updates(
            warehouse, TEMPERATURE, create_temperature_feed(spark, *changes)
        )
    assert (
        scanned["stg_temperature"]
        == scanned["fact_temperature"]
        == {-1, 1990, 2000, 2030}
    )
    assert scanned["fact_temperature_carried_values"] == {1980}
    assert_mart_matches_rebuild(warehouse, TEMPERATURE)


def test_full_load_invalidates_carried_values_and_applied_updates(spark, warehouse):
    feed_df = create_temperature_feed(spark, (1, 1, "Dense", 1990, 5.0))
    for rows in (DENSE_ROWS, [(*row[:3], -row[3]) for row in DENSE_ROWS[::7]]):
        start(warehouse, TEMPERATURE, rows)
        incremental.apply_feed(warehouse, TEMPERATURE, feed_df)
        assert (
            warehouse.staging(TEMPERATURE).read().filter("year = 1990").first()[3]
            == 5.0
        )
        assert_mart_matches_rebuild(warehouse, TEMPERATURE)


@pytest.mark.parametrize(
    ("statement", "dataset", "table"),
    [
        ("upsert_sea_level_staging", SEA_LEVEL, "stg_sea_level"),
        ("incremental_fact_temperature", TEMPERATURE, "fact_temperature"),
        ("incremental_fact_sea_level", SEA_LEVEL, "fact_sea_level"),
        ("temperature_revision_history", TEMPERATURE, "temperature_history"),
    ],
)
def test_out_of_order_batches_match_single_batch(
    spark, warehouse, odd_dir, statement, dataset, table
):
    inputs = Inputs(spark, odd_dir)
    start(warehouse, dataset, inputs.staged(dataset))
    job = {
        "stg_sea_level": partial(incremental.merge_feed, warehouse, dataset),
        "temperature_history": partial(history.record_revisions, warehouse),
    }.get(table, partial(incremental.apply_feed, warehouse, dataset))
    feed_df = inputs.updates(dataset)
    expected = run_reference_sql(statement, odd_dir)
    job(feed_df.filter("xxhash64(update_id) > 0"), batches=1)
    job(feed_df, batches=1)
    assert_same_rows(warehouse.read(table).select(expected.schema.names), expected)
    state_before = warehouse.superseded(), warehouse.read(table).inputFiles()
    job(feed_df)
    assert (warehouse.superseded(), warehouse.read(table).inputFiles()) == state_before


def test_first_update_builds_missing_mart_from_full_staging_table(spark, warehouse):
    warehouse.staging(TEMPERATURE).replace(
        create_df(spark, DENSE_ROWS + SPARSE_ROWS, TEMPERATURE.schema)
    )
    update_df = create_temperature_feed(spark, (1, 1, "Dense", 1995, 5.0))
    incremental.apply_updates(warehouse, TEMPERATURE, update_df)
    assert_mart_matches_rebuild(warehouse, TEMPERATURE)


def test_stale_and_replayed_batches_are_ignored(spark, warehouse):
    start(warehouse, TEMPERATURE, [*DENSE_ROWS, ("Dense", "D", 1972, 9.0)])
    newer_df = create_temperature_feed(spark, (2, 2, "Dense", 1972, 5.0))
    older_df = create_temperature_feed(spark, (1, 9, "Dense", 1972, 4.0))
    incremental.apply_updates(warehouse, TEMPERATURE, newer_df)
    files_before = list_files_by_partition(warehouse.mart(TEMPERATURE))
    for batch_df in (older_df, newer_df):
        incremental.apply_updates(warehouse, TEMPERATURE, batch_df)
    assert not get_rewritten_partitions(files_before, warehouse.mart(TEMPERATURE))
    staged_df = warehouse.staging(TEMPERATURE).read()
    assert to_sorted_tuples(staged_df.filter("year = 1972")) == [
        ("Dense", "nan", 1972, 5.0)
    ]


@pytest.mark.parametrize(
    ("dataset", "stopped_after"),
    [(TEMPERATURE, "stg_temperature"), (SEA_LEVEL, "fact_sea_level")],
)
def test_interrupted_feed_resumes_with_different_batch_count(
    spark, warehouse, odd_dir, dataset, stopped_after
):
    inputs = Inputs(spark, odd_dir)
    start(warehouse, dataset, inputs.staged(dataset))
    warehouse.updatable_staging(dataset).prepare()
    feed_df = inputs.updates(dataset)
    with pytest.raises(Stopped), stopping_after_change_of(stopped_after):
        incremental.apply_feed(warehouse, dataset, feed_df, batches=2)
    incremental.apply_feed(warehouse, dataset, feed_df, batches=4)
    expected = run_reference_sql(f"incremental_{dataset.mart_name}", odd_dir)
    assert_same_rows(warehouse.mart(dataset).read(), expected)
    incomplete_key_df = feed_df.filter(~has_complete_key(dataset.key)).distinct()
    assert_same_rows(
        incremental.quarantine_table(warehouse, dataset).read(), incomplete_key_df
    )


def test_updates_above_broadcast_threshold_produce_same_mart(
    spark, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    inputs = Inputs(spark, odd_dir)
    start(warehouse, SEA_LEVEL, inputs.staged(SEA_LEVEL))
    incremental.apply_updates(warehouse, SEA_LEVEL, inputs.updates(SEA_LEVEL))
    expected = run_reference_sql("incremental_fact_sea_level", odd_dir)
    assert_same_rows(warehouse.mart(SEA_LEVEL).read(), expected)


def test_batches_follow_arrival_order_and_contain_each_update_once(spark):
    feed_df = create_temperature_feed(
        spark, *((9 - n, n, "A", 2000, 0.0) for n in range(9))
    )
    ids_by_batch = [
        {row.update_id for row in batch_df.collect()}
        for batch_df in split_by_arrival_time(feed_df, 3)
    ]
    assert ids_by_batch == [{9, 8, 7}, {6, 5, 4}, {3, 2, 1}]


def test_load_new_years_is_idempotent_after_interruption(spark, warehouse):
    files_before = start(
        warehouse, TEMPERATURE, [*DENSE_ROWS, *SPARSE_ROWS, ("Sparse", "S", 1950, None)]
    )
    rows = [
        ("Dense", "D", "1960", "9"),
        ("Sparse", "S", "1950", "9"),
        ("Sparse", "S", "", "9"),
    ]
    rows += [("Sparse", "S", "1980", "2")] * 2
    extracts = {TEMPERATURE: create_df(spark, rows, build_extract_schema(TEMPERATURE))}
    with pytest.raises(Stopped), stopping_after_change_of("fact_temperature"):
        incremental.load_new_years(warehouse, extracts)
    for _ in range(2):
        incremental.load_new_years(warehouse, extracts)
        assert (
            warehouse.staging(TEMPERATURE).read().count()
            == len(DENSE_ROWS + SPARSE_ROWS) + 3
        )
    assert_mart_matches_rebuild(warehouse, TEMPERATURE)
    assert get_rewritten_partitions(files_before, warehouse.mart(TEMPERATURE)) == {
        1980,
        2030,
        -1,
    }


def test_load_new_years_writes_nothing_if_any_extract_is_invalid(spark, warehouse):
    start(warehouse, TEMPERATURE, DENSE_ROWS)
    start(warehouse, SEA_LEVEL, [("A", "A", date(2000, 1, 1), 1.0, 1.0, 1.0)])
    extracts = {
        TEMPERATURE: create_df(
            spark, [("Dense", "D", "2020", "1")], build_extract_schema(TEMPERATURE)
        ),
        SEA_LEVEL: create_df(
            spark,
            [("A", "A", "2000-13-1", "1", "", "")],
            build_extract_schema(SEA_LEVEL),
        ),
    }
    with pytest.raises(PySparkException, match="Bad day"):
        incremental.load_new_years(warehouse, extracts)
    assert warehouse.staging(TEMPERATURE).versions.current().number == 1
    assert warehouse.mart(TEMPERATURE).versions.current().number == 1


def test_late_update_is_inserted_into_history_in_publication_order(spark, warehouse):
    on_time_updates = [(10, 10, "A", 2000, 1.0), (30, 30, "A", 2000, 1.0)]
    history.record_revisions(
        warehouse, create_temperature_feed(spark, *on_time_updates), batches=1
    )
    table = history.history_table(warehouse)
    assert to_sorted_tuples(table.read()) == [
        ("A", 2000, 1, 10, 1.0, timestamp_at(10), None)
    ]

    late_update = (20, 99, "A", 2000, 2.0)
    history.record_revisions(
        warehouse,
        create_temperature_feed(spark, *on_time_updates, late_update),
        batches=1,
    )
    assert to_sorted_tuples(table.read()) == [
        ("A", 2000, 1, 10, 1.0, timestamp_at(10), timestamp_at(20)),
        ("A", 2000, 2, 20, 2.0, timestamp_at(20), timestamp_at(30)),
        ("A", 2000, 3, 30, 1.0, timestamp_at(30), None),
    ]
    mart_snapshot_df = temperature_facts(
        history.snapshot_as_of(table.read(), timestamp_at(20))
    )
    assert to_sorted_tuples(mart_snapshot_df) == [(2000, "A", 2.0, 2.0)]


def test_history_with_skewed_keys_matches_reference(spark, odd_dir):
    updates_df = (
        Inputs(spark, odd_dir)
        .updates(TEMPERATURE)
        .filter(has_complete_key(TEMPERATURE.key))
    )
    expected = run_reference_sql("temperature_revision_history", odd_dir)
    assert_same_rows(history.versions(updates_df, crowded_rows=2), expected)
