"""Streams produce the same tables regardless of batch boundaries and restarts."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    list_files_by_partition,
    create_df,
    opened_partitions,
    get_rewritten_partitions,
    stopping_after_change_of,
    to_sorted_tuples,
    write_tables,
)
from tests.made_up import timestamp_at, generate_edge_case_tables
from thermotide.datasets import DATASETS, LANDED_FILES_SCHEMA, TEMPERATURE
from thermotide.sources.inputs import Inputs
from thermotide.streaming import landed_files, monitoring, sessions
from thermotide.streaming.job import STATE_SETTINGS
from thermotide.streaming.wiring import STREAMS

# (stream name, reference SQL statement, table whose commit triggers an injected failure)
CASES = [
    ("landed_files", "stream_landed_files", "stg_landed_temperature"),
    ("landed_files", "stream_landed_files", "landed_current_versions"),
    ("landed_files", "stream_landed_files", "landed_file_ledger"),
    ("distinct_updates", "stream_dedup_updates", None),
    ("temperature_mart", "stream_fact_temperature", "stg_temperature"),
    ("sea_level_mart", "stream_fact_sea_level", "fact_sea_level"),
    ("side_by_side", "stream_side_by_side", "latest_side_by_side"),
    ("feed_health", "stream_feed_health", "feed_health"),
    ("publication_sessions", "stream_publication_sessions", "publication_sessions"),
    ("record_alerts", "stream_record_alerts", "record_alerts"),
]


def build_input_batches() -> tuple[dict, dict]:
    """Randomly split the streaming inputs into two batches, with all staging rows in the first."""
    tables = generate_edge_case_tables()
    first_batch = {"stg_sea_level": tables["stg_sea_level"]}
    second_batch = {}
    for name in ("temperature_updates", "sea_level_updates", "landed_files"):
        rows = Random(1).sample(tables[name], len(tables[name]))
        first_batch[name], second_batch[name] = rows[::2], rows[1::2]
    return first_batch, second_batch


@pytest.mark.parametrize(("stream", "statement", "stopped_after"), CASES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, warehouse, tmp_path, stream, statement, stopped_after
):
    def catch_up():
        return STREAMS[stream](Inputs(spark, data_dir), warehouse).catch_up()

    first_batch, second_batch = build_input_batches()
    data_dir = write_tables(tmp_path / "inputs", first_batch)
    assert_same_rows(catch_up(), run_reference_sql(statement, data_dir))
    write_tables(tmp_path / "inputs", second_batch, part=1)
    if stopped_after:
        with stopping_after_change_of(stopped_after):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                catch_up()
    expected = run_reference_sql(statement, data_dir)
    assert expected.num_rows > 0
    assert_same_table(catch_up().toArrow(), expected)


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    first_batch, second_batch = build_input_batches()
    data_dir = write_tables(tmp_path / "inputs", first_batch)
    job = STREAMS["landed_files"](Inputs(spark, data_dir), warehouse)
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "arriving", second_batch, part=1)
        file = "landed_files.parquet/part-1.parquet"
        (tmp_path / "inputs" / file).hardlink_to(tmp_path / "arriving" / file)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_reference_sql("landed_load_verdicts", data_dir)
    assert_same_rows(
        landed_files.ledger_table(warehouse).read().select(expected.schema.names),
        expected,
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_replayed_updates_are_deduplicated_before_shuffle(spark, warehouse, tmp_path):
    update = generate_edge_case_tables()["sea_level_updates"][0]
    data_dir = write_tables(
        tmp_path / "inputs", {"sea_level_updates": [update] * 30_000}
    )
    job = STREAMS["distinct_updates"](Inputs(spark, data_dir), warehouse)
    query = job.follow("100 milliseconds")
    query.processAllAvailable()
    query.stop()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10
    assert job.stored().count() == 1


def test_late_update_merges_sessions_without_rewriting_other_partitions(
    spark, warehouse
):
    def make_updates(*minutes):
        rows = [("A", timestamp_at(minute), None) for minute in minutes]
        return create_df(spark, rows, "entity string, published_at timestamp, day date")

    table = sessions.session_table(warehouse).prepare()
    sessions.extend_sessions(table, make_updates(-200_000, 0, 60, 90.001), batch_id=0)
    assert table.read().count() == 4
    files_before = list_files_by_partition(table)
    sessions.extend_sessions(table, make_updates(30), batch_id=1)
    assert to_sorted_tuples(table.read()) == [
        ("A", timestamp_at(-200_000), timestamp_at(-200_000), 1, None),
        ("A", timestamp_at(0), timestamp_at(60), 3, None),
        ("A", timestamp_at(90.001), timestamp_at(90.001), 1, None),
    ]
    assert get_rewritten_partitions(files_before, table) == {max(files_before)}


def test_incremental_file_batch_touches_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    def stage_files(batch_id: int, *paths: str) -> None:
        content = ",".join(TEMPERATURE.required_columns) + f"\nA,A,2000,{batch_id}"
        rows = [
            (100 * batch_id + i, "temperature", path, timestamp_at(batch_id), content)
            for i, path in enumerate(paths)
        ]
        landed_files.stage_batch(
            warehouse, create_df(spark, rows, LANDED_FILES_SCHEMA), batch_id
        )

    monkeypatch.setattr(landed_files, "SHARD_RECORDS", 3)
    versions = landed_files.current_versions_table(warehouse).prepare()
    staging, _ = (
        landed_files.landed_staging_table(warehouse, dataset).prepare()
        for dataset in DATASETS
    )
    stage_files(0, *"abcdefghijkl")
    for batch_id in range(1, 19):
        stage_files(batch_id, f"path {batch_id}")
    old_partitions = (
        versions.read()
        .filter("object_key = 'a'")
        .select("shard", versions.layout.value)
        .first()
    )
    files_before = list_files_by_partition(staging), list_files_by_partition(versions)
    assert len(files_before[0]) > 19 and len(files_before[1]) > 10

    with opened_partitions() as opened:
        stage_files(19, "a")
    scanned = {name: partitions for name, partitions in opened.items() if partitions}
    assert scanned == {
        staging.name: {old_partitions[0]},
        versions.name: {old_partitions[1]},
    }
    assert get_rewritten_partitions(files_before[0], staging) == {
        old_partitions[0],
        19 * landed_files.SHARDS_PER_BATCH,
    }
    assert get_rewritten_partitions(files_before[1], versions) == {old_partitions[1]}
    assert [row[3] for row in staging.read().filter("object_key = 'a'").collect()] == [
        19.0
    ]
    assert staging.read().count() == 30


def test_incremental_alert_batch_touches_only_affected_partitions(spark, warehouse):
    def make_alerts(*weeks: int):
        rows = [
            (week, "A", None, 2.0, 1.0, timestamp_at(week * 7 * 24 * 60))
            for week in weeks
        ]
        return create_df(spark, rows, monitoring.ALERT_SCHEMA)

    table = monitoring.alert_table(warehouse).prepare()
    for week in range(19):
        monitoring.append_new_alerts(table, make_alerts(week))
    files_before = list_files_by_partition(table)
    with opened_partitions() as opened:
        monitoring.append_new_alerts(table, make_alerts(3, 19, 19))
    assert opened == {table.name: {min(files_before) + 3}}
    assert get_rewritten_partitions(files_before, table) == {min(files_before) + 19}
    assert table.read().count() == 20
