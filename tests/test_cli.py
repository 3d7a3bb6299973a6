"""Tests for the CLI commands, invoked as a scheduler would run them."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, run_reference_sql, to_sorted_tuples
from thermotide.catalogue import discover_queries
from thermotide.cli import main


@pytest.fixture
def run(spark, lake, warehouse, odd_dir, tmp_path):
    paths = {
        "lake": lake.root,
        "warehouse": warehouse.root,
        "inputs": odd_dir,
        "out": tmp_path,
    }

    def run_command(line: str) -> None:
        main([arg.format(**paths) for arg in line.split()])

    return run_command


def test_chart_query_and_sql_commands_read_refreshed_tables(
    spark, run, warehouse, odd_dir, tmp_path
):
    run(
        "refresh --temperature {inputs}/temperature_extract.parquet"
        " --sea-level {inputs}/sea_level_extract.parquet --lake {lake} --warehouse {warehouse}"
    )
    assert_same_rows(
        warehouse.read("stage_row_counts"),
        run_reference_sql("stage_row_counts", odd_dir),
    )
    facts = to_sorted_tuples(run_reference_sql("refresh_sea_level", odd_dir))

    run(
        "chart global_sea_level --warehouse {warehouse} --years 1993 2020 --output {out}/chart"
    )
    world_rows = [
        (year, level) for year, entity, level, _ in facts if entity == "World"
    ]
    expected_chart_rows = [row for row in world_rows if 1993 <= row[0] <= 2020]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/chart"), expected_chart_rows)

    run(
        "query series_fallback_audit --inputs {warehouse} --output {out}/audit --format csv"
    )
    audit = spark.read.csv(f"{tmp_path}/audit", header=True)
    assert audit.filter("outcome <> 'dropped'").count() == len(facts)

    statement = "SELECT * FROM fact_sea_level"
    main(
        ["sql", statement, "--warehouse", warehouse.root, "--output", f"{tmp_path}/sql"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/sql"), facts)


def test_pipeline_layers_can_run_individually(run, lake, warehouse, odd_dir, capsys):
    for _ in range(2):
        run("ingest temperature {inputs}/temperature_extract.parquet --lake {lake}")
    run("stage temperature --lake {lake} --warehouse {warehouse}")
    run("mart temperature --warehouse {warehouse}")
    run(
        "new-years --temperature {inputs}/temperature_extract.parquet --warehouse {warehouse}"
    )
    assert_same_rows(
        warehouse.read("fact_temperature"),
        run_reference_sql("refresh_temperature", odd_dir),
    )
    run("superseded --lake {lake} --warehouse {warehouse}")
    (superseded_dir,) = capsys.readouterr().out.split()
    assert (
        superseded_dir.startswith(f"{lake.root}/temperature/")
        and Path(superseded_dir).is_dir()
    )


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        ("indicators", "fact_indicators", "fact_indicators"),
        ("updates sea_level --batches 1", "fact_sea_level", "stream_fact_sea_level"),
        ("history --batches 1", "temperature_history", "temperature_revision_history"),
        ("landed --lenient", "quarantined_records", "landed_record_quarantine"),
        ("stream feed_health", "feed_health", "stream_feed_health"),
    ],
)
def test_job_writes_expected_table(run, warehouse, odd_dir, command, table, statement):
    run(command + " --inputs {inputs} --warehouse {warehouse}")
    expected = run_reference_sql(statement, odd_dir)
    assert_same_rows(warehouse.read(table).select(expected.schema.names), expected)


@pytest.mark.parametrize(
    "line",
    [
        "refresh --temperature x.csv --lake {lake}",
        "refresh --temperature x.csv --warehouse {warehouse}",
        "refresh --lake {lake} --warehouse {warehouse}",
    ],
)
def test_refresh_requires_storage_paths_and_extracts(run, tmp_path, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code and not list(tmp_path.iterdir())


def test_query_saves_model_and_error_metrics_to_warehouse(run, warehouse):
    run(
        "query sea_level_from_temperature_model --inputs {inputs} --warehouse {warehouse}"
    )
    (metrics,) = warehouse.read("sea_level_model_errors").collect()
    assert metrics.tested > 0 and metrics.model_error > 0 and metrics.baseline_error > 0
    assert warehouse.read("sea_level_model").count() > 0
    with pytest.raises(SystemExit, match="nothing to keep"):
        run("query record_years --inputs {inputs} --warehouse {warehouse}")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    assert all(description.endswith(".") for description in descriptions.values())
