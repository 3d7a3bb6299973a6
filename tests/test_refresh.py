"""End-to-end tests from CSV to dashboard, using synthetic extracts and hand-computed results."""

from __future__ import annotations

import logging
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.helpers import (
    Stopped,
    assert_same_rows,
    build_extract_schema,
    create_df,
    get_physical_plan,
    stopping_after_change_of,
    to_sorted_tuples,
)
from tests.made_up import SEA_LEVEL_HEADER
from thermotide.datasets import DATASETS, SEA_LEVEL, TEMPERATURE
from thermotide.operators.conform import MissingColumnsError
from thermotide.plans import dashboard
from thermotide.plans.refresh import ingest, load_staging, refresh
from thermotide.quality.gate import QualityError
from thermotide.sources.stores import Lake, Warehouse

TEMPERATURE_CSV = """\
year,entity,code,near_surface_temperature_anomaly,note
1990,World,WRL,0.1,the first means are partial
1991,World,WRL,0.2,
1992,World,WRL,0.4,
1993,World,WRL,,takes no place in the means
1994,World,WRL,0.5,
1995.0,World,WRL,0.8,a whole year
1999,World,WRL,1.1,the mean reaches across the gap
2020,World,WRL,1.2,
2021,World,WRL,1.4,
unknown,World,WRL,9.9,no year
1993,Northern Hemisphere,NOR,0.12345678,rounded
1994,Northern Hemisphere,NOR,1.5d,no value
1993,Southern Hemisphere,,-0.3,no code
1849,"Coast, East",NA,-1.0,before the first decade
2100,"Coast, East",NA,2.0,after the last decade
2000,,,0.7,no entity
"""
TEMPERATURE_FACTS = [
    (1990, "World", 0.1, 0.1),
    (1991, "World", 0.2, 0.15),
    (1992, "World", 0.4, 0.233333),
    (1994, "World", 0.5, 0.3),
    (1995, "World", 0.8, 0.4),
    (1999, "World", 1.1, 0.6),
    (2020, "World", 1.2, 0.8),
    (2021, "World", 1.4, 1.0),
    (1993, "Northern Hemisphere", 0.123457, 0.123457),
    (1993, "Southern Hemisphere", -0.3, -0.3),
    (1849, "Coast, East", -1.0, -1.0),
    (2100, "Coast, East", 2.0, 0.5),
    (2000, "nan", 0.7, 0.7),
]

SEA_LEVEL_CSV = f"""\
{SEA_LEVEL_HEADER}
World,WRL,1880-04-15,-150.0,,-150.0
World,WRL,1993-10-15,10.0,14.0,12.0
World,WRL,1993-01-15,50.0,50.0,50.0
World,WRL,1994-10-15,15.5,,
World,WRL,1995-04-15,17.0,19.0,18.0
World,WRL,1995-10-15,,21.0,
World,WRL,1996-10-15,,,20.00004
World,WRL,1997-10-15,,,21.00008
World,WRL,,1.0,1.0,1.0
World,WRL,2020-12-31,bad,,60.0
World,WRL,2021-01-01,58.0,,NaN
Basin A,,1994-6-1,3.0,,
"""
# 1995 is dropped as its last reading is UHSLC-only. The 1997 change is computed before rounding.
SEA_LEVEL_FACTS = [
    (1880, "World", -150.0, None),
    (1993, "World", 12.0, 162.0),
    (1994, "World", 15.5, 3.5),
    (1996, "World", 20.0, 4.5),
    (1997, "World", 21.0001, 1.0),
    (2020, "World", 60.0, 38.9999),
    (2021, "World", 58.0, -2.0),
    (1994, "Basin A", 3.0, None),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")
    paths = {
        SEA_LEVEL: base_dir / "sea_level.csv",
        TEMPERATURE: base_dir / "temperature.csv",
    }
    paths[TEMPERATURE].write_text(TEMPERATURE_CSV)
    paths[SEA_LEVEL].write_text(SEA_LEVEL_CSV)
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    extracts = {dataset: str(path) for dataset, path in paths.items()}
    return warehouse, refresh(Lake(spark, str(base_dir / "lake")), warehouse, extracts)


@pytest.fixture
def loaded(run) -> Warehouse:
    return run[0]


def create_extracts(spark, year="2000", day="2000-01-01", value="1"):
    rows = {
        TEMPERATURE: ("A", "A", year, value),
        SEA_LEVEL: ("A", "A", day, value, value, value),
    }
    return {
        dataset: create_df(spark, [row], build_extract_schema(dataset))
        for dataset, row in rows.items()
    }


def get_layer_versions(lake, warehouse, dataset) -> list[int]:
    tables = (warehouse.staging(dataset), warehouse.mart(dataset))
    layers = (lake.versions(dataset), *(table.versions for table in tables))
    return [layer.current().number for layer in layers]


def test_marts_contain_expected_facts(loaded):
    assert_same_rows(loaded.mart(TEMPERATURE).read(), TEMPERATURE_FACTS, tolerance=0)
    assert_same_rows(loaded.mart(SEA_LEVEL).read(), SEA_LEVEL_FACTS, tolerance=0)


def test_refresh_returns_stage_row_counts_with_temperature_first(run):
    pre_mart_stages = ("read", "normalised", "lake", "staged")
    assert run[1] == [
        *(("temperature", stage, 16) for stage in pre_mart_stages),
        ("temperature", "mart", 13),
        *(("sea_level", stage, 12) for stage in pre_mart_stages),
        ("sea_level", "mart", 8),
    ]


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_parquet_files_preserve_schema_and_column_comments(spark, loaded, dataset):
    for table in (loaded.staging(dataset), loaded.mart(dataset)):
        assert spark.read.parquet(table.read().inputFiles()[0]).schema == table.schema


def test_marts_are_partitioned_by_decade_and_sorted_by_entity(loaded):
    mart = loaded.mart(TEMPERATURE)
    assert mart.partitions() == {-1, 1990, 2000, 2020}
    for file in mart.read().inputFiles():
        rows = pq.ParquetFile(urlparse(file).path).read(["entity", "year"]).to_pylist()
        assert rows == sorted(rows, key=lambda row: (row["entity"], row["year"]))


def test_year_filter_is_applied_after_facts_are_computed(loaded):
    rows = dashboard.global_temperature(loaded, (1993, 2020)).collect()
    assert rows == [(1994, 0.3), (1995, 0.4), (1999, 0.6), (2020, 0.8)]
    assert dashboard.global_sea_level(loaded, (2020, 2030)).collect() == [
        (2020, 60),
        (2021, 58),
    ]
    assert dashboard.hemisphere_bars(loaded).collect() == [(1993, 0.123457, -0.3)]


@pytest.mark.parametrize(
    ("years", "buckets"),
    [
        ((1993, 2009), {1990, 2000}),
        ((1850, 2099), {1990, 2000, 2020}),
        ((1800, 1990), {-1, 1990}),
        ((2021, 2100), {-1, 2020}),
        ((1860, 1870), set()),
    ],
)
def test_read_mart_prunes_partitions_by_year_range(loaded, years, buckets):
    entities = ["World", "Coast, East"]
    mart_df = dashboard.read_mart(loaded, TEMPERATURE, years, entities)
    scanned_partitions = {Path(file).parent.name for file in mart_df.inputFiles()}
    assert scanned_partitions == {f"year_bucket={bucket}" for bucket in buckets}
    facts_in_range = [
        fact for fact in TEMPERATURE_FACTS if years[0] <= fact[0] <= years[1]
    ]
    assert_same_rows(mart_df, [fact for fact in facts_in_range if fact[1] in entities])


def test_entity_filter_is_pushed_down(loaded):
    assert "EqualTo(entity,World)" in get_physical_plan(
        dashboard.global_temperature(loaded)
    )


def test_invalid_temperature_extract_aborts_refresh_before_any_commit(
    spark, lake, warehouse
):
    refresh(lake, warehouse, create_extracts(spark))
    with pytest.raises(
        PySparkException, match="Bad year in temperature data: '1995.5'"
    ):
        refresh(lake, warehouse, create_extracts(spark, year="1995.5"))
    for dataset in DATASETS:
        assert get_layer_versions(lake, warehouse, dataset) == [1, 1, 1]
    assert to_sorted_tuples(lake.read(TEMPERATURE)) == [("A", "A", "2000", "1.0")]


def test_invalid_sea_level_extract_does_not_roll_back_temperature_tables(
    spark, lake, warehouse
):
    with pytest.raises(
        PySparkException, match="Bad day in sea_level data: '2020-02-30'"
    ):
        refresh(lake, warehouse, create_extracts(spark, day="2020-02-30"))
    assert get_layer_versions(lake, warehouse, TEMPERATURE) == [1, 1, 1]
    assert get_layer_versions(lake, warehouse, SEA_LEVEL) == [0, 0, 0]


def test_rerun_completes_interrupted_refresh(spark, lake, warehouse):
    extracts = {TEMPERATURE: create_extracts(spark)[TEMPERATURE]}
    with pytest.raises(Stopped), stopping_after_change_of("stg_temperature"):
        refresh(lake, warehouse, extracts)
    refresh(lake, warehouse, extracts)
    assert to_sorted_tuples(warehouse.staging(TEMPERATURE).read()) == [
        ("A", "A", 2000, 1.0)
    ]
    assert to_sorted_tuples(warehouse.mart(TEMPERATURE).read()) == [
        (2000, "A", 1.0, 1.0)
    ]


def test_quality_gate_blocks_mart_build_on_out_of_range_values(spark, lake, warehouse):
    with pytest.raises(QualityError, match="global_temperature_anomaly"):
        refresh(lake, warehouse, create_extracts(spark, value="-99.99"), gated=True)
    assert get_layer_versions(lake, warehouse, TEMPERATURE) == [1, 1, 0]


def test_ingest_is_case_sensitive_and_reports_missing_and_received_columns(spark, lake):
    extract_df = create_extracts(spark)[TEMPERATURE].withColumnRenamed(
        "entity", "Entity"
    )
    with pytest.raises(
        MissingColumnsError, match=r"\['entity'\]; received \['Entity', 'code'"
    ):
        ingest(lake, TEMPERATURE, extract_df)


def test_staging_validates_and_resolves_lake_columns_by_name(spark, lake, warehouse):
    schema = (
        "year string, global_temperature_anomaly string, Code string, entity string"
    )
    reordered_df = create_df(spark, [("2000.0", "junk", "NA", "A")], schema)
    lake.replace(TEMPERATURE, reordered_df)
    with pytest.raises(MissingColumnsError, match=r"\['code'\]"):
        load_staging(lake, warehouse, TEMPERATURE)
    lake.replace(TEMPERATURE, reordered_df.withColumnRenamed("Code", "code"))
    load_staging(lake, warehouse, TEMPERATURE)
    assert to_sorted_tuples(warehouse.staging(TEMPERATURE).read()) == [
        ("A", "nan", 2000, None)
    ]


def test_ingest_logs_row_counts_and_columns(spark, lake, caplog):
    with caplog.at_level(logging.INFO, "thermotide"):
        ingest(lake, TEMPERATURE, create_extracts(spark)[TEMPERATURE])
    assert f"read: 1 rows with columns {TEMPERATURE.required_columns}" in caplog.text
    assert f"normalised: 1 rows with columns {TEMPERATURE.columns}" in caplog.text
