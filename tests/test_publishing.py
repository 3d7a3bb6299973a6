"""Test that published marts have stable table names and support efficient filtering by entity."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import create_df, get_physical_plan, spark_settings, to_sorted_tuples
from tests.made_up import timestamp_at
from thermotide.datasets import HEMISPHERES, TEMPERATURE
from thermotide.plans import dashboard, incremental
from thermotide.plans.marts import build_mart
from thermotide.sources.inputs import Inputs

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "80",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def staged(spark, *rows):
    return create_df(
        spark, [(entity, "C", *rest) for entity, *rest in rows], TEMPERATURE.schema
    )


def test_published_versions_are_readable_by_name_from_another_session(spark, warehouse):
    warehouse, reader = replace(warehouse, catalog="releases"), spark.newSession()

    def publish(df) -> None:
        warehouse.staging(TEMPERATURE).replace(df)
        build_mart(warehouse, TEMPERATURE)

    def validate_and_read_mart() -> list[tuple]:
        assert (
            reader.table("releases_staging.stg_temperature").schema
            == TEMPERATURE.schema
        )
        columns = reader.catalog.listColumns("releases_mart.fact_temperature")
        expected = [
            (field.name, field.metadata["comment"]) for field in TEMPERATURE.mart_schema
        ]
        assert [(column.name, column.description) for column in columns] == expected
        return to_sorted_tuples(reader.table("releases_mart.fact_temperature"))

    publish(staged(spark, ("A", 1990, 1.0), ("A", 2000, 3.0)))
    assert validate_and_read_mart() == [(1990, "A", 1.0, 1.0), (2000, "A", 3.0, 2.0)]
    publish(staged(spark))
    assert validate_and_read_mart() == []
    publish(staged(spark, ("B", 1980, 2.0)))
    with pytest.raises(PySparkException, match="broken"):
        publish(
            staged(spark, ("C", 1970, 0.0)).withColumn("code", F.raise_error("broken"))
        )
    assert validate_and_read_mart() == [(1980, "B", 2.0, 2.0)]

    update_df = create_df(
        spark,
        [(1, timestamp_at(0), timestamp_at(0), "B", "B", 2010, 4.0)],
        TEMPERATURE.feed_schema,
    )
    incremental.apply_updates(warehouse, TEMPERATURE, update_df)
    assert validate_and_read_mart() == [(1980, "B", 2.0, 2.0), (2010, "B", 4.0, 3.0)]
    filtered_df = reader.table("releases_mart.fact_temperature").filter("entity = 'B'")
    assert "EqualTo(entity,B)" in get_physical_plan(filtered_df)


def test_entity_filter_matches_at_most_two_files_per_partition(
    spark, warehouse, medium_dir
):
    with spark_settings(spark, MANY_PARTITIONS_CONF):
        row_count = build_mart(
            warehouse, TEMPERATURE, Inputs(spark, medium_dir).staged(TEMPERATURE)
        )
    mart_df = warehouse.mart(TEMPERATURE).read()
    file_counts = Counter()
    match_counts = Counter()
    for path in (Path(urlparse(uri).path) for uri in mart_df.inputFiles()):
        entity_stats = pq.read_metadata(path).row_group(0).column(1).statistics
        file_counts[path.parent.name] += 1
        match_counts[path.parent.name] += (
            entity_stats.min <= "World" <= entity_stats.max
        )
    assert file_counts["year_bucket=2000"] >= 4 and file_counts.total() <= 80 + len(
        file_counts
    )
    assert max(match_counts.values()) <= 2 and row_count == mart_df.count()


def test_many_duplicate_facts_are_written_by_multiple_tasks(spark, warehouse):
    duplicates_df = spark.range(30_000).select(*map(F.lit, ("World", "W", 2000, 0.5)))
    with spark_settings(
        spark, MANY_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": "8"}
    ):
        build_mart(warehouse, TEMPERATURE, duplicates_df.toDF(*TEMPERATURE.columns))
    assert len(warehouse.mart(TEMPERATURE).read().inputFiles()) >= 4


def test_hemisphere_bars_average_duplicate_years(spark, warehouse):
    north, south = HEMISPHERES
    staged_df = staged(
        spark, (north, 2017, 1.0), (north, 2017, 2.0), (south, 2017, 0.5)
    )
    build_mart(warehouse, TEMPERATURE, staged_df)
    assert dashboard.hemisphere_bars(warehouse).collect() == [
        (2017, (1.0 + 1.5) / 2, 0.5)
    ]
