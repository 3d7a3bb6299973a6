"""Tests for atomic table writes and checkpoint directory configuration."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import (
    list_files_by_partition,
    create_df,
    get_rewritten_partitions,
    to_sorted_tuples,
)
from thermotide.checkpoints import new_scratch_path, get_checkpoint_dir
from thermotide.datasets import ENTITY, YEAR
from thermotide.sources.stores import Lake, Warehouse
from thermotide.sources.versions import ConcurrentWriteError

SCHEMA = StructType([ENTITY, YEAR])
ROWS = [("a", 1849), ("a", 1990), ("a", 2001), ("b", 1999)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.annual_table("years", SCHEMA)
    table.replace(create_df(spark, ROWS, SCHEMA))
    return table


def test_replace_removes_stale_partitions(spark, table):
    assert table.partitions() == {-1, 1990, 2000}
    assert table.replace(create_df(spark, [("c", 2005)], SCHEMA)) == 1
    assert table.partitions() == {2000}
    assert to_sorted_tuples(table.read()) == [("c", 2005)]


def test_replace_with_empty_dataframe_preserves_schema(spark, table):
    table.replace(create_df(spark, [], SCHEMA))
    assert table.read().schema == SCHEMA
    assert table.read().count() == 0


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = F.when(F.col("year") > 2000, F.raise_error("broken")).otherwise("c")
    with pytest.raises(PySparkException, match="broken"):
        table.replace(table.read().withColumn("entity", failing_expr))
    assert to_sorted_tuples(table.read()) == ROWS


def test_task_retry_does_not_duplicate_rows_or_inflate_count(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1900, 2000, numPartitions=2).select(
        F.lit("a").alias("entity"), "id"
    )
    flaky_df = df.toDF(*SCHEMA.names).mapInArrow(fail_first_attempt, SCHEMA)
    assert table.replace(flaky_df) == 100
    assert to_sorted_tuples(table.read()) == [("a", year) for year in range(1900, 2000)]


def test_reader_keeps_snapshot_after_replace(spark, warehouse, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, [("c", 2005)], SCHEMA))
    assert to_sorted_tuples(snapshot_df) == ROWS
    (superseded,) = warehouse.superseded()
    assert all(superseded in file for file in snapshot_df.inputFiles())


def test_replace_partitions_leaves_other_partitions_unchanged(spark, table):
    files_before = list_files_by_partition(table)
    table.replace_partitions(
        create_df(spark, [("c", 1991)], SCHEMA), [-1, 1990], {"job": 7}
    )
    assert to_sorted_tuples(table.read()) == [("a", 2001), ("c", 1991)]
    assert get_rewritten_partitions(files_before, table) == {-1, 1990}
    assert table.progress("job") == 7
    superseded = [path.rpartition("/")[2] for path in table.versions.superseded()]
    assert superseded == ["year_bucket=-1", "year_bucket=1990"]


def test_full_replace_resets_progress(table):
    table.record({"job": 7})
    table.replace(table.read())
    assert table.progress("job") is None


def test_prepare_rewrites_only_unpartitioned_data(spark, warehouse, table):
    files_before = list_files_by_partition(table)
    warehouse.table("years", SCHEMA).append(create_df(spark, [("c", 2015)], SCHEMA))
    assert to_sorted_tuples(table.prepare().read([2010])) == [("c", 2015)]
    assert get_rewritten_partitions(files_before, table) == {2010}
    assert table.read().count() == len(ROWS) + 1


def test_version_cannot_be_published_twice(table):
    with pytest.raises(ConcurrentWriteError):
        table.versions.publish(table.versions.current())


def test_read_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        warehouse.table("absent", SCHEMA).read()


@pytest.mark.parametrize("store", [Lake, Warehouse])
@pytest.mark.parametrize("location", ["", None])
def test_store_requires_location(spark, store, location):
    with pytest.raises(ValueError, match="location must be given"):
        store(spark, location)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = (
        cluster_spark.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
