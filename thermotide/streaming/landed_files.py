"""Validate and stage CSV files as they land, keeping the latest accepted version of each path.

Staged rows are partitioned by the micro-batch that loaded them and then by a hash of their path
into shards of bounded size. A new path is therefore append-only, and a new version rewrites only
the shard of the version it supersedes. A table of current versions, bucketed by path, tracks that
shard, so a batch reads only the partitions its paths affect, however long the stream has run.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from thermotide.checkpoints import materialise_with_metrics
from thermotide.datasets import (
    DATASETS,
    LANDED_FILES_SCHEMA,
    Dataset,
    field_with_comment,
)
from thermotide.landing.loads import (
    ACCEPTED,
    PATH_KEY,
    get_latest_accepted_versions,
    validate_files,
)
from thermotide.landing.parsing import FILE_COLUMNS, get_valid_records, record_schema
from thermotide.operators.joins import (
    broadcast_if_small,
    estimate_lookup_bytes,
    lookup_join,
)
from thermotide.operators.stack import stack_datasets
from thermotide.parallel import map_in_parallel
from thermotide.sources.extracts import repartition_for_parsing
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import PartitionLayout, Table
from thermotide.streaming.job import StreamJob

PATH_BUCKETS = 32
SHARD_RECORDS = 2_000_000
SHARDS_PER_BATCH = 100_000

SHARD = field_with_comment(
    "shard", LongType(), "The partition of staging that holds the file's records"
)
CURRENT_SCHEMA = StructType(
    [*(LANDED_FILES_SCHEMA[name] for name in FILE_COLUMNS), SHARD]
)
BATCH_ID = field_with_comment(
    "batch_id", LongType(), "The micro-batch in which the file arrived"
)
LEDGER_SCHEMA = StructType(
    [
        *(LANDED_FILES_SCHEMA[name] for name in FILE_COLUMNS),
        field_with_comment(
            "verdict", StringType(), "'accepted', or the reason for rejecting the file"
        ),
        field_with_comment("record_count", LongType(), "Records of an accepted file"),
        BATCH_ID,
    ]
)


def ledger_table(warehouse: Warehouse) -> Table:
    """Return the table that records the validation result of every landed file."""
    return warehouse.table("landed_file_ledger", LEDGER_SCHEMA)


def current_versions_table(warehouse: Warehouse) -> Table:
    """Return the table that tracks the latest accepted file for each path."""
    layout = PartitionLayout(
        "path_bucket",
        F.pmod(F.xxhash64(*PATH_KEY), F.lit(PATH_BUCKETS)),
        PATH_KEY,
        True,
    )
    return warehouse.table("landed_current_versions", CURRENT_SCHEMA, layout)


def landed_staging_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the staging table that holds the typed records of each path's current version."""
    schema = StructType([*record_schema(dataset), SHARD])
    layout = PartitionLayout("shard_no", F.col("shard"), ("object_key", "record_no"))
    return warehouse.table(f"stg_landed_{dataset.name}", schema, layout)


def stage_landed_files(files: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains the :func:`ledger_table` and each :func:`landed_staging_table`."""
    for dataset in DATASETS:
        landed_staging_table(warehouse, dataset).prepare()
    current_versions_table(warehouse).prepare()
    job_name = ledger_table(warehouse).prepare().name
    writer = files.writeStream.foreachBatch(partial(stage_batch, warehouse))
    return StreamJob(warehouse, job_name, writer, partial(path_status, warehouse))


def stage_batch(warehouse: Warehouse, files: DataFrame, batch_id: int) -> None:
    """Validate and stage one micro-batch of files idempotently.

    Write order matters: staging, then current versions, then the ledger. Until current versions
    are committed, a retry finds the same new versions and rewrites the same shards. After that,
    it finds no new versions.
    """
    if ledger_table(warehouse).progress("batch_id") == batch_id:
        return
    files, versions_table = repartition_for_parsing(files), current_versions_table(
        warehouse
    )
    bucket = versions_table.layout.value
    validated_files, batch_metrics = materialise_with_metrics(
        validate_files(files),
        buckets=F.collect_set(bucket),
        records=F.sum("record_count"),
    )
    num_shards = min(
        math.ceil((batch_metrics["records"] or 1) / SHARD_RECORDS), SHARDS_PER_BATCH
    )
    shard = F.lit(batch_id * SHARDS_PER_BATCH).cast("long") + F.pmod(
        F.hash(*PATH_KEY), F.lit(num_shards)
    )
    new_versions, version_metrics = materialise_with_metrics(
        _new_current_versions(
            versions_table.read(batch_metrics["buckets"]), validated_files
        ).withColumn("shard", shard),
        buckets=F.collect_set(bucket),
        shards=F.collect_set("shard"),
        displaced=F.collect_set("displaced_shard"),
        size=estimate_lookup_bytes(["file_id", "shard", *PATH_KEY]),
    )

    def replace_staged_rows(dataset: Dataset) -> None:
        table = landed_staging_table(warehouse, dataset)
        lookup = broadcast_if_small(
            new_versions.filter(F.col("dataset") == dataset.name),
            version_metrics["size"],
        )
        unchanged_rows = lookup_join(
            table.read(version_metrics["displaced"]),
            lookup,
            ["object_key"],
            "left_anti",
        )
        new_rows = get_valid_records(
            files.join(lookup, "file_id", "left_semi"), dataset
        )
        new_rows = new_rows.withColumn("dataset", F.lit(dataset.name)).withColumn(
            "shard", shard
        )
        merged_rows = unchanged_rows.unionByName(new_rows.drop("dataset")).hint(
            "rebalance", "shard"
        )
        table.replace_partitions(
            merged_rows, {*version_metrics["displaced"], *version_metrics["shards"]}
        )

    if version_metrics["buckets"]:
        map_in_parallel(warehouse.spark, replace_staged_rows, DATASETS)
        unchanged_versions = versions_table.read(version_metrics["buckets"]).join(
            new_versions, PATH_KEY, "left_anti"
        )
        merged_versions = unchanged_versions.unionByName(
            new_versions.drop("displaced_shard")
        )
        versions_table.replace_partitions(merged_versions, version_metrics["buckets"])
    ledger_table(warehouse).append(
        validated_files.withColumn("batch_id", F.lit(batch_id)), {"batch_id": batch_id}
    )


def path_status(warehouse: Warehouse) -> DataFrame:
    """Return each path's accepted and rejected file counts, current file ID and staged row count."""
    is_accepted = F.col("verdict") == ACCEPTED
    latest_accepted = F.max(F.when(is_accepted, F.struct("landed_at", "file_id")))
    staged = stack_datasets(
        lambda dataset: landed_staging_table(warehouse, dataset).read()
    )
    return (
        ledger_table(warehouse)
        .read()
        .groupBy(*PATH_KEY)
        .agg(
            F.count_if(is_accepted).alias("accepted_count"),
            F.count_if(~is_accepted).alias("rejected_count"),
            latest_accepted["file_id"].alias("current_file_id"),
        )
        .join(
            staged.groupBy(*PATH_KEY).agg(F.count("*").alias("staged_count")),
            PATH_KEY,
            "left",
        )
        .fillna({"staged_count": 0})
    )


def _new_current_versions(
    current_versions: DataFrame, validated_files: DataFrame
) -> DataFrame:
    """Return the files that become current for their path, with the superseded version's shard."""
    recency = F.struct("landed_at", "file_id")
    existing = current_versions.select(*PATH_KEY, recency, "shard").toDF(
        *PATH_KEY, "holder", "displaced_shard"
    )
    return (
        get_latest_accepted_versions(validated_files)
        .join(existing, PATH_KEY, "left")
        .filter(F.col("holder").isNull() | (recency > F.col("holder")))
        .select(*FILE_COLUMNS, "displaced_shard")
    )
