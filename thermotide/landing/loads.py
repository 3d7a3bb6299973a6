"""Load landed files strictly (reject invalid files) or leniently (quarantine invalid records)."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import DATASETS, Dataset
from thermotide.landing.parsing import (
    FILE_COLUMNS,
    validate_records,
    get_valid_records,
    header_fault,
    is_data_record,
    record_schema,
    with_headers,
)
from thermotide.operators.joins import materialise_lookup
from thermotide.operators.selection import max_row_per_group, filter_without_pushdown
from thermotide.parallel import in_parallel, map_in_parallel
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import Table

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
PATH_KEY = ["dataset", "object_key"]


class Quarantine(NamedTuple):
    """Records and files rejected by a lenient load.

    Attributes:
        records: The stored ``quarantined_records``, with their rejection reason and raw text.
        files: The stored ``skipped_files``, which could not be parsed due to invalid headers.
    """

    records: DataFrame
    files: DataFrame


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's first strict validation failure, or its ``record_count`` if accepted."""
    verdict = F.coalesce(
        "header_fault",
        *(
            F.when(F.bool_or(F.col("reason") == reason), reason)
            for reason in ("malformed", "bad_time")
        ),
        F.lit(ACCEPTED),
    )
    record_count = F.when(verdict == ACCEPTED, F.max("record_no")).cast("long")
    return (
        validate_records(files)
        .groupBy(*FILE_COLUMNS, "header_fault")
        .agg(verdict.alias("verdict"), record_count.alias("record_count"))
        .drop("header_fault")
    )


def get_latest_accepted_versions(validation_results: DataFrame) -> DataFrame:
    """Return the latest accepted version of each path from the output of :func:`validate_files`."""
    return max_row_per_group(
        validation_results.filter(F.col("verdict") == ACCEPTED),
        PATH_KEY,
        ["landed_at", "file_id"],
    )


def get_staging_with_lineage(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the staging table with lineage columns for each row's source file and record."""
    return warehouse.staging(dataset, record_schema(dataset))


def load_last_good_versions(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite both staging tables with the latest valid version of each path.

    An invalid download never replaces a valid one. Returns the stored ``rejected_files``.
    """
    validation_results = materialise(validate_files(files))
    latest_valid_ids = materialise_lookup(
        get_latest_accepted_versions(validation_results).select("file_id")
    )
    latest_valid_files = files.join(latest_valid_ids, "file_id", "left_semi")

    def load_dataset(dataset: Dataset) -> None:
        row_count = get_staging_with_lineage(warehouse, dataset).replace(
            get_valid_records(latest_valid_files, dataset)
        )
        log.info("%s: staged %d records", dataset.name, row_count)

    map_in_parallel(warehouse.spark, load_dataset, DATASETS)
    rejected_files = validation_results.filter(F.col("verdict") != ACCEPTED).drop(
        "record_count"
    )
    return warehouse.store("rejected_files", rejected_files)


def landed_records(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the table of valid, typed records from all versions of a dataset's files."""
    return warehouse.table(f"landed_{dataset.name}", record_schema(dataset))


def load_with_quarantine(warehouse: Warehouse, files: DataFrame) -> Quarantine:
    """Load valid records from every version into :func:`landed_records` and quarantine the rest."""
    is_invalid = F.col("reason").isNotNull()
    invalid_records = filter_without_pushdown(
        validate_records(files), is_data_record() & is_invalid
    ).select(
        "file_id",
        F.col("record_no").cast("long"),
        "dataset",
        "reason",
        F.when(F.col("reason") == "bad_time", F.col("time_cell")).alias("time_cell"),
        "record",
    )
    headers = with_headers(files).select(
        *FILE_COLUMNS, header_fault().alias("reason"), "missing"
    )

    def load_dataset(dataset: Dataset) -> None:
        row_count = landed_records(warehouse, dataset).replace(
            get_valid_records(files, dataset)
        )
        log.info("%s: loaded %d records", dataset.name, row_count)

    quarantined_records, skipped_files, _ = in_parallel(
        warehouse.spark,
        lambda: warehouse.store("quarantined_records", invalid_records),
        lambda: warehouse.store(
            "skipped_files", filter_without_pushdown(headers, is_invalid)
        ),
        lambda: map_in_parallel(warehouse.spark, load_dataset, DATASETS),
    )
    return Quarantine(quarantined_records, skipped_files)
