"""Validation and load queries for the ``landed_files`` table in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotide.datasets import SEA_LEVEL, TEMPERATURE
from thermotide.landing import column_mapping, headers, loads
from thermotide.operators.stack import stack_datasets
from thermotide.sources.extracts import repartition_for_parsing
from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Warehouse


def landed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with its required columns and report missing and extra names.

    Names must match exactly, in any order. Extra columns are allowed.
    """
    return headers.check_headers(Inputs(spark, data_dir).landed_files())


def source_column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the upstream rename of each required column that is missing from a file.

    ``method`` indicates whether the name was matched by spelling, by position, or is unresolved.
    """
    return headers.find_renames(Inputs(spark, data_dir).landed_files())


def column_mapping_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's columns to the required columns using only their values.

    Unlike header matching, this also detects columns that were both renamed and reordered.
    """
    return column_mapping.map_columns(_read_landed_files(spark, data_dir))


def landed_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully parse each file and report whether it passes strict validation, or why it fails."""
    validation_results = loads.validate_files(_read_landed_files(spark, data_dir))
    return validation_results.select("file_id", "dataset", "verdict", "record_count")


def last_good_version_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest valid version of each path and return the union of both staging tables.

    An invalid download never replaces a valid one. Each row identifies its source file and record.
    """
    warehouse = Warehouse.scratch(spark)
    loads.load_last_good_versions(warehouse, _read_landed_files(spark, data_dir))
    staged = stack_datasets(
        lambda dataset: loads.get_staging_with_lineage(warehouse, dataset).read()
    )
    id_columns = ["file_id", "record_no", "dataset", "entity", "code", "year", "day"]
    return staged.select(*id_columns, *TEMPERATURE.measures, *SEA_LEVEL.measures)


def landed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid records and return the quarantined ones (malformed or invalid time value)."""
    files = _read_landed_files(spark, data_dir)
    return loads.load_with_quarantine(Warehouse.scratch(spark), files).records.drop(
        "record"
    )


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(Inputs(spark, data_dir).landed_files())
