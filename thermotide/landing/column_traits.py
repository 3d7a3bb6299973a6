"""Extract features for each column of a landed file from its values, ignoring name and position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import DATASETS
from thermotide.functions import cells, csv_text
from thermotide.landing.parsing import with_headers
from thermotide.operators.joins import lookup_join

# A role is a column's 1-based index in the required columns. Extra columns have role 0.
EXTRA_ROLE = 0
ROLES = range(1, 1 + max(len(dataset.columns) for dataset in DATASETS))

# Number of MinHash fingerprints computed per column.
NUM_FINGERPRINTS = 4

COLUMN_KEY = ["dataset", "file_id", "position", "found_name", "role"]


def extract_column_features(files: DataFrame) -> DataFrame:
    """Return a feature vector, ``shares``, for each column of each file that has records.

    All features are in [0, 1]. The first are the fractions of cells matching each predicate. The
    rest estimate, per role, the fraction of values that also occur under that role in another
    version of the same path. ``role`` comes from the header and is null if any required column is
    missing.
    """
    profiles = materialise(_profile_columns(_explode_cells(files)))
    fingerprints = profiles.withColumn("fingerprint", F.explode("fingerprints"))
    file_id = F.col("file_id")

    def role_overlap(role: int) -> Column:
        in_other_file = (F.col(f"first_{role}") != file_id) | (
            F.col(f"last_{role}") != file_id
        )
        return F.count_if(in_other_file) / NUM_FINGERPRINTS

    return (
        lookup_join(
            fingerprints,
            _build_fingerprint_index(fingerprints),
            ["fingerprint"],
            "left",
        )
        .groupBy(*COLUMN_KEY, "trait_shares")
        .agg(
            F.concat("trait_shares", F.array(*map(role_overlap, ROLES))).alias("shares")
        )
        .drop("trait_shares")
    )


def _explode_cells(files: DataFrame) -> DataFrame:
    """Return one row per cell, with its ``number`` and its record's ``least`` and ``greatest``."""

    def build_column_metadata(name: Column) -> Column:
        role = F.when(F.size("missing") == 0, F.array_position("required", name))
        return F.struct(name.alias("found_name"), role.alias("role"))

    records = csv_text.records(F.col("content"))
    return (
        with_headers(files)
        .withColumn("columns", F.transform("header", build_column_metadata))
        .withColumn("path", F.xxhash64("dataset", "object_key"))
        .select("*", F.posexplode(records).alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .withColumn(
            "cells", F.slice(csv_text.cells(F.col("record")), 1, F.size("columns"))
        )
        .withColumn("numbers", F.transform("cells", _parse_number))
        .withColumns(
            {"least": F.array_min("numbers"), "greatest": F.array_max("numbers")}
        )
        .select("*", F.posexplode("cells").alias("position", "cell"))
        .withColumn("column", F.get("columns", "position"))
        .select("*", "column.*", F.get("numbers", "position").alias("number"))
    )


def _parse_number(cell: Column) -> Column:
    """Parse a double. Most cells are non-numeric, and the regex rejects them faster than a cast."""
    return F.when(cell.rlike(cells.NUMBER_PATTERN), cell.try_cast("double"))


def _build_cell_features() -> dict[str, Column]:
    cell, number = F.col("cell"), F.col("number")
    record_min = F.col("least")
    record_max = F.col("greatest")
    is_text = number.isNull() & F.col("is_filled")
    return {
        "is_date": is_text & cell.rlike(cells.DATE_PATTERN),
        "is_wordy": is_text & cell.rlike(r"\p{Ll}|\S \S"),
        "is_code": F.col("is_filled") & cell.rlike(r"\A[A-Z_0-9]{3,}\z"),
        "is_number": number.isNotNull(),
        "has_hundredths": F.abs(number * 10 - F.rint(number * 10)) > 1e-6,
        "is_year_like": (number == F.rint(number)) & number.between(1000, 3000),
        "is_small": F.abs(number) < 10,
        "is_placeholder": number < -1000,
        "is_mean_of_others": (record_min < record_max)
        & (F.abs(number - (record_min + record_max) / 2) < 0.01),
    }


def _profile_columns(cells_df: DataFrame) -> DataFrame:
    """Compute ``trait_shares`` and ``fingerprints`` per column, with map-side aggregation."""
    filled_count = F.count_if("is_filled")
    match_rates = [
        F.count_if(predicate) / F.greatest(filled_count, F.lit(1))
        for predicate in _build_cell_features().values()
    ]
    fingerprints = [
        F.min(F.when(F.col("is_filled"), F.xxhash64("path", "cell", F.lit(seed))))
        for seed in range(NUM_FINGERPRINTS)
    ]
    return (
        cells_df.withColumn("is_filled", ~cells.is_missing(F.col("cell")))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.array(filled_count / F.count("*"), *match_rates).alias("trait_shares"),
            F.array(*fingerprints).alias("fingerprints"),
        )
    )


def _build_fingerprint_index(fingerprints: DataFrame) -> DataFrame:
    """Return the min and max file ID per fingerprint and role, to detect matches in other files."""
    file_id_by_role = {
        role: F.when(F.col("role") == role, F.col("file_id")) for role in ROLES
    }
    return (
        fingerprints.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            *(
                F.min(file_id).alias(f"first_{role}")
                for role, file_id in file_id_by_role.items()
            ),
            *(
                F.max(file_id).alias(f"last_{role}")
                for role, file_id in file_id_by_role.items()
            ),
        )
    )
