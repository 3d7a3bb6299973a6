"""Detect upstream schema drift from the headers of landed files."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.landing.parsing import with_headers


def check_headers(files: DataFrame) -> DataFrame:
    """Return each file's missing and extra columns as pipe-delimited strings."""
    return with_headers(files).select(
        "file_id",
        F.size("header").cast("long").alias("column_count"),
        F.array_join("missing", "|").alias("missing_columns"),
        F.array_join(F.filter("header", _is_extra), "|").alias("extra_columns"),
        (F.size("missing") == 0).alias("header_ok"),
    )


def find_renames(files: DataFrame) -> DataFrame:
    """Infer the new name of each required column that is missing from a file.

    Prefer a name that differs only in case or surrounding spaces. Otherwise, if the header has the
    expected number of columns, assume their order is unchanged and match by position.
    """

    def matches_required_column(name: Column) -> Column:
        normalised = F.translate(
            F.trim(name), string.ascii_uppercase, string.ascii_lowercase
        )
        return normalised == F.col("required_column")

    name_match = F.get(F.filter("header", matches_required_column), 0)
    expected_index = (
        F.array_position("required", F.col("required_column")).cast("int") - 1
    )
    candidate = F.get("header", expected_index)
    position_match = F.when(
        (F.size("header") == F.size("required")) & _is_extra(candidate), candidate
    )
    method = (
        F.when(name_match.isNotNull(), "spelling")
        .when(position_match.isNotNull(), "position")
        .otherwise("unresolved")
    )
    missing_column = F.explode(F.when(F.size("header") > 0, F.col("missing")))
    return (
        with_headers(files)
        .withColumn("required_column", missing_column)
        .select(
            "file_id",
            "required_column",
            F.coalesce(name_match, position_match).alias("found_name"),
            method.alias("method"),
        )
    )


def _is_extra(name: Column) -> Column:
    return ~F.array_contains("required", name)
