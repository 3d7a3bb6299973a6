"""Checks for duplicate keys and gaps in time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import Dataset
from thermotide.functions.measures import finite, present
from thermotide.operators.series import by_year, change


def find_duplicate_keys(staged_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return duplicate keys. A ``variant_count`` of 1 means identical values; more is a conflict."""
    value = finite(dataset.headline)
    return (
        staged_df.filter(F.col(dataset.time).isNotNull())
        .groupBy(
            *dataset.key, *(present(name).alias(name) for name in dataset.measures)
        )
        .count()
        .groupBy("entity", F.col(dataset.time).alias("period"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variant_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("period", F.col("period").cast("string"))
    )


def summarize_year_coverage(years_df: DataFrame) -> DataFrame:
    """Return the year range and gap statistics per entity. The input may contain duplicates."""
    gap = F.col("gap")
    longest_gap = F.min(
        F.when(gap > 0, F.struct(-gap, (F.col("year") - gap).alias("start")))
    )
    return (
        years_df.select("entity", "year")
        .distinct()
        .withColumn("gap", F.coalesce(change("year", by_year("entity")) - 1, F.lit(0)))
        .groupBy("entity")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("year_count"),
            F.count_if(gap > 0).alias("gap_count"),
            F.max(gap).alias("longest_gap"),
            longest_gap["start"].alias("longest_gap_start"),
        )
    )
