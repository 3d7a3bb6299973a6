"""Read extracts. An extract is one full release of a dataset, with its raw values as published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.datasets import Dataset
from thermotide.sources.csv_files import read_external_csv

# A DataFrame of strings, a table path ending in ".parquet", or any other path, which is read as CSV.
Extract = DataFrame | str

# Repartition in chunks of this many rows. Adjacent rows of a series pre-aggregate and compress better.
_RUN_ROWS = 64


def read_extract(spark: SparkSession, dataset: Dataset, extract: Extract) -> DataFrame:
    """Return an extract as string columns, given a DataFrame, a Parquet path or a CSV path."""
    if isinstance(extract, DataFrame):
        return extract
    if extract.rstrip("/").endswith(".parquet"):
        return repartition_for_parsing(spark.read.parquet(extract))
    return read_external_csv(spark, extract, dataset.required_columns)


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition an input with few splits so that expensive parsing uses all cores.

    An input that already has partitions for most cores is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    chunk_id = F.floor(F.monotonically_increasing_id() / _RUN_ROWS)
    return df.repartitionById(parallelism, (chunk_id % parallelism).cast("int"))
