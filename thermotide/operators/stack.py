"""Union the results of several datasets into one report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import DATASETS, Dataset


def stack_datasets(build_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    """Union each dataset's rows with a leading ``dataset`` column; missing columns are null."""
    union_df, *remaining_dfs = (
        build_df(dataset).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset in DATASETS
    )
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df
