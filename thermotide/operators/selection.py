"""Row selection: filtering on computed columns and taking the top rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark pushes a filter below its input projections and inlines their expressions once per
    reference. Generators are not pushed down, so using one evaluates each column only once.
    """
    singleton_or_null = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_or_null)).drop("_kept")


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values in each group; nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation leaves one
    row per group in each task before the shuffle, so a hot key costs no more than any other.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("_row"))
    return max_df.select(*keys, "_row.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return each key's top rows, ranked in ``place``. Spark prunes the rest before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)
