"""Exact quantiles and ranks, computed without loading a large group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.operators.joins import lookup_join
from thermotide.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    dispatch_by_group_size,
    rank_distinct_values,
)


def summarise_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    aggregates: Sequence[Column],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return one row per group with ``aggregates`` and an exact quantile for each probability.

    Quantiles use linear interpolation, and ``value_col`` must not contain nulls. Spark's
    ``percentile`` buffers a whole group in one task's memory, so it is only used for small groups.
    """

    def summarise_in_memory(groups_df: DataFrame) -> DataFrame:
        quantiles = F.percentile(value_col, list(probabilities.values())).alias(
            "_quantiles"
        )
        quantile_cols = {
            name: F.col("_quantiles")[i] for i, name in enumerate(probabilities)
        }
        summary_df = groups_df.groupBy(*keys).agg(*aggregates, quantiles)
        return summary_df.withColumns(quantile_cols).drop("_quantiles")

    def summarise_by_rank(groups_df: DataFrame) -> DataFrame:
        quantile_cols = [
            _quantile(value_col, p).alias(name) for name, p in probabilities.items()
        ]
        quantiles_df = (
            rank_distinct_values(groups_df, keys, value_col)
            .groupBy(*keys)
            .agg(*quantile_cols)
        )
        return lookup_join(
            groups_df.groupBy(*keys).agg(*aggregates), quantiles_df, keys
        )

    return dispatch_by_group_size(
        df, keys, summarise_in_memory, summarise_by_rank, skew_threshold
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank: one plus the number of rows with a greater value, so ties share it.

    ``df`` is read twice, so materialise it first if it is expensive to compute.
    """
    values_df = df.select(F.lit(0).alias("_group"), value_col)
    rows_above = F.col("group_rows") - F.col("rows_below") - F.col("ties")
    ranks_df = rank_distinct_values(values_df, ["_group"], value_col).select(
        value_col, (rows_above + 1).alias(output_col)
    )
    return lookup_join(df, ranks_df, [value_col])


def _quantile(value_col: str, probability: float) -> Column:
    def value_at(position: Column) -> Column:
        in_range = position.between(
            F.col("rows_below"), F.col("rows_below") + F.col("ties") - 1
        )
        return F.max(F.when(in_range, F.col(value_col)))

    position = (F.col("group_rows") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
