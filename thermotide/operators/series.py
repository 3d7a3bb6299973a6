"""Operators for time series in long format, with one series per value of ``keys``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermotide.functions.periods import calendar_year
from thermotide.functions.statistics import median_of_sorted
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.operators.selection import max_row_per_group
from thermotide.operators.skew import (
    SKEW_THRESHOLD_ROWS,
    dispatch_by_group_size,
    with_sliced_window,
)

GRAINS = ("month", "quarter", "year")

# Two split points are tied if their squared deviations differ by no more than this.
SPLIT_TOLERANCE = 1e-9


def by_year(*keys: str) -> WindowSpec:
    """Return a window for series with one row per year, which bounds the partition size."""
    return Window.partitionBy(*keys).orderBy("year")


def daily_window(*keys: str) -> WindowSpec:
    """Return a window for series with one row per day, which bounds the partition size."""
    return Window.partitionBy(*keys).orderBy("day")


def change(value_col: str, window: WindowSpec) -> Column:
    """Return the difference from the previous row, ignoring time gaps; null for the first row."""
    return F.col(value_col) - F.lag(value_col).over(window)


def rolling_mean(value_col: str, window: WindowSpec, window_size: int) -> Column:
    """Average up to ``window_size`` rows ending at the current row, ignoring time gaps."""
    return F.avg(value_col).over(window.rowsBetween(1 - window_size, 0))


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_size: int,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add :func:`rolling_mean` as ``trailing_mean``, allowing any number of duplicate timestamps.

    Ties in time are ordered by ascending value, so the result is independent of input order. A
    series with more than ``crowded_rows`` rows is split across tasks.
    """
    order_by = [time_col, value_col]

    def mean_over(window: WindowSpec) -> Column:
        return rolling_mean(value_col, window, window_size)

    def apply_window(series_df: DataFrame) -> DataFrame:
        return series_df.withColumn(
            "trailing_mean", mean_over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    def apply_sliced_window(series_df: DataFrame) -> DataFrame:
        return with_sliced_window(
            series_df, keys, order_by, window_size - 1, "trailing_mean", mean_over
        )

    return dispatch_by_group_size(
        df, keys, apply_window, apply_sliced_window, crowded_rows
    )


def with_local_median(
    df: DataFrame, value_col: str, window: WindowSpec, neighbours: int
) -> DataFrame:
    """Add ``local_median``, a centred rolling median with ``neighbours`` rows on each side.

    ``support`` counts the values used, fewer near the ends. ``value_col`` must not contain nulls.
    """
    values = [
        F.lag(value_col, offset).over(window)
        for offset in range(-neighbours, neighbours + 1)
    ]
    support = F.count("*").over(window.rowsBetween(-neighbours, neighbours))
    # Sort descending so that nulls from offsets outside the series come last.
    return (
        df.withColumns(
            {"_nearby": F.sort_array(F.array(*values), asc=False), "support": support}
        )
        .withColumn(
            "local_median", median_of_sorted(F.col("_nearby"), F.col("support"))
        )
        .drop("_nearby")
    )


def year_end_value(
    df: DataFrame, keys: Sequence[str], sources: Sequence[Column], output_col: str
) -> DataFrame:
    """Return the value on the latest ``day`` of each series and calendar year as ``output_col``.

    Uses the first of ``sources`` that is non-null on that day, taking the maximum if there are
    several rows. The day is selected before nulls are filtered, so a year whose last day has no
    value is dropped even if earlier days have one.
    """
    source_cols = {f"_source_{i}": source for i, source in enumerate(sources)}
    dated_df = (
        df.filter(F.col("day").isNotNull())
        .withColumns({"year": calendar_year(), **source_cols})
        .select(*keys, "year", "day", *source_cols)
    )
    return (
        max_row_per_group(dated_df, [*keys, "year"], ["day", *source_cols])
        .select(*keys, "year", F.coalesce(*source_cols).alias(output_col))
        .filter(F.col(output_col).isNotNull())
    )


def last_per_period(
    df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the last row of each month, quarter and year, with ``grain`` and ``period_start``.

    The last row of a quarter or year is also the last of a month, so the input is aggregated once,
    by month. A monthly row ends its quarter or year if the next one falls outside that period.
    """
    dated_df = df.filter(F.col("day").isNotNull()).withColumn(
        "_month", F.trunc("day", "month")
    )
    month_end_df = max_row_per_group(
        dated_df, [*keys, "_month"], ["day", *tie_breakers]
    )

    def truncate_to_grain(date_col: str) -> Column:
        return F.call_function("trunc", F.col(date_col), F.col("grain"))

    return (
        month_end_df.withColumn("_next_day", F.lead("day").over(daily_window(*keys)))
        .withColumn("grain", F.explode(F.lit(list(GRAINS))))
        .filter(~truncate_to_grain("day").eqNullSafe(truncate_to_grain("_next_day")))
        .select("grain", truncate_to_grain("day").alias("period_start"), *df.columns)
    )


def join_as_of_year(
    df: DataFrame,
    annual_df: DataFrame,
    keys: Sequence[str],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """As-of join each row to the latest row of ``annual_df`` with the same or an earlier ``year``.

    ``annual_df`` has one row per series and year; ``column_mapping`` maps its columns to output
    names. Matches are resolved for the distinct years only, then equi-joined back to ``df``.
    """
    join_keys = [*keys, "year"]
    payload = F.struct(*(F.col(old).alias(new) for old, new in column_mapping.items()))
    keys_df = df.select(*join_keys).distinct()
    payloads_df = annual_df.select(*join_keys, payload.alias("_offer"))
    is_key_row = F.col("_offer").isNull()
    as_of_window = Window.partitionBy(*keys).orderBy("year", is_key_row)
    lookup_df = (
        keys_df.unionByName(payloads_df, allowMissingColumns=True)
        .withColumn("_latest", F.last("_offer", ignorenulls=True).over(as_of_window))
        .filter(is_key_row)
        .select(*join_keys, "_latest.*")
    )
    return lookup_join(df, materialise_lookup(lookup_df), join_keys, "left")


def find_best_split(
    annual_df: DataFrame, keys: Sequence[str], value_col: str, min_years: int
) -> DataFrame:
    """Find the change point of each annual series that minimises within-segment squared deviations.

    Returns ``year_count``, ``break_year`` (the second segment's first year) and ``shift`` (the
    second segment's mean minus the first's). Ties resolve to the earliest split. Series too short
    for two segments of ``min_years`` years are omitted.
    """
    full_window = Window.partitionBy(*keys)
    year_window = by_year(*keys)
    year_count = F.col("year_count")
    years_before = F.col("_years_before")
    # The two segments' deviations sum to zero, so one running sum scores every split point.
    shift = (
        -F.col("_sum_before")
        * year_count
        / (years_before * (year_count - years_before))
    )
    best_splits_df = (
        annual_df.withColumn(
            "_deviation", F.col(value_col) - F.avg(value_col).over(full_window)
        )
        .withColumns(
            {
                "year_count": F.count("*").over(full_window),
                "_years_before": F.row_number().over(year_window) - 1,
                "_sum_before": F.sum("_deviation").over(year_window)
                - F.col("_deviation"),
            }
        )
        .filter(years_before.between(min_years, year_count - min_years))
        .withColumns({"shift": shift, "_gain": -shift * F.col("_sum_before")})
        .withColumn("_best_gain", F.max("_gain").over(full_window))
        .filter(F.col("_gain") >= F.col("_best_gain") - SPLIT_TOLERANCE)
    )
    earliest_split = F.min(
        F.struct(F.col("year").alias("break_year"), "year_count", "shift")
    )
    return (
        best_splits_df.groupBy(*keys)
        .agg(earliest_split.alias("_cut"))
        .select(*keys, "_cut.*")
    )
