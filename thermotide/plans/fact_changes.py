"""Row-level changes (CDC) that a feed would make to the sea-level mart, for downstream replicas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.datasets import SEA_LEVEL
from thermotide.functions.measures import LEVEL_SOURCE_COLUMNS, present, round_half_up
from thermotide.functions.periods import calendar_year
from thermotide.operators.changes import PRECEDENCE_COLUMNS, has_complete_key
from thermotide.operators.series import by_year
from thermotide.plans.marts import SEA_LEVEL_PLACES

MEASURES = ("old_level", "new_level", "old_yoy", "new_yoy")


def sea_level_changes(staged_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the facts that ``updates_df`` would insert, update or delete, with old and new values.

    Both states are computed in the same rows, so neither mart has to be built, stored or joined.
    """
    preceding_years = by_year("entity").rowsBetween(Window.unboundedPreceding, -1)

    def compute_yoy(level_col: str) -> Column:
        return F.col(level_col) - F.last(level_col, ignorenulls=True).over(
            preceding_years
        )

    old_level, new_level, old_yoy, new_yoy = map(F.col, MEASURES)
    change_type = (
        F.when(old_level.isNull(), "insert")
        .when(new_level.isNull(), "delete")
        .otherwise("update")
    )
    return (
        _levels_before_and_after(staged_df, updates_df)
        .withColumns(
            {"old_yoy": compute_yoy("old_level"), "new_yoy": compute_yoy("new_level")}
        )
        .withColumns({name: round_half_up(name, SEA_LEVEL_PLACES) for name in MEASURES})
        .filter(~(old_level.eqNullSafe(new_level) & old_yoy.eqNullSafe(new_yoy)))
        .select("entity", "year", change_type.alias("change_type"), *MEASURES)
    )


def _levels_before_and_after(staged_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return year-end levels before and after the updates; null where the mart has no row.

    Updates take precedence over staged rows of the same day, whose ``PRECEDENCE_COLUMNS`` are null.
    """
    reading = F.struct(
        "day",
        *PRECEDENCE_COLUMNS,
        *(present(name).alias(name) for name in LEVEL_SOURCE_COLUMNS),
    )
    is_staged = F.col("update_id").isNull()

    def coalesce_level(last_reading: Column) -> Column:
        return F.coalesce(*(last_reading[name] for name in LEVEL_SOURCE_COLUMNS))

    return (
        staged_df.unionByName(updates_df, allowMissingColumns=True)
        .filter(has_complete_key(SEA_LEVEL.key))
        .groupBy("entity", calendar_year().alias("year"))
        .agg(
            coalesce_level(F.max(F.when(is_staged, reading))).alias("old_level"),
            coalesce_level(F.max(reading)).alias("new_level"),
        )
    )
