"""Helpers for years, decades and the decade buckets used to partition tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from thermotide.datasets import Dataset

# Each decade in this range has a bucket keyed by its first year. Other years use the catch-all.
FIRST_YEAR, LAST_YEAR = 1850, 2099
CATCH_ALL_BUCKET = -1
DECADE_BUCKETS = tuple(range(FIRST_YEAR, LAST_YEAR + 1, 10))

# Durations in microseconds, the unit of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def calendar_year(day: Column | str = "day") -> Column:
    """Extract the year from a date as a long, the type that all tables use for years."""
    return F.year(day).cast("long")


def year_of(dataset: Dataset) -> Column:
    """Return the year of a staging row, whether the time column holds a year or a date."""
    return (
        calendar_year(dataset.time)
        if dataset.time_type == DateType()
        else F.col(dataset.time)
    )


def decade(year: Column) -> Column:
    """Floor the year to a multiple of ten, including negative years."""
    return year - F.pmod(year, 10)


def year_bucket(year: Column) -> Column:
    """Return the partition bucket for a year. Null and out-of-range years use the catch-all."""
    return F.when(year.between(FIRST_YEAR, LAST_YEAR), decade(year)).otherwise(
        CATCH_ALL_BUCKET
    )


def buckets_between(start_year: int, end_year: int) -> list[int]:
    """Return the buckets that overlap ``start_year`` to ``end_year`` inclusive."""
    if start_year > end_year:
        return []
    buckets = [
        bucket
        for bucket in DECADE_BUCKETS
        if bucket <= end_year and bucket + 9 >= start_year
    ]
    needs_catch_all = start_year < FIRST_YEAR or end_year > LAST_YEAR
    return [CATCH_ALL_BUCKET, *buckets] if needs_catch_all else buckets


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(timestamp), 24 * MICROS_PER_HOUR).cast("int")
    )


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))
