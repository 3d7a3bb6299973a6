"""Parse string cells as labels, numbers or dates, and detect missing or invalid values.

Numbers are parsed leniently, so malformed values become null. Times are validated strictly, because
a reading with the wrong time is worse than a failed load. No result depends on
``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from thermotide.datasets import MISSING_LABEL

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stricter than Spark's casts, which also accept values like '2.25d', '0x1p2' and '1994-06-01T00'.
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
NUMBER_PATTERN = rf"\A\s*+[+-]?+(?:{_DECIMAL}|(?i:inf|infinity))\s*+\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"

_LONG_BOUND = 2.0**63


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null or exactly matches one of ``MISSING_TOKENS``. Never null."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def to_label(cell: Column, missing_label: str | None = MISSING_LABEL) -> Column:
    """Return the text unchanged, or ``missing_label`` if it is missing."""
    return F.when(is_missing(cell), F.lit(missing_label)).otherwise(cell)


def to_number(cell: Column) -> Column:
    """Parse the cell as a double. Missing or malformed values become null, never NaN."""
    return F.when(
        _is_safe_to_cast(cell) | cell.rlike(NUMBER_PATTERN), cell.try_cast("double")
    )


def to_whole_number(cell: Column) -> Column:
    """Parse a 64-bit integer, accepting forms such as '1995.0'. Invalid values become null."""
    number = to_number(cell)
    return F.when(_is_valid_long(number), number.try_cast("long"))


def to_day(cell: Column) -> Column:
    """Parse a year-month-day date with optional zero padding. Invalid values become null."""
    return F.when(cell.rlike(DATE_PATTERN), cell.try_cast("date"))


def cast_cell(
    cell: Column, data_type: DataType, missing_label: str | None = MISSING_LABEL
) -> Column:
    """Cast the cell to ``data_type``. Invalid values, including times, become null without error."""
    if data_type == StringType():
        return to_label(cell, missing_label)
    parsers = {DoubleType(): to_number, LongType(): to_whole_number, DateType(): to_day}
    return parsers[data_type](cell)


def is_invalid_time(cell: Column, data_type: DataType) -> Column:
    """Check for a malformed date or a numeric year that is not a valid integer. Never null."""
    if data_type == DateType():
        return to_day(cell).isNull() & ~is_missing(cell)
    if data_type == LongType():
        return F.coalesce(~_is_valid_long(to_number(cell)), F.lit(False))
    return F.lit(False)


def _is_safe_to_cast(cell: Column) -> Column:
    """Check whether the cast alone can validate the cell, so that most cells skip the regex.

    Values that the cast accepts but the regex rejects are padded, end in a letter or are hexadecimal.
    """
    ends_in_digit = F.substring(cell, -1, 1).between("0", "9")
    return ends_in_digit & (cell >= "!") & ~cell.contains("x") & ~cell.contains("X")


def _is_valid_long(number: Column) -> Column:
    return (
        (number == F.rint(number)) & (number >= -_LONG_BOUND) & (number < _LONG_BOUND)
    )
