"""Read records from CSV files of any size, in parallel across each file's input splits.

Whether a newline is inside a quoted cell depends on all preceding text. However, each line's ending
quote state can be computed independently for both possible starting states. A prefix scan, first
within each split and then across splits, composes these state transitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.functions import csv_text
from thermotide.operators.joins import materialise_lookup

_SPLIT_KEYS = ["uri", "split"]


class MalformedCsvError(ValueError):
    """Raised when a CSV file has an unterminated quote."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per LF-delimited line, with its ``text`` and source file ``uri``.

    ``place`` orders the lines within a file, but its values are not deterministic across scans.
    """
    split_offset = F.col("_metadata.file_block_start").alias("split")
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.struct(split_offset, F.monotonically_increasing_id().alias("serial")).alias(
            "place"
        ),
        F.col("value").alias("text"),
    )


def as_records(lines_df: DataFrame) -> DataFrame:
    """Strip the CR of CRLF endings and drop empty lines. Each line is treated as a full record."""
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines_df.filter(~text.isin("", "\r")).withColumn("text", stripped_text)


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Reassemble records whose quoted cells span lines. Raises on an unterminated quote."""
    text = F.col("text")
    open_from_unquoted = csv_text.has_open_quote(text)
    open_from_quoted = csv_text.has_open_quote(F.concat(F.lit('"'), text))
    state_cols = {
        "split": F.col("place.split"),
        "opens": open_from_unquoted,
        "stays_open": open_from_quoted,
    }
    lines_df = materialise(lines_df.withColumns(state_cols))

    # Each line preserves the quote state, toggles it, or resets it regardless of the prior state.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    lines_df = _with_running_aggregate(
        lines_df, "flips", (opens & ~stays_open).cast("long"), F.sum, _add_offset
    )
    is_toggled = F.col("flips") % 2 == 1
    state_reset = F.when(
        opens == stays_open, F.struct("place", (opens != is_toggled).alias("state"))
    )
    lines_df = _with_running_aggregate(
        lines_df, "settled", state_reset, F.max, F.greatest
    )
    lines_df = lines_df.withColumn(
        "goes_on", F.coalesce("settled.state", F.lit(False)) != is_toggled
    )
    lines_df = materialise(lines_df.select(*_SPLIT_KEYS, "place", "text", "goes_on"))

    files_df = lines_df.groupBy("uri").agg(F.max_by("goes_on", "place").alias("is_cut"))
    if malformed_file := files_df.filter("is_cut").first():
        raise MalformedCsvError(f"A quote never closes in {malformed_file.uri}")

    is_record_end = (~F.col("goes_on")).cast("long")
    numbered_df = _with_running_aggregate(
        lines_df, "ended", is_record_end, F.sum, _add_offset
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "text")))
    return (
        numbered_df.groupBy("uri", (F.col("ended") - is_record_end).alias("record"))
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .drop("record")
    )


def _with_running_aggregate(
    lines_df: DataFrame,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a running aggregate of ``value`` per file, up to and including the current line."""
    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(aggregate(value).alias(output_col))
    splits_df = splits_df.withColumn(
        output_col, aggregate(F.col(output_col)).over(preceding_splits)
    )
    running_in_split = aggregate(value).over(
        Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    )
    joined_df = lines_df.join(materialise_lookup(splits_df), _SPLIT_KEYS)
    return joined_df.withColumn(
        output_col, combine(F.col(output_col), running_in_split)
    )


def _add_offset(earlier: Column, own: Column) -> Column:
    return F.zeroifnull(earlier) + own
