"""Read CSV files with headers as strings, and write them so that values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise, materialise_with_metrics
from thermotide.functions import csv_text
from thermotide.operators.conform import require_columns
from thermotide.operators.joins import (
    broadcast_if_small,
    estimate_lookup_bytes,
    lookup_join,
)
from thermotide.sources.csv_records import as_records, join_quoted_lines, read_lines

# Quotes are escaped by doubling them, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by one task, so cap the size of output files.
_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder, each with a header row."""
    df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(path)


def read_internal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output as strings. Fails on mismatched headers or malformed records."""
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(
        **_CSV_OPTIONS, **strict_options, lineSep="\n", multiLine=True
    ).csv(path)


def read_external_csv(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read the required columns as strings from an external CSV file, folder or glob.

    Columns are resolved against each file's own header. Short records are padded with nulls; long
    ones fail the job. Only LF or CRLF terminates a record, and only empty lines are skipped.

    Spark's built-in reader applies one header to all files, and cannot both split files and handle
    quoted newlines. So a first pass over the lines finds each file's header and identifies the few
    files with multiline records to reassemble.
    """
    lines_df = read_lines(spark, path)
    records_df = as_records(lines_df)
    headers_df, has_multiline = _validate_headers(
        _summarize_headers(records_df, required_cols), required_cols
    )
    if has_multiline:
        multiline_files_df = headers_df.filter("spans_lines")
        merged_df = join_quoted_lines(
            lookup_join(lines_df, multiline_files_df, ["uri"], "left_semi")
        )
        merged_df = materialise(as_records(merged_df))
        records_df = lookup_join(
            records_df, multiline_files_df, ["uri"], "left_anti"
        ).unionByName(merged_df)
        headers_df = headers_df.filter("NOT spans_lines").union(
            _summarize_headers(merged_df, required_cols)
        )
        headers_df, _ = _validate_headers(headers_df, required_cols)

    # Headers are filtered out by text, which also drops identical data records, so add those back.
    text = F.col("text")
    header_text = F.col("first_record")
    data_df = lookup_join(
        records_df.drop("place"), headers_df, ["uri"], where=text != header_text
    )
    header_copies_df = headers_df.withColumn(
        "text", F.explode(F.array_repeat(header_text, F.col("copies") - 1))
    )
    return _select_required_columns(
        data_df.unionByName(header_copies_df), required_cols
    )


def _summarize_headers(
    records_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Return each file's ``first_record``, its occurrence count (``copies``) and its columns."""
    text = F.col("text")
    is_header_candidate = reduce(
        and_, (text.contains(name.partition('"')[0]) for name in required_cols)
    )
    groups_df = records_df.groupBy("uri", F.when(is_header_candidate, text)).agg(
        F.min(F.struct("place", "text")).alias("first"),
        F.count("*").alias("count"),
        F.bool_or(csv_text.has_open_quote(text)).alias("spans_lines"),
    )
    files_df = groups_df.groupBy("uri").agg(
        F.min("first")["text"].alias("first_record"),
        F.min_by("count", "first").try_cast("int").alias("copies"),
        F.bool_or("spans_lines").alias("spans_lines"),
    )
    col_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in required_cols)
    )
    headers_df = files_df.withColumn("header", csv_text.cells(F.col("first_record")))
    return headers_df.withColumns({"places": col_indices, "width": F.size("header")})


def _validate_headers(
    headers_df: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the header lookup and whether any file is multiline. Raises on missing columns."""
    has_missing_cols = F.array_contains("places", -1) & ~F.col("spans_lines")
    headers_df, metrics = materialise_with_metrics(
        headers_df,
        size=estimate_lookup_bytes(headers_df.columns),
        spans_lines=F.bool_or("spans_lines"),
        bad_header=F.min(F.when(has_missing_cols, F.col("header"))),
    )
    if metrics["bad_header"] or not metrics["size"]:
        require_columns(metrics["bad_header"] or [], required_cols)
    return broadcast_if_small(headers_df, metrics["size"]), metrics["spans_lines"]


def _select_required_columns(
    records_df: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    """Extract the required columns by their position in each file. Empty cells become null."""
    width_error = F.raise_error(
        F.format_string("Record with too many cells: '%s'", "text")
    )

    def get_cell(index: int) -> Column:
        raw_value = F.get("cells", F.col("places")[index])
        return F.when(F.size("cells") > F.col("width"), width_error).otherwise(
            raw_value
        )

    cells_df = records_df.withColumn("cells", csv_text.split_raw_cells(F.col("text")))
    raw_df = cells_df.select(
        *(get_cell(index).alias(f"_{index}") for index in range(len(required_cols)))
    )
    unquoted_df = raw_df.withColumns(
        {name: csv_text.unquoted(F.col(name)) for name in raw_df.columns}
    )
    return unquoted_df.select(
        *(F.nullif(name, F.lit("")) for name in raw_df.columns)
    ).toDF(*required_cols)
