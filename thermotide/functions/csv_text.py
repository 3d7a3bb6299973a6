"""Split CSV text stored in a string column into records and cells.

Spark's CSV source reads files and ``from_csv`` parses one record with a fixed schema. Neither can
split a whole file stored in a column or report the number of cells in a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_CELL_IN_FILE = rf'(?:{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A{BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)"
_CELL_IN_RECORD = rf'(?:{_QUOTED_TEXT}"?+)?+[^,]*+'
_CLOSED_CELL = rf'(?:{_QUOTED_TEXT}"|(?!"))[^,]*+'


def records(content: Column) -> Column:
    """Split a file into raw records, header first, dropping the byte-order mark and empty lines."""
    regex_records = F.regexp_extract_all(content, F.lit(rf"\G{_RECORD}"), 1)
    lines = F.array_remove(F.split(content, "\n"), "")
    is_plain = ~content.contains('"') & ~content.contains("\r")
    return F.when(is_plain & ~content.startswith(BYTE_ORDER_MARK), lines).otherwise(
        regex_records
    )


def header(content: Column) -> Column:
    """Return the column names in the file's first record, or an empty array if there is none."""
    first_record = F.regexp_extract(content, rf"\A{_RECORD}", 1)
    return F.when(first_record != "", cells(first_record)).otherwise(
        F.array().cast("array<string>")
    )


def split_raw_cells(record: Column) -> Column:
    """Split a record into raw cells, preserving quotes."""
    regex_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_IN_RECORD})")
    )
    return F.when(record.contains('"'), regex_cells).otherwise(F.split(record, ","))


def cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    return F.transform(split_raw_cells(record), unquoted)


def has_open_quote(record: Column) -> Column:
    """Check whether any cell in the record starts with an unterminated quote."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
    )


def unquoted(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes, keeping text after the closing quote."""
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)
