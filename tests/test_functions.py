"""Test column expressions against plain Python reference implementations."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tests.helpers import create_df
from thermotide.functions import cells, csv_text, periods
from thermotide.functions.measures import round_half_up

fast_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def text_lists_strategy(*tokens: str) -> st.SearchStrategy[list[str]]:
    text_strategy = st.lists(st.sampled_from(tokens), max_size=9).map("".join)
    return st.lists(text_strategy, min_size=60, max_size=200)


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def parse_expected_number(text: str) -> float | None:
    is_ascii_number = re.fullmatch(r"\s*[-+.0-9a-zA-Z]+\s*", text, re.ASCII)
    try:
        return float(text) if is_ascii_number and not math.isnan(float(text)) else None
    except ValueError:
        return None


@fast_settings
@given(
    text_lists_strategy(
        *"0123.-+eE xXpdf_,\t\x01",
        "inf",
        "INFINITY",
        "NaN",
        "\N{ARABIC-INDIC DIGIT ONE}",
    )
)
@example(
    [
        "12",
        "1.",
        ".5",
        "2.5E-1",
        " +3\n",
        "-Inf",
        "1e999",
        "2.25d",
        "0x1p2",
        "\x011",
        "1 2",
    ]
)
def test_to_number_accepts_only_decimals_and_infinity(spark, texts):
    assert evaluate(spark, cells.to_number, texts) == [
        parse_expected_number(text) for text in texts
    ]


def test_to_label_replaces_only_missing_values(spark):
    valid = [" NA ", "na", "007", " ", "NAN"]
    missing = [None, *cells.MISSING_TOKENS]
    assert evaluate(spark, cells.to_label, valid + missing) == valid + ["nan"] * len(
        missing
    )
    assert evaluate(spark, lambda cell: cells.to_label(cell, None), ["NA", "A"]) == [
        None,
        "A",
    ]


@pytest.mark.parametrize(
    ("data_type", "good", "harmless", "bad"),
    [
        (
            LongType(),
            {"1995": 1995, "1995.0": 1995, " 2e3 ": 2000, "-5": -5},
            [None, "NA", "unknown", "1995d"],
            ["1987.5", "inf", "1e19", "9223372036854775808"],
        ),
        (
            DateType(),
            {"1994-6-1": date(1994, 6, 1), "2000-02-29": date(2000, 2, 29)},
            [None, "", "null"],
            [
                "1900-02-29",
                "15/04/1880",
                " 1994-06-01",
                "1994-06-01\n",
                "1994-06",
                "994-06-01",
            ],
        ),
    ],
)
def test_classifies_time_values_as_valid_missing_or_invalid(
    spark, data_type, good, harmless, bad
):
    def cast_and_validate(cell):
        return F.struct(
            cells.cast_cell(cell, data_type), cells.is_invalid_time(cell, data_type)
        )

    assert evaluate(spark, cast_and_validate, [*good, *harmless, *bad]) == [
        *((value, False) for value in good.values()),
        *[(None, False)] * len(harmless),
        *[(None, True)] * len(bad),
    ]


@fast_settings
@given(text_lists_strategy("a", " ", ",", ",", '"', '"', '""', "\n", "\r\n"))
@example(
    ['a,"b\r\nc"\r\n\r\n"d""",\n', '"open\n,a', "\N{BYTE ORDER MARK}a,b\n\nc", "", "\n"]
)
def test_csv_parsing_matches_stdlib(spark, contents):
    def parse_with_stdlib(content: str) -> list[list[str]]:
        buffer = io.StringIO(content.removeprefix(csv_text.BYTE_ORDER_MARK), newline="")
        return [record for record in csv.reader(buffer) if record]

    def parse_with_spark(content):
        return F.transform(csv_text.records(content), csv_text.cells)

    expected = [parse_with_stdlib(content) for content in contents]
    assert evaluate(spark, parse_with_spark, contents) == expected
    headers = [records[0] if records else [] for records in expected]
    assert evaluate(spark, csv_text.header, contents) == headers


def test_has_open_quote_flags_only_unclosed_quoted_cells(spark):
    records = {
        '"a': True,
        'a,"b""': True,
        '"a",b': False,
        '5" gauge': False,
        '"a"b"': False,
    }
    assert evaluate(spark, csv_text.has_open_quote, records) == list(records.values())


def test_large_cell_is_not_truncated(spark):
    cell = 'a"\n,' * 100_000
    content = '"' + cell.replace('"', '""') + '",end'
    assert evaluate(spark, csv_text.header, [content]) == [[cell, "end"]]


@fast_settings
@given(
    st.lists(
        st.floats() | st.integers(-(10**9), 10**9).map(lambda n: n / 2e6), min_size=60
    )
)
@example(
    [
        0.0000005,
        -0.0000005,
        1.0000015,
        -1e-9,
        0.12345678,
        1e300,
        math.inf,
        math.nan,
        None,
    ]
)
def test_round_half_up_matches_spark_round(spark, values):
    actual = evaluate(spark, lambda _: round_half_up("value", 6), values, "double")
    expected = evaluate(spark, lambda value: F.round(value, 6), values, "double")
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_out_of_range_years_share_a_bucket(spark):
    buckets = {
        1849: -1,
        1850: 1850,
        1859: 1850,
        2099: 2090,
        2100: -1,
        -(2**63): -1,
        None: -1,
    }
    assert evaluate(spark, periods.year_bucket, buckets, "bigint") == list(
        buckets.values()
    )


@given(st.integers(1830, 2120), st.integers(1830, 2120))
def test_buckets_between_returns_exact_buckets_for_year_range(start_year, end_year):
    expected = {
        year // 10 * 10 if 1850 <= year < 2100 else -1
        for year in range(start_year, end_year + 1)
    }
    assert periods.buckets_between(start_year, end_year) == sorted(expected)
