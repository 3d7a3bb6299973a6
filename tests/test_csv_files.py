"""Tests for reading external CSV files and for lake round trips. All test data is synthetic."""

from __future__ import annotations

import gzip
import math
from datetime import date

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, spark_settings, to_sorted_tuples
from tests.made_up import timestamp_at
from thermotide.datasets import LANDED_FILES_SCHEMA, SEA_LEVEL, TEMPERATURE
from thermotide.landing.loads import validate_files
from thermotide.landing.parsing import get_valid_records
from thermotide.operators.conform import MissingColumnsError, conform, normalise
from thermotide.plans.refresh import ingest
from thermotide.sources.csv_files import read_external_csv
from thermotide.sources.csv_records import MalformedCsvError, read_lines

HEADER = ",".join(TEMPERATURE.required_columns) + "\n"


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(files: dict[str, str]):
        for name, text in files.items():
            data = text.encode()
            (tmp_path / name).write_bytes(
                gzip.compress(data) if name.endswith(".gz") else data
            )
        return read_external_csv(spark, str(tmp_path), ["a", "b"])

    return write_and_read


def test_resolves_columns_from_each_file_header(read):
    files = {
        "plain.csv": "a,b\n1,2\n",
        "reordered [copy] 100%+.csv": "extra,b,a,b\nx,4,3,ignored\n",
        "marked.csv": "\N{BYTE ORDER MARK}a,b\r\n\r\n5,6\r\n",
        "packed.csv.gz": "b,a\n8,7",
        "header only.csv": "\N{BYTE ORDER MARK}\n\na,b\n",
        "long header.csv": '"two\nlines",a,b\nx,9,0\n',
    }
    assert to_sorted_tuples(read(files)) == [
        ("1", "2"),
        ("3", "4"),
        ("5", "6"),
        ("7", "8"),
        ("9", "0"),
    ]


def test_parses_quotes_whitespace_and_short_records(read):
    df = read({"f.csv": 'a,b\n"x, ""y""\nz", padded \n#short\nback\\slash,"\\"\n'})
    assert_same_rows(
        df, [('x, "y"\nz', " padded "), ("#short", None), ("back\\slash", "\\")]
    )


def test_large_file_is_split_across_partitions(spark, read):
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read({"f.csv": "a,b\n" + "".join(f'{n},"x,{n}"\n' for n in range(1000))})
        assert df.rdd.getNumPartitions() > 4
        assert_same_rows(df, [(str(n), f"x,{n}") for n in range(1000)])


def test_large_multiline_file_is_split_across_partitions(spark, read, tmp_path):
    cells = [f'x\n\n"{n}",\r\n' * (n % 4) for n in range(1, 1000)] + ["long\n" * 2000]
    records = (
        f'{n},"{cell.replace(chr(34), 2 * chr(34))}"\r\n'
        for n, cell in enumerate(cells)
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read({"f.csv": "a,b\n" + "".join(records)})
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 10
        assert_same_rows(df, [(str(n), cell or None) for n, cell in enumerate(cells)])


@pytest.mark.parametrize(
    ("records", "entities"),
    [
        ('"a\nb",A,1990,1\n5" gauge,A,1991,2\n', ["a\nb", '5" gauge']),
        ("a\rb,A,1990,1\r\n", ["a\rb"]),
        ("\n \n\r\n", [" "]),
    ],
)
def test_ingest_keeps_every_record(lake, tmp_path, records, entities):
    (tmp_path / "f.csv").write_bytes((HEADER + records).encode())
    ingest(lake, TEMPERATURE, str(tmp_path / "f.csv"))
    assert_same_rows(lake.read(TEMPERATURE).select("entity"), zip(entities))


def test_ingest_rejects_unclosed_quote_after_literal_quote(lake, tmp_path):
    (tmp_path / "old.csv").write_text(HEADER + "Old,O,1990,1\n")
    ingest(lake, TEMPERATURE, str(tmp_path / "old.csv"))
    records = '5" gauge,A,1990,1\n"never closed,A,1991,2\nB,B,1992,3\nC,C,1993,4\n'
    (tmp_path / "new.csv").write_text(HEADER + records)
    with pytest.raises(MalformedCsvError, match="new.csv"):
        ingest(lake, TEMPERATURE, str(tmp_path / "new.csv"))
    assert to_sorted_tuples(lake.read(TEMPERATURE)) == [("Old", "O", "1990", "1.0")]


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(random=st.randoms(use_true_random=True))
def test_csv_reader_matches_landed_file_parser(spark, tmp_path_factory, random):
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "x",
        "\N{WATER WAVE}",
        HEADER,
    ]
    contents = [HEADER + "".join(random.choices(tokens, k=25)) + "x" for _ in range(60)]
    rows = [
        (n, "temperature", f"{n}.csv", timestamp_at(0), text)
        for n, text in enumerate(contents)
    ]
    landed_df = create_df(spark, rows, LANDED_FILES_SCHEMA)
    csv_dir = tmp_path_factory.mktemp("csv")
    accepted_ids = [
        row.file_id
        for row in validate_files(landed_df).filter("verdict = 'accepted'").collect()
    ]
    for file_id in accepted_ids:
        (csv_dir / f"{file_id}.csv").write_bytes(contents[file_id].encode())
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "32",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with spark_settings(spark, small_split_conf):
        actual_df = read_external_csv(spark, str(csv_dir), TEMPERATURE.required_columns)
        expected_df = get_valid_records(
            landed_df.filter(F.col("file_id").isin(accepted_ids)), TEMPERATURE
        )
        assert_same_rows(
            normalise(actual_df, TEMPERATURE), expected_df.select(TEMPERATURE.columns)
        )


def test_repeated_header_is_read_as_data(read):
    assert to_sorted_tuples(read({"f.csv": "a,b\n1,2\na,b\n"})) == [
        ("1", "2"),
        ("a", "b"),
    ]


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("a,B\n1,2\n", MissingColumnsError, r"\['b'\]; received \['a', 'B'\]"),
        ("", MissingColumnsError, r"received \[\]"),
        ('a,b\n"1,2\n3,4\n', MalformedCsvError, "never closes"),
        ("a,b\n1,2\n1,2,3\n", PySparkException, "too many cells: '1,2,3'"),
        ("a,b\n1,2,\n", PySparkException, "too many cells"),
    ],
)
def test_read_raises_on_invalid_file(read, text, error, message):
    with pytest.raises(error, match=message):
        read({"f.csv": text}).collect()


def test_lake_round_trip_preserves_values(spark, lake):
    labels = [
        " padded ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "\t",
    ]
    labels += ["#x", "007", "entity", "\N{BYTE ORDER MARK}x", "a\0b", "\N{WATER WAVE}"]
    labels += ["x" * 50_000]
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        2e23,
        math.inf,
        -math.inf,
        None,
    ]
    days = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31), None]
    rows = [
        (label, label, days[n % 4], numbers[n % 8], None, numbers[-n % 8])
        for n, label in enumerate(labels)
    ]
    assert lake.replace(SEA_LEVEL, create_df(spark, rows, SEA_LEVEL.schema)) == len(
        rows
    )
    assert repr(to_sorted_tuples(conform(lake.read(SEA_LEVEL), SEA_LEVEL))) == repr(
        to_sorted_tuples(rows)
    )
