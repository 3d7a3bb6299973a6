"""Synthetic texts and tables for the text operator tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from thermotide import sql_text

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  WORDS\n",
    "naïve ÉCOLE İstanbul ß \N{WATER WAVE}\N{WATER WAVE} a\N{NO-BREAK SPACE}b \x00 \x1c",
    "今天天气很好我们去公园散步然后回家吃饭",
    "again " * 5000,
    "x" * 20_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(query_name: str, **tables: pa.Table) -> pa.Table:
    """Run a reference SQL query against the given tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return pa.table(connection.sql(sql_text.statement(query_name)))
