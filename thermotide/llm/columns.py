"""Column and DataFrame helpers shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import new_scratch_path

_FRACTION_BITS = 53


def text_or_empty(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names.

    The struct passes through a generator, so it is evaluated once however often it is referenced.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    rename_map = {f"_{uuid.uuid4().hex}": name for name in field_names}
    expanded = df.select("*", F.inline(F.array(struct_col)).alias(*rename_map))
    return expanded.drop(*field_names).withColumnsRenamed(rename_map)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal, sent to the JVM as one string, not one expression per element."""
    elements = F.regexp_extract_all(F.lit(" ".join(map(str, values))), F.lit(r"\S+"), 0)
    return elements.cast(f"array<{element_type}>")


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _FRACTION_BITS) / float(
        2**_FRACTION_BITS
    )


def sample_training_rows(df: DataFrame, expected_rows: int) -> DataFrame:
    """Sample about ``expected_rows`` rows (all, if fewer) by content hash, then deduplicate."""
    fraction = expected_rows / max(df.count(), 1)
    return df.filter(uniform(*df.columns) < fraction).distinct()


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch storage so later reads can prune columns."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
