"""Pandas UDF helpers for the few NumPy statistics that Spark's built-in functions can't express.

Spark groups the rows and sends them to Python in Arrow batches, with one short series per row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's 64 MB default is too large: each worker holds several copies, in both the JVM and Python.
_BATCH_BYTES_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", str(3 * 1024**2))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured."""
    key, value = _BATCH_BYTES_SETTING
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def collect_series_arrays(annual_series: DataFrame, *value_cols: str) -> DataFrame:
    """Collect ``year`` and each value column into arrays sorted by year, one row per entity.

    ``annual_series`` has one row per entity and year, so the number of years bounds the array size.
    """
    sorted_rows = F.sort_array(F.collect_list(F.struct("year", *value_cols)))
    return annual_series.groupBy("entity").agg(
        *(sorted_rows[name].alias(name) for name in ("year", *value_cols))
    )


def make_series_udf(
    statistic: Callable[..., tuple], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``statistic`` in a pandas UDF.

    ``statistic`` takes the arrays of one series and returns a tuple matching ``schema_ddl``.
    NaN in the result becomes null.
    """
    schema = StructType.fromDDL(schema_ddl)

    def compute_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(statistic, *columns)), columns=schema.names)

    limit_arrow_batch_size(SparkSession.active())
    return F.pandas_udf(compute_batch, schema)


def lower_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC and lowercase it, independent of locale."""

    def normalise_batch(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return F.pandas_udf(normalise_batch, "string")(text)
