"""Create small DataFrames from in-memory data."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as counts or model parameters.

    Using Arrow gives the optimiser size statistics and avoids a Python worker for the scan.
    """
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(parsed_schema))
    return spark.createDataFrame(arrow_table, parsed_schema).coalesce(1)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return spark.range(1).select(*null_cols).limit(0)
