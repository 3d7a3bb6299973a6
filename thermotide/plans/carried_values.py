"""Lookback state: each entity's last few unrounded values as of the end of every decade.

Later facts need no other history, so a mart repair reads these values instead of earlier staging
partitions. Each partition records the staging directories it was derived from, so a staging change
invalidates only the partitions from that decade onwards, which are then recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from thermotide.datasets import ENTITY, YEAR, Dataset, field_with_comment
from thermotide.functions.periods import CATCH_ALL_BUCKET, year_bucket
from thermotide.plans.marts import MART_SPECS, MartSpec
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import PartitionLayout, Table

THROUGH = field_with_comment(
    "through", LongType(), "The last decade that these values sum up"
)


def carried_values(
    warehouse: Warehouse, dataset: Dataset, before: int | None = None
) -> Table:
    """Refresh and return the lookback table, for all decades or those earlier than ``before``."""
    spec = MART_SPECS[dataset]
    staging = warehouse.updatable_staging(dataset)
    value_field = field_with_comment(
        spec.value, DoubleType(), "The value behind a fact, unrounded"
    )
    schema = StructType([YEAR, ENTITY, value_field, THROUGH])
    layout = PartitionLayout("decade", F.col("through"))
    table = warehouse.table(
        f"{dataset.mart_name}_carried_values", schema, layout
    ).prepare()

    decades = sorted((staging.partitions() | table.partitions()) - {CATCH_ALL_BUCKET})
    decades = [decade for decade in decades if before is None or decade < before]
    digests = staging.running_digests(decades)
    stored_digests = table.versions.current().progress
    stale_decades = [
        decade
        for decade in decades
        if stored_digests.get(str(decade)) != digests[decade]
    ]
    if stale_decades:
        to_refresh = [decade for decade in decades if decade >= stale_decades[0]]
        previous_df = table.read(decades[: -len(to_refresh)][-1:]).drop("through")
        values_df = previous_df.unionByName(spec.kept_rows(staging.read(to_refresh)))
        progress = {str(decade): digests[decade] for decade in to_refresh}
        table.replace_partitions(
            _carry_forward(values_df, spec, to_refresh), to_refresh, progress
        )
    return table


def _carry_forward(
    values_df: DataFrame, spec: MartSpec, decades: list[int]
) -> DataFrame:
    """Replicate each value for every decade that ends with it in the entity's lookback window."""
    start, end = F.col("own"), F.col("until")
    latest_first = Window.partitionBy("entity", "own").orderBy(
        F.desc("year"), F.desc(spec.value)
    )
    entity_window = Window.partitionBy("entity").orderBy("year", spec.value)
    valid_decades = F.filter(
        F.lit(decades), lambda d: (d >= start) & (end.isNull() | (d < end))
    )
    return (
        values_df.withColumn("own", year_bucket(F.col("year")))
        .withColumn("place", F.row_number().over(latest_first))
        .filter(F.col("place") <= spec.look_back)
        .withColumn("until", F.lead("own", spec.look_back).over(entity_window))
        .withColumn("through", F.explode(valid_decades))
    )
