"""Explicit schemas for the datasets, their marts and their update feeds.

Schemas are never inferred: every read and write uses one of these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Aggregate entities, and the placeholder label for a missing entity or code.
WORLD = "World"
HEMISPHERES = ("Northern Hemisphere", "Southern Hemisphere")
MISSING_LABEL = "nan"
NON_PLACE_ENTITIES = (WORLD, *HEMISPHERES, MISSING_LABEL)

# First and last year that the dashboards report on.
REPORTING_PERIOD = (1993, 2020)

# Measure column names in the staging tables.
ANOMALY = "global_temperature_anomaly"
CHURCH_WHITE_LEVEL = "sea_level_church_and_white_2011"
UHSLC_LEVEL = "sea_level_uhslc"
BLENDED_LEVEL = "sea_level_change"


def field_with_comment(name: str, data_type: DataType, description: str) -> StructField:
    """Create a nullable field with ``description`` stored as its column comment."""
    return StructField(name, data_type, True, {"comment": description})


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source dataset and its schema in each layer.

    Attributes:
        name: Short name used to derive table names.
        schema: Schema of the lake copy and the staging table.
        time: Time column that forms the natural key with ``entity``. The key is not enforced.
        headline: Primary measure, reported in the mart.
        plausible_limit: Maximum absolute value of a measure. Anything larger is a sentinel or error.
        published_as: Mapping from staging name to source name for columns renamed on ingest.
        mart_schema: Schema of the annual mart.
    """

    name: str
    schema: StructType
    time: str
    headline: str
    plausible_limit: float
    published_as: Mapping[str, str]
    mart_schema: StructType

    @property
    def staging_name(self) -> str:
        return f"stg_{self.name}"

    @property
    def mart_name(self) -> str:
        return f"fact_{self.name}"

    @property
    def feed_name(self) -> str:
        return f"{self.name}_updates"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required_columns(self) -> list[str]:
        """The source column names that an extract must contain."""
        return [self.published_as.get(name, name) for name in self.columns]

    @property
    def measures(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == DoubleType()]

    @property
    def key(self) -> list[str]:
        return ["entity", self.time]

    @property
    def time_type(self) -> DataType:
        return self.schema[self.time].dataType

    @property
    def feed_schema(self) -> StructType:
        """Schema of the update feed, which contains new and revised rows."""
        return StructType([UPDATE_ID, PUBLISHED_AT, RECEIVED_AT, *self.schema])


ENTITY = field_with_comment(
    "entity", StringType(), "Name of a place or of an aggregate such as World"
)
CODE = field_with_comment(
    "code", StringType(), "The publisher's short code for the entity"
)
YEAR = field_with_comment("year", LongType(), "Calendar year")
DAY = field_with_comment("day", DateType(), "Day of the reading")
UPDATE_ID = field_with_comment(
    "update_id", LongType(), "Identifies an update; replays repeat it"
)
PUBLISHED_AT = field_with_comment(
    "published_at", TimestampType(), "When the publisher issued the update"
)
RECEIVED_AT = field_with_comment(
    "received_at", TimestampType(), "When the update arrived"
)

TEMPERATURE = Dataset(
    name="temperature",
    schema=StructType(
        [
            ENTITY,
            CODE,
            YEAR,
            field_with_comment(
                ANOMALY, DoubleType(), "Deviation from the baseline, in °C"
            ),
        ]
    ),
    time="year",
    headline=ANOMALY,
    plausible_limit=10.0,
    published_as={ANOMALY: "near_surface_temperature_anomaly"},
    mart_schema=StructType(
        [
            YEAR,
            ENTITY,
            field_with_comment(
                "temperature_anomaly", DoubleType(), "The year's anomaly, in °C"
            ),
            field_with_comment(
                "anomaly_5yr_avg",
                DoubleType(),
                "Mean of this and four earlier rows, in °C",
            ),
        ]
    ),
)

SEA_LEVEL = Dataset(
    name="sea_level",
    schema=StructType(
        [
            ENTITY,
            CODE,
            DAY,
            field_with_comment(
                CHURCH_WHITE_LEVEL,
                DoubleType(),
                "Cumulative level of the long series, in mm",
            ),
            field_with_comment(
                UHSLC_LEVEL,
                DoubleType(),
                "Cumulative level of the sparse series, in mm",
            ),
            field_with_comment(
                BLENDED_LEVEL,
                DoubleType(),
                "The publisher's blend of both series, in mm",
            ),
        ]
    ),
    time="day",
    headline=BLENDED_LEVEL,
    plausible_limit=1000.0,
    published_as={BLENDED_LEVEL: "sea_level_average"},
    mart_schema=StructType(
        [
            YEAR,
            ENTITY,
            field_with_comment(
                BLENDED_LEVEL,
                DoubleType(),
                "Cumulative level at the year's last reading, in mm",
            ),
            field_with_comment(
                "yoy_change_mm", DoubleType(), "Change since the previous row, in mm"
            ),
        ]
    ),
)

# Listed in full-refresh load order.
DATASETS = (TEMPERATURE, SEA_LEVEL)

INDICATOR_NAME = field_with_comment(
    "indicator_name", StringType(), "What is measured, such as ice_extent"
)

INDICATOR_READINGS_SCHEMA = StructType(
    [
        ENTITY,
        CODE,
        INDICATOR_NAME,
        DAY,
        field_with_comment(
            "reading", DoubleType(), "Value in the indicator's own unit"
        ),
    ]
)

INDICATOR_MART_SCHEMA = StructType(
    [
        INDICATOR_NAME,
        ENTITY,
        YEAR,
        field_with_comment("annual_value", DoubleType(), "The year's last reading"),
        field_with_comment(
            "avg_5yr", DoubleType(), "Mean of this and four earlier rows"
        ),
        field_with_comment("yoy_change", DoubleType(), "Change since the previous row"),
    ]
)

LANDED_FILES_SCHEMA = StructType(
    [
        field_with_comment("file_id", LongType(), "Identifies one version of a file"),
        field_with_comment(
            "dataset", StringType(), "Name of the dataset that the file is a slice of"
        ),
        field_with_comment(
            "object_key", StringType(), "Path of the file, shared by its versions"
        ),
        field_with_comment(
            "landed_at", TimestampType(), "When this version was downloaded"
        ),
        field_with_comment("content", StringType(), "The whole CSV text"),
    ]
)
