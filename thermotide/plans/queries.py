"""Entry points that run the batch jobs on a directory of input tables.

Each one uses a scratch lake and warehouse in the session's shared directory and returns the rows
it wrote there. The CLI runs the same jobs against persistent locations.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import (
    BLENDED_LEVEL,
    DATASETS,
    HEMISPHERES,
    CHURCH_WHITE_LEVEL,
    SEA_LEVEL,
    UHSLC_LEVEL,
    TEMPERATURE,
    WORLD,
    Dataset,
)
from thermotide.functions.measures import present
from thermotide.functions.periods import year_of
from thermotide.operators.changes import PRECEDENCE_COLUMNS
from thermotide.operators.conform import conform
from thermotide.operators.series import last_per_period
from thermotide.operators.stack import stack_datasets
from thermotide.parallel import in_parallel, map_in_parallel
from thermotide.plans import dashboard, fact_changes, history, incremental, marts
from thermotide.plans.refresh import (
    StageCount,
    ingest,
    load_staging,
    refresh,
    store_counts,
)
from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Lake, Warehouse
from thermotide.sources.tables import Table


def ingest_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalise the temperature extract, write it to the lake and read it back.

    Every row is kept. Missing labels become 'nan' and unparseable numbers become null. A missing
    column or a fractional year fails the job before the lake changes.
    """
    return _ingest_dataset(Inputs(spark, data_dir), TEMPERATURE)


def ingest_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalise the sea-level extract, write it to the lake and read it back.

    Every row is kept. Missing labels become 'nan' and unparseable numbers become null. A missing
    column or an unparseable day fails the job before the lake changes.
    """
    return _ingest_dataset(Inputs(spark, data_dir), SEA_LEVEL)


def stage_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the older temperature release in staging with the new one from the lake."""
    return _reload_staging(Inputs(spark, data_dir), TEMPERATURE)


def stage_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the older sea-level release in staging with the new one from the lake."""
    return _reload_staging(Inputs(spark, data_dir), SEA_LEVEL)


def fact_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the temperature mart: each annual anomaly with its trailing five-row mean.

    The mean smooths the charts. Its window is row-based, so it spans missing years and is
    partial at the start of a series. Both values are rounded to six decimal places.
    """
    return (
        _build_warehouse_with_marts(Inputs(spark, data_dir), TEMPERATURE)
        .mart(TEMPERATURE)
        .read()
    )


def fact_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sea-level mart: each year-end level and its year-over-year change.

    A missing blended level falls back to Church & White. A year whose last day has neither is
    dropped, and the next change spans the gap. Both values are rounded to four decimal places.
    """
    return (
        _build_warehouse_with_marts(Inputs(spark, data_dir), SEA_LEVEL)
        .mart(SEA_LEVEL)
        .read()
    )


def fact_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one mart for all additional indicators: year-end value, trailing mean and change."""
    warehouse = Warehouse.scratch(spark)
    marts.build_indicator_mart(warehouse, Inputs(spark, data_dir).indicator_readings())
    return warehouse.indicator_mart().read()


def refresh_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lake, staging and mart from the temperature extract, and return the mart."""
    warehouse, _ = _refresh_warehouse(Inputs(spark, data_dir), TEMPERATURE)
    return warehouse.mart(TEMPERATURE).read()


def refresh_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the lake, staging and mart from the sea-level extract, and return the mart."""
    warehouse, _ = _refresh_warehouse(Inputs(spark, data_dir), SEA_LEVEL)
    return warehouse.mart(SEA_LEVEL).read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh (temperature, then sea level) and return the union of both marts."""
    warehouse, _ = _refresh_warehouse(Inputs(spark, data_dir), *DATASETS)
    return dashboard.read_marts(warehouse)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return each stage's observed row count for reconciliation.

    The counts up to staging must be equal. Only the mart drops rows.
    """
    warehouse, counts = _refresh_warehouse(Inputs(spark, data_dir), *DATASETS)
    return store_counts(warehouse, counts)


def publish_to_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish two releases under stable catalog names and summarise the views after each.

    The older release is the input staging data; the newer one comes from the extracts. Unless the
    warehouse has its own prefix, the databases are ``climate_staging`` and ``climate_mart``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse = replace(warehouse, catalog=warehouse.catalog or "climate")
    _store_release(inputs, warehouse)
    older_summary = materialise(_summarize_catalog_views(warehouse, "older"))
    refresh(
        Lake.scratch(spark),
        warehouse,
        {dataset: inputs.extract(dataset) for dataset in DATASETS},
    )
    return older_summary.union(_summarize_catalog_views(warehouse, "newer"))


def global_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data from the mart: the global smoothed anomaly by year."""
    return dashboard.global_temperature(
        _build_warehouse_with_marts(Inputs(spark, data_dir), TEMPERATURE)
    )


def hemisphere_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked bar chart data from the mart: the smoothed anomaly by year and hemisphere."""
    return dashboard.hemisphere_temperature(
        _build_warehouse_with_marts(Inputs(spark, data_dir), TEMPERATURE)
    )


def hemisphere_temperature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hemisphere trend pivoted to one column per hemisphere, for spreadsheet charts."""
    return dashboard.hemisphere_bars(
        _build_warehouse_with_marts(Inputs(spark, data_dir), TEMPERATURE)
    )


def global_sea_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data from the mart: the global cumulative sea level by year."""
    return dashboard.global_sea_level(
        _build_warehouse_with_marts(Inputs(spark, data_dir), SEA_LEVEL)
    )


def reporting_period_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both marts side by side for every entity and year from 1993 to 2020."""
    return dashboard.both_indicators(
        _build_warehouse_with_marts(Inputs(spark, data_dir), *DATASETS)
    )


def pruned_fact_read(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = (1990, 2020),
    entities: tuple[str, ...] = (WORLD, *HEMISPHERES),
) -> DataFrame:
    """Read the given years and entities from both marts, with partition pruning by decade."""
    return dashboard.read_marts(
        _build_warehouse_with_marts(Inputs(spark, data_dir), *DATASETS), years, entities
    )


def decade_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row distribution across both marts' partitions without writing them.

    Empty partitions are included. A high row count in bucket -1 indicates invalid years.
    """
    inputs = Inputs(spark, data_dir)

    def profile(dataset: Dataset) -> DataFrame:
        return dashboard.partition_profile(
            marts.MART_SPECS[dataset].kept_rows(inputs.staged(dataset))
        )

    return stack_datasets(profile)


def last_reading_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample sea levels to the last row of each month, quarter and year, keeping it intact.

    Ties on the last day are broken by the highest blended level.
    """
    staged = Inputs(spark, data_dir).staged(SEA_LEVEL)
    readings = staged.withColumns({name: present(name) for name in SEA_LEVEL.measures})
    return last_per_period(
        readings, ["entity"], [BLENDED_LEVEL, CHURCH_WHITE_LEVEL, UHSLC_LEVEL, "code"]
    )


def append_new_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the years missing from the older release, and return both marts.

    Years already in staging keep their values, even if the extracts revise them.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _store_release(inputs, warehouse)
    incremental.load_new_years(
        warehouse, {dataset: inputs.extract(dataset) for dataset in DATASETS}
    )
    return dashboard.read_marts(warehouse)


def upsert_sea_level_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sea-level feed into a copy of staging in batches, and return that table.

    The latest published update for an entity and day replaces all rows for that key, regardless of
    arrival order. ``update_id`` identifies the update and is null for rows the feed did not touch.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.updatable_staging(SEA_LEVEL).replace(
        _with_null_precedence(inputs.staged(SEA_LEVEL))
    )
    incremental.merge_feed(warehouse, SEA_LEVEL, inputs.updates(SEA_LEVEL))
    return warehouse.updatable_staging(SEA_LEVEL).read().drop("published_at")


def incremental_fact_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the temperature mart in batches, recomputing affected trailing means."""
    return _update_mart(Inputs(spark, data_dir), TEMPERATURE)


def incremental_fact_sea_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the sea-level mart in batches, recomputing affected annual changes."""
    return _update_mart(Inputs(spark, data_dir), SEA_LEVEL)


def sea_level_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sea-level facts the feed inserts, updates or deletes, with old and new values.

    Applying them brings a downstream copy of the mart up to date.
    """
    inputs = Inputs(spark, data_dir)
    return fact_changes.sea_level_changes(
        inputs.staged(SEA_LEVEL), inputs.updates(SEA_LEVEL)
    )


def temperature_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every revision of each annual anomaly in the feed, with its validity interval."""
    warehouse = Warehouse.scratch(spark)
    history.record_revisions(warehouse, Inputs(spark, data_dir).updates(TEMPERATURE))
    return history.history_table(warehouse).read()


def _ingest_dataset(inputs: Inputs, dataset: Dataset) -> DataFrame:
    lake = Lake.scratch(inputs.spark)
    ingest(lake, dataset, inputs.extract(dataset))
    return conform(lake.read(dataset), dataset)


def _reload_staging(inputs: Inputs, dataset: Dataset) -> DataFrame:
    lake = Lake.scratch(inputs.spark)
    warehouse = Warehouse.scratch(inputs.spark)
    in_parallel(
        inputs.spark,
        lambda: warehouse.staging(dataset).replace(inputs.staged(dataset)),
        lambda: ingest(lake, dataset, inputs.extract(dataset)),
    )
    load_staging(lake, warehouse, dataset)
    return warehouse.staging(dataset).read()


def _build_warehouse_with_marts(inputs: Inputs, *datasets: Dataset) -> Warehouse:
    warehouse = Warehouse.scratch(inputs.spark)

    def build(dataset: Dataset) -> int:
        return marts.build_mart(warehouse, dataset, inputs.staged(dataset))

    map_in_parallel(inputs.spark, build, datasets)
    return warehouse


def _refresh_warehouse(
    inputs: Inputs, *datasets: Dataset
) -> tuple[Warehouse, list[StageCount]]:
    lake = Lake.scratch(inputs.spark)
    warehouse = Warehouse.scratch(inputs.spark)
    return warehouse, refresh(
        lake, warehouse, {dataset: inputs.extract(dataset) for dataset in datasets}
    )


def _update_mart(inputs: Inputs, dataset: Dataset) -> DataFrame:
    warehouse = Warehouse.scratch(inputs.spark)
    staged = _with_null_precedence(inputs.staged(dataset))
    _store_with_mart(warehouse, dataset, warehouse.updatable_staging(dataset), staged)
    incremental.apply_feed(warehouse, dataset, inputs.updates(dataset))
    return warehouse.mart(dataset).read()


def _store_release(inputs: Inputs, warehouse: Warehouse) -> None:
    def store(dataset: Dataset) -> None:
        _store_with_mart(
            warehouse, dataset, warehouse.staging(dataset), inputs.staged(dataset)
        )

    map_in_parallel(inputs.spark, store, DATASETS)


def _summarize_catalog_views(warehouse: Warehouse, release: str) -> DataFrame:
    """Return each entity's row count and year range in the staging and mart catalog views."""
    tables = [(warehouse.staging(dataset), year_of(dataset)) for dataset in DATASETS]
    tables += [(warehouse.mart(dataset), F.col("year")) for dataset in DATASETS]
    entity_years = (
        warehouse.spark.table(table.view.full_name).select(
            F.lit(table.view.full_name).alias("table_name"),
            "entity",
            year.alias("year"),
        )
        for table, year in tables
    )
    return (
        reduce(DataFrame.union, entity_years)
        .groupBy(F.lit(release).alias("release_name"), "table_name", "entity")
        .agg(
            F.count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def _store_with_mart(
    warehouse: Warehouse, dataset: Dataset, staging: Table, staged: DataFrame
) -> None:
    in_parallel(
        warehouse.spark,
        lambda: staging.replace(staged),
        lambda: marts.build_mart(warehouse, dataset, staged),
    )


def _with_null_precedence(staged: DataFrame) -> DataFrame:
    return staged.withColumns({name: F.lit(None) for name in PRECEDENCE_COLUMNS})
