"""Incrementally update staging and the marts from an update feed or by appending new years.

Every step is idempotent, and an update is marked as applied only after it succeeds, so an
interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise_with_metrics
from thermotide.datasets import MISSING_LABEL, Dataset
from thermotide.functions.periods import year_of
from thermotide.operators.changes import (
    PRECEDENCE_COLUMNS,
    Delta,
    has_complete_key,
    merge_updates,
    deduplicate_updates,
)
from thermotide.operators.conform import normalise
from thermotide.operators.joins import lookup_join, disable_broadcast
from thermotide.operators.selection import filter_without_pushdown
from thermotide.parallel import in_parallel, map_in_parallel
from thermotide.plans.carried_values import carried_values
from thermotide.plans.feed_ledger import unapplied_batches
from thermotide.plans.marts import MART_SPECS
from thermotide.plans.repair import RepairScope, repair_mart
from thermotide.sources.extracts import Extract, read_extract
from thermotide.sources.stores import Warehouse
from thermotide.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_BATCHES = 3


def merge_feed(
    warehouse: Warehouse,
    dataset: Dataset,
    feed: DataFrame,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Merge updates received since the last run into staging only, in arrival order."""
    quarantine_keyless_updates(warehouse, dataset, feed)
    staging = warehouse.updatable_staging(dataset)
    for updates in unapplied_batches(warehouse, staging, feed, batches):
        upsert_staging(warehouse, build_delta(updates, dataset))


def apply_feed(
    warehouse: Warehouse,
    dataset: Dataset,
    feed: DataFrame,
    batches: int = DEFAULT_BATCHES,
) -> None:
    """Apply updates received since the last run to staging and the mart, in arrival order."""
    quarantine_keyless_updates(warehouse, dataset, feed)
    for updates in unapplied_batches(warehouse, warehouse.mart(dataset), feed, batches):
        apply_updates(warehouse, dataset, updates)


def apply_updates(warehouse: Warehouse, dataset: Dataset, updates: DataFrame) -> None:
    """Apply one batch of updates to staging and then to the mart, creating either if needed.

    The first batch after a full load partitions staging by decade and derives the carried values
    from it. Later batches skip the decade partitions before their earliest change.
    """
    staging = warehouse.updatable_staging(dataset)
    mart = warehouse.mart(dataset)
    delta = build_delta(updates, dataset)
    upsert_staging(warehouse, delta)
    if not mart.partitions():
        update_mart = partial(mart.append, MART_SPECS[dataset].facts(staging.read()))
    elif delta.is_empty:
        return
    else:
        scope = RepairScope.of(delta)
        carried = carried_values(warehouse, dataset, before=scope.first_decade)
        update_mart = partial(
            repair_mart, mart, scope.values_since(staging, carried), scope
        )
    in_parallel(
        warehouse.spark, update_mart, partial(carried_values, warehouse, dataset)
    )


def build_delta(updates: DataFrame, dataset: Dataset) -> Delta:
    """Deduplicate a batch to the latest update per key, in the updatable staging schema."""
    conformed = updates.fillna({"code": MISSING_LABEL}).select(
        *dataset.columns, *PRECEDENCE_COLUMNS
    )
    return Delta.of(deduplicate_updates(conformed, dataset.key), dataset)


def upsert_staging(warehouse: Warehouse, delta: Delta) -> None:
    """Upsert deduplicated updates into staging, rewriting only the affected decade partitions."""
    staging = warehouse.updatable_staging(delta.dataset).prepare()
    if not delta.is_empty:
        merged = merge_updates(staging.read(delta.buckets), delta)
        staging.replace_partitions(merged, delta.buckets)


def quarantine_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the table of updates rejected for a missing entity or time."""
    return warehouse.table(f"keyless_{dataset.feed_name}", dataset.feed_schema)


def quarantine_keyless_updates(
    warehouse: Warehouse, dataset: Dataset, updates: DataFrame
) -> None:
    """Append distinct keyless updates to :func:`quarantine_table`, skipping any already there."""
    table = quarantine_table(warehouse, dataset).prepare()
    keyless = updates.filter(~has_complete_key(dataset.key)).distinct()
    new_rows = keyless.join(table.read(), "update_id", "left_anti")
    new_rows, metrics = materialise_with_metrics(new_rows, count=F.count("*"))
    if metrics["count"]:
        table.append(new_rows)
    log.info("%s: set aside %d updates", table.name, metrics["count"])


def load_new_years(warehouse: Warehouse, extracts: Mapping[Dataset, Extract]) -> None:
    """Append the years missing from staging and extend the marts. Revisions are ignored.

    All extracts are validated before any table changes.
    """

    def find_new_rows(dataset: Dataset) -> Delta:
        typed = normalise(
            read_extract(warehouse.spark, dataset, extracts[dataset]), dataset
        )
        staged = warehouse.staging(dataset).read()
        return Delta.of(filter_new_years(typed, staged, dataset), dataset)

    def load_delta(delta: Delta) -> None:
        staging = warehouse.staging(delta.dataset)
        mart = warehouse.mart(delta.dataset)
        # Write staging last, so a rerun after a failure detects the same rows and repairs the mart.
        scope = RepairScope.of(delta)
        repair_mart(
            mart, scope.all_values(staging.read().unionByName(delta.rows)), scope
        )
        appended_count = staging.append(delta.rows)
        log.info("%s: appended %d rows", staging.name, appended_count)

    deltas = map_in_parallel(warehouse.spark, find_new_rows, extracts)
    map_in_parallel(
        warehouse.spark, load_delta, [delta for delta in deltas if not delta.is_empty]
    )


def filter_new_years(
    typed: DataFrame, staged: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return the rows of a typed extract whose (entity, year) is not yet in staging."""
    year = year_of(dataset).alias("_year")
    staged_years = disable_broadcast(staged.select("entity", year).distinct())
    with_year = filter_without_pushdown(
        typed.select("*", year), F.col("_year").isNotNull()
    )
    return lookup_join(with_year, staged_years, ["entity", "_year"], "left_anti").drop(
        "_year"
    )
