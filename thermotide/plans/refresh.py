"""The full refresh: extract to lake, lake to staging, staging to mart.

Each step atomically replaces its output and depends only on the previous layer, so an interrupted
run can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from thermotide.datasets import DATASETS, Dataset
from thermotide.operators.conform import conform, normalise
from thermotide.plans.marts import build_mart
from thermotide.quality.gate import require_quality
from thermotide.sources.extracts import Extract, read_extract
from thermotide.sources.in_memory import create_local_df
from thermotide.sources.stores import Lake, Warehouse
from thermotide.sources.tables import observe_row_count

log = logging.getLogger(__name__)


class StageCount(NamedTuple):
    """The number of rows a stage read or wrote, observed at runtime."""

    dataset: str
    stage: str
    row_count: int


def ingest(lake: Lake, dataset: Dataset, extract: Extract) -> list[StageCount]:
    """Validate and normalise an extract, keeping every row, and write it to the lake."""
    raw, observation = observe_row_count(read_extract(lake.spark, dataset, extract))
    written_count = lake.replace(dataset, normalise(raw, dataset))
    return [
        _log_stage_count(dataset, "read", observation.get["rows"], raw.columns),
        _log_stage_count(dataset, "normalised", written_count, dataset.columns),
    ]


def load_staging(
    lake: Lake, warehouse: Warehouse, dataset: Dataset
) -> list[StageCount]:
    """Overwrite the staging table with the lake's rows, validating and casting them again."""
    lake_rows, observation = observe_row_count(lake.read(dataset))
    staged_count = warehouse.staging(dataset).replace(conform(lake_rows, dataset))
    return [
        _log_stage_count(dataset, "lake", observation.get["rows"], lake_rows.columns),
        _log_stage_count(dataset, "staged", staged_count, dataset.columns),
    ]


def refresh(
    lake: Lake,
    warehouse: Warehouse,
    extracts: Mapping[Dataset, Extract],
    gated: bool = False,
) -> list[StageCount]:
    """Refresh all layers of the given datasets, temperature first, and stop at the first failure.

    If ``gated`` is set, a staging table that fails its quality checks also stops the run.
    """
    counts = []
    for dataset in sorted(extracts, key=DATASETS.index):
        counts += ingest(lake, dataset, extracts[dataset])
        counts += load_staging(lake, warehouse, dataset)
        if gated:
            require_quality(warehouse.staging(dataset).read(), dataset)
        mart_count = build_mart(warehouse, dataset)
        counts.append(
            _log_stage_count(
                dataset, "mart", mart_count, dataset.mart_schema.fieldNames()
            )
        )
    return counts


def store_counts(warehouse: Warehouse, counts: Sequence[StageCount]) -> DataFrame:
    """Write a run's stage row counts to the warehouse and return the stored rows."""
    counts_df = create_local_df(
        warehouse.spark, counts, "dataset string, stage string, row_count bigint"
    )
    return warehouse.store("stage_row_counts", counts_df)


def _log_stage_count(
    dataset: Dataset, stage: str, row_count: int, columns: Sequence[str]
) -> StageCount:
    log.info(
        "%s, %s: %d rows with columns %s", dataset.name, stage, row_count, list(columns)
    )
    return StageCount(dataset.name, stage, row_count)
