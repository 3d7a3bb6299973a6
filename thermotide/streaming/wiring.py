"""Factory functions that connect each streaming job to its input tables."""

from __future__ import annotations

from collections.abc import Callable

from thermotide.datasets import DATASETS, SEA_LEVEL, TEMPERATURE
from thermotide.sources.inputs import Inputs
from thermotide.sources.stores import Warehouse
from thermotide.streaming import live_tables, monitoring, sessions
from thermotide.streaming.job import StreamJob
from thermotide.streaming.landed_files import stage_landed_files


def landed_files(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    return stage_landed_files(inputs.landed_file_stream(), warehouse)


def distinct_updates(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    return live_tables.append_exactly_once(
        inputs.update_stream(SEA_LEVEL), warehouse, SEA_LEVEL
    )


def temperature_mart(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    return live_tables.maintain_mart(
        inputs.update_stream(TEMPERATURE), warehouse, TEMPERATURE
    )


def sea_level_mart(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    return live_tables.maintain_mart(
        inputs.update_stream(SEA_LEVEL), warehouse, SEA_LEVEL
    )


def side_by_side(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    temperature = inputs.update_stream(TEMPERATURE)
    sea_level = inputs.update_stream(SEA_LEVEL)
    return live_tables.maintain_side_by_side(temperature, sea_level, warehouse)


def feed_health(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    feeds = {dataset: inputs.update_stream(dataset) for dataset in DATASETS}
    return monitoring.feed_health(feeds, warehouse)


def publication_sessions(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    return sessions.publication_sessions(inputs.update_stream(SEA_LEVEL), warehouse)


def record_alerts(inputs: Inputs, warehouse: Warehouse) -> StreamJob:
    updates = inputs.update_stream(SEA_LEVEL)
    staged = inputs.staged(SEA_LEVEL)
    return monitoring.record_alerts(updates, staged, warehouse)


STREAMS: dict[str, Callable[[Inputs, Warehouse], StreamJob]] = {
    "landed_files": landed_files,
    "distinct_updates": distinct_updates,
    "temperature_mart": temperature_mart,
    "sea_level_mart": sea_level_mart,
    "side_by_side": side_by_side,
    "feed_health": feed_health,
    "publication_sessions": publication_sessions,
    "record_alerts": record_alerts,
}
