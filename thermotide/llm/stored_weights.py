"""Language model weights, persisted in shared storage as per-step training deltas.

Spark tasks write the deltas, and each Python worker that needs the weights sums them locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from thermotide.checkpoints import new_scratch_path
from thermotide.llm.batches import MAX_SLICE_BYTES, slices
from thermotide.llm.maxent import Weights

# One record per block of weight rows: first row index, per-row usage counts and weight deltas.
CHANGES_SCHEMA = "block int, uses binary, change binary"

_BLOCKS_PER_BATCH = 32


@dataclass
class StoredWeights:
    """Zero-initialised weights plus the deltas in ``steps``.

    Each step is a folder of ``CHANGES_SCHEMA`` records and the number of shards that produced them.
    """

    table_rows: int
    classes: int
    steps: tuple[tuple[str, int], ...] = ()
    loaded: Weights | None = None

    def changed_by(self, changes_df: DataFrame, shards: int) -> StoredWeights:
        """Write ``changes_df`` (at most one row per block) and return a copy with that step added."""
        folder = new_scratch_path(changes_df.sparkSession)
        changes_df.write.parquet(folder, compression="snappy")
        return replace(self, steps=(*self.steps, (folder, shards)), loaded=None)

    def portable(self, spark: SparkSession) -> StoredWeights:
        """Return a copy that can be used without a Spark session.

        The weights are loaded eagerly only if Arrow cannot access the step folders.
        """

        def read_with_spark(folder: str) -> Iterator[tuple]:
            return spark.read.schema(CHANGES_SCHEMA).parquet(folder).toLocalIterator()

        is_accessible = all(_arrow_reaches(folder) for folder, _ in self.steps)
        return replace(
            self, loaded=None if is_accessible else self._added_up(read_with_spark)
        )

    def load(self) -> Weights:
        """Return the weights, loading and caching them on first access."""
        if self.loaded is None:
            self.loaded = self._added_up(_read_with_arrow)
        return self.loaded

    def _added_up(self, read_changes: Callable[[str], Iterable[tuple]]) -> Weights:
        weights = Weights.zeros(self.table_rows, self.classes)
        for folder, shards in self.steps:
            for block_start, usage_counts, delta in read_changes(folder):
                usage_counts = np.frombuffer(usage_counts, np.float32)
                rows = slice(block_start, block_start + len(usage_counts))
                weights.uses[rows] += usage_counts / shards
                weights.values[rows] += np.frombuffer(delta, np.float16).reshape(
                    -1, self.classes
                )
        return weights


def _arrow_reaches(folder: str) -> bool:
    try:
        filesystem, path = fs.FileSystem.from_uri(folder)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _read_with_arrow(folder: str) -> Iterator[tuple]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as source:
                file = pq.ParquetFile(
                    source, buffer_size=MAX_SLICE_BYTES, pre_buffer=False
                )
                for batch in slices(
                    file.iter_batches(_BLOCKS_PER_BATCH, use_threads=False)
                ):
                    yield from zip(*batch.to_pydict().values(), strict=True)
