"""Tests that results are unaffected by task retries and input partitioning."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

import corpus_pipeline
from tests.helpers import assert_same_rows
from thermotide.llm import queries
from thermotide.llm.queries import read_table


def read_unreliably(spark, folder: str, name: str) -> DataFrame:
    """Read the table into three partitions, one of which fails mid-batch on each first task attempt."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if (task.partitionId(), task.attemptNumber()) == (1, 0):
                raise OSError("This failure is staged by the test.")
            yield batch.slice(len(batch) // 2)

    df = read_table(spark, folder, name)
    return df.repartition(3, df.columns[0]).mapInArrow(fail_once, df.schema)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_main_text,
        queries.language_model_scores,
        queries.top_inner_products,
        queries.near_duplicate_classes,
        corpus_pipeline.run,
    ],
)
def test_task_retries_do_not_change_results(spark, small_dir, monkeypatch, query):
    expected = query(spark, small_dir).toArrow()
    for module in (queries, corpus_pipeline):
        monkeypatch.setattr(module, "read_table", read_unreliably)
    assert_same_rows(query(spark, small_dir), expected, tolerance=1e-6)
