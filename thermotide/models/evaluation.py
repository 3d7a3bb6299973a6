"""Evaluate predictions against a simple baseline on held-out data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise_with_metrics
from thermotide.sources.in_memory import create_local_df
from thermotide.sources.stores import Warehouse

log = logging.getLogger(__name__)

# Round predictions to remove floating-point differences caused by task completion order.
DECIMAL_PLACES = 6


class Evaluation(NamedTuple):
    """Predictions with model and baseline mean absolute error (None without any actual values)."""

    rows: DataFrame
    tested: int
    model_error: float | None
    baseline_error: float | None

    def report(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Write the error metrics to a single-row table and return the predictions."""
        schema = "tested bigint, model_error double, baseline_error double"
        warehouse.store(table, create_local_df(warehouse.spark, [self[1:]], schema))
        log.info("The errors are stored in %s", warehouse.location(table))
        return self.rows


def evaluate(
    name: str, df: DataFrame, actual_col: str, baseline_col: str, pred_col: str
) -> Evaluation:
    """Materialise the predictions, computing and logging model and baseline mean absolute error."""
    df, metrics = materialise_with_metrics(
        df.withColumn(pred_col, F.round(pred_col, DECIMAL_PLACES)),
        tested=F.count(actual_col),
        model_error=F.avg(F.abs(F.col(pred_col) - F.col(actual_col))),
        baseline_error=F.avg(F.abs(F.col(baseline_col) - F.col(actual_col))),
    )
    result = Evaluation(df, **metrics)
    log.info(
        "%s: on %d held-out values, mean absolute error %s; baseline %s",
        name,
        *result[1:],
    )
    return result
