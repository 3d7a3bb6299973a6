"""Impute missing Church-White sea levels from the sparse UHSLC series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.datasets import CHURCH_WHITE_LEVEL, SEA_LEVEL, UHSLC_LEVEL
from thermotide.functions.measures import is_within
from thermotide.models.evaluation import Evaluation, evaluate
from thermotide.operators.joins import lookup_join, materialise_lookup
from thermotide.operators.regression import PooledRegression
from thermotide.sources.stores import Warehouse

# Years divisible by this are held out for testing.
HOLDOUT_INTERVAL = 5

# A training row gets half weight when the two series differ by this much.
OUTLIER_GAP_MM = 100.0

MODEL = PooledRegression("gap", {UHSLC_LEVEL: 50_000.0, "decades": 100.0})


def calibrate_sparse_series(staged: DataFrame, warehouse: Warehouse) -> Evaluation:
    """Predict the Church-White level for each valid, dated UHSLC reading outside the training set.

    The model, stored as ``sparse_series_calibration``, fits the difference between the two series
    with a per-entity offset, gain and drift. The UHSLC reading serves as both the baseline and the
    fallback prediction for unseen entities.
    """
    limit = SEA_LEVEL.plausible_limit
    sparse = F.col(UHSLC_LEVEL)
    actual = F.when(is_within(CHURCH_WHITE_LEVEL, limit), F.col(CHURCH_WHITE_LEVEL))
    is_valid = F.col("day").isNotNull() & is_within(UHSLC_LEVEL, limit)
    valid_rows = staged.filter(is_valid).withColumns(
        {
            "actual_level": actual,
            "gap": actual - sparse,
            "decades": (F.year("day") - 2000) / 10,
        }
    )
    is_training = F.col("actual_level").isNotNull() & (
        F.year("day") % HOLDOUT_INTERVAL != 0
    )
    weight = 1 / (1 + (F.col("gap") / OUTLIER_GAP_MM) ** 2)
    fitted = MODEL.fit(valid_rows.filter(is_training), weight)
    model = materialise_lookup(warehouse.store("sparse_series_calibration", fitted))
    predicted = sparse + F.coalesce(MODEL.prediction(), F.lit(0.0))
    predictions = lookup_join(
        valid_rows.filter(~is_training), model, ["entity"], "left"
    ).select(
        "entity", "day", UHSLC_LEVEL, "actual_level", predicted.alias("predicted_level")
    )
    return evaluate(
        "calibration", predictions, "actual_level", UHSLC_LEVEL, "predicted_level"
    )
