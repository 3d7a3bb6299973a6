"""Forecast models trained on data up to 2010 and evaluated on the following decade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.models.evaluation import Evaluation, evaluate
from thermotide.operators.regression import PooledRegression
from thermotide.operators.series import by_year, with_local_median
from thermotide.sources.stores import Warehouse

LAST_TRAINING_YEAR = 2010
HORIZON_YEARS = 10

# An entity is eligible if it has data for at least MIN_RECENT_YEARS of the last 30 training years.
RECENT_YEARS = 30
MIN_RECENT_YEARS = 20

# Annual levels further than this from the rolling median are treated as faulty and down-weighted.
SPIKE_THRESHOLD_MM = 100.0

# Half-life of the exponential decay applied to the sea-level model's training weights.
HALF_LIFE_YEARS = 15

# Thirty years have a centred sum of squares of 22.5 decades^2, so shrinkage gives a complete
# series' own trend a weight of one third. Much of a local trend is transient oscillation.
TEMPERATURE_MODEL = PooledRegression("anomaly", {"decades": 45.0})
SEA_LEVEL_MODEL = PooledRegression(
    "level", {"anomaly": 2.0, "decades": 1.0, "curvature": 300.0}
)


def forecast_temperature(
    anomalies: DataFrame, cutoff: int = LAST_TRAINING_YEAR
) -> Evaluation:
    """Extrapolate each entity's recent trend, shrunk towards the pooled trend, beyond ``cutoff``.

    The baseline is the mean of the recent years.
    """
    recent = anomalies.filter(_is_recent(cutoff)).withColumns(_time_features(cutoff))
    forecast_years = F.sequence(
        F.lit(cutoff + 1).cast("long"), F.lit(cutoff + HORIZON_YEARS)
    )
    predictions = (
        TEMPERATURE_MODEL.fit(recent)
        .filter(F.col("weight") >= MIN_RECENT_YEARS)
        .withColumn("year", F.explode(forecast_years))
        .withColumns(_time_features(cutoff))
        .withColumn("predicted_anomaly", TEMPERATURE_MODEL.prediction())
        .join(anomalies.filter(_is_held_out(cutoff)), ["entity", "year"], "left")
        .withColumnsRenamed(
            {"anomaly": "actual_anomaly", "mean_anomaly": "baseline_anomaly"}
        )
    )
    cols = ("actual_anomaly", "baseline_anomaly", "predicted_anomaly")
    return evaluate(
        "temperature forecast", predictions.select("entity", "year", *cols), *cols
    )


def predict_sea_level(
    pairs: DataFrame, warehouse: Warehouse, cutoff: int = LAST_TRAINING_YEAR
) -> Evaluation:
    """Predict sea levels after ``cutoff`` from each year's anomaly and a quadratic time trend.

    The baseline is the last known level. The model is stored as ``sea_level_model``.
    """
    pairs = materialise(pairs.filter(F.col("year") <= cutoff + HORIZON_YEARS))
    history = pairs.filter(F.col("year") <= cutoff)
    training = with_spike_weight(history).withColumns(_time_features(cutoff))
    weight = F.col("spike_weight") * F.pow(
        0.5, (cutoff - F.col("year")) / HALF_LIFE_YEARS
    )
    eligible = (
        history.filter(_is_recent(cutoff))
        .groupBy("entity")
        .agg(
            F.count("*").alias("recent_years"),
            F.max_by("level", "year").alias("baseline_level"),
        )
        .filter(F.col("recent_years") >= MIN_RECENT_YEARS)
    )
    fitted = SEA_LEVEL_MODEL.fit(training, weight).join(eligible, "entity")
    predictions = (
        pairs.filter(_is_held_out(cutoff))
        .join(warehouse.store("sea_level_model", fitted), "entity")
        .withColumns(_time_features(cutoff))
        .withColumn(
            "predicted_level", F.nanvl(SEA_LEVEL_MODEL.prediction(), "baseline_level")
        )
        .withColumnRenamed("level", "actual_level")
    )
    cols = ("actual_level", "baseline_level", "predicted_level")
    return evaluate(
        "sea-level model", predictions.select("entity", "year", *cols), *cols
    )


def with_spike_weight(levels: DataFrame) -> DataFrame:
    """Add a ``spike_weight`` column to annual levels: near zero for outliers, otherwise 1."""
    deviation = F.abs(F.col("level") - F.col("local_median"))
    weight = F.when(deviation > SPIKE_THRESHOLD_MM, F.pow(deviation, -2)).otherwise(1.0)
    smoothed = with_local_median(levels, "level", by_year("entity"), neighbours=3)
    return smoothed.select(*levels.columns, weight.alias("spike_weight"))


def _time_features(cutoff: int) -> dict[str, Column]:
    decades = (F.col("year") - cutoff) / 10
    return {"decades": decades, "curvature": decades * decades}


def _is_recent(cutoff: int) -> Column:
    return F.col("year").between(cutoff - RECENT_YEARS + 1, cutoff)


def _is_held_out(cutoff: int) -> Column:
    return F.col("year").between(cutoff + 1, cutoff + HORIZON_YEARS)
