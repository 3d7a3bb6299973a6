"""Project each entity's sea level to 2100 under each emission scenario.

The rate of sea-level rise is modelled as linear in global warming (Rahmstorf, 2007) and fitted per
entity. Residuals are autocorrelated over decades, so the analytic prediction intervals are far too
narrow. They are widened by a random-walk term, calibrated to reach the target coverage in
*hindcasts*: backtests of the same projection from earlier years. The model still extrapolates from
historical data and does not account for ice-sheet collapse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from statistics import NormalDist, fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from thermotide.checkpoints import materialise_with_metrics
from thermotide.datasets import ENTITY, SEA_LEVEL, YEAR, field_with_comment
from thermotide.functions.periods import FIRST_YEAR, LAST_YEAR
from thermotide.models.forecasts import with_spike_weight
from thermotide.models.scenarios import (
    SCENARIOS,
    Climate,
    YearlyMeans,
    project_future_climates,
    means_by_year,
    build_past_climate,
)
from thermotide.operators.regression import PooledRegression
from thermotide.parallel import in_parallel, map_in_parallel
from thermotide.sources.in_memory import create_local_df, create_empty_df

EMISSIONS_INDICATOR = "co2_emissions"

# A rate that is linear in warming makes the level linear in cumulative warming and in time.
MODEL = PooledRegression("level", {"heat": 5.0, "decades": 5.0})

# With fewer valid annual levels than this, an entity's fit is dominated by the pooled model.
MIN_ENTITY_FIT_YEARS = 30

# Prior weight of the pooled residual variance, in equivalent years of an entity's data.
POOLED_YEARS = 5

CLIMATE_SCHEMA = (
    "year bigint, warming double, heat double, heat_error double, decades double"
)

PROJECTION_SCHEMA = StructType(
    [
        ENTITY,
        field_with_comment("scenario", StringType(), "How emissions develop"),
        YEAR,
        field_with_comment(
            "global_anomaly", DoubleType(), "Mean warming by then, in °C"
        ),
        field_with_comment(
            "projected_level", DoubleType(), "Expected level, in the entity's own mm"
        ),
        field_with_comment("lower_level", DoubleType(), "Lower end of the band"),
        field_with_comment("upper_level", DoubleType(), "Upper end of the band"),
        field_with_comment(
            "is_pooled", BooleanType(), "The series is too short for a law of its own"
        ),
    ]
)


def project_sea_level(
    anomalies: DataFrame,
    levels: DataFrame,
    emissions: DataFrame,
    scenarios: Mapping[str, float] = SCENARIOS,
    coverage: float = 0.9,
) -> DataFrame:
    """Return one ``PROJECTION_SCHEMA`` row per entity, scenario and future year divisible by ten.

    ``emissions`` holds an ``annual_value`` per entity and year. Every entity with sea-level data is
    included. The result is empty if there are no anomalies.
    """
    spark = levels.sparkSession
    warming, mean_emissions = in_parallel(
        spark,
        lambda: means_by_year(anomalies, "anomaly"),
        lambda: means_by_year(emissions, "annual_value"),
    )
    if not len(warming.years):
        return create_empty_df(spark, PROJECTION_SCHEMA)
    history = with_spike_weight(levels).filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
    )
    history, metrics = materialise_with_metrics(history, first=F.min("year"))
    scenario_climates = project_future_climates(warming, mean_emissions, scenarios)

    def run_hindcast(origin: int) -> DataFrame:
        return _hindcast(
            history, warming.until(origin), mean_emissions.until(origin), coverage
        )

    # Start a hindcast every ten years through the second half of the record.
    midpoint = (
        max(metrics["first"] or LAST_YEAR, warming.years[0]) + warming.present
    ) // 2
    trials = map_in_parallel(
        spark, run_hindcast, range(warming.present - 10, midpoint - 1, -10)
    )
    variance = _analytic_variance() + _estimate_drift_variance(
        trials, coverage
    ) * F.col("decades")
    level = MODEL.prediction()
    margin = _z_score(coverage) * F.sqrt(variance)
    return (
        _fit(_with_climate(history, build_past_climate(warming)))
        .select("*", F.inline(_decadal_climate_array(scenario_climates)))
        .withColumns(
            {
                "global_anomaly": F.round("warming", 4),
                "projected_level": F.round(level, 2),
                "lower_level": F.round(level - margin, 2),
                "upper_level": F.round(level + margin, 2),
                "is_pooled": F.col("weight") < MIN_ENTITY_FIT_YEARS,
            }
        )
        .to(PROJECTION_SCHEMA)
    )


def _fit(history: DataFrame) -> DataFrame:
    """Fit each entity's model and shrink its residual variance towards the pooled estimate."""
    fitted = MODEL.fit(history, F.col("spike_weight"))
    variance = F.col("residual_variance")
    dof = F.greatest(F.col("weight") - 3, F.lit(0.0))
    mean_log_variance = F.try_divide(F.sum(dof * F.log(variance)), F.sum(dof))
    (prior,) = (
        fitted.filter(variance.between(1e-9, 1e9)).agg(F.exp(mean_log_variance)).first()
    )
    shrunk_variance = (dof * variance + POOLED_YEARS * (prior or 0.0)) / (
        dof + POOLED_YEARS
    )
    return fitted.withColumn("residual_variance", shrunk_variance)


def _z_score(coverage: float) -> float:
    return NormalDist().inv_cdf((1 + coverage) / 2)


def _analytic_variance() -> Column:
    return MODEL.prediction_variance() + (F.col("per_heat") * F.col("heat_error")) ** 2


def _estimate_drift_variance(trials: Sequence[DataFrame], coverage: float) -> float:
    """Estimate the random-walk variance needed to reach ``coverage`` in the hindcast trials.

    The step size is estimated per horizon and then averaged, so that short horizons don't dominate.
    """
    if not trials:
        return 0.0
    # Capping and rounding to 0.1 mm limits cardinality, bounding the cost of the exact percentile.
    drift_std = F.round(F.least(F.sqrt("drift"), F.lit(SEA_LEVEL.plausible_limit)), 1)
    by_horizon = reduce(DataFrame.union, trials).groupBy(F.ceil("decades"))
    quantiles = by_horizon.agg(F.percentile(drift_std, coverage)).collect()
    return fmean([step_size for _, step_size in quantiles] or [0.0]) ** 2


def _hindcast(
    history: DataFrame,
    warming: YearlyMeans,
    mean_emissions: YearlyMeans,
    coverage: float,
) -> DataFrame:
    """Compute the ``drift`` variance needed to cover each level observed after ``warming`` ends."""
    origin = warming.present
    (climates,) = project_future_climates(
        warming, mean_emissions, {"as before": 0.0}
    ).values()
    fitted = _fit(
        _with_climate(
            history.filter(F.col("year") <= origin), build_past_climate(warming)
        )
    )
    holdout = _with_climate(history.filter(F.col("spike_weight") == 1), climates).join(
        fitted, "entity"
    )
    required_variance = (
        (F.col("level") - MODEL.prediction()) / _z_score(coverage)
    ) ** 2
    excess_variance = F.greatest(required_variance - _analytic_variance(), F.lit(0.0))
    return holdout.select(
        "decades", (excess_variance / F.col("decades")).alias("drift")
    )


def _with_climate(df: DataFrame, climates: Sequence[Climate]) -> DataFrame:
    """Inner-join climate features on year. The year range is bounded, so broadcasting is safe."""
    return df.join(
        F.broadcast(create_local_df(df.sparkSession, climates, CLIMATE_SCHEMA)), "year"
    )


def _decadal_climate_array(climates: Mapping[str, list[Climate]]) -> Column:
    def to_struct(scenario: str, climate: Climate) -> Column:
        fields = {"scenario": scenario, **climate._asdict()}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    decadal = (
        (name, row) for name in climates for row in climates[name] if row.year % 10 == 0
    )
    return F.array(*(to_struct(name, climate) for name, climate in decadal))
