"""Correlation analyses of temperature and sea level.

``pairs`` always refers to the output of :func:`thermotide.analysis.annual.annual_pairs`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotide.analysis.nonparametric import block_bootstrap, kendall_tau
from thermotide.datasets import REPORTING_PERIOD
from thermotide.functions.statistics import predict_linear, moments, pearson, slope
from thermotide.functions.vectorised import collect_series_arrays, make_series_udf
from thermotide.operators.joins import disable_broadcast
from thermotide.operators.series import by_year, change

# Below this standard deviation, a derived series is treated as floating-point noise.
NEGLIGIBLE_SPREAD = 1e-6


def correlate_by_period(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute correlation and regress level on anomaly, for all years and the reporting period."""
    in_reporting_period = F.col("year").between(*REPORTING_PERIOD)
    periods = F.when(in_reporting_period, F.lit(["all", "reporting"])).otherwise(
        F.lit(["all"])
    )
    valid_moments = F.when(F.col("pair_count") >= min_pairs, F.col("moments"))
    return (
        pairs.withColumn("period", F.explode(periods))
        .groupBy("entity", "period")
        .agg(
            F.count("*").alias("pair_count"),
            moments("anomaly", "level").alias("moments"),
        )
        .select(
            "entity",
            "period",
            "pair_count",
            pearson(valid_moments).alias("correlation"),
            slope(valid_moments).alias("mm_per_degree"),
            predict_linear(valid_moments, 0).alias("intercept_mm"),
        )
    )


def correlate_detrended(
    pairs: DataFrame, min_pairs: int = 10, min_diffs: int = 3
) -> DataFrame:
    """Correlate the linear trend residuals and the year-over-year differences of both series.

    Any two rising series are correlated. These metrics measure association beyond a shared trend.
    """
    entity_window = Window.partitionBy("entity")
    year_window = by_year("entity")
    measures = ("anomaly", "level")

    def residual(measure: str) -> Column:
        return F.col(measure) - predict_linear(F.col(f"{measure}_trend"), F.col("year"))

    def first_difference(measure: str) -> Column:
        return F.when(change("year", year_window) == 1, change(measure, year_window))

    def safe_correlation(pair_moments: Column) -> Column:
        min_stddev = F.sqrt(
            F.least(pair_moments["x_variance"], pair_moments["y_variance"])
        )
        return F.when(min_stddev >= NEGLIGIBLE_SPREAD, pearson(pair_moments))

    has_enough_diffs = F.col("step_count") >= min_diffs
    return (
        pairs.withColumns({f"{name}_step": first_difference(name) for name in measures})
        .withColumns(
            {f"{name}_trend": moments("year", name, entity_window) for name in measures}
        )
        .withColumns({f"{name}_residual": residual(name) for name in measures})
        .groupBy("entity")
        .agg(
            F.count("*").alias("pair_count"),
            F.count("level_step").alias("step_count"),
            moments("anomaly_residual", "level_residual").alias("residuals"),
            moments("anomaly_step", "level_step").alias("steps"),
        )
        .filter(F.col("pair_count") >= min_pairs)
        .select(
            "entity",
            "pair_count",
            safe_correlation(F.col("residuals")).alias("residual_correlation"),
            "step_count",
            F.when(has_enough_diffs, safe_correlation(F.col("steps"))).alias(
                "step_correlation"
            ),
        )
    )


def correlate_by_lag(
    anomalies: DataFrame, levels: DataFrame, max_lag: int = 20, min_pairs: int = 10
) -> DataFrame:
    """Correlate levels with lagged anomalies and flag the lag with the highest correlation.

    A lag of ``max_lag`` years spans at most that many rows, so a single window generates the
    pairs for all lags after the last shuffle.
    """
    year_window = by_year("entity")
    dated_anomaly = F.struct(F.col("year").alias("anomaly_year"), "anomaly")
    lagged_anomalies = F.array(
        *(
            F.lag("dated_anomaly", offset).over(year_window)
            for offset in range(max_lag + 1)
        )
    )
    lag = F.col("year") - F.col("anomaly_year")
    lagged_pairs = (
        anomalies.join(levels, ["entity", "year"], "full")
        .withColumn("dated_anomaly", dated_anomaly)
        .withColumn("earlier", lagged_anomalies)
        .filter(F.col("level").isNotNull())
        .select("entity", "year", "level", F.inline("earlier"))
        .filter(F.col("anomaly").isNotNull() & (lag <= max_lag))
    )
    correlation = pearson(moments("anomaly", "level"))
    rank_window = Window.partitionBy("entity").orderBy(
        F.round("correlation", 9).desc(), "lag_years"
    )
    is_best = (F.row_number().over(rank_window) == 1) & F.col("correlation").isNotNull()
    return (
        lagged_pairs.groupBy("entity", lag.alias("lag_years"))
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(F.col("pair_count") >= min_pairs)
        .withColumn("is_best", is_best)
    )


def correlate_rolling(
    pairs: DataFrame, window_years: int = 30, min_pairs: int = 20
) -> DataFrame:
    """Compute correlation and slope over a trailing window of ``window_years`` calendar years."""
    window = by_year("entity").rangeBetween(1 - window_years, 0)
    return (
        pairs.withColumns(
            {
                "pair_count": F.count("*").over(window),
                "pair": moments("anomaly", "level", window),
            }
        )
        .filter(F.col("pair_count") >= min_pairs)
        .select(
            "entity",
            "year",
            "pair_count",
            pearson(F.col("pair")).alias("correlation"),
            slope(F.col("pair")).alias("mm_per_degree"),
        )
    )


def correlate_ranks(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute Spearman's rho and Kendall's tau, which are robust to outliers and nonlinearity."""

    def average_rank(col_name: str) -> Column:
        rank_window = Window.partitionBy("entity").orderBy(col_name)
        return (F.rank().over(rank_window) + F.count("*").over(rank_window)) / 2

    kendall = make_series_udf(kendall_tau, "kendall double")("ranks.x", "ranks.y")
    return (
        pairs.select(
            "entity",
            average_rank("anomaly").alias("x"),
            average_rank("level").alias("y"),
        )
        .groupBy("entity")
        .agg(
            F.count("*").alias("pair_count"),
            pearson(moments("x", "y")).alias("spearman"),
            F.collect_list(F.struct("x", "y")).alias("ranks"),
        )
        .filter(F.col("pair_count") >= min_pairs)
        .select("entity", "pair_count", "spearman", kendall["kendall"].alias("kendall"))
    )


def bootstrap_confidence_interval(
    pairs: DataFrame,
    coverage: float = 0.95,
    block: int = 5,
    resamples: int = 1000,
    min_pairs: int = 30,
) -> DataFrame:
    """Compute a block bootstrap confidence interval for the correlation.

    The series are autocorrelated, so blocks of consecutive years are resampled. Resampling
    individual years would make the interval too narrow.
    """
    bootstrap = partial(
        block_bootstrap, block=block, resamples=resamples, coverage=coverage
    )
    bounds_udf = make_series_udf(bootstrap, "lower_bound double, upper_bound double")
    return (
        collect_series_arrays(pairs, "anomaly", "level")
        .withColumn("pair_count", F.size("year").cast("long"))
        .filter(F.col("pair_count") >= min_pairs)
        .withColumn("bounds", bounds_udf("entity", "anomaly", "level"))
        .select("entity", "pair_count", "bounds.*")
    )


def correlate_series_pairs(values: DataFrame, min_years: int = 10) -> DataFrame:
    """Compute pairwise correlations between each entity's series over their overlapping years.

    ``values`` has one ``value`` per entity, year and ``series``. Each join key therefore has one
    row per indicator, so the self-join fan-out does not grow with data volume.
    """

    def rename_for_join(suffix: str) -> DataFrame:
        return values.withColumnsRenamed(
            {"series": f"series_{suffix}", "value": suffix}
        )

    return (
        rename_for_join("a")
        .join(disable_broadcast(rename_for_join("b")), ["entity", "year"])
        .filter(F.col("series_a") < F.col("series_b"))
        .groupBy("entity", "series_a", "series_b")
        .agg(
            F.count("*").alias("year_count"),
            pearson(moments("a", "b")).alias("correlation"),
        )
        .filter(F.col("year_count") >= min_years)
    )
