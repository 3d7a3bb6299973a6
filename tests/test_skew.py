"""Test that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    spark_settings,
    to_sorted_tuples,
)
from thermotide.datasets import SEA_LEVEL, TEMPERATURE
from thermotide.operators import joins, skew
from thermotide.operators.components import connected_components
from thermotide.operators.order_statistics import (
    rank_descending,
    summarise_with_quantiles,
)
from thermotide.operators.selection import filter_without_pushdown
from thermotide.operators.series import trailing_mean
from thermotide.plans.marts import sea_level_facts, temperature_facts
from thermotide.sources.inputs import Inputs

SERIES_SCHEMA = "entity string, year bigint, value double"


@pytest.fixture
def many_slices(spark):
    """Use enough shuffle partitions that some are smaller than the moving average window."""
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        yield


def generate_skewed_rows(hot_rows: int) -> list[tuple]:
    """Generate rows for a hot key with many ties and duplicates, a null key and small groups."""
    rng = Random(3)
    sizes = {"hot": hot_rows, None: 30, "a": 1, "b": 7}
    rows = [
        (entity, rng.randrange(2000, 2004), rng.randrange(-9, 9) / 4)
        for entity, size in sizes.items()
        for _ in range(size)
    ]
    return rows + [("hot", 2001, 0.25)] * (hot_rows // 2)


def brute_force_moving_averages(rows: list[tuple], window_size: int) -> list[tuple]:
    expected = []
    for entity in {row[0] for row in rows}:
        series = sorted(row[1:] for row in rows if row[0] == entity)
        for end, (year, value) in enumerate(series, 1):
            window = [x for _, x in series[max(end - window_size, 0) : end]]
            expected.append((entity, year, value, sum(window) / len(window)))
    return expected


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(("hot_rows", "listed_groups"), [(40, 10), (900, 10), (900, 1)])
def test_trailing_means_span_partition_boundaries(
    spark, monkeypatch, hot_rows, listed_groups
):
    monkeypatch.setattr(skew, "LISTED_GROUPS", listed_groups)
    rows = generate_skewed_rows(hot_rows)
    means_df = trailing_mean(
        create_df(spark, rows, SERIES_SCHEMA), ["entity"], "year", "value", 5, 20
    )
    assert_same_rows(means_df, brute_force_moving_averages(rows, 5))


def test_many_duplicate_rows_are_distributed_across_tasks(spark):
    literals = (F.lit("World"), F.lit("WRL"), F.lit(2000), F.lit(0.5))
    staged_df = (
        spark.range(60_000, numPartitions=1)
        .select(*literals)
        .toDF(*TEMPERATURE.columns)
    )
    facts = (
        temperature_facts(staged_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(facts) == 60_000 and set(facts["anomaly_5yr_avg"]) == {0.5}
    assert facts["task"].value_counts().max() < 15_000


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("crowded_rows", [0, 20, 10_000])
def test_quantiles_are_exact_for_groups_of_any_size(spark, crowded_rows):
    rows = generate_skewed_rows(300)
    quantiles = {"least": 0.0, "low": 0.05, "median": 0.5, "most": 1.0}
    summary_df = summarise_with_quantiles(
        create_df(spark, rows, SERIES_SCHEMA),
        ["entity"],
        "value",
        quantiles,
        [F.count("*")],
        crowded_rows,
    )
    groups = {
        row[0]: [other[2] for other in rows if other[0] == row[0]] for row in rows
    }
    expected = [
        (entity, len(values), *np.quantile(values, list(quantiles.values())))
        for entity, values in groups.items()
    ]
    assert_same_rows(summary_df, expected)


@pytest.mark.usefixtures("many_slices")
def test_ties_share_a_rank(spark):
    rows = generate_skewed_rows(100)
    ranked_df = rank_descending(create_df(spark, rows, SERIES_SCHEMA), "value", "rank")
    assert_same_rows(
        ranked_df,
        [(*row, 1 + sum(other[2] > row[2] for other in rows)) for row in rows],
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = Random(4).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(1, 99)),
        (0, 0),
    ]
    roots_df = connected_components(
        create_df(spark, edges + edges[::7], "a int, b int")
    )
    star_rows = ((node, 1) for node in range(2, 100))
    chain_rows = ((n, 100) for n in range(101, 400))
    assert to_sorted_tuples(roots_df) == [*star_rows, *chain_rows]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_in_lookup_join(spark, how):
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(40_000, numPartitions=8).select(
        join_key.alias("key"), F.xxhash64("id")
    )
    lookup_df = joins.disable_broadcast(
        spark.range(500).groupBy(F.col("id").alias("key")).count()
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with spark_settings(spark, low_threshold_conf):
        result_df = (
            joins.lookup_join(skewed_df, lookup_df, ["key"], how).groupBy("key").max()
        )
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    joined_df = joins.lookup_join(
        spark.range(99), joins.materialise_lookup(spark.range(50)), ["id"]
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_filter_without_pushdown_evaluates_expensive_column_once(spark):
    hashed_df = spark.range(100).select(F.md5(F.col("id").cast("string")).alias("hash"))
    condition = F.col("hash").between("3", "7")
    assert (
        get_physical_plan(filter_without_pushdown(hashed_df, condition)).count("md5")
        == 1
    )
    assert_same_rows(
        filter_without_pushdown(hashed_df, condition), hashed_df.where(condition)
    )


def test_temperature_facts_shuffle_once_and_prune_code_column(spark, small_dir):
    plan = get_physical_plan(
        temperature_facts(Inputs(spark, small_dir).staged(TEMPERATURE))
    )
    assert plan.count("Exchange") == 1
    assert "code" not in plan and "IsNotNull(year)" in plan


def test_sea_level_facts_partially_aggregate_by_year_before_shuffle(spark, small_dir):
    plan = get_physical_plan(
        sea_level_facts(Inputs(spark, small_dir).staged(SEA_LEVEL))
    )
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert "uhslc" not in plan and "IsNotNull(day)" in plan


def test_lookup_join_avoids_column_name_collisions(spark):
    df = create_df(spark, [(1, "mine"), (2, "other")], "key long, _lookup_key string")
    lookup_df = create_df(spark, [(1, "found")], "key long, value string")
    assert_same_rows(joins.lookup_join(df, lookup_df, ["key"]), [(1, "mine", "found")])
