"""Test invariants that the mart transformations must satisfy for any input."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, create_df, to_sorted_tuples
from tests.made_up import INF, NAN, generate_edge_case_tables
from thermotide.datasets import DATASETS, SEA_LEVEL, TEMPERATURE
from thermotide.plans.marts import MART_SPECS, sea_level_facts, temperature_facts

parametrize_datasets = pytest.mark.parametrize(
    "dataset", DATASETS, ids=lambda dataset: dataset.name
)


def build_facts(spark, dataset, rows):
    return MART_SPECS[dataset].facts(create_df(spark, rows, dataset.schema))


@parametrize_datasets
def test_facts_are_independent_of_row_order_partitioning_and_codes(spark, dataset):
    rows = generate_edge_case_tables()[dataset.staging_name]
    reordered_df = create_df(spark, Random(1).sample(rows, len(rows)), dataset.schema)
    perturbed_df = reordered_df.repartition(5).withColumn("code", F.lit("other"))
    assert_same_rows(
        MART_SPECS[dataset].facts(perturbed_df),
        build_facts(spark, dataset, rows),
        tolerance=0,
    )


@parametrize_datasets
def test_facts_are_computed_independently_per_entity(spark, dataset):
    rows = generate_edge_case_tables()[dataset.staging_name]
    expected = [
        fact
        for fact in to_sorted_tuples(build_facts(spark, dataset, rows))
        if fact[1] == "World"
    ]
    single_entity_df = build_facts(
        spark, dataset, [row for row in rows if row[0] == "World"]
    )
    assert_same_rows(single_entity_df, expected, tolerance=0)


def test_rolling_mean_includes_duplicate_years_in_ascending_value_order(spark):
    staged_df = create_df(
        spark, [("A", "A", 2000, 3.0), ("A", "A", 2000, 1.0)], TEMPERATURE.schema
    )
    assert to_sorted_tuples(temperature_facts(staged_df)) == [
        (2000, "A", 1.0, 1.0),
        (2000, "A", 3.0, 2.0),
    ]


def test_infinity_propagates_to_exactly_five_rolling_means(spark):
    values = [INF, NAN, 1.0, 1.0, 1.0, 1.0, 1.0]
    staged_df = create_df(
        spark, [("A", "A", *row) for row in enumerate(values)], TEMPERATURE.schema
    )
    assert [fact[3] for fact in to_sorted_tuples(temperature_facts(staged_df))] == [
        INF
    ] * 5 + [1.0]


def test_blended_level_takes_precedence_over_fallback_on_last_day(spark):
    levels = [(99.0, None, None), (99.0, None, NAN), (0.0, None, 1.0), (0.0, None, 3.0)]
    rows = [("A", "A", date(2000, 6, 1), *measures) for measures in levels]
    assert to_sorted_tuples(
        sea_level_facts(create_df(spark, rows, SEA_LEVEL.schema))
    ) == [(2000, "A", 3.0, None)]
