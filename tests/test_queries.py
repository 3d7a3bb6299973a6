"""Test every built-in query on sample, edge-case and empty tables, against any reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from unittest import mock

import pytest

from tests.helpers import (
    assert_same_table,
    run_reference_sql,
    get_physical_plan,
    spark_settings,
)
from thermotide import sql_text
from thermotide.catalogue import discover_queries

QUERIES = discover_queries()

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC) NULLS)"
)


@pytest.fixture(scope="class")
def checked_steps(spark):
    """Validate the physical plan of every write and checkpoint, where most of the work happens."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write

    def validate_plan(df):
        assert df.isStreaming or not UNSCALABLE_PLAN_PATTERN.search(
            get_physical_plan(df)
        ), get_physical_plan(df)
        return df

    with mock.patch.multiple(
        df_class,
        checkpoint=lambda df: checkpoint(validate_plan(df)),
        write=property(lambda df: write.fget(validate_plan(df))),
    ):
        yield


@pytest.fixture(scope="class")
def runs(request, spark, checked_steps):
    """Yield futures for the selected queries, run concurrently as small jobs leave cores idle."""
    locks = {name: Lock() for name in QUERIES}

    def run_query(name: str, data_dir: str):
        # Concurrent runs of the same query might publish to the same table names.
        with locks[name]:
            result_df = QUERIES[name](spark, data_dir)
            return get_physical_plan(result_df), result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("name", QUERIES)
    @pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
    def test_result_and_plan(self, request, runs, name, tables):
        plan, actual = runs[name, tables].result(timeout=600)
        assert not UNSCALABLE_PLAN_PATTERN.search(plan)
        if sql_text.has_statement(name):
            assert_same_table(
                actual, run_reference_sql(name, request.getfixturevalue(tables))
            )
        else:
            assert (actual.num_rows == 0) == (tables == "empty_dir")


@pytest.mark.parametrize(
    "name",
    [
        "full_refresh",
        "coercion_loss_report",
        "landed_load_verdicts",
        "stream_feed_health",
    ],
)
def test_results_are_independent_of_session_config(spark, odd_dir, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "3",
    }
    with spark_settings(spark, conf_overrides):
        assert_same_table(
            QUERIES[name](spark, odd_dir).toArrow(), run_reference_sql(name, odd_dir)
        )
