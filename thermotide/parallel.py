"""Run a few independent Spark jobs concurrently so straggler tasks don't leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run all jobs to completion, then return their results in order or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently for each of a few items, such as the datasets."""
    return in_parallel(spark, *(partial(job, item) for item in items))
