"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 6


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool and return the results keyed by item.

    The first failure is raised after all jobs finish. Reports and model fits end in small stages
    that would underutilize the cluster if run sequentially.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item so that each thread gets its own copy of Spark's local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
