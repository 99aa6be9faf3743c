"""Submit independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 12


def parallel_map(
    spark: SparkSession, task: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `task` to every item in a thread pool and return the results in input order.

    Every task runs to completion even if another fails; the first failure is raised afterwards.
    The tasks inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(task), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently, with the same guarantees as `parallel_map`."""
    return parallel_map(spark, lambda task: task(), tasks)
