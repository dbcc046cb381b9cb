"""Concurrent execution of independent Spark actions, so one job's straggler tasks overlap with other jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12


@contextmanager
def background_actions(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(function, *args)``. On exit, wait for all actions and raise the first failure.

    Actions start in submission order and inherit the caller's job group, so they are cancelled with it.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(function: Callable, *args: object) -> Future:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(function), *args)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
