"""Test helpers for measuring Spark task counts and shuffle bytes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def create_no_broadcast_session(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's task count (``tasks``) and shuffle bytes (``shuffled``)."""

    def read_executor_metrics() -> Counter:
        spark_context = spark._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        executor = spark_context.statusStore().executorList(True).head()
        return Counter(
            tasks=executor.totalTasks(), shuffled=executor.totalShuffleWrite()
        )

    baseline = read_executor_metrics()
    metrics = Counter()
    yield metrics
    metrics.update(read_executor_metrics() - baseline)
