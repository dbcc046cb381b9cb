"""SparkSession defaults for the CLI and for local runs.

The library itself works in any session: it depends neither on the session's time zone nor on ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A long-running stream would otherwise retain the checkpoints of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Incremental runs repeat the same plans, and the default codegen cache is too small for their generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, using the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortwise")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with shuffle partitions and file listing parallelism set to ``cores``."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
    }
    return get_session({**local_settings, **(settings or {})})
