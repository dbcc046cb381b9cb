"""Streaming jobs over operational logs.

Results are independent of input order, and no job uses a watermark, so late data is never dropped. State is
limited to one small row per run, file or warehouse hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.times import utc_hour
from cohortwise.operations.loads import FAILED, RUNNING, SUCCEEDED
from cohortwise.operations.spend import is_failed_query, filter_monitored_queries
from cohortwise.operators.compare import union_by_name
from cohortwise.operators.sieve import filter_matching_keys
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Run, Store
from cohortwise.streaming.sink import start_stream

RUN_STATES_TABLE = "run_states"
BATCH_STATES_TABLE = "batch_states"
FAILED_QUERY_WINDOWS_TABLE = "failed_query_windows"


def start_run_state_stream(
    run_events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track each load run's state from its events, which may be duplicated or out of order.

    A start event sets ``batch_id``, ``expected_row_count`` and ``started_at``. An end event sets
    ``completed_at``, ``status``, ``observed_batch_row_count`` and ``exit_code``. Both include the ``run_id``.
    """
    start = F.struct("started_at", "batch_id", "expected_row_count")
    end = F.struct("completed_at", "status", "observed_batch_row_count", "exit_code")
    states = (
        run_events.groupBy("run_id")
        .agg(
            F.max(F.when(F.isnotnull("started_at"), start)).alias("start"),
            F.max(F.when(F.isnotnull("completed_at"), end)).alias("end"),
        )
        .select("run_id", "start.*", "end.*")
        .fillna({"status": RUNNING})
    )
    return _start_upsert_stream(states, store, RUN_STATES_TABLE, "run_id", every)


def summarise_batch_attempts(run_states: DataFrame) -> DataFrame:
    """Return run counts by status and the latest run per batch. Runs with no start event yet are excluded."""
    latest_run = F.max(F.struct("started_at", "run_id", "status", "completed_at"))
    return (
        run_states.filter(F.isnotnull("batch_id"))
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(F.col("status") == s).alias(f"{s.lower()}_count")
                for s in (RUNNING, SUCCEEDED, FAILED)
            ),
            *(
                latest_run[name].alias(f"last_{name}")
                for name in ("run_id", "status", "completed_at")
            ),
        )
    )


def start_batch_completeness_stream(
    manifests: DataFrame, lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Reconcile each data file's received line count against its latest manifest.

    The two streams are unioned and aggregated rather than joined, so individual lines are never held in state.
    """
    file_manifests = manifests.filter(F.isnotnull("data_file")).select(
        "data_file",
        F.struct("uploaded_at", "manifest_file", "row_count").alias("manifest"),
    )
    received = F.count("line_number")
    expected = F.max("manifest").row_count
    state_rules = {
        "no_manifest": F.count("manifest") == 0,
        "no_data": received == 0,
        "bad_manifest": expected.isNull() | (expected < 1),
        "short": received < expected,
        "excess": received > expected,
    }
    file_states = (
        union_by_name([file_manifests, lines.select("data_file", "line_number")])
        .groupBy("data_file")
        .agg(
            received.alias("received_lines"),
            F.count("manifest").alias("manifest_count"),
            expected.alias("expected_lines"),
            first_matching_rule(state_rules, otherwise="complete").alias("state"),
        )
    )
    return _start_upsert_stream(
        file_states, store, BATCH_STATES_TABLE, "data_file", every
    )


def start_failed_query_stream(
    queries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count failed queries per warehouse over 24-hour sliding windows that start on the hour.

    Each micro-batch is pre-aggregated by hour, so only the hourly counts are expanded into their 24 windows.
    Only the affected windows are upserted, regardless of how late a query arrives.
    """
    key_cols = ["warehouse_name", "window_start", "window_end"]
    aggs = [
        F.sum(col_name).alias(col_name)
        for col_name in ("query_count", "failed_query_count")
    ]
    aggs.append(F.max("last_failed_query_at").alias("last_failed_query_at"))

    def update_windows(run: Run, batch_df: DataFrame) -> None:
        hourly_counts = batch_df.groupBy(
            "warehouse_name", utc_hour("start_time").alias("hour")
        ).agg(
            F.count("*").alias("query_count"),
            F.count_if(is_failed_query()).alias("failed_query_count"),
            F.max(F.when(is_failed_query(), F.col("start_time"))).alias(
                "last_failed_query_at"
            ),
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        windows = hourly_counts.withColumn(
            "window", F.window("hour", "24 hours", "1 hour")
        ).withColumns(bounds)
        deltas = staged(windows.groupBy(*key_cols).agg(*aggs))
        existing = filter_matching_keys(
            run.table_like(FAILED_QUERY_WINDOWS_TABLE, deltas), deltas, key_cols
        )
        run.upsert(
            FAILED_QUERY_WINDOWS_TABLE,
            deltas.unionByName(existing).groupBy(*key_cols).agg(*aggs),
            key_cols,
        )

    return start_stream(
        filter_monitored_queries(queries),
        store,
        FAILED_QUERY_WINDOWS_TABLE,
        update_windows,
        every=every,
    )


def _start_upsert_stream(
    states: DataFrame, store: Store, table: str, key: str, every: str | None
) -> StreamingQuery:
    def upsert_batch(run: Run, batch_df: DataFrame) -> None:
        run.upsert(table, batch_df, [key])

    return start_stream(
        states, store, table, upsert_batch, output_mode="update", every=every
    )
