"""Load validation and reconciliation across the run audit, the warehouse copy log and the raw history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.json import parse_json_object
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.times import instant
from cohortwise.operators.compare import union_by_name
from cohortwise.operators.ordered import RunningAggregate, with_running_aggregates
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import repartition_small_input

AUDIT_TABLE = "load_runs"
RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

# Copy log statuses, as returned by normalised_copy_status.
COPY_LOADED = "LOADED"
COPY_FAILED = "LOAD_FAILED"
COPY_SKIPPED = "LOAD_SKIPPED"
COPY_FAILURE_STATUSES = (COPY_FAILED, "PARTIALLY_LOADED")


def normalised_copy_status() -> Column:
    """Return the status in upper snake case, since the copy log uses both ``Load failed`` and ``LOAD_FAILED``."""
    return F.upper(F.replace("status", F.lit(" "), F.lit("_")))


def filter_raw_history_copies(copy_history: DataFrame) -> DataFrame:
    """Filter the copy log to entries for the raw history table."""
    return copy_history.filter(F.col("table_name") == "raw_deliveries")


def find_run_audit_violations(runs: DataFrame) -> DataFrame:
    """Return audit rows whose end time, exit code or counts are invalid for their status."""
    status = F.col("status")
    expected_count = F.col("expected_row_count")
    flags = {
        "running_but_closed": (status == RUNNING)
        & (F.isnotnull("completed_at") | F.isnotnull("exit_code")),
        "closed_but_incomplete": status.isin(SUCCEEDED, FAILED)
        & (F.isnull("completed_at") | F.isnull("exit_code")),
        "success_count_wrong": (status == SUCCEEDED)
        & ~expected_count.eqNullSafe(F.col("observed_batch_row_count")),
        "negative_expectation": expected_count < 0,
    }
    return (
        runs.withColumns(flags)
        .filter(F.greatest(*flags))
        .select("run_id", "batch_id", "status", *flags)
    )


def find_batch_count_mismatches(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return batch deliveries with an unexpected row count, and expected batches with no rows.

    ``runs`` provides the ``expected_row_count`` for each ``batch_id``. Rows are counted per batch and file before
    deduplication, so a truncated file has too few rows and a file loaded twice has too many.
    """
    batch_id = parse_json_object("envelope", "batch_id string").batch_id
    actual_counts = (
        with_columns_evaluated_once(repartition_small_input(raw), batch_id=batch_id)
        .groupBy("batch_id", "source_file")
        .agg(F.count("*").alias("actual_row_count"))
    )
    finding_rules = {
        "missing_batch": F.isnull("source_file"),
        "count_mismatch": F.col("actual_row_count") != F.col("expected_row_count"),
    }
    return (
        runs.select("batch_id", "expected_row_count")
        .distinct()
        .join(actual_counts, "batch_id", "left")
        .withColumns(
            {
                "actual_row_count": F.zeroifnull("actual_row_count"),
                "finding": first_matching_rule(finding_rules),
            }
        )
        .filter(F.isnotnull("finding"))
    )


def get_recent_automatic_loads(copy_history: DataFrame, since: datetime) -> DataFrame:
    """Return automatic batch loads at or after ``since``, ranked newest first, with rejected files flagged.

    Auto-ingest skips bad files without failing, so operators rely on this report to detect them. Loads with the
    same timestamp share a ``recency_rank``.
    """
    loads = filter_raw_history_copies(copy_history).filter(
        F.isnotnull("pipe_received_time")
        & F.col("file_name").contains("batch_")
        & (F.col("last_load_time") >= instant(since))
    )
    counts_by_time = loads.groupBy("last_load_time").count()
    ranks = with_running_aggregates(
        counts_by_time,
        [],
        [F.desc("last_load_time")],
        later=RunningAggregate.total(F.col("count")),
    )
    is_rejected = (F.zeroifnull("error_count") > 0) & normalised_copy_status().isin(
        *COPY_FAILURE_STATUSES, COPY_SKIPPED
    )
    return loads.join(ranks, "last_load_time").select(
        *(name for name in copy_history.columns if name != "table_name"),
        is_rejected.alias("is_rejected"),
        (F.col("later") + 1).alias("recency_rank"),
    )


def reconcile_file_loads(
    raw: DataFrame, runs: DataFrame, copy_history: DataFrame
) -> DataFrame:
    """Reconcile the raw history, run audit and copy log for each source file.

    ``finding`` is ``not_loaded`` if the file appears only in the logs, ``loaded_twice`` if it has multiple load
    times, ``unlogged`` if it is missing from the copy log, ``disputed`` if it has rows although its latest run or
    copy did not succeed, and ``ok`` otherwise.
    """
    raw_stats = raw.groupBy("source_file").agg(
        F.count("*").alias("raw_row_count"),
        F.count_distinct("loaded_at").alias("raw_load_count"),
    )
    run_stats = runs.groupBy("source_file").agg(
        F.count("*").alias("run_count"),
        F.max(F.struct("started_at", "run_id", "status")).status.alias(
            "last_run_status"
        ),
    )
    copy_stats = (
        filter_raw_history_copies(copy_history)
        .distinct()
        .groupBy(F.col("file_name").alias("source_file"))
        .agg(
            F.count("*").alias("copy_count"),
            F.max(
                F.struct("last_load_time", normalised_copy_status().alias("status"))
            ).status.alias("last_copy_status"),
        )
    )
    finding_rules = {
        "not_loaded": F.col("raw_row_count") == 0,
        "loaded_twice": F.col("raw_load_count") > 1,
        "unlogged": F.col("copy_count") == 0,
        "disputed": (F.col("last_run_status") != SUCCEEDED)
        | F.col("last_copy_status").isin(*COPY_FAILURE_STATUSES),
    }
    return (
        union_by_name([raw_stats, run_stats, copy_stats])
        .groupBy("source_file")
        .agg(
            *(
                F.max(c).alias(c)
                for df in (raw_stats, run_stats, copy_stats)
                for c in df.columns[1:]
            )
        )
        .fillna(0)
        .withColumn("finding", first_matching_rule(finding_rules, otherwise="ok"))
    )
