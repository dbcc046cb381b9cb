"""Audited batch loading: append batches to the raw history and reconcile row counts against their manifests."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.json import parse_json_object
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.text import matches
from cohortwise.functions.times import instant
from cohortwise.models.graph import RAW
from cohortwise.operations.loads import AUDIT_TABLE, FAILED, RUNNING, SUCCEEDED
from cohortwise.operators.concurrent import background_actions
from cohortwise.operators.sizing import FULL_SHARE_BYTES, repartition_small_input
from cohortwise.plans.history import ABORTED, LOADED, loaded_files, log_files
from cohortwise.sources import batches
from cohortwise.sources.manifests import (
    BATCH_ID_PATTERN,
    DATA_FILE_PATTERN,
    PART_FOLDER,
)
from cohortwise.sources.text_files import CORRUPTION_COLUMN
from cohortwise.storage.scratch import checkpointed
from cohortwise.storage.store import Run, Store

BATCH_COUNTS_TABLE = "batch_row_counts"
REFUSED = "REFUSED"


def load_batches(store: Store, manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Load all files listed in the manifests together, each atomically, and return one result per manifest.

    A manifest with unsafe names or a missing file is ``REFUSED``. Otherwise its file is ``skipped`` if already loaded,
    ``aborted`` if it is corrupt or has a malformed line, or ``loaded``. The attempt succeeds if the batch's row count
    in the history then matches the manifest. Rows from a load that fails reconciliation are retained for auditing.
    Envelopes in a daily batch keep their original batch IDs, so its parts are reconciled by file.

    Attempts are first committed as running. The rows, file log and final statuses then share a second commit,
    so rerunning after an interruption never appends a file twice.
    """
    with store.run() as run:
        attempts = checkpointed(
            _build_load_attempts(manifests, lines, loaded_files(run))
        )
        _upsert_audit_entries(run, attempts, F.lit(RUNNING))
    try:
        with store.run() as run:
            _append_files(run, attempts, lines)
            results = checkpointed(_reconciled(run, attempts))
            _upsert_audit_entries(
                run, results, F.col("status"), F.col("observed_batch_row_count")
            )
    except Exception:
        with store.run() as run:
            _upsert_audit_entries(run, attempts, F.lit(FAILED))
        raise
    report_columns = (
        "manifest_file",
        "status",
        "load_outcome",
        "observed_batch_row_count",
        "file_row_count",
    )
    manifest_results = manifests.select("manifest_file").join(
        results, "manifest_file", "left"
    )
    return manifest_results.select(*report_columns).fillna({"status": REFUSED})


def update_batch_counts(run: Run) -> None:
    """Incrementally update the row counts per batch, parsing only history rows that have not been counted yet."""
    unread_df = repartition_small_input(
        run.take_unread(RAW, BATCH_COUNTS_TABLE), FULL_SHARE_BYTES
    )
    batch_id = parse_json_object("envelope", "batch_id string").batch_id
    run.append(
        BATCH_COUNTS_TABLE,
        unread_df.groupBy(batch_id.alias("batch_id")).agg(
            F.count("*").alias("batch_rows")
        ),
    )


def _build_load_attempts(
    manifests: DataFrame, lines: DataFrame, loaded_files_df: DataFrame
) -> DataFrame:
    """Return one load attempt, with its planned outcome, for each valid manifest whose data file exists."""
    valid_manifests = manifests.filter(
        matches("batch_id", BATCH_ID_PATTERN)
        & matches("data_file", DATA_FILE_PATTERN)
        & (F.col("row_count") >= 0)
    )
    folder = (
        F.col(PART_FOLDER)
        if PART_FOLDER in manifests.columns
        else F.lit(None).cast("string")
    )
    valid_manifests = valid_manifests.withColumns(
        {"data_file": F.concat_ws("", folder, "data_file"), PART_FOLDER: folder}
    )
    is_invalid = F.isnotnull(CORRUPTION_COLUMN) | (F.col("bad_line_count") > 0)
    outcome = first_matching_rule(
        {"skipped": F.col("was_loaded"), ABORTED: is_invalid}, otherwise=LOADED
    )
    files = batches.with_loaded_flag(
        batches.validate_files(lines), loaded_files_df
    ).withColumn("load_outcome", outcome)
    started_at = datetime.now(UTC)
    attempt_id = F.substring(
        F.sha2(F.concat(F.lit(uuid4().hex), "manifest_file"), 256), 1, 16
    )
    run_id = F.concat_ws(
        "_", "batch_id", F.lit(f"{started_at:%Y%m%dT%H%M%SZ}"), attempt_id
    )
    return valid_manifests.join(files, "data_file").withColumns(
        {"run_id": run_id, "started_at": instant(started_at)}
    )


def _append_files(run: Run, attempts: DataFrame, lines: DataFrame) -> None:
    files = attempts.groupBy(
        "data_file",
        F.col("load_outcome").alias("outcome"),
        "line_count",
        "bad_line_count",
        "first_bad_line",
        CORRUPTION_COLUMN,
    ).agg(F.min("run_id").alias("load_run_id"))
    timestamped_lines = lines.withColumn("landed_at", F.current_timestamp())
    with background_actions(run.spark) as submit:
        submit(log_files, run, files)
        run.append(
            RAW,
            batches.as_deliveries(
                timestamped_lines, files.filter(F.col("outcome") == LOADED)
            ),
        )


def _reconciled(run: Run, attempts: DataFrame) -> DataFrame:
    """Reconcile each manifest's declared row count against its batch's row count in the full history."""
    update_batch_counts(run)
    batch_totals = (
        run[BATCH_COUNTS_TABLE]
        .groupBy("batch_id")
        .agg(F.sum("batch_rows").alias("batch_rows"))
    )

    observed_count = F.zeroifnull(F.nvl2(PART_FOLDER, "file_row_count", "batch_rows"))
    succeeded = (F.col("load_outcome") != ABORTED) & (
        observed_count == F.col("row_count")
    )
    return (
        attempts.join(batch_totals, "batch_id", "left")
        .join(
            loaded_files(run).withColumnRenamed("source_file", "data_file"),
            "data_file",
            "left",
        )
        .withColumns(
            {
                "status": F.when(succeeded, SUCCEEDED).otherwise(FAILED),
                "observed_batch_row_count": F.when(succeeded, observed_count),
                "file_row_count": F.zeroifnull("file_row_count"),
            }
        )
    )


def _upsert_audit_entries(
    run: Run, attempts: DataFrame, status: Column, observed_count: Column | None = None
) -> None:
    is_finished = status != RUNNING
    entries = attempts.select(
        "run_id",
        "batch_id",
        F.col("data_file").alias("source_file"),
        status.alias("status"),
        F.col("row_count").alias("expected_row_count"),
        F.lit(observed_count).cast("bigint").alias("observed_batch_row_count"),
        "started_at",
        F.when(is_finished, F.current_timestamp()).alias("completed_at"),
        F.when(is_finished, (status != SUCCEEDED).cast("int")).alias("exit_code"),
    )
    run.upsert(AUDIT_TABLE, entries, ["run_id"])
