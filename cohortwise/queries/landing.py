"""Queries that validate, publish, load and replay batch files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.graph import FACT, LATEST
from cohortwise.operations.deliveries import summarise_ingest_acceptance
from cohortwise.operators.concurrent import background_actions
from cohortwise.plans.load import load_batches
from cohortwise.plans.publish import publish_batches, write_daily_batches
from cohortwise.plans.recover import recover
from cohortwise.queries import inputs
from cohortwise.sources import batches, landing, manifests
from cohortwise.sources.tables import read_table
from cohortwise.sources.text_files import CORRUPTION_COLUMN, read_lines
from cohortwise.storage.scratch import allocate_scratch_folder
from cohortwise.streaming.ingest import AUTO_RUN_PREFIX

LANDING_DATE_RANGE = date(2025, 7, 1), date(2025, 7, 30)


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing and return each manifest's first validation error or its batch's destination key."""
    validated = manifests.validate_manifests(
        *inputs.read_tables(spark, data_dir, "batch_manifests", "batch_lines")
    )
    return validated.select("manifest_file", "status", "data_key")


def landing_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file would be ignored, skipped as already loaded, rejected or loaded."""
    return batches.triage_files(
        *inputs.read_tables(spark, data_dir, "batch_lines", "raw_deliveries")
    ).drop(CORRUPTION_COLUMN)


def publish_batches_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches to an empty landing directory and return one row per manifest with the action taken."""
    lines = read_table(spark, data_dir, "batch_lines")
    return publish_batches(
        _read_manifest_files(spark, data_dir),
        lines,
        allocate_scratch_folder(spark, "landing"),
    )


def landing_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches, then count the lines in the landing partitions within a date range."""
    landing_dir = allocate_scratch_folder(spark, "landing")
    publish_batches(
        *inputs.read_tables(spark, data_dir, "batch_manifests", "batch_lines"),
        landing_dir,
    )
    return landing.count_operations(
        landing.read_landing_date_range(spark, landing_dir, *LANDING_DATE_RANGE)
    )


def daily_batch_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history as daily batches in the landing layout and return one row per batch."""
    return write_daily_batches(
        inputs.read_events(spark, data_dir), allocate_scratch_folder(spark, "landing")
    )


def load_batches_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch files listed in the manifests to the raw history and return one audit row per manifest."""
    batch_dir = allocate_scratch_folder(spark, "batches")
    with background_actions(spark) as submit:
        store_future = submit(inputs.history_store, spark, data_dir)
        manifests_future = submit(_read_manifest_files, spark, data_dir)
        batches.write_batch_files(read_table(spark, data_dir, "batch_lines"), batch_dir)
    return load_batches(
        store_future.result(), manifests_future.result(), read_lines(spark, batch_dir)
    )


def recover_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from the landed files alone and return each submission's latest version and fact row counts."""
    store = inputs.history_store(spark, data_dir)
    recover(
        store,
        read_table(spark, data_dir, "batch_lines"),
        *inputs.catalog(spark, data_dir),
        discard_history=True,
    )

    count_exprs = {
        "fact_row_count": F.count("*"),
        "adverse_row_count": F.count_if("is_adverse_response"),
    }
    fact_counts = (
        store[FACT]
        .groupBy("document_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    latest_versions = store[LATEST].select(
        "document_id",
        "event_id",
        "operation",
        "source_version",
        "source_file",
        "source_file_row_number",
        "load_run_id",
    )
    return latest_versions.join(fact_counts, "document_id", "left").fillna(
        0, list(count_exprs)
    )


def replay_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new events, replays, invalid rows and latest versions each newly landed file adds to the history."""
    lines, history = inputs.read_tables(
        spark, data_dir, "batch_lines", "raw_deliveries"
    )
    new_files = batches.triage_files(lines, history).filter(
        F.col("status") == batches.NEW
    )
    return summarise_ingest_acceptance(
        history, batches.as_per_file_deliveries(lines, new_files, AUTO_RUN_PREFIX)
    )


def _read_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the manifests through JSON files, the format in which producers deliver them."""
    manifest_dir = allocate_scratch_folder(spark, "manifests")
    manifests.write_manifests(
        read_table(spark, data_dir, "batch_manifests"), manifest_dir
    )
    return manifests.read_manifests(spark, manifest_dir, pattern="*")
