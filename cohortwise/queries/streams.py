"""Queries that replay the input tables through the streaming jobs and return their stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.catalog import answer_dimension
from cohortwise.models.graph import EVENTS, INDICATORS, RAW, TREND
from cohortwise.models.privacy import COHORT_KEY
from cohortwise.queries import inputs
from cohortwise.sources.tables import read_table
from cohortwise.storage.store import Store
from cohortwise.streaming import changes, monitors
from cohortwise.streaming.ingest import start_landing_stream
from cohortwise.streaming.replay import LandingFeed, TableFeed, replay_feeds


def stream_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that automatic ingestion appends to the raw history as batch files land."""
    store = inputs.history_store(spark, data_dir)
    initial_snapshot = store.snapshot()
    feed = LandingFeed(read_table(spark, data_dir, "batch_lines"))
    replay_feeds(lambda: start_landing_stream(store, feed.folder), feed)

    appended = store.snapshot().appended_since(initial_snapshot, RAW)
    appended_with_ids = appended.withColumn(
        "ids", F.from_json("envelope", "event_id string, batch_id string")
    )
    return appended_with_ids.select(
        "source_file", "source_file_row_number", "load_run_id", "loaded_at", "ids.*"
    )


def stream_landing_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed file, merge it into the models, and return the stored indicator analysis."""
    store = inputs.history_store(spark, data_dir, build=[INDICATORS])
    lines = read_table(spark, data_dir, "batch_lines")
    feed = LandingFeed(lines)
    replay_feeds(
        lambda: start_landing_stream(store, feed.folder, refresh=True, arrivals=lines),
        feed,
    )
    return store[INDICATORS].select(
        *COHORT_KEY,
        "eligible_submission_count",
        "answered_response_count",
        "is_suppressed",
        "adverse_response_count",
        "adverse_response_rate",
        "trust_adverse_response_rate",
        "period_change_pp",
        "trust_gap_pp",
        "coverage_status",
        "movement_status",
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery stream and return the resulting append-only table of logical events."""
    store = Store.scratch(spark)
    feed = _create_delivery_feed(spark, data_dir)
    replay_feeds(lambda: changes.start_event_stream(feed.stream(), store), feed)
    return store[EVENTS].select(
        "event_id",
        "document_id",
        "operation",
        "source_version",
        "source_updated_at",
        "batch_id",
        "source_file",
        "source_file_row_number",
        "loaded_at",
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the delivery stream and return each submission's latest version and how many times it changed."""
    store = Store.scratch(spark)
    feed = _create_delivery_feed(spark, data_dir)
    replay_feeds(lambda: changes.start_winner_stream(feed.stream(), store), feed)
    return changes.summarise_winners(store.snapshot())


def stream_school_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school trend, incrementally updated as submissions are corrected, moved and withdrawn."""
    store = Store.scratch(spark)
    feed = _create_delivery_feed(spark, data_dir)
    dimension = answer_dimension(*inputs.catalog(spark, data_dir))
    replay_feeds(
        lambda: changes.start_trend_stream(feed.stream(), dimension, store), feed
    )
    return store[TREND]


def stream_batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data file's completeness state after processing both the manifest and line streams."""
    store = Store.scratch(spark)
    manifest_feed = TableFeed(
        read_table(spark, data_dir, "batch_manifests"), "uploaded_at"
    )
    line_feed = TableFeed(
        read_table(spark, data_dir, "batch_lines").drop("line_text"), "landed_at"
    )
    replay_feeds(
        lambda: monitors.start_batch_completeness_stream(
            manifest_feed.stream(), line_feed.stream(), store
        ),
        manifest_feed,
        line_feed,
    )
    return store[monitors.BATCH_STATES_TABLE]


def stream_failed_query_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed queries per warehouse over 24-hour sliding windows of the query log."""
    store = Store.scratch(spark)
    feed = TableFeed(read_table(spark, data_dir, "query_history"), "start_time")
    replay_feeds(lambda: monitors.start_failed_query_stream(feed.stream(), store), feed)
    return store[monitors.FAILED_QUERY_WINDOWS_TABLE]


def _create_delivery_feed(spark: SparkSession, data_dir: str) -> TableFeed:
    return TableFeed(read_table(spark, data_dir, "raw_deliveries"), "loaded_at")
