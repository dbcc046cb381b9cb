"""Streaming jobs over raw deliveries.

Duplicates and older versions can arrive months late, so state cannot be expired with a watermark. Deduplication
state is kept in stored tables, which grow on disk, rather than in streaming state, which would grow on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortwise.models.changes import (
    ARRIVAL_ORDER,
    UPSERT,
    VERSION_ORDER,
    first_deliveries,
    latest_versions,
)
from cohortwise.models.graph import EVENTS, TREND, TableProvider
from cohortwise.operators.concurrent import background_actions
from cohortwise.operators.contested import resolve_key_conflicts
from cohortwise.operators.ordered import RunningAggregate, with_running_aggregates
from cohortwise.operators.sieve import filter_matching_keys
from cohortwise.plans.build import QUARANTINE_TABLE
from cohortwise.plans.incremental import (
    apply_deliveries,
    allocate_increment_number,
    split_increment,
)
from cohortwise.storage.store import Run, Store
from cohortwise.streaming.sink import start_stream

WINNER_CHANGES_TABLE = "winner_changes"


def start_event_stream(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate deliveries into an append-only events table. Deliveries must arrive in load order."""
    return start_stream(deliveries, store, "events", _append_new_events, every=every)


def start_winner_stream(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Like :func:`start_event_stream`, but also log each event that becomes its submission's latest version."""

    def process_batch(run: Run, raw: DataFrame) -> None:
        events = _append_new_events(run, raw)
        run.append(
            WINNER_CHANGES_TABLE,
            _find_winner_changes(events, run.table_like(WINNER_CHANGES_TABLE, events)),
        )

    return start_stream(deliveries, store, "winners", process_batch, every=every)


def summarise_winners(tables: TableProvider) -> DataFrame:
    """Return each submission's current winner (latest version), with its counts of events and winner changes."""
    changes = tables[WINNER_CHANGES_TABLE]
    event_counts = (
        tables[EVENTS].groupBy("document_id").agg(F.count("*").alias("event_count"))
    )
    change_counts = changes.groupBy("document_id").agg(
        F.count("*").alias("winner_changes")
    )
    winners = latest_versions(changes).select(
        "document_id",
        "event_id",
        "source_version",
        "source_updated_at",
        "trust_id",
        "school_id",
        (F.col("operation") == UPSERT).alias("is_live"),
    )
    return winners.join(event_counts, "document_id").join(change_counts, "document_id")


def start_trend_stream(
    deliveries: DataFrame, dimension: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update the school trend incrementally, adding answers from new winners and retracting superseded ones."""

    def process_batch(run: Run, raw: DataFrame) -> None:
        apply_deliveries(
            run, raw, allocate_increment_number(run), dimension, maintain=[TREND]
        )

    return start_stream(deliveries, store, "trend", process_batch, every=every)


def _append_new_events(run: Run, raw: DataFrame) -> DataFrame:
    valid, invalid = split_increment(raw)
    existing_ids = filter_matching_keys(
        run.table_like(EVENTS, valid), valid, ["event_id"]
    ).select("event_id")
    new_events = resolve_key_conflicts(
        valid,
        ["event_id"],
        lambda df, existing: first_deliveries(df).join(existing, "event_id", "anti"),
        existing_ids,
    )
    with background_actions(run.spark) as submit:
        submit(run.append, QUARANTINE_TABLE, invalid)
        return run.append(EVENTS, new_events)


def _find_winner_changes(events: DataFrame, previous_winners: DataFrame) -> DataFrame:
    """Return events with a higher version than their submission's stored winner and all its earlier-loaded events."""
    version = F.struct(*VERSION_ORDER)
    stored_versions = filter_matching_keys(previous_winners, events, ["document_id"])
    stored_versions = stored_versions.groupBy("document_id").agg(
        F.max(version).alias("stored")
    )

    def filter_new_winners(df: DataFrame, existing: DataFrame) -> DataFrame:
        with_running_max = with_running_aggregates(
            df,
            ["document_id"],
            ARRIVAL_ORDER,
            best_before=RunningAggregate.greatest(version),
        )
        candidates = with_running_max.filter(
            F.isnull("best_before") | (version > F.col("best_before"))
        )
        joined = candidates.join(existing, "document_id", "left")
        return joined.filter(F.isnull("stored") | (version > F.col("stored"))).select(
            *events.columns
        )

    return resolve_key_conflicts(
        events, ["document_id"], filter_new_winners, stored_versions
    )
