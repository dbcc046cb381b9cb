"""Delivery diagnostics: late-arriving versions, duplicate deliveries and files that share events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.json import canonical_json
from cohortwise.models.changes import (
    ARRIVAL_ORDER,
    VERSION_ORDER,
    first_deliveries,
    latest_versions,
    parse_deliveries,
    get_valid_deliveries,
)
from cohortwise.operations.drift import ANNOUNCED_REVISION
from cohortwise.operators.compare import repeated_keys, union_by_name
from cohortwise.operators.components import connected_components
from cohortwise.operators.keyed import first_per_key
from cohortwise.operators.ordered import RunningAggregate, with_running_aggregates
from cohortwise.operators.sizing import as_lookup
from cohortwise.storage.scratch import checkpointed, staged

_LINEAGE_COLUMNS = ("event_id", *ARRIVAL_ORDER)


def find_late_versions(events: DataFrame) -> DataFrame:
    """Return events that were loaded after a higher version of the same submission and so never became current.

    They are harmless, but a high count suggests a producer is sending out of order. ``outranked_since`` is the
    earliest load of any higher version, computed as a running minimum over descending versions to avoid a self-join.
    """
    ranked = with_running_aggregates(
        events.select("document_id", "operation", "loaded_at", *VERSION_ORDER),
        ["document_id"],
        [F.desc(name) for name in VERSION_ORDER],
        outranked_since=RunningAggregate.least(F.col("loaded_at")),
        winner=RunningAggregate.greatest(F.struct(*VERSION_ORDER)),
    )
    return ranked.filter(F.col("outranked_since") < F.col("loaded_at")).select(
        "event_id",
        "document_id",
        "operation",
        "source_version",
        "loaded_at",
        "outranked_since",
        F.col("winner.event_id").alias("winning_event_id"),
        F.col("winner.source_version").alias("winning_version"),
    )


def find_duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Return the lineage of events with multiple valid deliveries, and whether their payloads differ as JSON values.

    Comparing payloads costs more than parsing them, so only the envelopes of duplicated events are read again.
    """
    deliveries = checkpointed(
        get_valid_deliveries(parse_deliveries(raw)).select(*_LINEAGE_COLUMNS)
    )
    duplicates = staged(
        deliveries.join(
            as_lookup(repeated_keys(deliveries, ["event_id"])), "event_id", "semi"
        )
    )
    payload_hash = F.sha2(
        F.coalesce(canonical_json(F.col("envelope"), "payload"), F.lit("")), 256
    )
    delivery_stats = (
        raw.join(as_lookup(duplicates.distinct()), list(ARRIVAL_ORDER))
        .withColumn("payload", payload_hash)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("physical_delivery_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.min("payload") != F.max("payload")).alias("payload_differs"),
        )
    )
    event_stats = (
        first_deliveries(duplicates)
        .groupBy("event_id")
        .agg(
            F.min("source_file").alias("first_source_file"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.count("*").alias("logical_event_count"),
        )
    )
    return delivery_stats.join(event_stats, "event_id").select(
        "event_id",
        "physical_delivery_count",
        "file_count",
        "first_source_file",
        "first_loaded_at",
        "last_loaded_at",
        "logical_event_count",
        "payload_differs",
    )


def summarise_ingest_acceptance(history: DataFrame, appended: DataFrame) -> DataFrame:
    """Count the invalid, new, replayed, latest-version and schema-drift deliveries in each appended file.

    Every delivery is exactly one of the first three, which shows that replaying a file adds no logical event.
    """
    combined = union_by_name(
        [history, appended.withColumn("appended_file", F.col("source_file"))]
    )
    columns = (
        *_LINEAGE_COLUMNS,
        "document_id",
        "source_version",
        "source_updated_at",
        "contract_revision",
        "reason",
    )
    parsed = checkpointed(parse_deliveries(combined).select(*columns, "appended_file"))
    events = first_deliveries(get_valid_deliveries(parsed))
    stages = {
        "delivered": parsed,
        "new_event": events,
        "winning": latest_versions(events),
    }
    tagged = union_by_name(
        df.withColumn("stage", F.lit(stage)) for stage, df in stages.items()
    )

    is_delivered, is_new_event, is_latest = (
        F.col("stage") == stage for stage in stages
    )
    invalid_count = F.count_if(is_delivered & F.isnotnull("reason"))
    return (
        tagged.filter(F.isnotnull("appended_file"))
        .groupBy("source_file")
        .agg(
            F.count_if(is_delivered).alias("delivered_rows"),
            invalid_count.alias("invalid_rows"),
            F.count_if(is_new_event).alias("new_event_rows"),
            (F.count_if(is_delivered) - invalid_count - F.count_if(is_new_event)).alias(
                "replayed_rows"
            ),
            F.count_if(is_latest).alias("winning_rows"),
            F.count_if(
                is_delivered & (F.col("contract_revision") == ANNOUNCED_REVISION)
            ).alias("drift_rows"),
        )
    )


def group_linked_files(valid: DataFrame) -> DataFrame:
    """Group files that share events, directly or transitively, so they can be replayed or purged together.

    Each event links its files to the first of them by name rather than pairwise, which gives the same connected
    components with only one edge per delivery.
    """
    deliveries = checkpointed(valid.select("event_id", "source_file"))
    first_files = checkpointed(first_per_key(deliveries, ["event_id"], ["source_file"]))
    edges = deliveries.join(
        as_lookup(first_files.withColumnRenamed("source_file", "home_file")), "event_id"
    )
    components = connected_components(edges.select("source_file", "home_file")).toDF(
        "source_file", "group_file"
    )

    file_events = union_by_name([deliveries.select("source_file"), first_files])
    file_event_counts = file_events.groupBy("source_file").agg(
        F.count("event_id").alias("events")
    )
    members = checkpointed(
        file_event_counts.join(components, "source_file", "left").withColumn(
            "group_file", F.coalesce("group_file", "source_file")
        )
    )
    groups = members.groupBy("group_file").agg(
        F.count("*").alias("group_file_count"),
        F.sum("events").alias("group_event_count"),
    )
    return members.join(as_lookup(groups), "group_file").select(
        "source_file", *groups.columns
    )
