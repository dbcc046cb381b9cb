"""Incremental builds: apply new deliveries so that the tables match a full refresh of the same history.

Deliveries are deduplicated into events, which determine each submission's latest version (``winners``). The diff
between the previous and new latest versions is merged into the fact and trend tables. Each step writes only
changed rows. Deliveries may arrive out of order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import MissingTableError
from cohortwise.functions.rules import first_matching_rule
from cohortwise.models import graph
from cohortwise.models.changes import (
    ARRIVAL_ORDER,
    VERSION_ORDER,
    first_deliveries,
    latest_versions,
    live_submissions,
)
from cohortwise.models.graph import (
    DIMENSION,
    EVENTS,
    FACT,
    LATEST,
    MODELS,
    RAW,
    TREND,
    DerivedModels,
)
from cohortwise.models.privacy import SCHOOL_PERIOD_KEY
from cohortwise.models.responses import (
    COUNT_COLUMNS,
    FACT_VALUE_COLUMNS,
    FACT_KEY,
    TREND_KEY,
    count_responses,
    flatten_answers,
    build_response_fact,
    build_trend_from_counts,
)
from cohortwise.operators.compare import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    INSERT,
    UPDATE,
    diff_by_key,
    union_by_name,
)
from cohortwise.operators.concurrent import background_actions
from cohortwise.operators.contested import resolve_key_conflicts
from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.sieve import filter_matching_keys
from cohortwise.operators.sizing import FULL_SHARE_BYTES, repartition_small_input
from cohortwise.plans.build import (
    MODEL_CONSUMER,
    QUARANTINE_TABLE,
    split_deliveries,
    store_model,
)
from cohortwise.storage.store import Run, Store

INCREMENTS = "increments"
# These marts compare rows with one another, so every run fully rebuilds them, layer by layer.
REBUILT_LAYERS = (
    (
        graph.INDICATORS,
        graph.CATEGORIES,
        graph.DISTRIBUTION,
        graph.SIGNALS,
        graph.FRESHNESS,
    ),
    (graph.CHANGE_DRIVERS,),
)


def refresh_models(run: Run) -> None:
    """Update every existing model with the deliveries appended since the last build."""
    if LATEST not in run:
        raise MissingTableError(
            "The store has no models yet; start with a full refresh"
        )
    dimension = run[DIMENSION] if DIMENSION in run else None
    apply_deliveries(
        run,
        run.take_unread(RAW, MODEL_CONSUMER),
        allocate_increment_number(run),
        dimension,
        set(run),
    )
    for layer in REBUILT_LAYERS:
        tables = DerivedModels(run)
        with background_actions(run.spark) as submit:
            for name in layer:
                if name in run:
                    submit(store_model, run, name, MODELS[name].derive(tables))


def run_increment(
    store: Store,
    raw_df: DataFrame,
    number: int,
    dimension: DataFrame | None = None,
    maintain: Collection[str] = (),
) -> None:
    """Commit :func:`apply_deliveries` in its own run. Reapplying an increment number is a no-op."""
    store.apply_once(
        INCREMENTS,
        number,
        lambda run: apply_deliveries(run, raw_df, number, dimension, maintain),
    )


def allocate_increment_number(run: Run) -> int:
    """Advance the store's increment counter and return the new value, starting at 1."""
    run.marks[INCREMENTS] = run.marks.get(INCREMENTS, 0) + 1
    return run.marks[INCREMENTS]


def apply_deliveries(
    run: Run,
    raw_df: DataFrame,
    number: int,
    dimension: DataFrame | None = None,
    maintain: Collection[str] = (),
) -> None:
    """Apply increment ``number`` to the events and latest state, and to the fact and trend if in ``maintain``."""
    valid_df, invalid_df = split_increment(raw_df)
    previous_state = run.table_like(LATEST, valid_df)
    with background_actions(run.spark) as submit:
        submit(run.append, QUARANTINE_TABLE, invalid_df)
        winners = merge_latest_state(run, valid_df, number)
        replaced = filter_matching_keys(
            previous_state,
            winners.filter(F.col(CHANGE_TYPE_COLUMN) != INSERT),
            ["document_id"],
        )
        if FACT in maintain:
            submit(merge_fact, run, replaced, winners, dimension, number)
        if TREND in maintain:
            submit(merge_trend, run, replaced, winners, dimension)


def split_increment(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid and invalid deliveries, repartitioning small increments that may otherwise leave cores idle."""
    return split_deliveries(
        repartition_small_input(raw_df, FULL_SHARE_BYTES, by=ARRIVAL_ORDER)
    )


def merge_latest_state(run: Run, valid_df: DataFrame, number: int) -> DataFrame:
    """Upsert the submissions whose latest version changed, and return those changes.

    Superseded events are stored too. Otherwise, one replayed with different content could become the latest version.
    """
    had_events = EVENTS in run
    event_changes = run.upsert(
        EVENTS,
        _filter_new_or_earlier_deliveries(valid_df, run.table_like(EVENTS, valid_df)),
        ["event_id"],
    )
    state = run.table_like(
        LATEST, valid_df.withColumn("inserted_in_run", F.lit(number))
    )
    winners = _find_new_winners(event_changes.drop(CHANGE_TYPE_COLUMN), state)

    # Rare: an increment applied out of load order can replace the delivery stored as an event's first.
    updated_events = event_changes.filter(F.col(CHANGE_TYPE_COLUMN) == UPDATE)
    if had_events and not updated_events.isEmpty():
        stale_submissions = filter_matching_keys(
            state, updated_events, ["event_id"]
        ).select("document_id", "inserted_in_run")
        winners = union_by_name(
            [
                winners.join(stale_submissions, "document_id", "anti"),
                _recompute_winners(stale_submissions, run[EVENTS]),
            ]
        )

    inserted_in_run = F.when(F.col(CHANGE_TYPE_COLUMN) == INSERT, number).otherwise(
        F.col("inserted_in_run")
    )
    state_changes = winners.withColumns(
        {"inserted_in_run": inserted_in_run, "changed_in_run": F.lit(number)}
    )
    return run.upsert(LATEST, state_changes, ["document_id"])


def merge_fact(
    run: Run, replaced: DataFrame, winners: DataFrame, dimension: DataFrame, number: int
) -> DataFrame:
    """Insert, update and delete fact rows for the submissions whose latest version changed.

    Existing rows are derived from the previous versions in ``replaced``, which avoids scanning the fact table, by
    far the largest model. Rows for new submissions are inserted without a diff.
    """
    is_new = F.col(CHANGE_TYPE_COLUMN) == INSERT
    new_facts = build_response_fact(live_submissions(winners.filter(is_new)), dimension)
    updated_facts = build_response_fact(
        live_submissions(winners.filter(~is_new)), dimension
    )
    existing_facts = flatten_answers(live_submissions(replaced))
    diff_df = diff_by_key(
        existing_facts, updated_facts, FACT_KEY, FACT_VALUE_COLUMNS
    ).select(*FACT_KEY, "new.*", CHANGE_TYPE_COLUMN)
    changes = union_by_name(
        [new_facts.withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERT)), diff_df]
    )
    return run.upsert(
        FACT, changes.withColumn("written_in_run", F.lit(number)), FACT_KEY
    )


def merge_trend(
    run: Run, replaced: DataFrame, winners: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Update the trend counts by subtracting the previous versions' answers and adding the new versions' answers.

    Groups with unchanged counts are not written, and groups with no remaining submissions are deleted.
    """
    added_counts, removed_counts = (
        count_responses(build_response_fact(live_submissions(df), dimension), TREND_KEY)
        for df in (winners, replaced)
    )
    count_deltas = (
        union_by_name(
            [
                added_counts,
                removed_counts.withColumns(
                    {column: -F.col(column) for column in COUNT_COLUMNS}
                ),
            ]
        )
        .groupBy(*TREND_KEY)
        .agg(
            F.struct(*(F.sum(column).alias(column) for column in COUNT_COLUMNS)).alias(
                "moved"
            )
        )
        .filter(F.greatest(*(F.abs(f"moved.{column}") for column in COUNT_COLUMNS)) > 0)
    )
    affected_keys = (
        union_by_name([winners, replaced]).select(*SCHOOL_PERIOD_KEY).distinct()
    )
    affected_rows = filter_matching_keys(
        run.table_like(TREND, added_counts), affected_keys, SCHOOL_PERIOD_KEY
    )
    existing_counts = affected_rows.select(
        *TREND_KEY, F.struct(*COUNT_COLUMNS).alias("stored")
    )
    totals = null_safe_join(
        count_deltas, existing_counts, TREND_KEY, "left"
    ).withColumns(
        {
            column: F.zeroifnull(f"stored.{column}") + F.col(f"moved.{column}")
            for column in COUNT_COLUMNS
        }
    )
    change_type = first_matching_rule(
        {DELETE: F.col("eligible_submission_count") == 0, INSERT: F.isnull("stored")},
        otherwise=UPDATE,
    )
    return run.upsert(
        TREND,
        build_trend_from_counts(totals, change_type.alias(CHANGE_TYPE_COLUMN)),
        TREND_KEY,
    )


def _filter_new_or_earlier_deliveries(
    valid_df: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each event's first delivery if the event is new or the delivery was loaded before the stored one."""
    arrival = F.struct(*ARRIVAL_ORDER)
    existing_arrivals = filter_matching_keys(events, valid_df, ["event_id"]).select(
        "event_id", arrival.alias("known_arrival")
    )
    change_type = first_matching_rule(
        {INSERT: F.isnull("known_arrival"), UPDATE: arrival < F.col("known_arrival")}
    )
    candidates = resolve_key_conflicts(
        valid_df,
        ["event_id"],
        lambda df, existing_df: first_deliveries(df).join(
            existing_df, "event_id", "left"
        ),
        existing_arrivals,
    )
    return candidates.select(
        *valid_df.columns, change_type.alias(CHANGE_TYPE_COLUMN)
    ).filter(F.isnotnull(CHANGE_TYPE_COLUMN))


def _find_new_winners(events: DataFrame, state: DataFrame) -> DataFrame:
    """Return each submission's latest incoming event if no version is stored or it supersedes the stored one."""
    version = F.struct(*VERSION_ORDER)
    existing_versions = filter_matching_keys(state, events, ["document_id"]).select(
        "document_id", version.alias("stored_version"), "inserted_in_run"
    )
    change_type = first_matching_rule(
        {INSERT: F.isnull("stored_version"), UPDATE: version > F.col("stored_version")}
    )
    candidates = resolve_key_conflicts(
        events,
        ["document_id"],
        lambda df, existing_df: latest_versions(df).join(
            existing_df, "document_id", "left"
        ),
        existing_versions,
    )
    return candidates.select(
        *events.columns, "inserted_in_run", change_type.alias(CHANGE_TYPE_COLUMN)
    ).filter(F.isnotnull(CHANGE_TYPE_COLUMN))


def _recompute_winners(stale_submissions: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute the latest version from all events where an earlier delivery overwrote a submission's latest event.

    That delivery may have a lower version or belong to another submission. A submission left with no events is deleted.
    """
    winners = latest_versions(
        filter_matching_keys(events, stale_submissions, ["document_id"])
    )
    change_type = F.when(F.isnull("event_id"), DELETE).otherwise(UPDATE)
    return stale_submissions.join(winners, "document_id", "left").withColumn(
        CHANGE_TYPE_COLUMN, change_type
    )
