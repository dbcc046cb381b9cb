from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from cohortwise.models.graph import EVENTS, RAW, TREND
from cohortwise.plans.pause import ingest_paused
from cohortwise.storage.store import Store
from cohortwise.streaming import changes, monitors
from cohortwise.streaming.sink import start_stream
from tests.rows import (
    collect_multiset,
    collect_by_key,
    day,
    create_deliveries_df,
    make_envelope,
    create_df,
    table,
    make_delete_envelope,
    write_gzip,
)


def append_and_read_stream(df, source_dir):
    """Append ``df`` to the source directory and return a streaming DataFrame that reads from it."""
    df.write.mode("append").parquet(str(source_dir))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(source_dir))


@contextmanager
def stopped_after_the_commit():
    """Inject a failure after the store commits a micro-batch but before Spark checkpoints it."""
    original_apply_once = Store.apply_once

    def commit_then_fail(*args):
        original_apply_once(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "apply_once", commit_then_fail)
        yield


def test_latest_event_updates_only_for_higher_versions_and_tombstones_never_expire(
    spark, store, tmp_path
):
    initial_envelopes = [
        make_envelope("v2", "d", 2),
        make_envelope("v1", "d", 1),
        make_delete_envelope("v5", "d", 5),
    ]
    late_envelopes = [
        make_envelope("v3", "d", 3),
        make_envelope("v4", "d", 4),
        make_envelope("v1", "d", 9),
        make_envelope("new", "other"),
    ]
    for batch_df in (
        create_deliveries_df(spark, initial_envelopes),
        create_deliveries_df(spark, late_envelopes, 900),
    ):
        changes.start_winner_stream(
            append_and_read_stream(batch_df, tmp_path / "feed"), store
        ).awaitTermination()
    assert store[EVENTS].count() == 6
    summary = collect_by_key(
        changes.summarise_winners(store),
        "document_id",
        "event_id",
        "is_live",
        "event_count",
        "winner_changes",
    )
    assert summary == {"d": ("v5", False, 5, 2), "other": ("new", True, 1, 1)}


def test_late_start_event_does_not_reopen_finished_run(spark, store, tmp_path):
    schema = """run_id string, batch_id string, expected_row_count long, started_at timestamp,
        status string, observed_batch_row_count long, completed_at timestamp, exit_code int"""
    end_event = ("r1", None, None, None, "FAILED", None, day(1), 1)
    start_events = [
        (run_id, "b", 5, day(0), None, None, None, None) for run_id in ("r1", "r2")
    ]
    for events in ([end_event, end_event], start_events):
        monitors.start_run_state_stream(
            append_and_read_stream(create_df(spark, events, schema), tmp_path / "feed"),
            store,
        ).awaitTermination()
    assert collect_multiset(
        monitors.summarise_batch_attempts(store[monitors.RUN_STATES_TABLE])
    ) == {("b", 1, 0, 1, "r2", "RUNNING", None): 1}


def test_streaming_aggregation_recovers_from_failure_between_commit_and_checkpoint(
    spark, store, tmp_path
):
    def process_query_history(*rows):
        history_df = table(spark, "query_history", rows)
        monitors.start_failed_query_stream(
            append_and_read_stream(history_df, tmp_path / "feed"), store
        ).awaitTermination()

    with stopped_after_the_commit(), pytest.raises(StreamingQueryException):
        process_query_history((1, "APP_WH", "FAIL", None, day(0)))
    process_query_history(
        (2, "APP_WH", "SUCCESS", "", day(0)),
        (3, "APP_WH", "FAIL", "expected_failure", day(0)),
    )
    assert collect_multiset(
        store[monitors.FAILED_QUERY_WINDOWS_TABLE], "query_count", "failed_query_count"
    ) == {(2, 1): 24}


def test_batch_is_retried_after_commit_conflict_and_stored_once(spark, store, tmp_path):
    def append_with_concurrent_commit(run, batch_df):
        run.append("numbers", batch_df)
        if run.version == 0:
            with store.run() as concurrent_run:
                concurrent_run.marks["other"] = 1

    start_stream(
        append_and_read_stream(spark.range(3), tmp_path / "feed"),
        store,
        "numbers",
        append_with_concurrent_commit,
    ).awaitTermination()
    assert store["numbers"].count() == 3
    assert store.snapshot().marks == {"other": 1, "numbers": 0}


def test_trend_stream_retracts_moved_and_deleted_answers(
    spark, store, dimension, tmp_path
):
    batches = [
        (
            [
                make_envelope("e1", "moves", school_id="a"),
                make_envelope("e2", "goes", school_id="a"),
            ],
            {"a": 2},
        ),
        (
            [
                make_envelope("e3", "moves", 2, school_id="b"),
                make_delete_envelope("e4", "goes", 2),
                make_envelope("e0", "goes"),
            ],
            {"b": 1},
        ),
    ]
    for load_day, (envelopes, expected) in enumerate(batches):
        stream_df = append_and_read_stream(
            create_deliveries_df(spark, envelopes, load_day), tmp_path / "feed"
        )
        changes.start_trend_stream(stream_df, dimension, store).awaitTermination()
        assert (
            collect_by_key(store[TREND], "school_id", "eligible_submission_count")
            == expected
        )
