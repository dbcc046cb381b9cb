from __future__ import annotations

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cohortwise.errors import DataQualityError, ConcurrentRunError, MissingTableError
from cohortwise.sources.batches import as_file_lines, write_batch_files
from cohortwise.sources.text_files import with_line_numbers, read_lines, scan_text
from cohortwise.storage import object_io, paths
from cohortwise.storage.objects import summarise_files
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Store
from tests.rows import (
    collect_multiset,
    batch_lines,
    collect_by_key,
    day,
    snapshot_directory,
    create_df,
    read_gzip,
    sha256,
    table,
)

CHANGES_SCHEMA = "key string, value int, change_type string"


def test_upserts_match_expected_state_at_every_version_across_compaction(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    rng = random.Random(4)
    expected_states = [{}]
    for value in range(5):
        state, changes = dict(expected_states[-1]), []
        for key in rng.sample([None, *"abcde"], 4):
            change_type = rng.choice(["update", "delete"]) if key in state else "insert"
            changes.append((key, value, change_type))
            state.pop(key, None)
            state |= {} if change_type == "delete" else {key: value}
        with store.run() as run:
            if value == 3:
                assert run.compact("items")
            run.upsert("items", create_df(spark, changes, CHANGES_SCHEMA), ["key"])
        expected_states.append(state)
    for version, state in enumerate(expected_states[1:], 1):
        assert collect_by_key(store.snapshot(version)["items"], "key", "value") == state
    assert len(store.snapshot().folders("items")) == 3


def test_interrupted_run_leaves_tables_unchanged(spark, store):
    with store.run() as run:
        run.replace("kept", spark.range(2))
    with pytest.raises(InterruptedError), store.run() as run:
        run.replace("kept", spark.range(5))
        run.append("added", spark.range(1))
        raise InterruptedError
    assert store["kept"].count() == 2
    with pytest.raises(MissingTableError):
        store["added"]


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentRunError), store.run() as outer_run:
        outer_run.marks["winner"] = 1
        with store.run() as inner_run:
            inner_run.marks["winner"] = 2
    assert store.snapshot().marks == {"winner": 2}


def test_apply_once_is_idempotent_and_latest_version_tracks_commits(store):
    applied_runs = []
    for batch_id in [0, 0, 1, 0, *range(2, 11)]:
        store.apply_once("feed", batch_id, applied_runs.append)
        assert store.latest_version() == len(applied_runs)
    assert len(applied_runs) == 11


def test_reader_finds_new_commits_without_relisting_commit_log(
    spark, store, monkeypatch
):
    reader = Store(spark, store.root)
    for batch_id in range(2):
        store.apply_once("feed", batch_id, lambda run: None)
    assert reader.latest_version() == 2
    monkeypatch.delattr(paths, "last_name")
    for batch_id in range(2, 5):
        store.apply_once("feed", batch_id, lambda run: None)
    assert reader.snapshot().marks == {"feed": 4}


def test_consumer_reads_each_appended_row_exactly_once(spark, store):
    with store.run() as run:
        run.append("log", spark.range(2))
        assert run.take_unread("log", "reader").count() == 2
    with store.run() as run:
        assert run.take_unread("log", "reader").isEmpty()
        run.append("log", spark.range(3))
        assert (
            run.take_unread("log", "reader").count(),
            run.take_unread("log", "other").count(),
        ) == (3, 5)


def test_compaction_waits_for_consumers_and_does_not_redeliver_rows(spark, store):
    with store.run() as run:
        run.append("log", spark.range(2))
        run.take_unread("log", "reader")
        run.append("log", spark.range(3))
        assert not run.compact("log")
        assert run.take_unread("log", "reader").count() == 3
        assert run.compact("log")
        run.append("log", spark.range(4))
        assert (run.take_unread("log", "reader").count(), run["log"].count()) == (4, 9)


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, store):
    with store.run() as run:
        run.upsert("items", spark.range(2), ["id"])
        run.upsert("items", spark.range(1, 3).withColumn("label", F.lit("new")), ["id"])
        assert collect_by_key(run["items"], "id", "label") == {
            0: None,
            1: "new",
            2: "new",
        }
        with pytest.raises(DataQualityError, match="items.label"):
            run.upsert("items", spark.range(1).withColumn("label", F.lit(1)), ["id"])


def test_staged_tables_are_written_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged(spark.range(3)).inputFiles()
    )


def test_files_with_unsafe_names_stay_under_root_and_round_trip(spark, tmp_path):
    names = [
        "a.ndjson.gz",
        "x=1/b.GZ",
        "../up",
        "/abs",
        "_hidden",
        ".dot",
        "a b+c%41:*é",
        "d//e/",
        "plain.bz2",
    ]
    rows = [
        (name, n, text, day(0))
        for name in names
        for n, text in enumerate(["\ufeffé\r", "", " x"], 1)
    ]
    root = tmp_path / "root with space"
    write_batch_files(table(spark, "batch_lines", rows[::-1]), str(root))
    assert list(tmp_path.iterdir()) == [root]
    assert set(
        collect_multiset(read_lines(spark, str(root)).drop("landed_at", "damage"))
    ) == {row[:3] for row in rows}


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    (tmp_path / "long.txt").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    lines_df = with_line_numbers(
        scan_text(session.read, str(tmp_path), "*"), str(tmp_path)
    )
    assert collect_by_key(lines_df, "line_number", "line_text") == {
        n: str(n) for n in range(1, 1001)
    }


def test_checksums_are_computed_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    files = {
        "large": [f"é{n}" for n in range(100)] + [" "] + [""] * 9,
        "small": ["", "x"],
        "blank": [""],
    }
    summaries_df = summarise_files(
        as_file_lines(batch_lines(session, files).orderBy(F.rand(1)))
    )
    assert collect_by_key(
        summaries_df, "key", "sha256", "line_count", "content_line_count"
    ) == {
        "large": (sha256(files["large"]), 110, 100),
        "small": (sha256(files["small"]), 2, 2),
        "blank": (sha256(files["blank"]), 1, 0),
    }


def test_line_numbers_are_preserved_across_gaps(spark, tmp_path):
    lines_by_number = {2: "a", 3: "b", 5: "c", 5_000: "d"}
    rows = [
        ("gaps.gz", line_number, text, day(0))
        for line_number, text in lines_by_number.items()
    ]
    write_batch_files(table(spark, "batch_lines", rows), str(tmp_path))
    assert (
        collect_by_key(
            read_lines(spark, str(tmp_path)).filter("line_text != ''"),
            "line_number",
            "line_text",
        )
        == lines_by_number
    )


def test_existing_file_is_never_overwritten(spark, tmp_path):
    write_batch_files(batch_lines(spark, {"a.gz": ["one"]}), str(tmp_path))
    initial_snapshot = snapshot_directory(tmp_path)
    write_batch_files(batch_lines(spark, {"a.gz": ["one"]}), str(tmp_path))
    with pytest.raises(PythonException, match="other content"):
        write_batch_files(batch_lines(spark, {"a.gz": ["two"]}), str(tmp_path))
    assert snapshot_directory(tmp_path) == initial_snapshot


def test_interrupted_write_leaves_no_visible_file_and_retry_succeeds(tmp_path):
    folder = object_io.ObjectFolder(f"file:{tmp_path}")
    block = object_io.compress_block(b"line\n")

    def fail_after_first_block():
        yield block
        raise InterruptedError

    with pytest.raises(InterruptedError):
        folder.create("a.gz", fail_after_first_block())
    assert [
        path.name for path in tmp_path.iterdir() if not path.name.startswith(".")
    ] == []
    folder.create("a.gz", [block, block])
    assert read_gzip(tmp_path / "a.gz") == ["line", "line"]
