from __future__ import annotations

import json
from datetime import date

import pytest

from cohortwise.errors import ConfirmationRequiredError
from cohortwise.models import changes
from cohortwise.models.graph import LATEST, RAW
from cohortwise.plans import load, pause, recover
from cohortwise.plans.publish import publish_batches, write_daily_batches
from cohortwise.sources.landing import count_operations, read_landing_date_range
from cohortwise.sources.text_files import read_lines
from tests.rows import (
    collect_multiset,
    batch_lines,
    collect_by_key,
    make_cohort_envelopes,
    day,
    create_deliveries_df,
    make_envelope,
    snapshot_directory,
    make_manifest_row,
    read_gzip,
    sha256,
    table,
    write_gzip,
)

BATCH_PARTITION_PATH = (
    "region=uk/collection=survey_submissions/date=2025-01-01/batch_id=b"
)
LINES = [
    make_envelope("e1", "d1"),
    "",
    "not json, made up for the test",
    make_envelope("e2", "d2"),
]


def test_publish_is_first_write_wins_per_key(spark, tmp_path):
    lines = batch_lines(spark, {"f": LINES, "g": LINES[:1]})
    uploads = [
        make_manifest_row("first", "b", "f", LINES),
        make_manifest_row("again", "b", "f", LINES, uploaded_at=day(1)),
        make_manifest_row("other", "b", "g", LINES[:1], uploaded_at=day(2)),
    ]

    def publish(manifest_rows, root):
        actions = publish_batches(
            table(spark, "batch_manifests", manifest_rows), lines, str(tmp_path / root)
        )
        return collect_by_key(actions, "manifest_file", "action", "stored_line_count")

    assert publish(uploads, "one") == {
        "first": ("publish", 4),
        "again": ("noop", 4),
        "other": ("reject", 4),
    }
    published = snapshot_directory(tmp_path / "one")
    data_entry, manifest_entry = (
        published[f"{BATCH_PARTITION_PATH}/{name}"]
        for name in ("submissions.ndjson.gz", "manifest.json")
    )
    assert (
        read_gzip(tmp_path / "one" / BATCH_PARTITION_PATH / "submissions.ndjson.gz")
        == LINES
    )
    assert manifest_entry[1] < data_entry[1]

    backdated = [
        uploads[0],
        make_manifest_row("other", "b", "g", LINES[:1], uploaded_at=day(-1)),
    ]
    assert publish(backdated, "one") == {"first": ("noop", 4), "other": ("reject", 4)}
    assert snapshot_directory(tmp_path / "one") == published

    # Only the original upload can complete a run that was interrupted after writing the manifest.
    (tmp_path / "two" / BATCH_PARTITION_PATH).mkdir(parents=True)
    (tmp_path / "two" / BATCH_PARTITION_PATH / "manifest.json").write_bytes(
        manifest_entry[0]
    )
    assert publish(backdated[1:], "two") == {"other": ("reject", 0)}
    assert publish(backdated, "two") == {
        "first": ("publish", 4),
        "other": ("reject", 4),
    }


def test_partitions_outside_date_range_are_pruned(spark, tmp_path):
    write_gzip(
        tmp_path / BATCH_PARTITION_PATH.replace("=b", "=007") / "submissions.ndjson.gz",
        LINES,
    )
    # This file is deliberately not gzip, so that opening it would fail the read.
    corrupt_path = (
        tmp_path
        / BATCH_PARTITION_PATH.replace("01-01", "01-09")
        / "submissions.ndjson.gz"
    )
    corrupt_path.parent.mkdir(parents=True)
    corrupt_path.write_text("corrupt")
    landing_df = read_landing_date_range(
        spark, str(tmp_path), date(2025, 1, 1), date(2025, 1, 8)
    )
    assert collect_multiset(count_operations(landing_df)) == {
        ("uk", "survey_submissions", "2025-01-01", "007", 3, 2, 0): 1
    }
    assert read_landing_date_range(
        spark, str(tmp_path), date(2030, 1, 1), date(2030, 1, 1)
    ).isEmpty()


def test_large_daily_batch_is_split_into_parts_and_round_trips(spark, tmp_path):
    multiline_envelope = json.dumps(
        json.loads(make_envelope("spaced", "d", note="line\nbreak")), indent=1
    )
    valid_envelopes = [*make_cohort_envelopes("a", 24), multiline_envelope]
    raw_df = create_deliveries_df(
        spark,
        [
            *valid_envelopes,
            valid_envelopes[0],
            make_envelope("abroad", "x", head={"region": "../"}),
        ],
    )
    write_daily_batches(
        changes.first_deliveries(changes.parse_deliveries(raw_df)),
        str(tmp_path),
        events_per_file=10,
    )

    (manifest_file,) = tmp_path.rglob("manifest.json")
    manifest = json.loads(manifest_file.read_text())
    parts = {
        part["sha256"]: read_gzip(manifest_file.with_name(part["name"]))
        for part in manifest["data_files"]
    }
    assert (len(parts), manifest["row_count"]) == (3, 25)
    assert all(sha256(lines) == checksum for checksum, lines in parts.items())
    actual = [json.loads(line) for lines in parts.values() for line in lines]
    assert sorted(actual, key=str) == sorted(map(json.loads, valid_envelopes), key=str)


def test_loads_are_atomic_audited_and_idempotent(spark, store, monkeypatch):
    files = {
        name: [make_envelope(name, name, head={"batch_id": name})]
        for name in ("sound", "short")
    } | {"bad": LINES}
    manifests = [
        make_manifest_row("sound", "sound", "sound", files["sound"]),
        make_manifest_row("short", "short", "short", files["short"], row_count=2),
        make_manifest_row("bad", "batch_1", "bad", LINES),
        make_manifest_row("absent", "absent", "absent", LINES),
    ]
    inputs = (
        store,
        table(spark, "batch_manifests", manifests),
        batch_lines(spark, files),
    )

    def interrupt_load(*_):
        assert collect_multiset(store[load.AUDIT_TABLE], "status", "exit_code") == {
            ("RUNNING", None): 3
        }
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "_reconciled", interrupt_load)
        load.load_batches(*inputs)
    assert RAW not in store.snapshot()

    assert collect_by_key(
        load.load_batches(*inputs),
        "manifest_file",
        "status",
        "load_outcome",
        "file_row_count",
    ) == {
        "sound": ("SUCCEEDED", "loaded", 1),
        "short": ("FAILED", "loaded", 1),
        "bad": ("FAILED", "aborted", 0),
        "absent": ("REFUSED", None, None),
    }
    rerun = collect_by_key(
        load.load_batches(*inputs), "manifest_file", "status", "load_outcome"
    )
    assert rerun["sound"] == ("SUCCEEDED", "skipped")
    assert store[RAW].count() == 2
    assert collect_multiset(store[load.AUDIT_TABLE], "status", "exit_code") == {
        ("SUCCEEDED", 0): 2,
        ("FAILED", 1): 7,
    }


def test_recovery_requires_confirmation_resumes_ingest_and_rebuilds_from_landing_only(
    spark, store, catalog, monkeypatch
):
    with store.run() as run:
        run.append(RAW, create_deliveries_df(spark, [make_envelope("lost", "lost")]))
    inputs = (
        store,
        batch_lines(
            spark, {"a.ndjson.gz": LINES[:2], "b.ndjson.gz": LINES, "c.tmp": LINES[3:]}
        ),
        *catalog,
    )
    with pytest.raises(ConfirmationRequiredError):
        recover.recover(*inputs)

    def interrupt_refresh(*_):
        assert pause.is_ingest_paused(store)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recover, "full_refresh", interrupt_refresh)
        recover.recover(*inputs, discard_history=True)
    assert not pause.is_ingest_paused(store)
    assert set(collect_multiset(store[RAW], "source_file")) == {("day_0.ndjson.gz",)}

    skipped_df = recover.recover(*inputs, discard_history=True)
    assert collect_by_key(skipped_df, "data_file", "outcome") == {
        "b.ndjson.gz": "rejected",
        "c.tmp": "ignored",
    }
    assert collect_by_key(store[LATEST], "document_id", "load_run_id") == {
        "d1": "s3-recovery:a.ndjson.gz"
    }
