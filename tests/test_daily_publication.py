"""Tests that multi-part daily batches are published to the landing area on an all-or-nothing basis."""

from __future__ import annotations

from pathlib import Path

import pytest

from cohortwise.cli import main
from cohortwise.models.changes import parse_deliveries
from cohortwise.plans.publish import publish_daily_batches, write_daily_batches
from tests.rows import make_cohort_envelopes, create_deliveries_df, make_envelope

SPLIT_DAY = "batch_id=batch_20250101"
SMALL_DAY = "batch_id=batch_20250102"


@pytest.fixture
def source(spark, tmp_path) -> Path:
    events = [
        *make_cohort_envelopes("a", 24),
        make_envelope("later", "d", head={"source_updated_at": "2025-01-02T00:00:00Z"}),
    ]
    write_daily_batches(
        parse_deliveries(create_deliveries_df(spark, events)),
        str(tmp_path / "daily"),
        events_per_file=10,
    )
    return tmp_path / "daily"


def read_published_files(root: Path) -> dict[Path, bytes]:
    return {
        path.relative_to(root): path.read_bytes()
        for path in root.glob("region=*/*/*/*/[!._]*")
    }


def publish(spark, source: Path, root: Path) -> dict[str, str]:
    results = publish_daily_batches(spark, str(source), str(root)).collect()
    return {Path(row.manifest_file).parent.name: row.action for row in results}


def test_publish_command_resumes_interrupted_run_and_is_idempotent(
    spark, source, tmp_path
):
    root = tmp_path / "landing"
    source_files = read_published_files(source)
    manifest = min(source_files)
    (root / manifest).parent.mkdir(parents=True)
    (root / manifest).write_bytes(source_files[manifest])
    assert main(["publish", "--batches", str(source), "--landing", str(root)]) == 0
    assert len(source_files) == 6 and read_published_files(root) == source_files
    assert publish(spark, source, root) == {SPLIT_DAY: "noop", SMALL_DAY: "noop"}


def test_corrupt_part_or_key_conflict_blocks_entire_batch(spark, source, tmp_path):
    root = tmp_path / "landing"
    first_part, *_, last_part = sorted(source.rglob("*.gz"))
    conflicting_path = root / last_part.relative_to(source)
    conflicting_path.parent.mkdir(parents=True)
    conflicting_path.write_bytes(first_part.read_bytes())
    # Truncate the archive to simulate corruption.
    first_part.write_bytes(first_part.read_bytes()[:-20])
    before = read_published_files(root)
    assert publish(spark, source, root) == {SPLIT_DAY: "invalid", SMALL_DAY: "reject"}
    assert read_published_files(root) == before
