"""Tests that corrupt files are skipped entirely and unusual but valid files are accepted. All corruption is synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from cohortwise.errors import DataQualityError
from cohortwise.models import changes
from cohortwise.models.graph import LATEST, RAW
from cohortwise.operations.deliveries import find_duplicate_deliveries
from cohortwise.operations.drift import build_field_inventory
from cohortwise.plans.adapt import run_initial_build
from cohortwise.plans.compact import compact_tables
from cohortwise.plans.load import load_batches
from cohortwise.sources.batches import validate_files
from cohortwise.sources.landing import count_operations, read_landing_date_range
from cohortwise.sources.text_files import read_lines
from cohortwise.streaming.ingest import start_landing_stream
from tests.rows import (
    collect_multiset,
    batch_lines,
    collect_by_key,
    create_deliveries_df,
    make_envelope,
    make_manifest_row,
    table,
    write_gzip,
)

LINES = [make_envelope(f"e{number}", "d") for number in range(500)]
LINES_WITH_BOM = ["\ufeff" + LINES[0], LINES[1]]
EXPECTED_OUTCOMES = {
    "good.ndjson.gz": "loaded",
    "marked.ndjson.gz": "rejected",
    "cut.ndjson.gz": "unreadable",
    "checksum.ndjson.gz": "unreadable",
    "plain.ndjson.gz": "unreadable",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_gzip(landing_dir / "good.ndjson.gz", LINES)
    write_gzip(landing_dir / "marked.ndjson.gz", LINES_WITH_BOM)
    valid_gzip = (landing_dir / "good.ndjson.gz").read_bytes()
    (landing_dir / "cut.ndjson.gz").write_bytes(valid_gzip[:-100])
    (landing_dir / "checksum.ndjson.gz").write_bytes(
        valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    )
    (landing_dir / "plain.ndjson.gz").write_text(LINES[0])
    return landing_dir


def test_corrupt_files_are_audited_and_do_not_block_compaction(spark, store, landing):
    manifests = table(
        spark,
        "batch_manifests",
        [make_manifest_row(name, "batch_1", name, LINES) for name in EXPECTED_OUTCOMES],
    )
    results = collect_by_key(
        load_batches(store, manifests, read_lines(spark, str(landing))),
        "manifest_file",
        "load_outcome",
    )
    assert results == dict.fromkeys(EXPECTED_OUTCOMES, "aborted") | {
        "good.ndjson.gz": "loaded"
    }

    write_gzip(landing / "later.ndjson.gz", LINES[:1])
    start_landing_stream(store, str(landing)).awaitTermination()
    with store.run() as run:
        assert RAW in compact_tables(run, min_folders=2)
    assert (len(run.folders(RAW)), run[RAW].count()) == (1, len(LINES) + 1)


def test_landing_line_with_bom_counts_as_malformed(spark, tmp_path):
    write_gzip(
        tmp_path
        / "region=uk/collection=c/date=2025-01-01/batch_id=b/submissions.ndjson.gz",
        LINES_WITH_BOM,
    )
    landing_df = read_landing_date_range(
        spark, str(tmp_path), date(2025, 1, 1), date(2025, 1, 1)
    )
    assert collect_multiset(
        count_operations(landing_df), "line_count", "upsert_lines"
    ) == {(2, 1): 1}


def test_row_count_mismatch_fails_initial_build(spark, store, catalog, landing):
    manifest = {
        "batch_id": "batch_1",
        "data_file": "good.ndjson.gz",
        "row_count": len(LINES) + 1,
    }
    (landing / "good.manifest.json").write_text(json.dumps(manifest))
    empty_tables = table(spark, "survey_exports", []), table(
        spark, "export_register", []
    )
    with pytest.raises(DataQualityError, match="good.manifest.json"):
        run_initial_build(store, *empty_tables, *catalog, str(landing))
    assert LATEST not in store.snapshot()


def test_oversized_unknown_fields_do_not_drop_events(spark):
    unknown_fields = [
        f'"note": "{"x" * 21_000_000}"',
        f'"deep": {"[" * 1_200}{"]" * 1_200}',
        f'"{"k" * 60_000}": 1',
    ]
    lines = [
        "{" + field + ", " + line[1:] for field, line in zip(unknown_fields, LINES)
    ]
    parsed_df = changes.with_answers_json(
        changes.parse_deliveries(create_deliveries_df(spark, lines))
    )
    assert collect_by_key(parsed_df, "event_id", "reason", "answers") == {
        f"e{n}": (None, '{"feels_low":"Not once"}') for n in range(3)
    }
    assert collect_multiset(
        validate_files(batch_lines(spark, {"file": lines})),
        "line_count",
        "bad_line_count",
    ) == {(3, 0): 1}


def test_oversized_envelope_payloads_are_compared_as_json_values(spark):
    long_key = "k" * 60_000
    oversized = {long_key: 1}
    lines = [make_envelope("same", "d"), make_envelope("same", "d", head=oversized)]
    lines += [
        make_envelope("other", "d", head=oversized, school_id=school) for school in "ab"
    ]
    lines += [
        make_envelope("reordered", "d", extra=extra)
        for extra in (oversized | {"a": 2}, {"a": 2} | oversized)
    ]
    lines += [
        make_envelope("other_ending", "d", extra={long_key + suffix: 1})
        for suffix in "ab"
    ]
    payload_differs = collect_by_key(
        find_duplicate_deliveries(create_deliveries_df(spark, lines)),
        "event_id",
        "payload_differs",
    )
    assert payload_differs == {
        "same": False,
        "other": True,
        "reordered": False,
        "other_ending": True,
    }


def test_field_inventory_includes_oversized_envelopes(spark):
    payload = {"text": '}"a": {', "none": None, "flag": False, "inner": {"hidden": 1}}
    base_json = json.dumps(
        {
            "list": [{"hidden": 1}],
            "payload": payload,
            "é": -1.5,
            "other": {"payload": {"hidden": 1}},
        }
    )
    long_key = "k" * 60_000
    nested_array = "[" * 1_200 + "]" * 1_200
    lines = [
        base_json,
        f'{{"{long_key}" : true, {base_json[1:]}',
        f'{{"deep": {nested_array}, {base_json[1:]}',
    ]
    lines += [
        f'{{"deep": {nested_array}, "payload": [{{"hidden": 1}}]}}',
        f'{{"cut_off": {nested_array}',
    ]
    inventory = collect_multiset(
        build_field_inventory(create_deliveries_df(spark, lines)),
        "level",
        "field_name",
        "json_type",
        "delivery_count",
    )
    assert set(inventory) == {
        ("envelope", "list", "array", 3),
        ("envelope", "payload", "object", 3),
        ("envelope", "payload", "array", 1),
        ("envelope", "é", "number", 3),
        ("envelope", "other", "object", 3),
        ("envelope", long_key, "boolean", 1),
        ("envelope", "deep", "array", 2),
        ("payload", "text", "string", 3),
        ("payload", "none", "null", 3),
        ("payload", "flag", "boolean", 3),
        ("payload", "inner", "object", 3),
    }


def test_numeric_answers_preserve_original_representation(spark):
    raw_values = {
        "a": "12345678.9",
        "b": "0.12345678901234567890123",
        "c": "[1.50,-2E3,7]",
        "d": "1e999",
    }
    answers = (
        "{"
        + ",".join(f'"{key}":{value}' for key, value in raw_values.items())
        + ',"e":"say \\"1.50\\""}'
    )
    parsed_df = changes.parse_deliveries(
        create_deliveries_df(
            spark, [make_envelope("e", "d", answers="?").replace('"?"', answers)]
        )
    )
    assert parsed_df.first().answers == raw_values | {"e": 'say "1.50"'}
    assert changes.with_answers_json(parsed_df).first().answers == answers
