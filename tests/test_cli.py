"""End-to-end tests that run the CLI commands on real files in typical workflow order."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cohortwise.cli import main
from cohortwise.dashboard.panels import PANEL_SCHEMAS
from cohortwise.models.graph import FACT, LATEST, RAW
from cohortwise.operations.health import HEALTH_TABLE
from cohortwise.queries.registry import discover_queries
from cohortwise.sources.tables import SCHEMAS
from cohortwise.storage.store import Store
from tests.odd_tables import write_tables
from tests.rows import (
    QUESTIONS,
    SCALES,
    collect_multiset,
    make_export_lines,
    make_response_record,
    sha256,
    make_delete_envelope,
    write_gzip,
)


class Workspace:
    """A working directory for CLI commands, where each path option defaults to the subpath of the same name."""

    def __init__(self, spark, folder: Path) -> None:
        self.folder = folder
        self.store = Store(spark, str(folder / "store"))

    def run(self, command: str, *path_options: str, extra: tuple[str, ...] = ()) -> int:
        path_overrides = {
            "catalog": self.folder,
            "register": self.folder / "export_register.csv",
        }
        return main(
            [
                *command.split(),
                *extra,
                *(
                    f"--{name}={path_overrides.get(name, self.folder / name)}"
                    for name in path_options
                ),
            ]
        )


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory) -> Workspace:
    """Build a store from 20 exported responses, then ingest a delete event and a malformed file."""
    folder = tmp_path_factory.mktemp("workspace")
    records = make_export_lines(*(make_response_record(f"F{n}") for n in range(20)))
    (folder / "exports").mkdir()
    (folder / "exports/vale.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    register = [("vale.csv", sha256(records, "\r\n"), 20, "Vale")]
    for name, rows in {
        "indicator_catalog": QUESTIONS,
        "answer_scales": SCALES,
        "export_register": register,
    }.items():
        with (folder / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([StructType.fromDDL(SCHEMAS[name]).names, *rows])

    ws = Workspace(spark, folder)
    assert ws.run("adapt", "exports", "register", "catalog", "batches") == 0
    assert ws.run("publish", "batches", "landing") == 0
    assert ws.run("ingest", "landing", "store") == 0
    assert ws.run("build --strict", "store", "catalog") == 0
    assert ws.store[FACT].count() == 60

    write_gzip(
        folder / "landing/late.ndjson.gz",
        [make_delete_envelope("gone", ws.store[LATEST].first().document_id, 2)],
    )
    # The truncated JSON line is synthetic test data.
    write_gzip(folder / "landing/broken.ndjson.gz", ['{"event_id":'])
    assert ws.run("ingest --refresh", "landing", "store") == 0
    return ws


def test_refresh_requires_previous_build(spark, tmp_path, capsys):
    assert Workspace(spark, tmp_path).run("refresh", "store") == 1
    assert "start with a full refresh" in capsys.readouterr().err


def test_delete_removes_fact_rows_and_compacted_store_passes_checks(workspace):
    fact_rows = collect_multiset(workspace.store[FACT])
    assert fact_rows.total() == 57
    assert workspace.run("compact --min-folders 2", "store") == 0
    assert len(workspace.store.snapshot().folders(FACT)) == 1
    assert collect_multiset(workspace.store[FACT]) == fact_rows
    assert workspace.run("check", "store") == 0


def test_health_flags_file_rejected_by_ingest(workspace):
    (workspace.folder / "tables").mkdir()
    write_tables(workspace.folder / "tables", {})
    assert (
        workspace.run("health --credit-price 2.5 --currency gbp", "store", "tables")
        == 1
    )
    status = collect_multiset(
        workspace.store[HEALTH_TABLE],
        "operational_status",
        "last_failed_file",
        "credit_price",
        "currency",
    )
    assert status == {("ATTENTION", "broken.ndjson.gz", 2.5, "GBP"): 1}


def test_freshness_fails_when_source_is_stale(workspace):
    assert workspace.run("freshness", "store") == 0
    assert workspace.run("freshness --as-of 2999-01-01", "store") == 1


def test_recovery_requires_confirmation(workspace):
    version = workspace.store.latest_version()
    assert workspace.run("recover", "landing", "store", "catalog") == 1
    assert workspace.store.latest_version() == version


def test_single_trust_can_be_exported_and_queried(spark, workspace):
    for question in ("feels_low", "meal_choice", "feels_low"):
        assert (
            workspace.run(
                f"export --question-code {question} --trust trust_south",
                "store",
                "output",
            )
            == 0
        )
    assert (
        workspace.run(
            "export --school-id school_999 --trust trust_south", "store", "output"
        )
        == 1
    )
    assert workspace.run("export-all --question mistyped", "store", "output") == 1
    (trust_folder,) = (workspace.folder / "output").iterdir()
    file_names = sorted(path.name for path in trust_folder.rglob("*") if path.is_file())
    assert file_names == ["survey-feels_low.csv", "survey-meal_choice.csv"]

    statement = "select distinct trust_id, question_code from indicator_analysis where question_code = :code"
    assert (
        workspace.run(
            "sql --trust trust_south --bind code feels_low",
            "store",
            "save",
            extra=(statement,),
        )
        == 0
    )
    assert collect_multiset(spark.read.parquet(str(workspace.folder / "save"))) == {
        ("trust_south", "feels_low"): 1
    }


def test_writes_releases_pages_and_panels_per_trust(spark, workspace, tmp_path):
    def run_command(command: str, **subdirs: str) -> int:
        return workspace.run(
            command,
            "store",
            extra=tuple(
                f"--{name}={tmp_path / subdir}" for name, subdir in subdirs.items()
            ),
        )

    assert run_command("tenants", output="releases", save="changes") == 0
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert changes_df.filter("added_rows != current_rows or first_rows > 0").isEmpty()
    # The delete event references a third trust, which gets a release but no page because it has no indicators.
    assert (changes_df.count(), len(list(tmp_path.glob("releases/tenants/*")))) == (
        21,
        3,
    )
    assert run_command("pages", output="pages") == 0
    assert len(list(tmp_path.glob("pages/*/page.json"))) == 2
    assert run_command("dashboard --trust trust_south", save="panels") == 0
    assert {path.name for path in (tmp_path / "panels").iterdir()} == set(PANEL_SCHEMAS)

    write_tables(
        tmp_path,
        {"dashboard_requests": [(1, "trust_south", None, None, None, None, None)]},
    )
    assert run_command("export-requests", tables="", output="downloads") == 0
    assert [path.name for path in tmp_path.rglob("*.csv")] == ["survey-feels_low.csv"]


def test_loads_adapted_batches_into_new_store(workspace, tmp_path):
    assert workspace.run("load", "batches", extra=(f"--store={tmp_path}",)) == 0
    assert Store(workspace.store.spark, str(tmp_path))[RAW].count() == 20


def test_all_registered_queries_are_documented():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in docs_text
    ] == []
