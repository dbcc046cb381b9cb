"""Command-line interface with one command per job. Commands exit with 1 if data is rejected or a check fails."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.dashboard import bundles, export, opening_pages, page
from cohortwise.dashboard.options import (
    FILTER_PATTERNS,
    resolve_request,
    resolve_requests,
)
from cohortwise.dashboard.panels import filter_by_values
from cohortwise.errors import JobError, InvalidRequestError
from cohortwise.models.changes import parse_deliveries
from cohortwise.models.graph import INDICATORS, RAW
from cohortwise.operations import feeds, health, spend
from cohortwise.operations.loads import SUCCEEDED
from cohortwise.operators.compare import union_by_name
from cohortwise.plans import (
    adapt,
    build,
    compact,
    history,
    incremental,
    load,
    pause,
    publish,
    recover,
    tenants,
    views,
)
from cohortwise.quality.checks import run_checks
from cohortwise.quality.suite import integrity_checks
from cohortwise.queries.registry import discover_queries
from cohortwise.session import get_session, get_local_session
from cohortwise.sources.batches import BATCH_SUFFIX
from cohortwise.sources.catalog_files import CATALOG_TABLES, read_catalog_csv
from cohortwise.sources.exports import read_export_files
from cohortwise.sources.manifests import read_daily_manifests, read_manifests
from cohortwise.sources.tables import read_table
from cohortwise.sources.text_files import read_lines
from cohortwise.storage.scratch import checkpointed
from cohortwise.storage.store import Store
from cohortwise.streaming.ingest import start_landing_stream

MAX_ROWS_SHOWN = 50

_PATH_OPTION_HELP = {
    "store": "folder of the stored tables",
    "catalog": "folder with indicator_catalog.csv and answer_scales.csv",
    "exports": "folder of questionnaire CSV exports",
    "register": "CSV file that pins each export's checksum, size and authority",
    "batches": "folder of batch files and their manifests",
    "landing": "root of the landing area",
    "tables": "folder of Parquet input tables, each named <table>.parquet",
    "output": "folder to write to",
}


def adapt_exports(spark: SparkSession, args: Namespace) -> int:
    """Validate CSV exports and write a batch and manifest for each valid export."""
    questions, _ = _read_catalog(spark, args)
    register = read_catalog_csv(spark, args.register, "export_register")
    validation = adapt.convert_exports_to_batches(
        read_export_files(spark, args.exports), register, questions, args.batches
    )
    return _report_results(validation, F.col("status") != "ok")


def publish_batches(spark: SparkSession, args: Namespace) -> int:
    """Validate batches and copy them to the landing area without overwriting existing files."""
    manifests = read_manifests(spark, args.batches)
    lines = _read_batch_lines(spark, args.batches)
    batch_results = publish.publish_batches(manifests, lines, args.landing)
    daily_results = publish.publish_daily_batches(spark, args.batches, args.landing)
    return _report_results(
        union_by_name([batch_results, daily_results]),
        F.col("action").isin("invalid", "reject"),
    )


def load_batches(spark: SparkSession, args: Namespace) -> int:
    """Load the batches listed in manifests into the raw history and record a run audit."""
    manifests = union_by_name(
        [read_manifests(spark, args.batches), read_daily_manifests(spark, args.batches)]
    )
    store = Store(spark, args.store)
    lines = _read_batch_lines(spark, args.batches)
    with pause.ingest_paused(store):
        results = load.load_batches(store, manifests, lines)
    return _report_results(results, F.col("status") != SUCCEEDED)


def ingest_landing(spark: SparkSession, args: Namespace) -> int:
    """Load newly landed files as a stream."""
    start_landing_stream(
        Store(spark, args.store), args.landing, refresh=args.refresh, every=args.every
    ).awaitTermination()
    return 0


def bootstrap_store(spark: SparkSession, args: Namespace) -> int:
    """Convert CSV exports to batches, load them and build every model."""
    store = Store(spark, args.store)
    records = read_export_files(spark, args.exports)
    register = read_catalog_csv(spark, args.register, "export_register")
    adapt.run_initial_build(
        store, records, register, *_read_catalog(spark, args), args.batches
    )
    return _report_findings(store[adapt.REJECTED_EXPORTS_TABLE], "exports were refused")


def build_models(spark: SparkSession, args: Namespace) -> int:
    """Rebuild every model from the raw history."""
    with pause.undisturbed_run(Store(spark, args.store)) as run:
        if args.adopt and RAW not in run:
            history.adopt_history(run, args.adopt)
        outcomes = build.full_refresh(run, *_read_catalog(spark, args))
        if args.strict:
            build.require_empty_quarantine(run)
    build.build_outcome_report(spark, outcomes).show(truncate=False)
    return 0


def refresh_models(spark: SparkSession, args: Namespace) -> int:
    """Incrementally refresh the models with deliveries loaded since the last build."""
    with pause.undisturbed_run(Store(spark, args.store)) as run:
        incremental.refresh_models(run)
    return 0


def recover_store(spark: SparkSession, args: Namespace) -> int:
    """Replace the raw history with the landing files and rebuild every model."""
    store = Store(spark, args.store)
    lines = _read_batch_lines(spark, args.landing)
    skipped = recover.recover(
        store, lines, *_read_catalog(spark, args), discard_history=args.discard_history
    )
    return _report_findings(skipped, "files were skipped")


def check_store(spark: SparkSession, args: Namespace) -> int:
    """Run the integrity checks on the stored tables."""
    tables = Store(spark, args.store).snapshot()
    return _report_results(
        run_checks(integrity_checks(tables), tables), ~F.col("passed")
    )


def check_freshness(spark: SparkSession, args: Namespace) -> int:
    """List feeds with no load in the last week, and fail if any has had none for thirty days."""
    freshness = checkpointed(
        feeds.source_freshness(
            parse_deliveries(Store(spark, args.store)[RAW]), args.as_of
        )
    )
    _report_results(freshness, F.col("status") != "pass")
    return int(not freshness.filter(F.col("status") == "error").isEmpty())


def compact_store(spark: SparkSession, args: Namespace) -> int:
    """Compact tables that incremental runs have fragmented across many folders."""
    with pause.undisturbed_run(Store(spark, args.store)) as run:
        compacted = compact.compact_tables(run, args.min_folders)
    print(f"Compacted: {', '.join(compacted) or 'nothing'}")
    return 0


def show_dashboard(spark: SparkSession, args: Namespace) -> int:
    """Validate a user's filters and show or save the five panels for the selection."""
    marts = Store(spark, args.store).snapshot()
    selection = page.select(
        marts, args.trust, **{name: getattr(args, name) for name in FILTER_PATTERNS}
    )
    print(selection)
    for name, panel in page.read_panels(marts, selection).items():
        print(name)
        _output_result(panel, args.save and f"{args.save}/{name}")
    return 0


def answer_requests(spark: SparkSession, args: Namespace) -> int:
    """Process a backlog of dashboard requests against the marts and store their panels."""
    requests = read_table(spark, args.tables, "dashboard_requests")
    with Store(spark, args.output).run() as run:
        bundles.process_requests(run, requests, Store(spark, args.store).snapshot())
    return _report_findings(run[bundles.REFUSED], "requests were refused")


def publish_marts(spark: SparkSession, args: Namespace) -> int:
    """Publish a new release of the aggregate marts to each trust's stable path and show what changed."""
    marts = Store(spark, args.store).snapshot()
    output_store = Store(spark, args.output)
    return _output_result(
        tenants.republish(marts, output_store, protect=args.protect), args.save
    )


def publish_pages(spark: SparkSession, args: Namespace) -> int:
    """Write each trust's opening dashboard page as a JSON file."""
    entries = opening_pages.write_opening_pages(
        Store(spark, args.store).snapshot(), args.output
    )
    print(entries.filter(F.col("panel") == "selection").count(), "pages are stored")
    return 0


def export_selection(spark: SparkSession, args: Namespace) -> int:
    """Validate a user's filters and export the selected trend as a CSV file."""
    indicators = Store(spark, args.store)[INDICATORS]
    resolved = resolve_request(
        indicators,
        args.trust,
        **{name: getattr(args, name) for name in FILTER_PATTERNS},
    )
    result = export.export_selections(
        resolved, filter_by_values(indicators, trust_id=args.trust), args.output
    ).first()
    if result.outcome != "ok":
        raise InvalidRequestError(result.outcome)
    print(f"{args.output}/{result.file} has {result.row_count} rows")
    return 0


def export_requests(spark: SparkSession, args: Namespace) -> int:
    """Write a CSV file for each valid request in a backlog."""
    indicators = Store(spark, args.store)[INDICATORS]
    resolved = resolve_requests(
        read_table(spark, args.tables, "dashboard_requests"), indicators
    )
    return _output_result(
        export.export_selections(resolved, indicators, args.output), args.save
    )


def export_trends(spark: SparkSession, args: Namespace) -> int:
    """Export each trust's full trend for a question as a CSV file."""
    indicators = filter_by_values(
        Store(spark, args.store)[INDICATORS], question_code=args.question
    )
    if indicators.isEmpty():
        raise InvalidRequestError("unknown_question")
    export.write_exports(indicators, args.output)
    return 0


def report_health(spark: SparkSession, args: Namespace) -> int:
    """Store and show the operational status. Logs missing from the store are read from the input tables."""
    with pause.undisturbed_run(Store(spark, args.store)) as run:
        logs = {
            name: run[name] if name in run else read_table(spark, args.tables, name)
            for name in health.SOURCE_TABLES
        }
        logs["copy_history"] = logs["copy_history"].unionByName(
            history.own_copy_history(run)
        )
        summary = health.build_health_summary(logs, args.as_of, args.credit_price)
        summary = health.write_health_summary(
            run, health.with_pricing(summary, args.credit_price, args.currency)
        )
    summary.show(vertical=True, truncate=False)
    spend.summarise_recent_spend(
        logs["warehouse_metering"], args.as_of, args.credit_price
    ).show()
    return int(summary.first().operational_status != "HEALTHY")


def run_query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query on a folder of input tables."""
    return _output_result(discover_queries()[args.name](spark, args.tables), args.save)


def run_sql(spark: SparkSession, args: Namespace) -> int:
    """Run Spark SQL against the stored tables, or against the marts filtered to one trust."""
    tables = Store(spark, args.store).snapshot()
    session = (
        views.create_operator_session(tables)
        if args.trust is None
        else views.create_tenant_session(tables, args.trust)
    )
    return _output_result(session.sql(args.statement, args=dict(args.bind)), args.save)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its command's help text."""
    parser = argparse.ArgumentParser(prog="cohortwise", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine alone, with shuffles sized for so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], int], *paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(
                f"--{path}", required=True, help=_PATH_OPTION_HELP[path]
            )
        return subparser

    add_command("adapt", adapt_exports, "exports", "register", "catalog", "batches")
    add_command("publish", publish_batches, "batches", "landing")
    add_command("load", load_batches, "batches", "store")
    ingest_cmd = add_command("ingest", ingest_landing, "landing", "store")
    ingest_cmd.add_argument(
        "--refresh", action="store_true", help="update the models with every portion"
    )
    ingest_cmd.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    build_cmd = add_command("build", build_models, "store", "catalog")
    build_cmd.add_argument(
        "--adopt",
        help="Parquet table of raw deliveries with which an empty store starts",
    )
    build_cmd.add_argument(
        "--strict",
        action="store_true",
        help="keep the earlier build if any delivery is invalid",
    )
    add_command(
        "bootstrap",
        bootstrap_store,
        "exports",
        "register",
        "catalog",
        "batches",
        "store",
    )
    add_command("refresh", refresh_models, "store")
    compact_cmd = add_command("compact", compact_store, "store")
    compact_cmd.add_argument(
        "--min-folders",
        type=int,
        default=32,
        help="leave tables of fewer folders as they are",
    )
    recover_cmd = add_command("recover", recover_store, "landing", "store", "catalog")
    recover_cmd.add_argument(
        "--discard-history",
        action="store_true",
        help="confirm that the raw history may go",
    )
    add_command("check", check_store, "store")
    freshness_cmd = add_command("freshness", check_freshness, "store")
    tenants_cmd = add_command("tenants", publish_marts, "store", "output")
    tenants_cmd.add_argument(
        "--protect",
        action="store_true",
        help="also hide what would give small groups away",
    )
    add_command("pages", publish_pages, "store", "output")
    dashboard_cmd = add_command("dashboard", show_dashboard, "store")
    for cmd in (
        dashboard_cmd,
        add_command("export", export_selection, "store", "output"),
    ):
        cmd.add_argument("--trust", required=True)
        for name in FILTER_PATTERNS:
            cmd.add_argument(f"--{name.replace('_', '-')}")
    add_command("answer", answer_requests, "store", "tables", "output")
    export_requests_cmd = add_command(
        "export-requests", export_requests, "store", "tables", "output"
    )
    add_command("export-all", export_trends, "store", "output").add_argument(
        "--question", required=True
    )
    health_cmd = add_command("health", report_health, "store", "tables")
    health_cmd.add_argument(
        "--credit-price",
        type=Decimal,
        help="price of one credit; without it there is no cost",
    )
    health_cmd.add_argument(
        "--currency", help="the currency of that price, such as GBP"
    )
    query_cmd = add_command("query", run_query, "tables")
    query_cmd.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    sql_cmd = add_command("sql", run_sql, "store")
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--trust", help="offer only this trust's rows of the aggregate marts"
    )
    sql_cmd.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="value of :NAME",
    )
    for as_of_cmd in (freshness_cmd, health_cmd):
        as_of_cmd.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="default: now",
        )
    for output_cmd in (
        query_cmd,
        sql_cmd,
        dashboard_cmd,
        tenants_cmd,
        export_requests_cmd,
    ):
        output_cmd.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        get_local_session(args.cores) if args.cores else get_session()
    )
    try:
        return args.job(spark, args)
    except JobError as error:
        print(f"cohortwise: {error}", file=sys.stderr)
        return 1


def _read_catalog(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        read_catalog_csv(spark, f"{args.catalog}/{table}.csv", table)
        for table in CATALOG_TABLES
    ]


def _read_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, f"*{BATCH_SUFFIX}")


def _output_result(result: DataFrame, folder: str | None) -> int:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(MAX_ROWS_SHOWN, truncate=40)
    return 0


def _report_results(results: DataFrame, needs_attention: Column) -> int:
    results = checkpointed(results)
    return _report_findings(
        results.filter(needs_attention), f"of {results.count()} results need attention"
    )


def _report_findings(findings: DataFrame, message: str) -> int:
    """Print the number of findings, show the first rows and return the exit code."""
    count = findings.count()
    print(count, message)
    if count:
        findings.show(MAX_ROWS_SHOWN, truncate=False)
    return int(count > 0)
