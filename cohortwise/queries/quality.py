"""Data quality tests, reconciliations and audits of previous builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.models import graph
from cohortwise.models.catalog import answer_dimension
from cohortwise.models.changes import latest_versions
from cohortwise.models.graph import (
    DIMENSION,
    EVENTS,
    FACT,
    LATEST,
    TREND,
    DerivedModels,
)
from cohortwise.models.indicators import build_protected_cohorts
from cohortwise.quality import checks, invariants, payloads, reconcile, snapshots
from cohortwise.quality.suite import KEY_COLUMN_TESTS, integrity_checks
from cohortwise.queries import inputs
from cohortwise.queries.models import change_drivers, response_fact
from cohortwise.sources.tables import read_table
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Store


def column_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each not-null, unique, accepted-value and relationship test on key columns."""
    tables = inputs.derive_models(spark, data_dir).staging(EVENTS, LATEST)
    tables["load_runs"] = read_table(spark, data_dir, "load_runs")
    return checks.run_checks(KEY_COLUMN_TESTS, tables)


def build_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store all models, then run the integrity checks that must pass for any input."""
    tables = inputs.history_store(spark, data_dir, build=graph.MODELS).snapshot()
    return checks.run_checks(integrity_checks(tables), tables)


def question_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every catalogued or asked question with its label, usage and the periods in which it was asked."""
    models = inputs.derive_models(spark, data_dir)
    return payloads.summarise_question_usage(models[TREND], models["indicator_catalog"])


def mart_invariant_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the models' grain, count arithmetic and suppression, reporting the rows checked and violations found."""
    tables = inputs.derive_models(spark, data_dir).staging(
        graph.VALID, EVENTS, graph.CURRENT, FACT, TREND
    )
    return invariants.invariant_report(
        tables.staging(graph.INDICATORS, graph.CATEGORIES)
    )


def incomplete_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts whose payload is missing a field required by the marts."""
    events = staged(inputs.read_events(spark, data_dir).drop("envelope"))
    return payloads.find_incomplete_upserts(events, latest_versions(events))


def catalog_covers_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the catalogue covers every observed answer and that its adverse flags match the rule in code."""
    return payloads.check_catalog_coverage(
        response_fact(spark, data_dir),
        answer_dimension(*inputs.catalog(spark, data_dir)),
    )


def driver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that question contributions sum to each category's change."""
    return reconcile.reconcile_contributions(change_drivers(spark, data_dir))


def distribution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohorts whose published distribution does not account for all their answers."""
    models = inputs.derive_models(spark, data_dir).staging(graph.CURRENT)
    return reconcile.find_distribution_mismatches(
        _build_cohorts(models), models[graph.DISTRIBUTION]
    )


def benchmark_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the published trust benchmarks and a direct aggregation of the fact table."""
    models = inputs.derive_models(spark, data_dir).staging(graph.CURRENT)
    return reconcile.find_benchmark_mismatches(models[FACT], models[graph.INDICATORS])


def support_signal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the support-signal counts and the answered rows of the fact table."""
    models = inputs.derive_models(spark, data_dir).staging(graph.CURRENT)
    return reconcile.find_signal_mismatches(models[FACT], models[graph.SIGNALS])


def fact_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes needed to bring the last build's fact table up to date."""
    previous, current = _derive_previous_and_current_models(spark, data_dir)
    # Fact rows can only change for submissions whose latest version was loaded since the last build.
    _, current[LATEST] = inputs.split_by_load_time(
        current[LATEST], inputs.LAST_BUILD_TIME
    )
    previous[LATEST] = previous[LATEST].join(current[LATEST], "document_id", "semi")
    return snapshots.diff_facts(previous[FACT], current[FACT])


def stale_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest-version and fact tables as of the last build, and list the submissions that are now stale."""
    previous, current = _derive_previous_and_current_models(
        spark, data_dir, graph.VALID
    )
    with Store.scratch(spark).run() as run:
        for name in (LATEST, FACT):
            previous[name] = run.replace(name, previous[name])
    return snapshots.find_stale_documents(run, current.staging(LATEST, FACT))


def trend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohorts published by the last build whose metrics were changed by later deliveries."""
    previous, current = _derive_previous_and_current_models(spark, data_dir)
    return snapshots.find_restatements(
        _build_cohorts(previous), _build_cohorts(current)
    )


def _build_cohorts(models: DerivedModels) -> DataFrame:
    return build_protected_cohorts(models[TREND], models[DIMENSION])


def _derive_previous_and_current_models(
    spark: SparkSession, data_dir: str, *staged_first: str
) -> tuple[DerivedModels, DerivedModels]:
    """Derive the previous and current models. The previous ones use only events first loaded before the last build."""
    current = inputs.derive_models(spark, data_dir).staging(*staged_first, EVENTS)
    previous_events, _ = inputs.split_by_load_time(
        current[EVENTS], inputs.LAST_BUILD_TIME
    )
    return (
        DerivedModels({EVENTS: previous_events, DIMENSION: current[DIMENSION]}),
        current,
    )
