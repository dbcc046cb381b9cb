"""Queries that compute the models and marts directly from the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.analysis.protection import mask_of, protected_trend
from cohortwise.models import calendar, changes, graph, indicators, responses
from cohortwise.plans.build import QUARANTINE_TABLE, write_dimension
from cohortwise.queries import inputs
from cohortwise.sources.catalog_files import (
    CATALOG_TABLES,
    read_catalog_csv,
    write_catalog_csv,
)
from cohortwise.sources.tables import read_table
from cohortwise.storage.scratch import allocate_scratch_folder
from cohortwise.storage.store import Store


def invalid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the deliveries that cannot be parsed, each with the first validation rule it fails."""
    with Store.scratch(spark).run() as run:
        return run.replace(
            QUARANTINE_TABLE,
            changes.get_invalid_deliveries(
                inputs.read_typed_deliveries(spark, data_dir)
            ),
        )


def typed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries to one typed row per logical event, keeping the first valid delivery."""
    valid_deliveries = changes.with_answers_json(
        inputs.read_valid_deliveries(spark, data_dir)
    )
    return changes.first_deliveries(
        valid_deliveries.drop("envelope", "contract_revision")
    )


def latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each submission, including withdrawals."""
    return changes.latest_versions(inputs.read_events(spark, data_dir)).select(
        "document_id",
        "event_id",
        "operation",
        "source_version",
        "source_updated_at",
        "batch_id",
        *changes.SUBMISSION_COLUMNS,
        "answer_count",
        "source_file",
        "source_file_row_number",
        "loaded_at",
    )


def current_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions whose latest version is not a withdrawal."""
    return changes.live_submissions(
        changes.latest_versions(typed_changes(spark, data_dir))
    )


def indicator_answer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue from CSV files and store it as one row per question and answer."""
    catalog_dir = allocate_scratch_folder(spark, "catalog")
    for table in CATALOG_TABLES:
        write_catalog_csv(read_table(spark, data_dir, table), f"{catalog_dir}/{table}")
    with Store.scratch(spark).run() as run:
        return write_dimension(
            run,
            *(
                read_catalog_csv(spark, f"{catalog_dir}/{table}", table)
                for table in CATALOG_TABLES
            ),
        )


def response_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per current submission and question, with answered and adverse flags."""
    models = inputs.derive_models(spark, data_dir)
    return responses.build_response_fact(models[graph.CURRENT], models[graph.DIMENSION])


def school_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsuppressed counts and the adverse rate per school, classification, period and question."""
    return inputs.derive_models(spark, data_dir)[graph.TREND]


def protected_school_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school trend for publication, suppressing small groups and values that could disclose them."""
    models = inputs.derive_category_models(spark, data_dir)
    return protected_trend(models[graph.TREND], mask_of(models))


def survey_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey periods in use, in season order and with display labels."""
    return calendar.build_survey_periods(
        changes.live_submissions(
            changes.latest_versions(inputs.read_events(spark, data_dir))
        )
    )


def protected_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, rates and coverage per school, period and question, suppressing cohorts smaller than ten."""
    models = inputs.derive_models(spark, data_dir)
    return indicators.build_protected_cohorts(
        models[graph.TREND], models[graph.DIMENSION]
    )


def trust_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trust's response-weighted adverse rate per period and question."""
    models = inputs.derive_models(spark, data_dir)
    return indicators.build_trust_benchmark(
        models[graph.TREND], models[graph.DIMENSION]
    )


def indicator_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each protected cohort with its previous period and its trust benchmark."""
    return inputs.derive_models(spark, data_dir)[graph.INDICATORS]


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate questions by category and compare each result with its previous period and its trust benchmark."""
    return inputs.derive_category_models(spark, data_dir)[graph.CATEGORIES]


def change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank questions by their contribution to their category's change."""
    return inputs.derive_category_models(spark, data_dir)[graph.CHANGE_DRIVERS]


def response_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's distribution over the answer scale, with suppression applied."""
    return inputs.derive_models(spark, data_dir)[graph.DISTRIBUTION]


def support_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify aggregate adverse rates as lower, watch or elevated."""
    return inputs.derive_models(spark, data_dir)[graph.SIGNALS]


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trust's latest load time, latest update time and event count."""
    return calendar.data_freshness(inputs.read_events(spark, data_dir))
