"""Queries over the questionnaire's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models.graph import TREND
from cohortwise.plans import adapt
from cohortwise.plans.build import resolve_dependencies
from cohortwise.queries import inputs
from cohortwise.sources import envelopes, exports
from cohortwise.sources.batches import BATCH_SUFFIX
from cohortwise.sources.tables import read_table
from cohortwise.storage.scratch import allocate_scratch_folder
from cohortwise.storage.store import Store

_WRITTEN_ENVELOPE_SCHEMA = """
    batch_id string, event_id string, document_id string,
    payload struct<
        trust_id: string, school_id: string, school_classification: string, year_group: string,
        survey_period: string, submitted_at: timestamp, answers: map<string, string>,
        provenance: struct<source_row_number: bigint, source_file_sha256: string>
    >"""


def export_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the export records into one row per non-empty cell."""
    return exports.explode_non_empty_cells(
        read_table(spark, data_dir, "survey_exports")
    )


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against its registered checksum, size and authority."""
    records, register = inputs.read_tables(
        spark, data_dir, "survey_exports", "export_register"
    )
    return exports.validate_exports(records, register).drop("file_sha256")


def export_header_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stable field names from each export's two header rows."""
    return exports.header_dictionary(read_table(spark, data_dir, "survey_exports"))


def export_identity_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs, school, trust, period and timestamps assigned to each accepted response."""
    return envelopes.with_generated_fields(
        _read_accepted_responses(spark, data_dir)
    ).drop("fields", "file_sha256")


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each field in the accepted exports."""
    return exports.profile_columns(_read_accepted_responses(spark, data_dir))


def survey_export_to_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted exports as batches, and read them back as one row per envelope and question."""
    batch_dir = allocate_scratch_folder(spark, "batches")
    tables = inputs.read_tables(
        spark, data_dir, "survey_exports", "export_register", "indicator_catalog"
    )
    accepted_exports = exports.filter_accepted_exports(
        adapt.convert_exports_to_batches(*tables, batch_dir)
    )

    written_envelopes = spark.read.schema(_WRITTEN_ENVELOPE_SCHEMA).json(
        batch_dir, pathGlobFilter=f"*{BATCH_SUFFIX}"
    )
    payload_fields = (
        "trust_id",
        "school_id",
        "school_classification",
        "year_group",
        "survey_period",
        "submitted_at",
    )
    return (
        written_envelopes.join(
            accepted_exports,
            F.col("payload.provenance.source_file_sha256") == F.col("file_sha256"),
        )
        .select(
            "*", F.explode("payload.answers").alias("question_code", "answer_value")
        )
        .select(
            "export_file",
            "payload.provenance.source_row_number",
            "question_code",
            "batch_id",
            "event_id",
            "document_id",
            *(f"payload.{name}" for name in payload_fields),
            "answer_value",
        )
    )


def survey_export_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial build from the exports alone and return the stored school trend."""
    store = Store.scratch(spark)
    records, register = inputs.read_tables(
        spark, data_dir, "survey_exports", "export_register"
    )
    questions, scales = inputs.catalog(spark, data_dir)
    adapt.run_initial_build(
        store,
        records,
        register,
        questions,
        scales,
        f"{store.root}/batches",
        resolve_dependencies([TREND]),
    )
    return store[TREND]


def _read_accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    records, register = inputs.read_tables(
        spark, data_dir, "survey_exports", "export_register"
    )
    return exports.extract_responses(
        records,
        exports.filter_accepted_exports(exports.validate_exports(records, register)),
    )
