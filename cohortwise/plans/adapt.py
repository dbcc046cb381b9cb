"""Convert questionnaire exports to batches and run the initial model build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import DataQualityError
from cohortwise.models.graph import MODELS, Model
from cohortwise.operations.loads import SUCCEEDED
from cohortwise.operators.concurrent import background_actions
from cohortwise.plans.build import full_refresh
from cohortwise.plans.load import load_batches
from cohortwise.sources import envelopes, exports
from cohortwise.sources.batches import BATCH_SUFFIX
from cohortwise.sources.manifests import (
    MANIFEST_ENDING,
    read_manifests,
    write_manifests,
)
from cohortwise.sources.text_files import read_lines
from cohortwise.storage.objects import create_files, to_file_lines
from cohortwise.storage.scratch import checkpointed, staged
from cohortwise.storage.store import Store

# ID prefix for batches generated from exports.
BATCH_PREFIX = "batch_m1_"
REJECTED_EXPORTS_TABLE = "refused_exports"


def convert_exports_to_batches(
    records: DataFrame, register: DataFrame, questions: DataFrame, batch_folder: str
) -> DataFrame:
    """Write a batch and its manifest for each valid export, and return the validation results for all exports.

    Batch IDs derive from the export checksum, so identical exports are deduplicated and reruns are idempotent.
    """
    validation_results = staged(exports.validate_exports(records, register))
    batch_id = F.concat(F.lit(BATCH_PREFIX), F.substring("file_sha256", 1, 12))
    unique_exports = (
        exports.filter_accepted_exports(validation_results)
        .groupBy("file_sha256")
        .agg(F.min("export_file").alias("export_file"), batch_id.alias("batch_id"))
    )
    data_file = F.concat("batch_id", F.lit(BATCH_SUFFIX))
    with background_actions(records.sparkSession) as submit:
        headers_future = submit(checkpointed, _aggregate_header_dictionaries(records))
        responses = envelopes.with_generated_fields(
            exports.extract_responses(records, unique_exports)
        )
        lines = staged(envelopes.build_envelopes(responses, questions))
        written_files = create_files(
            to_file_lines(lines, data_file, F.col("record_number"), F.col("envelope")),
            batch_folder,
        )

    time_ranges = lines.groupBy("batch_id").agg(
        F.min("source_updated_at").alias("min_source_updated_at"),
        F.max("source_updated_at").alias("max_source_updated_at"),
    )
    manifests = (
        unique_exports.join(time_ranges, "batch_id")
        .join(written_files, data_file == F.col("key"))
        .join(headers_future.result(), "export_file", "left")
        .select(
            F.concat("batch_id", F.lit(MANIFEST_ENDING)).alias("manifest_file"),
            "batch_id",
            F.lit(envelopes.SCHEMA_VERSION).alias("schema_version"),
            data_file.alias("data_file"),
            F.col("sha256").alias("data_file_sha256"),
            F.col("line_count").alias("row_count"),
            F.col("file_sha256").alias("source_file_sha256"),
            F.lit(envelopes.SEED).alias("assignment_seed"),
            "min_source_updated_at",
            "max_source_updated_at",
            "header_dictionary",
        )
    )
    write_manifests(manifests, batch_folder)
    return validation_results


def run_initial_build(
    store: Store,
    records: DataFrame,
    register: DataFrame,
    questions: DataFrame,
    scales: DataFrame,
    batch_folder: str,
    models: Mapping[str, Model] = MODELS,
) -> None:
    """Convert the exports, load their batches and build the models, stopping at the first failed stage."""
    validation_results = convert_exports_to_batches(
        records, register, questions, batch_folder
    )
    lines = read_lines(store.spark, batch_folder, f"*{BATCH_SUFFIX}")
    load_results = load_batches(store, read_manifests(store.spark, batch_folder), lines)
    if failed_load := load_results.filter(F.col("status") != SUCCEEDED).first():
        raise DataQualityError(
            f"The batch of {failed_load.manifest_file} was not loaded as declared"
        )
    with store.run() as run, background_actions(store.spark) as submit:
        submit(
            run.replace,
            REJECTED_EXPORTS_TABLE,
            validation_results.filter(F.col("status") != "ok"),
        )
        full_refresh(run, questions, scales, models)


def _aggregate_header_dictionaries(records: DataFrame) -> DataFrame:
    """Collect each export's header dictionary into one array, whose size is bounded by the export's field count."""
    entry = F.struct(
        "field_position", "broad_label", "item_label", "normalized_field_name"
    )
    entries = F.sort_array(F.collect_list(entry)).alias("header_dictionary")
    return exports.header_dictionary(records).groupBy("export_file").agg(entries)
