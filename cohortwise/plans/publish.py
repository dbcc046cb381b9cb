"""Publish batches to the write-once landing area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import DataQualityError
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.text import matches
from cohortwise.functions.times import utc_date
from cohortwise.operators.keyed import first_per_key
from cohortwise.operators.sizing import as_lookup
from cohortwise.sources import landing
from cohortwise.sources.batches import as_file_lines
from cohortwise.sources.envelopes import SCHEMA_VERSION
from cohortwise.sources.manifests import (
    PART_FOLDER,
    manifest_json,
    read_daily_manifests,
    read_manifest_texts,
    validate_manifests,
    validate_parts,
    write_manifests,
)
from cohortwise.sources.text_files import read_lines
from cohortwise.storage.objects import (
    create_files,
    create_one_line_files,
    to_file_lines,
    inspect_files,
)
from cohortwise.storage.scratch import checkpointed, staged

# Gzip files are not splittable, so a high-volume day is written as several files of roughly this many events.
EVENTS_PER_FILE = 100_000


def publish_batches(manifests: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Publish each valid manifest's batch under its object key, and return the action taken for every manifest.

    Keys are write-once: later uploads to the same key are a no-op if their content is identical and are
    rejected otherwise. Manifests are written before data files, because the data file triggers ingestion.
    """
    manifest_key = F.regexp_replace("data_key", r"[^/]+\z", landing.MANIFEST_FILE_NAME)
    manifest_text = manifest_json(
        *(name for name in manifests.columns if name != "manifest_file")
    )
    validation_results = staged(
        validate_manifests(manifests, lines).withColumns(
            {"manifest_key": manifest_key, "text": manifest_text}
        )
    )
    valid_uploads = validation_results.filter(F.col("status") == "ok")

    existing_files = inspect_files(
        valid_uploads.select(
            F.explode(F.array("data_key", "manifest_key")).alias("key")
        ),
        root,
    )
    new_uploads = staged(
        first_per_key(
            _filter_unclaimed_uploads(valid_uploads, existing_files),
            ["data_key"],
            ["uploaded_at", "manifest_file"],
        )
    )
    create_one_line_files(new_uploads, F.col("manifest_key"), F.col("text"), root)
    keyed_lines = lines.join(
        as_lookup(new_uploads.select("data_file", "data_key")), "data_file"
    )
    stored_files = create_files(
        as_file_lines(keyed_lines, key="data_key"), root
    ).unionByName(existing_files)

    action = first_matching_rule(
        {
            "publish": F.isnotnull("published"),
            "noop": F.col("data_file_sha256") == F.col("sha256"),
        },
        "reject",
    )
    actions = (
        valid_uploads.join(stored_files, F.col("data_key") == F.col("key"), "left")
        .join(
            new_uploads.select("manifest_file", F.lit(True).alias("published")),
            "manifest_file",
            "left",
        )
        .select(
            "manifest_file",
            action.alias("action"),
            "data_key",
            "manifest_key",
            F.zeroifnull("line_count").alias("stored_line_count"),
        )
    )
    invalid_uploads = validation_results.filter(F.col("status") != "ok").select(
        "manifest_file", F.lit("invalid").alias("action")
    )
    return actions.unionByName(invalid_uploads, allowMissingColumns=True)


def write_daily_batches(
    events: DataFrame, root: str, events_per_file: int = EVENTS_PER_FILE
) -> DataFrame:
    """Write one batch per region, collection and source date. ``events`` must include the ``envelope`` column.

    Files are read back to verify row counts before their manifest is written. Returns one summary row per batch.
    """
    batch_date = utc_date("source_updated_at")
    batch_id = F.concat(
        F.lit("batch_"), F.replace(batch_date.cast("string"), F.lit("-"))
    )
    folder = landing.batch_folder(
        F.col("region"), F.col("collection_name"), batch_date.cast("string"), batch_id
    )
    partition_pattern = landing.PARTITION_VALUE_PATTERN
    batch_columns = ("folder", "region", "collection_name", "batch_date", "batch_id")
    batch_events = staged(
        events.filter(
            matches("region", partition_pattern)
            & matches("collection_name", partition_pattern)
        )
        .withColumns({"folder": folder, "batch_date": batch_date, "batch_id": batch_id})
        .select(
            *batch_columns, "event_id", "document_id", "source_updated_at", "envelope"
        )
    )
    batches = checkpointed(
        batch_events.groupBy(*batch_columns).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("document_id").alias("distinct_document_count"),
            F.min("source_updated_at").alias("min_source_updated_at"),
            F.max("source_updated_at").alias("max_source_updated_at"),
        )
    )

    # Hashing gives each event a deterministic position in its batch without sorting and numbering the day's events.
    position = F.pmod(F.xxhash64("event_id"), "row_count")
    part_number = F.floor(position / events_per_file)
    file_key = F.format_string(
        f"%s/{landing.PART_FILE_TEMPLATE}", "folder", part_number
    )
    # Safe to replace: in valid JSON, an unescaped line break can only be whitespace between tokens.
    json_line = F.replace(
        F.replace("envelope", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    events_with_counts = batch_events.join(
        as_lookup(batches.select("folder", "row_count")), "folder"
    )
    written_files = create_files(
        to_file_lines(events_with_counts, file_key, position, json_line), root
    )

    file_entry = F.struct(
        F.substring_index("key", "/", -1).alias("name"), "sha256", "line_count"
    )
    file_stats = (
        inspect_files(written_files, root)
        .groupBy(F.substring_index("key", "/", 4).alias("folder"))
        .agg(
            F.sum("line_count").alias("lines_read"),
            F.sort_array(F.collect_list(file_entry)).alias("data_files"),
        )
    )
    batch_metadata = batches.join(file_stats, "folder", "left")
    if mismatch := batch_metadata.filter(
        ~F.col("row_count").eqNullSafe(F.col("lines_read"))
    ).first():
        raise DataQualityError(
            f"{mismatch.folder} holds {mismatch.lines_read} lines instead of {mismatch.row_count}"
        )
    manifest_columns = {
        "manifest_file": F.concat("folder", F.lit(f"/{landing.MANIFEST_FILE_NAME}")),
        "schema_version": F.lit(SCHEMA_VERSION),
    }
    write_manifests(
        batch_metadata.withColumns(manifest_columns).drop("folder", "lines_read"), root
    )
    return batches


def publish_daily_batches(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Copy the daily batches under ``source`` to the same keys under ``root``, and return each manifest's action.

    A whole batch is invalid if any part fails validation, and rejected if any target key holds different content.
    Files missing after an interrupted run are added. The manifest is written before the data files.
    """
    lines = read_lines(spark, source, landing.PART_FILE_TEMPLATE % "*")
    parts = staged(validate_parts(read_daily_manifests(spark, source), lines))
    manifest_key = F.concat(PART_FOLDER, F.lit(landing.MANIFEST_FILE_NAME))
    batches = parts.groupBy(PART_FOLDER).agg(F.bool_and("is_sound").alias("is_sound"))
    valid_batches = batches.filter("is_sound").withColumn("key", manifest_key)
    manifests = valid_batches.join(
        read_manifest_texts(spark, source), "key"
    ).withColumn("sha256", _manifest_checksum())
    files = staged(
        parts.join(valid_batches, PART_FOLDER, "semi").unionByName(
            manifests, allowMissingColumns=True
        )
    )

    files = files.join(
        inspect_files(files, root).select("key", F.col("sha256").alias("found")),
        "key",
        "left",
    )
    is_missing = F.isnull("found")
    has_conflict = F.isnotnull("found") & (F.col("found") != F.col("sha256"))
    action = first_matching_rule(
        {"reject": F.bool_or(has_conflict), "publish": F.bool_or(is_missing)}, "noop"
    )
    actions = staged(files.groupBy(PART_FOLDER).agg(action.alias("action")))
    missing_files = staged(
        files.filter(is_missing).join(
            actions.filter(F.col("action") == "publish"), PART_FOLDER, "semi"
        )
    )
    create_one_line_files(
        missing_files.filter(F.isnotnull("text")), F.col("key"), F.col("text"), root
    )
    create_files(
        as_file_lines(lines).join(
            as_lookup(missing_files.select("key")), "key", "semi"
        ),
        root,
    )

    results = batches.join(actions, PART_FOLDER, "left").fillna({"action": "invalid"})
    return results.select(manifest_key.alias("manifest_file"), "action")


def _manifest_checksum() -> Column:
    return F.sha2(F.concat("text", F.lit("\n")), 256)


def _filter_unclaimed_uploads(
    valid_uploads: DataFrame, existing_files: DataFrame
) -> DataFrame:
    """Return uploads whose data key is unused. If an interrupted run left a manifest, the upload's must match it."""
    has_manifest_conflict = (F.col("manifest_key") == F.col("key")) & (
        F.col("sha256") != _manifest_checksum()
    )
    return valid_uploads.join(
        existing_files, F.col("data_key") == F.col("key"), "anti"
    ).join(existing_files, has_manifest_conflict, "anti")
