"""Parse, validate and deduplicate raw deliveries into the latest version of each submission.

Deduplication happens at three levels: each file is loaded once, each event keeps its first delivery, and each
submission keeps its highest version regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.json import (
    parse_json_object,
    parse_validated_json_object,
    escape_decimals,
    unescape_decimals,
)
from cohortwise.functions.numbers import parse_whole_number
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.times import parse_instant
from cohortwise.operators.contested import resolve_key_conflicts
from cohortwise.operators.keyed import first_per_key
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import repartition_small_input

UPSERT, WITHDRAWAL = "upsert", "delete"
ARRIVAL_ORDER = ("loaded_at", "source_file", "source_file_row_number")
VERSION_ORDER = ("source_version", "source_updated_at", "event_id")
SUBMISSION_COLUMNS = (
    "trust_id",
    "school_id",
    "school_classification",
    "year_group",
    "survey_period",
    "submitted_at",
)

# Versions and timestamps are read as strings first, to distinguish malformed values from missing ones.
ENVELOPE_SCHEMA = """
    event_id string, collection string, document_id string, operation string, source_version string,
    source_updated_at string, extracted_at string, batch_id string, region string, schema_version string,
    producer_metadata struct<contract_revision: string>,
    payload struct<
        trust_id: string, school_id: string, school_classification: string, year_group: string,
        survey_period: string, submitted_at: string, answers: map<string, string>
    >"""


def parse_deliveries(raw: DataFrame) -> DataFrame:
    """Parse each delivery's envelope into typed columns and set ``reason`` if it fails validation.

    The reason names the first failed check: a single strict JSON object, both ids, a known operation, an integer
    version and valid timestamps. Other fields are optional, and unknown fields are ignored.

    ``answers`` is a map from question code to string, which columnar formats encode far better than JSON.
    """
    df = repartition_small_input(raw)
    df = with_columns_evaluated_once(
        df, sent=parse_json_object("envelope", ENVELOPE_SCHEMA)
    )
    envelope = F.col("sent")
    df = with_columns_evaluated_once(
        df,
        source_version=parse_whole_number(envelope.source_version),
        source_updated_at=parse_instant(envelope.source_updated_at),
        extracted_at=parse_instant(envelope.extracted_at),
        submitted_at=parse_instant(envelope.payload.submitted_at),
    )
    rejection_reason = first_matching_rule(
        {
            "json": envelope.isNull(),
            "event_id": envelope.event_id.isNull(),
            "document_id": envelope.document_id.isNull(),
            "operation": envelope.operation.isNull()
            | ~envelope.operation.isin(UPSERT, WITHDRAWAL),
            "source_version": F.isnull("source_version"),
            "source_updated_at": F.isnull("source_updated_at"),
            "extracted_at": envelope.extracted_at.isNotNull()
            & F.isnull("extracted_at"),
            "submitted_at": envelope.payload.submitted_at.isNotNull()
            & F.isnull("submitted_at"),
        }
    )
    return df.select(
        "sent.event_id",
        envelope.collection.alias("collection_name"),
        "sent.document_id",
        "sent.operation",
        "source_version",
        "source_updated_at",
        "extracted_at",
        "sent.batch_id",
        "sent.region",
        "sent.schema_version",
        "sent.producer_metadata.contract_revision",
        "sent.payload.trust_id",
        "sent.payload.school_id",
        "sent.payload.school_classification",
        "sent.payload.year_group",
        "sent.payload.survey_period",
        "submitted_at",
        _restore_numeric_precision(envelope.payload.answers).alias("answers"),
        F.when(
            envelope.payload.answers.isNotNull(), F.size("sent.payload.answers")
        ).alias("answer_count"),
        *raw.columns,
        rejection_reason.alias("reason"),
    )


def get_valid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, including duplicates."""
    return parsed.filter(F.isnull("reason")).drop("reason")


def get_invalid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the deliveries to quarantine, with their lineage, rejection reason and raw envelope."""
    rejected = parsed.filter(F.isnotnull("reason"))
    return rejected.select(
        "source_file", "source_file_row_number", "loaded_at", "reason", "envelope"
    )


def with_answers_json(parsed: DataFrame) -> DataFrame:
    """Replace the ``answers`` map with its JSON string from the envelope, preserving numeric types."""
    df = with_columns_evaluated_once(
        parsed, quick=F.get_json_object("envelope", "$.payload.answers")
    )
    lossless_json = unescape_decimals(
        _extract_answers(escape_decimals("envelope"), "string")
    )
    # The get_json_object fast path rounds decimals and returns null for very large envelopes.
    answers_json = F.when(~_may_be_rounded(F.col("quick")), F.col("quick")).otherwise(
        lossless_json
    )
    return df.withColumn(
        "answers", F.when(F.isnotnull("answer_count"), answers_json)
    ).drop("quick")


def first_deliveries(valid: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the first delivery even if later ones differ."""
    return resolve_key_conflicts(
        valid, ["event_id"], lambda df: first_per_key(df, ["event_id"], ARRIVAL_ORDER)
    )


def latest_versions(events: DataFrame) -> DataFrame:
    """Return each submission's latest version. Deletes are kept as tombstones so older upserts cannot undo them."""
    version_desc = [F.desc(name) for name in VERSION_ORDER]
    return resolve_key_conflicts(
        events,
        ["document_id"],
        lambda df: first_per_key(df, ["document_id"], version_desc),
    )


def live_submissions(latest: DataFrame) -> DataFrame:
    """Return the submissions whose latest version is not a delete."""
    upserts = latest.filter(F.col("operation") == UPSERT)
    return upserts.select(
        "document_id",
        "event_id",
        "source_version",
        *SUBMISSION_COLUMNS,
        "answers",
        "answer_count",
    )


def _restore_numeric_precision(answers: Column) -> Column:
    """Reparse the envelope in the rare case that a numeric answer may have lost precision."""
    escaped_answers = _extract_answers(
        escape_decimals("envelope"), "map<string, string>"
    )
    lossless_answers = F.transform_values(
        escaped_answers, lambda _, value: unescape_decimals(value)
    )
    return F.when(
        _may_be_rounded(F.array_join(F.map_values(answers), " ")), lossless_answers
    ).otherwise(answers)


def _may_be_rounded(parsed_text: Column) -> Column:
    """Check whether the text contains a number that the JSON parser may have converted to a double."""
    return (
        parsed_text.contains(".") & parsed_text.rlike(r"[0-9]\.[0-9]")
    ) | parsed_text.contains("Infinity")


def _extract_answers(envelope: Column | str, data_type: str) -> Column:
    return parse_validated_json_object(
        envelope, f"payload struct<answers: {data_type}>"
    ).payload.answers
