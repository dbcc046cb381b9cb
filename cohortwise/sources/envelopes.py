"""Convert anonymous export responses to change envelopes.

Exports contain no school, period or timestamp, so these are derived from a hash of the form number. The values
are deterministic, and each envelope's provenance records which fields were generated.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.text import empty_to_null, snake_case
from cohortwise.functions.times import instant
from cohortwise.models.changes import UPSERT
from cohortwise.sources import exports, landing

# Inputs to the generated fields: the hash seed, the school-to-trust mapping, the period start times, and the number
# of minutes over which a period's submissions are spread. Changing any of them changes every generated value.
SEED = "survey-v1"
SCHOOL_TO_TRUST = {
    "school_001": "trust_north",
    "school_002": "trust_north",
    "school_003": "trust_south",
    "school_004": "trust_south",
}
PERIOD_START_TIMES = {
    "2018_autumn": datetime(2018, 10, 1, tzinfo=UTC),
    "2019_spring": datetime(2019, 1, 7, tzinfo=UTC),
    "2019_summer": datetime(2019, 4, 22, tzinfo=UTC),
}
PERIOD_MINUTES = 100_800

SCHEMA_VERSION = "1.0.0"
FIRST_VERSION = 1
GENERATED_FIELDS = ("trust_id", "school_id", "survey_period", "timestamps")


def with_generated_fields(responses: DataFrame) -> DataFrame:
    """Add deterministic IDs, school, trust, period and timestamps to the parsed responses of accepted exports."""
    form_number = F.col("form_number")

    def hash_to_bucket(salt: str, num_buckets: int) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{SEED}:{salt}:"), form_number), 256)
        return (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets
        ).cast("int")

    bucketed_responses = responses.withColumn(
        "form_number", exports.get_field(exports.FORM_NUMBER)
    ).withColumns(
        {
            "document_id": _hashed_id("submission_", F.col("file_sha256"), form_number),
            "school": hash_to_bucket("school", len(SCHOOL_TO_TRUST)),
            "period": hash_to_bucket("period", len(PERIOD_START_TIMES)),
            "minute": hash_to_bucket("time", PERIOD_MINUTES),
        }
    )
    period_start = F.unix_seconds(
        F.get(F.array(*map(instant, PERIOD_START_TIMES.values())), "period")
    )
    submitted_epoch_seconds = period_start + F.col("minute") * 60
    return bucketed_responses.select(
        *responses.columns,
        "document_id",
        _hashed_id("evt_", F.col("document_id"), F.lit(str(FIRST_VERSION))).alias(
            "event_id"
        ),
        F.get(F.lit(list(SCHOOL_TO_TRUST.values())), "school").alias("trust_id"),
        F.get(F.lit(list(SCHOOL_TO_TRUST)), "school").alias("school_id"),
        F.get(F.lit(list(PERIOD_START_TIMES)), "period").alias("survey_period"),
        F.timestamp_seconds(submitted_epoch_seconds).alias("submitted_at"),
        F.timestamp_seconds(submitted_epoch_seconds + 3_600).alias("source_updated_at"),
    )


def build_envelopes(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Build one upsert envelope per response. Responses must already have their generated fields and a ``batch_id``.

    Only the classification, the year group and the curated questions are extracted from the record. The form
    number and all free text are excluded.
    """
    catalogue = questions.select(
        F.sort_array(F.collect_list(F.struct("question_code", "source_position")))
    ).scalar()
    answer_values = F.transform(
        "catalogue.source_position",
        lambda position: empty_to_null(exports.get_field(position)),
    )
    answers = F.map_from_arrays("catalogue.question_code", answer_values)
    projected_responses = (
        responses.withColumn("catalogue", catalogue)
        .withColumns(
            {
                "school_classification": empty_to_null(
                    exports.get_field(exports.CLASSIFICATION)
                ),
                "year_group": exports.get_field(exports.YEAR_GROUP),
                "answers": answers,
            }
        )
        .drop("fields")
    )
    provenance = F.struct(
        F.col("record_number").alias("source_row_number"),
        F.col("file_sha256").alias("source_file_sha256"),
        *(F.lit("generated").alias(name) for name in GENERATED_FIELDS),
    )
    payload = F.struct(
        "trust_id",
        "school_id",
        "school_classification",
        empty_to_null("year_group").alias("year_group"),
        "survey_period",
        "submitted_at",
        "answers",
        provenance.alias("provenance"),
    )
    envelope = F.struct(
        "event_id",
        F.lit(landing.COLLECTION).alias("collection"),
        "document_id",
        F.lit(UPSERT).alias("operation"),
        F.lit(FIRST_VERSION).alias("source_version"),
        "source_updated_at",
        F.col("source_updated_at").alias("extracted_at"),
        "batch_id",
        F.lit(landing.REGION).alias("region"),
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        payload.alias("payload"),
    )
    envelope_json = F.to_json(
        envelope, {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    return projected_responses.withColumn(
        "year_group", snake_case("year_group")
    ).select(
        "batch_id",
        "record_number",
        "source_updated_at",
        envelope_json.alias("envelope"),
    )


def _hashed_id(prefix: str, *parts: Column) -> Column:
    return F.concat(
        F.lit(prefix), F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 32)
    )
