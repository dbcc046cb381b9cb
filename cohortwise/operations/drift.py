"""Schema drift reports. The raw history keeps full envelopes, including fields that no model reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.json import (
    is_json_object,
    json_type_name,
    extract_member_types,
    parse_json_object,
)
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import repartition_small_input

# The contract revision in which producers introduced their optional metadata.
ANNOUNCED_REVISION = "1.1"


def count_revisions(raw: DataFrame) -> DataFrame:
    """Count raw rows per batch: in total, with the announced contract revision, and with any other revision."""
    parsed_envelope = parse_json_object(
        "envelope",
        "batch_id string, producer_metadata struct<contract_revision: string>",
    )
    revision = F.col("sent.producer_metadata.contract_revision")
    return (
        with_columns_evaluated_once(repartition_small_input(raw), sent=parsed_envelope)
        .groupBy(F.col("sent.batch_id").alias("batch_id"))
        .agg(
            F.count("*").alias("raw_row_count"),
            F.count_if(revision == ANNOUNCED_REVISION).alias("schema_drift_row_count"),
            F.count_if(revision != ANNOUNCED_REVISION).alias(
                "other_revision_row_count"
            ),
        )
    )


def build_field_inventory(raw: DataFrame) -> DataFrame:
    """List every envelope and payload field by observed JSON type, with counts and first and last load times."""

    def extract_fields(parent_key: str | None) -> Column:
        parsed = F.try_variant_get(
            "document", f"$.{parent_key}" if parent_key else "$", "map<string, variant>"
        )
        # Use a fallback for envelopes too large for the variant parser, since operators especially need to see them.
        members = F.when(F.isnotnull("document"), parsed).otherwise(
            extract_member_types("envelope", parent_key)
        )
        return F.struct(
            F.lit(parent_key or "envelope").alias("level"), members.alias("members")
        )

    per_file_stats = (
        with_columns_evaluated_once(
            repartition_small_input(raw),
            is_object=is_json_object("envelope"),
            document=F.try_parse_json("envelope"),
        )
        .filter("is_object")
        .select(
            "source_file",
            "loaded_at",
            F.inline(F.array(extract_fields(None), extract_fields("payload"))),
        )
        .select(
            "source_file",
            "loaded_at",
            "level",
            F.explode("members").alias("field_name", "value"),
        )
        .groupBy(
            "level",
            "field_name",
            F.schema_of_variant("value").alias("value_schema"),
            "source_file",
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    return per_file_stats.groupBy(
        "level", "field_name", json_type_name(F.col("value_schema")).alias("json_type")
    ).agg(
        F.sum("rows").alias("delivery_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )
