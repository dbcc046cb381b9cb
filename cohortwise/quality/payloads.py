"""Data quality checks for producer payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.periods import period_sort_key
from cohortwise.functions.rules import first_matching_rule
from cohortwise.functions.text import display_label
from cohortwise.models.catalog import join_scale_answer
from cohortwise.models.changes import UPSERT

REQUIRED_FIELDS = ("trust_id", "school_id", "survey_period", "submitted_at", "answers")

# Analyst-defined adverse answers by question code; a trailing * is a wildcard. These are deliberately
# maintained separately from the catalogue, so that an accidental edit to either shows up as a mismatch.
CODED_ADVERSE_ANSWERS = {
    "feels_*": ("very often", "all the time"),
    "has_*": ("not once", "hardly ever"),
    "class_*": ("not true", "barely true"),
    "place_*": ("frightened", "uneasy"),
    "friend_circle": ("fed up", "not pleased"),
    "friend_teasing": ("weekly", "twice a week", "daily"),
    "meal_choice": ("awful", "weak"),
}


def find_incomplete_upserts(events: DataFrame, latest_state: DataFrame) -> DataFrame:
    """Return upserts missing a field the marts require, flagging those that are their submission's latest version.

    These events are valid and remain in the state, but their answers cannot all be reported. Those still current
    should be sent back to their producer.
    """
    missing_fields = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in REQUIRED_FIELDS)
    )
    incomplete_upserts = events.filter(
        (F.col("operation") == UPSERT) & (missing_fields != "")
    )
    current_events = latest_state.select("event_id", F.lit(True).alias("is_current"))
    return (
        incomplete_upserts.select(
            "event_id",
            "document_id",
            "source_file",
            missing_fields.alias("missing_fields"),
        )
        .join(current_events, "event_id", "left")
        .fillna({"is_current": False})
    )


def check_catalog_coverage(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report whether each observed answer is in the catalogue and its adverse flag matches the hard-coded rule."""
    answer_counts = (
        fact.filter("is_answered")
        .groupBy("question_code", F.lower("answer_value").alias("answer_value"))
        .agg(F.count("*").alias("response_count"))
    )
    coded_adverse = _is_coded_adverse()
    catalog_adverse = F.col("is_adverse_answer")
    finding = first_matching_rule(
        {
            "uncatalogued": catalog_adverse.isNull(),
            "disagrees": coded_adverse != catalog_adverse,
        },
        "ok",
    )
    return join_scale_answer(answer_counts, dimension, "is_adverse_answer").select(
        *answer_counts.columns,
        coded_adverse.alias("coded_adverse"),
        catalog_adverse.alias("catalog_adverse"),
        finding.alias("finding"),
    )


def summarise_question_usage(trend: DataFrame, questions: DataFrame) -> DataFrame:
    """Return a label and usage statistics for every question in the catalogue or the trend table.

    Use this to find unknown codes that need a catalogue entry, and entries that are no longer used.
    """
    period_key = F.when(F.isnotnull("survey_period"), period_sort_key())
    usage = trend.groupBy("question_code").agg(
        F.sum("eligible_submission_count").alias("submission_count"),
        F.sum("answered_response_count").alias("answered_response_count"),
        F.count_distinct("school_id").alias("school_count"),
        F.min(period_key).period.alias("first_period"),
        F.max(period_key).period.alias("last_period"),
    )
    label = F.coalesce("indicator_label", display_label("question_code")).alias(
        "question_label"
    )
    labelled_usage = usage.join(
        questions.select("question_code", "indicator_label"), "question_code", "full"
    )
    return labelled_usage.select(
        *usage.columns, label, F.isnotnull("indicator_label").alias("is_curated")
    ).fillna(0)


def _is_coded_adverse() -> Column:
    def matches_question_code(pattern: str) -> Column:
        question_code = F.col("question_code")
        return (
            question_code.startswith(pattern[:-1])
            if pattern.endswith("*")
            else question_code == pattern
        )

    answer = F.col("answer_value")
    return F.greatest(
        *(
            matches_question_code(pattern) & answer.isin(*adverse_answers)
            for pattern, adverse_answers in CODED_ADVERSE_ANSWERS.items()
        )
    )
