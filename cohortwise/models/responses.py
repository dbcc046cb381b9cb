"""The response fact table and the unsuppressed counts from which most marts are built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numbers import rate
from cohortwise.models.changes import SUBMISSION_COLUMNS
from cohortwise.models.privacy import SCHOOL_PERIOD_KEY
from cohortwise.operators.sizing import as_lookup
from cohortwise.operators.skew import cluster_by_group

FACT_KEY = ("document_id", "question_code")
# Columns compared for change detection; a fact row's two flags are derived from them.
FACT_VALUE_COLUMNS = (*SUBMISSION_COLUMNS, "answer_value")
TREND_KEY = (
    "trust_id",
    "school_id",
    "school_classification",
    "survey_period",
    "question_code",
)
COUNT_COLUMNS = (
    "eligible_submission_count",
    "answered_response_count",
    "adverse_response_count",
)


def flatten_answers(submissions: DataFrame) -> DataFrame:
    """Explode answers to one row per submission and question. JSON null and the string ``null`` mean unanswered."""
    answers = F.explode("answers").alias("question_code", "answer_value")
    return submissions.select("document_id", *SUBMISSION_COLUMNS, answers).select(
        *FACT_KEY,
        *SUBMISSION_COLUMNS,
        F.nullif("answer_value", F.lit("null")).alias("answer_value"),
    )


def build_response_fact(submissions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Flatten live submissions and add the ``is_answered`` and ``is_adverse_response`` flags.

    The adverse flag is null for an unanswered catalogued question, and false for unknown questions and
    off-scale answers. A missing answer is never counted as adverse.
    """
    adverse_answer = F.when(F.col("is_adverse_answer"), F.lower("answer_value"))
    adverse_lookup = dimension.groupBy("question_code").agg(
        F.collect_set(adverse_answer).alias("adverse_answers")
    )
    is_adverse = F.isnotnull("adverse_answers") & F.array_contains(
        "adverse_answers", F.lower("answer_value")
    )
    return (
        flatten_answers(submissions)
        .join(as_lookup(adverse_lookup), "question_code", "left")
        .select(
            *FACT_KEY,
            *FACT_VALUE_COLUMNS,
            F.isnotnull("answer_value").alias("is_answered"),
            is_adverse.alias("is_adverse_response"),
        )
    )


def clustered_fact(submissions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the response fact table, clustered by school and period for downstream aggregation.

    When partitioned by id, a cohort has about one submission per task, so map-side aggregation is ineffective.
    Shuffling submissions before the explode is far cheaper than shuffling all their answer rows afterwards.
    """
    return build_response_fact(
        cluster_by_group(submissions, SCHOOL_PERIOD_KEY, "document_id"), dimension
    )


def count_responses(fact: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute additive eligible, answered and adverse counts by ``group_columns``, which must include the question.

    A submission has one fact row per question, so the row count equals the distinct submission count and the
    whole aggregation supports map-side combining.
    """
    return fact.groupBy(*group_columns).agg(
        F.count("*").alias("eligible_submission_count"),
        F.count_if("is_answered").alias("answered_response_count"),
        F.count_if("is_adverse_response").alias("adverse_response_count"),
    )


def build_trend_from_counts(counts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Add the missing count, the adverse rate and any extra columns to the additive counts."""
    missing_count = F.col("eligible_submission_count") - F.col(
        "answered_response_count"
    )
    return counts.select(
        *TREND_KEY,
        "eligible_submission_count",
        "answered_response_count",
        missing_count.alias("missing_response_count"),
        "adverse_response_count",
        rate("adverse_response_count", "answered_response_count").alias(
            "adverse_response_rate"
        ),
        *extra_columns,
    )


def school_trend(fact: DataFrame) -> DataFrame:
    """Compute unsuppressed counts and the adverse rate per school, classification, period and question."""
    return build_trend_from_counts(count_responses(fact, TREND_KEY))
