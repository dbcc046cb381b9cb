"""Reporting filters and small-cohort suppression rules shared by the privacy-protected marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.models.catalog import join_question_texts

MIN_COHORT_SIZE = 10
MIXED_CLASSIFICATIONS = "Mixed source classifications"

SCHOOL_KEY = ("trust_id", "school_id")
SCHOOL_PERIOD_KEY = (*SCHOOL_KEY, "survey_period")
COHORT_KEY = (*SCHOOL_PERIOD_KEY, "question_code")


def tenant_folder(trust_id: Column) -> Column:
    """Build a folder name from the trust id, hex-encoded to avoid collisions on case-insensitive file systems."""
    return F.concat(F.lit("t"), F.hex(trust_id))


def filter_complete_school_period(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null trust, school and period."""
    return df.filter(
        F.isnotnull("trust_id")
        & F.isnotnull("school_id")
        & F.isnotnull("survey_period")
    )


def filter_reportable(
    df: DataFrame, dimension: DataFrame, *text_columns: str
) -> DataFrame:
    """Filter to catalogued questions with a non-null trust, school and period, and add the given text columns."""
    return join_question_texts(
        filter_complete_school_period(df), dimension, *text_columns
    )


def is_small_cohort(size_column: str = "eligible_submission_count") -> Column:
    """Check whether a cohort's submission count, answered or not, is below the suppression threshold."""
    return F.col(size_column) < MIN_COHORT_SIZE


def suppress_if_small(
    metric: Column, size_column: str = "eligible_submission_count"
) -> Column:
    """Return the metric, or null for a small cohort."""
    return F.when(~is_small_cohort(size_column), metric)


def common_classification() -> Column:
    """Aggregate to the group's only classification, or to a fixed label if it has none or several."""
    min_value = F.min("school_classification")
    max_value = F.max("school_classification")
    return (
        F.when(min_value == max_value, min_value)
        .otherwise(MIXED_CLASSIFICATIONS)
        .alias("school_classification")
    )
