"""Distribution of each cohort's responses across the question's answer scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import rate
from cohortwise.models.catalog import join_scale_answer
from cohortwise.models.privacy import (
    COHORT_KEY,
    common_classification,
    is_small_cohort,
    filter_complete_school_period,
    suppress_if_small,
)

DISTRIBUTION_KEY = (*COHORT_KEY, "answer_value")


def response_distribution(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count responses per cohort and case variant of each scale answer, with small-cohort suppression.

    Off-scale answers get no output row but count in the denominator. They are grouped with the unanswered rows
    before the first aggregation, so free text cannot inflate the shuffle or a cohort's window partition.
    """
    scale_answer = F.when(
        F.isnotnull("answer_display_order"), F.col("answer_value")
    ).alias("answer_value")
    answer_counts = (
        join_scale_answer(
            filter_complete_school_period(fact), dimension, "answer_display_order"
        )
        .groupBy(*COHORT_KEY, scale_answer, "school_classification")
        .agg(F.count("*").alias("asked"), F.count_if("is_answered").alias("answered"))
        .repartition(*COHORT_KEY)
        .groupBy(*DISTRIBUTION_KEY)
        .agg(
            common_classification(),
            F.sum("asked").alias("asked"),
            F.sum("answered").alias("answered"),
        )
    )
    cohort_window = Window.partitionBy(*COHORT_KEY)
    with_totals = answer_counts.select(
        "*",
        F.sum("asked").over(cohort_window).alias("eligible_submission_count"),
        F.sum("answered").over(cohort_window).alias("answered_response_count"),
    )
    on_scale_counts = with_totals.filter(F.isnotnull("answer_value"))
    return join_scale_answer(
        on_scale_counts, dimension, "category_code", "answer_display_order"
    ).select(
        *DISTRIBUTION_KEY,
        "school_classification",
        "category_code",
        "answer_display_order",
        "eligible_submission_count",
        is_small_cohort().alias("is_suppressed"),
        suppress_if_small(F.col("answered")).alias("response_count"),
        "answered_response_count",
        suppress_if_small(rate("answered", "answered_response_count")).alias(
            "response_rate"
        ),
    )
