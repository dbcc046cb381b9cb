"""Category-level marts: aggregated question metrics and each question's contribution to a category's change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import (
    percentage_point_diff,
    rate,
    share_change_points,
)
from cohortwise.models.indicators import with_previous_period
from cohortwise.models.privacy import (
    COHORT_KEY,
    SCHOOL_PERIOD_KEY,
    common_classification,
    is_small_cohort,
    filter_complete_school_period,
    suppress_if_small,
    filter_reportable,
)
from cohortwise.operators.compare import union_by_name
from cohortwise.operators.skew import with_group_totals

CATEGORY_KEY = (*SCHOOL_PERIOD_KEY, "category_code")
TRUST_CATEGORY_KEY = ("trust_id", "survey_period", "category_code")

_ANSWERED = "answered_question_response_count"
_MISSING = "missing_question_response_count"
_ADVERSE = "adverse_question_response_count"
_RATE = "adverse_question_response_rate"


def category_analysis(
    submissions: DataFrame, trend: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Aggregate each category per school and period, and compare it with the previous period and the trust.

    Rates are computed over responses, so a pupil counts once per question. Suppression is based on pupil count:
    the cohort size is the number of submissions that include any question in the category.
    """
    cohorts = _aggregate_category_counts(submissions, trend, dimension).withColumns(
        {
            "is_suppressed": is_small_cohort(),
            _ADVERSE: suppress_if_small(F.col(_ADVERSE)),
            _RATE: suppress_if_small(rate(_ADVERSE, _ANSWERED)),
            "missing_question_response_rate": suppress_if_small(
                rate(_MISSING, F.col(_ANSWERED) + F.col(_MISSING))
            ),
        }
    )
    lag_columns = (_ADVERSE, _ANSWERED, _RATE)
    trust_adverse = suppress_if_small(F.col("trust_adverse"), "trust_size")
    trust_rate = rate(trust_adverse, "trust_answered")
    return with_previous_period(
        cohorts, ["trust_id", "school_id", "category_code"], lag_columns
    ).select(
        *CATEGORY_KEY,
        "category_label",
        "school_classification",
        "eligible_submission_count",
        "indicator_count",
        _ANSWERED,
        _MISSING,
        "is_suppressed",
        _ADVERSE,
        _RATE,
        "missing_question_response_rate",
        F.col("trust_answered").alias(f"trust_{_ANSWERED}"),
        trust_adverse.alias(f"trust_{_ADVERSE}"),
        trust_rate.alias(f"trust_{_RATE}"),
        *(f"previous_{name}" for name in lag_columns),
        percentage_point_diff(_RATE, f"previous_{_RATE}").alias("period_change_pp"),
        percentage_point_diff(_RATE, trust_rate).alias("trust_gap_pp"),
    )


def change_drivers(indicators: DataFrame, categories: DataFrame) -> DataFrame:
    """Attribute each category's period-over-period change to its questions, ranked by absolute contribution.

    A question's contribution is the change in its adverse answers as a share of all the category's answers, so
    the contributions sum to the category's change when nothing is suppressed.
    """
    category_totals = categories.select(
        *CATEGORY_KEY,
        _ANSWERED,
        f"previous_{_ANSWERED}",
        F.col("period_change_pp").alias("category_change_pp"),
    )
    contribution = share_change_points(
        "adverse_response_count",
        _ANSWERED,
        "previous_adverse_response_count",
        f"previous_{_ANSWERED}",
    )
    rank_window = Window.partitionBy(*CATEGORY_KEY).orderBy(
        F.abs("category_change_contribution_pp").desc_nulls_last(), "question_code"
    )
    return (
        indicators.join(category_totals.hint("merge"), list(CATEGORY_KEY))
        .select(
            *COHORT_KEY,
            "category_code",
            "school_classification",
            "indicator_label",
            "eligible_submission_count",
            "is_suppressed",
            "adverse_response_rate",
            "previous_adverse_response_rate",
            F.col("period_change_pp").alias("indicator_change_pp"),
            "category_change_pp",
            contribution.alias("category_change_contribution_pp"),
        )
        .withColumn("driver_rank", F.row_number().over(rank_window))
    )


def _aggregate_category_counts(
    submissions: DataFrame, trend: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Sum response counts per category and add trust totals, counting each submission once per category."""
    question_counts = filter_reportable(
        trend, dimension, "category_code", "category_label"
    )
    partial_counts = union_by_name(
        [_count_submissions_per_category(submissions, dimension), question_counts]
    ).filter(F.isnotnull("category_code"))
    trust_totals = {
        "trust_size": F.sum("submissions"),
        "trust_answered": F.sum("answered_response_count"),
        "trust_adverse": F.sum("adverse_response_count"),
    }
    cohorts = (
        partial_counts.repartition("trust_id", "school_id")
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.max("category_label").alias("category_label"),
            common_classification(),
            F.sum("submissions").alias("eligible_submission_count"),
            F.count_distinct("question_code").alias("indicator_count"),
            F.sum("answered_response_count").alias(_ANSWERED),
            F.sum("missing_response_count").alias(_MISSING),
            F.sum("adverse_response_count").alias(_ADVERSE),
        )
    )
    return with_group_totals(
        cohorts, TRUST_CATEGORY_KEY, "school_id", partial_counts, **trust_totals
    )


def _count_submissions_per_category(
    submissions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Count submissions by question set, then explode each set into its categories to avoid a distinct count of ids."""
    categories = dimension.groupBy("category_code").agg(
        F.collect_set("question_code").alias("questions")
    )
    catalogue = categories.select(
        F.collect_list(F.struct("category_code", "questions"))
    ).scalar()
    matching_categories = F.filter(
        "catalogue", lambda category: F.arrays_overlap(category.questions, "asked")
    )
    return (
        filter_complete_school_period(submissions)
        .groupBy(
            *SCHOOL_PERIOD_KEY,
            "school_classification",
            F.map_keys("answers").alias("asked"),
        )
        .agg(F.count("*").alias("submissions"))
        .withColumn("catalogue", catalogue)
        .withColumn("category_code", F.explode(matching_categories.category_code))
        .drop("asked", "catalogue")
    )
