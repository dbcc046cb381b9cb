"""Ranking and summary reports for analysts, built from the marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.dashboard.panels import PeriodRange, filter_by_values, filter_by_tenant
from cohortwise.functions.numbers import BASIS_POINTS, to_basis_points
from cohortwise.functions.periods import period_label, period_sort_key
from cohortwise.models.catalog import join_question_texts
from cohortwise.models.privacy import filter_complete_school_period
from cohortwise.models.responses import TREND_KEY
from cohortwise.operators.keyed import first_per_key
from cohortwise.operators.ordered import with_row_number


def get_latest_per_school(
    mart: DataFrame, code_col: str, periods: PeriodRange
) -> DataFrame:
    """Return the latest row in the period range per school and ``code_col`` value, even if it is suppressed."""
    return first_per_key(
        mart.filter(periods.includes()),
        ["trust_id", "school_id", code_col],
        [period_sort_key().desc()],
    )


def rank_latest_category_changes(
    categories: DataFrame, periods: PeriodRange
) -> DataFrame:
    """Rank schools within each trust and category by their latest period-over-period change."""
    latest = get_latest_per_school(categories, "category_code", periods)
    return _rank_within_group(
        latest,
        ["trust_id", "category_code"],
        [F.desc_nulls_last("period_change_pp"), "school_id"],
        names=["school_id", "survey_period"],
        figures=[
            "eligible_submission_count",
            "indicator_count",
            "is_suppressed",
            "adverse_question_response_rate",
            "period_change_pp",
            "trust_gap_pp",
        ],
    )


def rank_worsening_schools(
    indicators: DataFrame, question_code: str, period: str
) -> DataFrame:
    """Rank each trust's schools by the increase in one indicator for the given period."""
    return _rank_within_group(
        filter_by_values(indicators, question_code=question_code, survey_period=period),
        ["trust_id"],
        [F.desc_nulls_last("period_change_pp"), "school_id"],
        names=["school_id"],
        figures=[
            "indicator_label",
            "answered_response_count",
            "adverse_response_rate",
            "previous_adverse_response_rate",
            "period_change_pp",
            "movement_status",
            "coverage_status",
        ],
    )


def rank_benchmark_gaps(indicators: DataFrame, period: str) -> DataFrame:
    """Rank each trust's unsuppressed indicators for one period by their gap above the trust benchmark."""
    return _rank_within_group(
        filter_by_values(indicators, survey_period=period).filter(
            ~F.col("is_suppressed")
        ),
        ["trust_id"],
        [
            F.desc_nulls_last("trust_gap_pp"),
            F.desc_nulls_last("period_change_pp"),
            "school_id",
            "question_code",
        ],
        names=["school_id", "question_code"],
        figures=[
            "category_label",
            "indicator_label",
            "adverse_response_rate",
            "trust_adverse_response_rate",
            "trust_gap_pp",
            "period_change_pp",
            "answered_response_count",
        ],
    )


def explain_category(
    change_drivers: DataFrame,
    dimension: DataFrame,
    trust_id: str,
    school_id: str,
    category_code: str,
    period: str,
) -> DataFrame:
    """Break down a school's category change by question, with interpretation notes from the catalogue."""
    df = filter_by_values(
        filter_by_tenant(change_drivers, trust_id),
        school_id=school_id,
        category_code=category_code,
    )
    return join_question_texts(
        filter_by_values(df, survey_period=period),
        dimension,
        "category_label",
        "interpretation_note",
    ).select(
        "question_code",
        "driver_rank",
        "category_label",
        "indicator_label",
        "adverse_response_rate",
        "previous_adverse_response_rate",
        "indicator_change_pp",
        "category_change_pp",
        "category_change_contribution_pp",
        "interpretation_note",
    )


def find_rate_increases(trend: DataFrame) -> DataFrame:
    """Return unsuppressed trend rows whose rate rose from the previous period, ordering periods lexicographically."""
    series_window = Window.partitionBy(
        *(name for name in TREND_KEY if name != "survey_period")
    ).orderBy("survey_period")
    change_bps = to_basis_points("adverse_response_rate") - to_basis_points(
        "previous_rate"
    )
    lagged = filter_complete_school_period(trend).withColumn(
        "previous_rate", F.lag("adverse_response_rate").over(series_window)
    )
    return lagged.filter(change_bps > 0).select(
        *TREND_KEY,
        "answered_response_count",
        "previous_rate",
        "adverse_response_rate",
        (change_bps / BASIS_POINTS).alias("rate_change"),
    )


def compute_headline_metrics(indicators: DataFrame, periods: PeriodRange) -> DataFrame:
    """Compute headline metrics per trust and question from each school's latest result in the period range.

    The metrics are the counts of all schools, worsening schools and schools with inadequate coverage, the total
    answered responses, and the school with the largest gap above the trust benchmark.
    """
    gap = F.col("trust_gap_pp")
    largest_gap = F.min(
        F.when(gap.isNotNull(), F.struct((-gap).alias("order"), "school_id"))
    )
    return (
        get_latest_per_school(indicators, "question_code", periods)
        .groupBy("trust_id", "question_code")
        .agg(
            F.count("*").alias("school_count"),
            F.count_if(F.col("movement_status") == "worsening").alias(
                "worsening_school_count"
            ),
            F.count_if(F.col("coverage_status") != "adequate").alias(
                "coverage_warning_count"
            ),
            F.sum("answered_response_count").alias("answered_response_count"),
            F.max(gap).alias("largest_gap_pp"),
            largest_gap.school_id.alias("largest_gap_school_id"),
        )
    )


def build_chart_matrix(
    indicators: DataFrame, trust_id: str, schools: Sequence[str]
) -> DataFrame:
    """Pivot a trust's rates to one row per question and period, with a column per given school plus the benchmark."""
    rate_cols = [
        F.max(
            F.when(F.col("school_id") == school, F.col("adverse_response_rate"))
        ).alias(school)
        for school in schools
    ]
    period_window = Window.partitionBy("question_code").orderBy(period_sort_key())
    return (
        filter_by_tenant(indicators, trust_id)
        .groupBy("question_code", "survey_period")
        .agg(
            F.row_number().over(period_window).alias("sort_position"),
            period_label().alias("period_label"),
            *rate_cols,
            F.max("trust_adverse_response_rate").alias("trust_benchmark"),
        )
    )


def _rank_within_group(
    df: DataFrame,
    group: list[str],
    order_by: list,
    names: list[str],
    figures: list[str],
) -> DataFrame:
    ranked = with_row_number(df.select(*group, *names, *figures), group, order_by)
    return ranked.select(*group, *names, "sort_position", *figures)
