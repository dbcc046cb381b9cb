"""Question-level marts: cohort metrics with suppression, trust benchmarks, comparisons and support signals.

All are derived from the school trend, so the fact table is aggregated once however many marts are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import percentage_point_diff, rate
from cohortwise.functions.periods import period_sort_key
from cohortwise.functions.rules import first_matching_rule
from cohortwise.models.catalog import QUESTION_TEXT_COLUMNS, join_question_texts
from cohortwise.models.privacy import (
    COHORT_KEY,
    common_classification,
    is_small_cohort,
    filter_complete_school_period,
    suppress_if_small,
    filter_reportable,
)
from cohortwise.models.responses import COUNT_COLUMNS, TREND_KEY
from cohortwise.operators.skew import with_group_totals

BENCHMARK_KEY = ("trust_id", "survey_period", "question_code")
TRUST_COUNT_COLUMNS = {f"trust_{count}": count for count in COUNT_COLUMNS}
BENCHMARK_METRICS = (*TRUST_COUNT_COLUMNS, "trust_adverse_response_rate")

# Reporting thresholds: the missing rate at which coverage is limited, the minimum change in percentage points that
# counts as movement, and the adverse rates in percent that trigger each support signal level.
LIMITED_COVERAGE_THRESHOLD = 0.20
MOVEMENT_THRESHOLD_POINTS = 1.0
SIGNAL_PERCENT_THRESHOLDS = {"elevated": 20, "watch": 10}


def build_protected_cohorts(trend: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build one row per school, period and catalogued question, with small-cohort suppression.

    A small cohort keeps its size, but its adverse count and both rates are null. ``coverage_status`` is
    ``suppressed`` for these cohorts, ``limited`` when the missing rate is high, and ``adequate`` otherwise.
    """
    cohorts = _suppress_small_cohorts(aggregate_cohort_counts(trend))
    return join_question_texts(cohorts, dimension).select(*cohorts.columns)


def build_trust_benchmark(trend: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each trust's pooled adverse rate per period and catalogued question.

    Counts are summed before dividing, so the rate is weighted by responses rather than by schools. Schools whose
    own metrics are suppressed are included.
    """
    totals = [
        F.sum(count_column).alias(name)
        for name, count_column in TRUST_COUNT_COLUMNS.items()
    ]
    trust_counts = (
        filter_complete_school_period(trend)
        .groupBy(*BENCHMARK_KEY)
        .agg(F.count_distinct("school_id").alias("school_count"), *totals)
    )
    benchmarks = suppress_small_benchmarks(trust_counts)
    return join_question_texts(benchmarks, dimension).select(*benchmarks.columns)


def indicator_analysis(trend: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compare each cohort with the school's previous period and with its trust benchmark.

    Changes and gaps are percentage-point differences computed after rounding and suppression, so they cannot leak
    suppressed values. The previous period is the latest earlier one in which the school was asked the question.
    """
    totals = {
        name: F.sum(count_column) for name, count_column in TRUST_COUNT_COLUMNS.items()
    }
    with_trust_totals = with_group_totals(
        filter_reportable(trend, dimension), BENCHMARK_KEY, "school_id", **totals
    )
    # A school has few trend rows regardless of pupil count, so the aggregation and window can share one shuffle.
    cohorts = _suppress_small_cohorts(
        aggregate_cohort_counts(
            with_trust_totals.repartition("trust_id", "school_id"), *totals
        ),
        *totals,
    )
    lag_columns = (
        "adverse_response_count",
        "answered_response_count",
        "adverse_response_rate",
    )
    df = with_previous_period(
        suppress_small_benchmarks(cohorts),
        ["trust_id", "school_id", "question_code"],
        lag_columns,
    )

    change_pp = percentage_point_diff(
        "adverse_response_rate", "previous_adverse_response_rate"
    )
    movement_rules = {
        "no_comparison": F.isnull("previous_adverse_response_rate"),
        "worsening": change_pp >= MOVEMENT_THRESHOLD_POINTS,
        "improving": change_pp <= -MOVEMENT_THRESHOLD_POINTS,
    }
    return join_question_texts(df, dimension, *QUESTION_TEXT_COLUMNS).select(
        *(name for name in cohorts.columns if name not in TRUST_COUNT_COLUMNS),
        *QUESTION_TEXT_COLUMNS,
        *BENCHMARK_METRICS,
        *(f"previous_{name}" for name in lag_columns),
        change_pp.alias("period_change_pp"),
        percentage_point_diff(
            "adverse_response_rate", "trust_adverse_response_rate"
        ).alias("trust_gap_pp"),
        first_matching_rule(movement_rules, otherwise="stable").alias(
            "movement_status"
        ),
    )


def support_signals(trend: DataFrame, dimension: DataFrame) -> DataFrame:
    """Map each classification's adverse rate to a signal level. Suppression uses the school's total cohort size."""
    adverse = F.col("adverse_response_count")
    answered = F.col("answered_response_count")
    level_rules = {
        level: adverse * 100 >= answered * percent
        for level, percent in SIGNAL_PERCENT_THRESHOLDS.items()
    }
    return (
        filter_reportable(trend, dimension, "category_code")
        .withColumn(
            "cohort_size",
            F.sum("eligible_submission_count").over(Window.partitionBy(*COHORT_KEY)),
        )
        .filter(answered > 0)
        .select(
            *TREND_KEY,
            F.col("category_code").alias("support_signal_category"),
            answered,
            is_small_cohort("cohort_size").alias("is_suppressed"),
            suppress_if_small(adverse, "cohort_size").alias("adverse_response_count"),
            suppress_if_small(F.col("adverse_response_rate"), "cohort_size").alias(
                "adverse_response_rate"
            ),
            suppress_if_small(
                first_matching_rule(level_rules, "lower"), "cohort_size"
            ).alias("product_signal_level"),
        )
    )


def aggregate_cohort_counts(trend: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Sum unsuppressed counts per cohort, excluding rows with a null trust, school or period.

    ``passthrough_columns`` are kept in the output and must be constant within each cohort.
    """
    totals = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    passthrough_aggs = [F.max(name).alias(name) for name in passthrough_columns]
    return (
        filter_complete_school_period(trend)
        .groupBy(*COHORT_KEY)
        .agg(common_classification(), *totals, *passthrough_aggs)
    )


def with_previous_period(
    df: DataFrame, partition_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add ``previous_<metric>`` from the latest earlier period. Each partition must have one row per period."""
    period_window = Window.partitionBy(*partition_columns).orderBy("_period_order")
    lagged_metrics = {
        f"previous_{name}": F.lag(name).over(period_window) for name in metrics
    }
    return (
        df.withColumn("_period_order", period_sort_key())
        .withColumns(lagged_metrics)
        .drop("_period_order")
    )


def _suppress_small_cohorts(counts: DataFrame, *passthrough_columns: str) -> DataFrame:
    eligible, answered, adverse = map(F.col, COUNT_COLUMNS)
    missing_rate = rate(eligible - answered, eligible)
    coverage_rules = {
        "suppressed": is_small_cohort(),
        "limited": missing_rate >= LIMITED_COVERAGE_THRESHOLD,
    }
    return counts.select(
        *COHORT_KEY,
        "school_classification",
        eligible,
        answered,
        (eligible - answered).alias("missing_response_count"),
        is_small_cohort().alias("is_suppressed"),
        suppress_if_small(adverse).alias("adverse_response_count"),
        suppress_if_small(rate(adverse, answered)).alias("adverse_response_rate"),
        suppress_if_small(missing_rate).alias("missing_response_rate"),
        first_matching_rule(coverage_rules, otherwise="adequate").alias(
            "coverage_status"
        ),
        *passthrough_columns,
    )


def suppress_small_benchmarks(totals: DataFrame) -> DataFrame:
    """Add the trust's adverse rate, suppressing both it and the adverse count if the trust-wide cohort is small."""
    adverse = suppress_if_small(
        F.col("trust_adverse_response_count"), "trust_eligible_submission_count"
    )
    return totals.withColumns(
        {
            "trust_adverse_response_count": adverse,
            "trust_adverse_response_rate": rate(
                adverse, "trust_answered_response_count"
            ),
        }
    )
