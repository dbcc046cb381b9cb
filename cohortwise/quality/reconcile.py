"""Reconciliation checks between marts, and between marts and direct aggregations of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import BASIS_POINTS, to_basis_points
from cohortwise.models.categories import CATEGORY_KEY
from cohortwise.models.indicators import (
    BENCHMARK_METRICS,
    BENCHMARK_KEY,
    suppress_small_benchmarks,
)
from cohortwise.models.privacy import COHORT_KEY, suppress_if_small
from cohortwise.models.responses import COUNT_COLUMNS, TREND_KEY, count_responses
from cohortwise.operators.compare import symmetric_difference

# Maximum accumulated rounding error, in basis points.
CONTRIBUTION_TOLERANCE = 6
DISTRIBUTION_TOLERANCE = 10


def reconcile_contributions(change_drivers: DataFrame) -> DataFrame:
    """Check that question contributions sum to each unsuppressed category change.

    The difference can exceed the rounding tolerance when only some of a category's questions are suppressed, or
    when a question's previous period differs from its category's.
    """
    contribution = F.col("category_change_contribution_pp")
    change = F.col("category_change_pp")
    total_bps = F.sum(to_basis_points(contribution / 100))
    exceeds_tolerance = (
        F.abs(total_bps - F.max(to_basis_points(change / 100))) > CONTRIBUTION_TOLERANCE
    )
    return (
        change_drivers.filter(~F.col("is_suppressed") & change.isNotNull())
        .groupBy(*CATEGORY_KEY)
        .agg(
            F.count("*").alias("driver_count"),
            F.count_if(contribution.isNull()).alias("null_driver_count"),
            (total_bps / 100).alias("driver_change_pp"),
            F.max(change).alias("category_change_pp"),
            exceeds_tolerance.eqNullSafe(True).alias("is_violation"),
        )
    )


def find_distribution_mismatches(
    cohorts: DataFrame, distribution: DataFrame
) -> DataFrame:
    """Return unsuppressed cohorts whose distribution does not sum to the answered count or to a rate of one.

    The usual cause is out-of-scale answers, which count in the denominator but have no distribution row.
    """
    distribution_totals = distribution.groupBy(*COHORT_KEY).agg(
        F.sum("response_count").alias("responses"),
        F.sum(to_basis_points("response_rate")).alias("points"),
    )
    answered_count = F.col("answered_response_count")
    response_count = F.zeroifnull("responses")
    rate_bps = F.zeroifnull("points")
    return (
        cohorts.filter(~F.col("is_suppressed") & (answered_count > 0))
        .join(distribution_totals, list(COHORT_KEY), "left")
        .select(
            *COHORT_KEY,
            answered_count.alias("fact_answered_count"),
            response_count.alias("distribution_count"),
            (rate_bps / BASIS_POINTS).alias("total_response_rate"),
            (response_count != answered_count).alias("count_mismatch"),
            (F.abs(rate_bps - BASIS_POINTS) > DISTRIBUTION_TOLERANCE).alias(
                "rate_mismatch"
            ),
        )
        .filter(F.col("count_mismatch") | F.col("rate_mismatch"))
    )


def find_benchmark_mismatches(fact: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the trust benchmarks that differ between the full fact table and the mart.

    The fact table is deliberately unfiltered, so the differences show the impact of submissions with no cohort and
    of uncatalogued questions. A benchmark with mismatched values appears once for each ``side``.
    """
    totals = count_responses(fact, BENCHMARK_KEY).withColumnsRenamed(
        {c: f"trust_{c}" for c in COUNT_COLUMNS}
    )
    return symmetric_difference(
        fact=suppress_small_benchmarks(totals),
        mart=indicators.select(*BENCHMARK_KEY, *BENCHMARK_METRICS),
    )


def find_signal_mismatches(fact: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the support-signal counts that differ between the full fact table and the mart."""
    compare_columns = (*TREND_KEY, "answered_response_count", "adverse_response_count")
    expected = (
        count_responses(fact, TREND_KEY)
        .withColumn(
            "cohort_size",
            F.sum("eligible_submission_count").over(Window.partitionBy(*COHORT_KEY)),
        )
        .withColumn(
            "adverse_response_count",
            suppress_if_small(F.col("adverse_response_count"), "cohort_size"),
        )
        .filter(F.col("answered_response_count") > 0)
    )
    return symmetric_difference(
        fact=expected.select(*compare_columns), mart=signals.select(*compare_columns)
    )
