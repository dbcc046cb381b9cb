"""Tests for reconciliations and reports, using small inputs with hand-calculated expected results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cohortwise.analysis.persistence import find_elevated_streaks
from cohortwise.dashboard.panels import largest_contributions
from cohortwise.dashboard.reports import (
    rank_benchmark_gaps,
    find_rate_increases,
    rank_worsening_schools,
)
from cohortwise.operations.loads import reconcile_file_loads
from cohortwise.operations.spend import allocate_credits_by_workload
from cohortwise.quality.reconcile import (
    reconcile_contributions,
    find_distribution_mismatches,
)
from tests.rows import collect_multiset, collect_by_key, day, create_df, table

DEFAULT_DIMENSIONS = {
    "trust_id": "north",
    "survey_period": "2025_spring",
    "category_code": "mood",
    "question_code": "feels_low",
}


def create_df_with_defaults(spark, rows, schema: str):
    df = create_df(spark, rows, f"school_id string, {schema}")
    defaults = DEFAULT_DIMENSIONS | {"is_suppressed": False}
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in df.columns
        }
    )


def create_indicators_df(spark, rows, schema: str):
    """Create an indicator mart DataFrame with the reports' pass-through columns set to null."""
    df = create_df_with_defaults(spark, rows, schema)
    label_columns = [
        "category_label",
        "indicator_label",
        "movement_status",
        "coverage_status",
    ]
    rate_columns = [
        f"{prefix}adverse_response_rate" for prefix in ("", "previous_", "trust_")
    ]
    return df.withColumns(
        dict.fromkeys(
            [*label_columns, *rate_columns, "answered_response_count"],
            F.lit(None).cast("string"),
        )
    )


def test_contributions_must_sum_to_category_change_within_tolerance(spark):
    second_contributions = {
        "at_limit": 0.26,
        "over": 0.27,
        "at_lower_limit": 0.14,
        "under": 0.13,
        "one_hidden": None,
    }
    rows = [
        (school, contribution, 0.3)
        for school, second in second_contributions.items()
        for contribution in (0.1, second)
    ]
    drivers = create_df_with_defaults(
        spark, rows, "category_change_contribution_pp double, category_change_pp double"
    )
    totals = reconcile_contributions(drivers)
    assert set(collect_multiset(totals.filter("is_violation"), "school_id")) == {
        ("over",),
        ("under",),
        ("one_hidden",),
    }


def test_response_rates_must_sum_to_one_within_tolerance(spark):
    second_answers = {
        "at_limit": (5, 0.501),
        "over": (5, 0.5011),
        "at_lower_limit": (5, 0.499),
        "short": (4, 0.5),
    }
    rows = [
        (school, *answer)
        for school, second in second_answers.items()
        for answer in ((5, 0.5), second)
    ]
    cohorts = create_df_with_defaults(
        spark,
        [(school, 10) for school in [*second_answers, "unpublished"]],
        "answered_response_count long",
    )
    mismatches = find_distribution_mismatches(
        cohorts,
        create_df_with_defaults(
            spark, rows, "response_count long, response_rate double"
        ),
    )
    expected = {
        "over": (False, True),
        "short": (True, False),
        "unpublished": (True, True),
    }
    assert (
        collect_by_key(mismatches, "school_id", "count_mismatch", "rate_mismatch")
        == expected
    )


def test_hourly_credits_are_allocated_by_query_count(spark):
    tags = ["build", "build", "build", "dashboard"]
    queries = table(
        spark,
        "query_history",
        [(n, "APP_WH", "SUCCESS", tag, day(0.01)) for n, tag in enumerate(tags)],
    )
    metering_rows = [
        ("APP_WH", day(0), Decimal(2)),
        ("APP_WH", day(0.5), Decimal("0.25")),
        ("OTHER_WH", day(0), Decimal(9)),
    ]
    allocations = allocate_credits_by_workload(
        table(spark, "warehouse_metering", metering_rows), queries
    )
    assert collect_by_key(allocations, "query_tag", "credits") == {
        "build": 1.5,
        "dashboard": 0.5,
        "(idle)": 0.25,
    }


def test_file_load_reconciliation_reports_each_finding_type(spark):
    loads = [
        ("ok", 0),
        ("loaded_twice", 0),
        ("loaded_twice", 1),
        ("unlogged", 0),
        ("disputed", 0),
    ]
    raw_df = table(
        spark,
        "raw_deliveries",
        [("{}", name, 1, day(offset), None) for name, offset in loads],
    )
    attempts = [
        ("ok", "FAILED", 0),
        ("ok", "SUCCEEDED", 1),
        ("disputed", "SUCCEEDED", 0),
        ("disputed", "FAILED", 1),
    ]
    runs = [
        (f"{name}{offset}", "b", name, status, 1, None, day(offset), None, None)
        for name, status, offset in attempts
    ]
    copy_history = [
        (name, "raw_deliveries", "Loaded", 1, 0, None, None, day(0))
        for name in ("ok", "disputed", "not_loaded")
    ]
    reconciled_df = reconcile_file_loads(
        raw_df,
        table(spark, "load_runs", runs),
        table(spark, "copy_history", copy_history),
    )
    findings = collect_by_key(reconciled_df, "source_file", "finding")
    assert len(findings) == 5 and all(
        name == finding for name, finding in findings.items()
    )


def test_contributions_rank_by_absolute_value_with_nulls_last(spark):
    df = create_df_with_defaults(
        spark,
        [("a", None), ("b", 1.0), ("d", -2.0), ("c", 2.0)],
        "category_change_contribution_pp double",
    )
    assert collect_by_key(
        largest_contributions(df, ["trust_id"], 3), "school_id", "sort_position"
    ) == {"c": 1, "d": 2, "b": 3}


def test_worsening_schools_rank_by_descending_change_with_nulls_last(spark):
    changes = {"a": None, "b": -3.0, "c": 2.5, "Z": 2.5, "d": 0.0}
    rows = [(school, "2025_spring", change) for school, change in changes.items()] + [
        ("e", "2024_spring", 9.0)
    ]
    indicators = create_indicators_df(
        spark, rows, "survey_period string, period_change_pp double"
    )
    ranked_df = rank_worsening_schools(indicators, "feels_low", "2025_spring")
    assert collect_by_key(ranked_df, "school_id", "sort_position") == {
        "Z": 1,
        "c": 2,
        "d": 3,
        "b": 4,
        "a": 5,
    }


def test_benchmark_gap_ranking_breaks_ties_by_change_and_excludes_suppressed_schools(
    spark,
):
    metrics = {
        "a": (None, 9.0),
        "b": (4.0, None),
        "c": (4.0, -1.0),
        "d": (-2.0, 5.0),
        "hidden": (None, None),
    }
    rows = [(school, *values, school == "hidden") for school, values in metrics.items()]
    indicators = create_indicators_df(
        spark,
        rows,
        "trust_gap_pp double, period_change_pp double, is_suppressed boolean",
    )
    assert collect_by_key(
        rank_benchmark_gaps(indicators, "2025_spring"), "school_id", "sort_position"
    ) == {"c": 1, "b": 2, "d": 3, "a": 4}


def test_rate_increase_requires_lower_rate_in_previous_period(spark):
    rates = {
        "2023_autumn": 0.1,
        "2023_spring": 0.3,
        "2023_summer": 0.3,
        "2024_autumn": None,
        "2024_spring": 0.9,
    }
    rows = [("a", None, period, rate, 10) for period, rate in rates.items()]
    metrics_schema = "survey_period string, adverse_response_rate double, answered_response_count long"
    increases = find_rate_increases(
        create_df_with_defaults(
            spark, rows, f"school_classification string, {metrics_schema}"
        )
    )
    assert collect_by_key(
        increases, "survey_period", "previous_rate", "rate_change"
    ) == {"2023_spring": (0.1, 0.2)}


def test_elevated_streaks_follow_season_order_and_skip_suppressed_periods(spark):
    adverse_counts = {
        "2023_winter": 2000,
        "2023_spring": None,
        "2023_summer": 3000,
        "2023_autumn": 1999,
    }
    adverse_counts |= {"2024_winter": 2500, "2024_spring": 2500, "2024_summer": None}
    rows = [
        ("a", period, 10_000, count, count and count / 10_000)
        for period, count in adverse_counts.items()
    ]
    metrics_schema = "answered_response_count long, adverse_response_count long, adverse_response_rate double"
    streaks = find_elevated_streaks(
        create_df_with_defaults(spark, rows, f"survey_period string, {metrics_schema}"),
        min_periods=2,
    )
    assert collect_by_key(
        streaks,
        "first_period",
        "last_period",
        "period_count",
        "pooled_rate",
        "is_ongoing",
    ) == {
        "2023_winter": ("2023_summer", 2, 0.25, False),
        "2024_winter": ("2024_spring", 2, 0.25, True),
    }
