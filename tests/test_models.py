from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortwise.models import changes, graph
from cohortwise.models.graph import DerivedModels
from cohortwise.models.privacy import MIXED_CLASSIFICATIONS
from cohortwise.queries import models as model_queries
from tests.rows import (
    BAD,
    FINE,
    collect_multiset,
    collect_by_key,
    make_cohort_envelopes,
    create_deliveries_df,
    make_envelope,
    make_delete_envelope,
)


def test_parse_deliveries_reports_first_failed_validation(spark):
    expected = {
        "[]": "json",
        make_envelope(None, None, "two"): "event_id",
        make_envelope("e", None): "document_id",
        make_envelope("e", "d", head={"operation": "UPSERT"}): "operation",
        make_envelope("e", "d", 1.5): "source_version",
        make_envelope(
            "e", "d", head={"source_updated_at": "2025-02-30T00:00:00Z"}
        ): "source_updated_at",
        make_envelope("e", "d", head={"extracted_at": 5}): "extracted_at",
        make_envelope("e", "d", submitted_at=""): "submitted_at",
        make_envelope("e", "d", "7", head={"payload": [1], "unknown": {}}): None,
        make_envelope(12, "d", answers="not an object", submitted_at=None): None,
    }
    assert (
        collect_by_key(
            changes.parse_deliveries(create_deliveries_df(spark, expected)),
            "envelope",
            "reason",
        )
        == expected
    )


def test_selects_highest_version_regardless_of_arrival_order(spark, catalog):
    later_timestamp = {"source_updated_at": "2025-01-01T09:30:00-01:00"}
    first_batch = [
        make_envelope("e10", "numeric", "10"),
        make_delete_envelope("gone", "withdrawn", 2),
        make_envelope("a", "timed", head=later_timestamp),
        make_envelope("x", "tied"),
        make_envelope("once", "replayed"),
    ]
    second_batch = [
        make_envelope("e9", "numeric", 9),
        make_envelope("old", "withdrawn", 1),
        make_envelope("b", "timed"),
        make_envelope("y", "tied"),
        make_delete_envelope("once", "replayed", 5),
    ]
    models = DerivedModels.from_history(
        create_deliveries_df(spark, second_batch, 1).union(
            create_deliveries_df(spark, first_batch)
        ),
        *catalog,
    )
    expected_current = {"numeric": "e10", "timed": "a", "tied": "y", "replayed": "once"}
    assert collect_by_key(
        models[graph.LATEST], "document_id", "event_id"
    ) == expected_current | {"withdrawn": "gone"}
    assert (
        collect_by_key(models[graph.CURRENT], "document_id", "event_id")
        == expected_current
    )


def test_missing_and_unrecognised_answers_are_not_adverse(spark, catalog):
    expected_by_answer = {
        BAD.upper(): (BAD.upper(), True, True),
        f" {BAD}": (f" {BAD}", True, False),
        None: (None, False, None),
        "null": (None, False, None),
        "NULL": ("NULL", True, False),
        "": ("", True, False),
        3: ("3", True, False),
    }
    envelopes = [
        make_envelope(
            f"e{n}", repr(answer), answers={"feels_low": answer, "unknown": answer}
        )
        for n, answer in enumerate(expected_by_answer)
    ]
    fact_df = DerivedModels.from_history(
        create_deliveries_df(spark, envelopes), *catalog
    )[graph.FACT]
    columns = "document_id", "answer_value", "is_answered", "is_adverse_response"
    assert collect_by_key(fact_df.filter("question_code = 'feels_low'"), *columns) == {
        repr(answer): row for answer, row in expected_by_answer.items()
    }
    assert set(
        collect_multiset(
            fact_df.filter("question_code = 'unknown'"), "is_adverse_response"
        )
    ) == {(False,)}


@pytest.fixture(scope="module")
def marts(spark, catalog):
    """Build marts for a school with cohorts of 100 in two periods and 3 in the next, plus schools of 9 and 10."""
    envelopes = [
        *make_cohort_envelopes("spring", 100, adverse=11, survey_period="2024_spring"),
        *make_cohort_envelopes("autumn", 100, adverse=12, survey_period="2024_autumn"),
        *make_cohort_envelopes(
            "edge_spring",
            100,
            adverse=30,
            question="feels_on_edge",
            survey_period="2024_spring",
        ),
        *make_cohort_envelopes(
            "edge_autumn",
            100,
            adverse=20,
            question="feels_on_edge",
            survey_period="2024_autumn",
        ),
        *make_cohort_envelopes("winter", 3, adverse=3, survey_period="2025_winter"),
        *make_cohort_envelopes(
            "nine", 9, adverse=9, school_id="nine", survey_period="2024_autumn"
        ),
        *make_cohort_envelopes(
            "ten", 9, adverse=1, missing=2, school_id="ten", survey_period="2024_autumn"
        ),
        *make_cohort_envelopes(
            "upper",
            1,
            school_id="ten",
            school_classification="Upper",
            survey_period="2024_autumn",
        ),
        *make_cohort_envelopes(
            "nowhere", 20, adverse=20, school_id=None, survey_period="2024_autumn"
        ),
    ]
    models = DerivedModels.from_history(
        create_deliveries_df(spark, envelopes), *catalog
    ).staging(graph.CURRENT, graph.TREND)
    return models.staging(graph.INDICATORS, graph.CATEGORIES)


def test_cohorts_under_ten_are_suppressed_but_included_in_benchmark(marts):
    indicators_df = marts[graph.INDICATORS].filter(
        "survey_period = '2024_autumn' and question_code = 'feels_low'"
    )
    metric_columns = (
        "adverse_response_count",
        "adverse_response_rate",
        "trust_gap_pp",
        "coverage_status",
    )
    assert collect_by_key(
        indicators_df, "school_id", *metric_columns, "school_classification"
    ) == {
        "school_001": (12, 0.12, -6.8, "adequate", "Junior"),
        "nine": (None, None, None, "suppressed", "Junior"),
        "ten": (1, 0.125, -6.3, "limited", MIXED_CLASSIFICATIONS),
    }
    assert set(
        collect_multiset(
            indicators_df,
            "trust_adverse_response_count",
            "trust_answered_response_count",
        )
    ) == {(22, 117)}


def test_movement_status_uses_season_order_and_exact_thresholds(marts):
    indicators_df = marts[graph.INDICATORS].filter(
        "school_id = 'school_001' and question_code = 'feels_low'"
    )
    assert collect_by_key(
        indicators_df,
        "survey_period",
        "period_change_pp",
        "movement_status",
        "trust_adverse_response_rate",
    ) == {
        "2024_spring": (None, "no_comparison", 0.11),
        "2024_autumn": (1.0, "worsening", 0.188),
        "2025_winter": (None, "stable", None),
    }


def test_contributions_sum_to_category_change(marts):
    drivers_df = marts[graph.CHANGE_DRIVERS].filter(
        "school_id = 'school_001' and survey_period = '2024_autumn'"
    )
    contributions = collect_by_key(
        drivers_df,
        "question_code",
        "category_change_contribution_pp",
        "category_change_pp",
        "driver_rank",
    )
    assert contributions == {
        "feels_on_edge": (-5.0, -4.5, 1),
        "feels_low": (0.5, -4.5, 2),
    }


def test_distribution_and_signal_suppression_uses_total_cohort_size(marts):
    is_small_school = F.col("school_id") != "school_001"
    answers = collect_multiset(
        marts[graph.DISTRIBUTION].filter(is_small_school),
        "school_id",
        "answer_value",
        "response_rate",
    )
    assert set(answers) == {
        ("nine", BAD, None),
        ("ten", BAD, 0.125),
        ("ten", FINE, 0.875),
    }
    signals_df = marts[graph.SIGNALS].filter(is_small_school)
    levels = collect_multiset(
        signals_df, "school_id", "school_classification", "product_signal_level"
    )
    assert set(levels) == {
        ("nine", "Junior", None),
        ("ten", "Junior", "watch"),
        ("ten", "Upper", "lower"),
    }


def test_submission_is_counted_once_per_category(spark, catalog):
    all_answers = {"feels_low": BAD, "feels_on_edge": None, "meal_choice": "Weak"}
    submissions = [all_answers, {"feels_on_edge": FINE}, {"other": "x"}, {}]
    raw_df = create_deliveries_df(
        spark,
        [
            make_envelope(f"e{n}", f"d{n}", answers=answers)
            for n, answers in enumerate(submissions)
        ],
    )
    categories_df = DerivedModels.from_history(raw_df, *catalog)[graph.CATEGORIES]
    count_columns = (
        "eligible_submission_count",
        "indicator_count",
        "answered_question_response_count",
    )
    assert collect_by_key(categories_df, "category_code", *count_columns) == {
        "mood": (2, 2, 2),
        "meals": (1, 1, 1),
    }


def test_plan_parses_history_once_and_applies_window_group_limit_before_shuffles(
    spark, data_dir, capsys
):
    analysis_df = model_queries.indicator_analysis(spark, data_dir)
    analysis_df.collect()
    analysis_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("from_json(StructField(event_id")
        == executed_plan.count("parseJson(")
        == 1
    )
    assert executed_plan.count("FileScan parquet [envelope") == 1
    assert (
        sum(
            "WindowGroupLimit" in line and "Partial" in line
            for line in executed_plan.splitlines()
        )
        == 2
    )
    assert not any(
        node in executed_plan
        for node in ("CartesianProduct", "NestedLoop", "SinglePartition", "Python")
    )
