from __future__ import annotations

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortwise.analysis import forecast, mix, peers
from cohortwise.models.graph import INDICATORS
from cohortwise.queries import inputs
from tests.rows import collect_by_key, create_df

CELLS_SCHEMA = """trust_id string, school_id string, survey_period string, category_code string, question_code string,
    eligible_submission_count long, answered_response_count long, adverse_response_count long"""


def reference_raking_weights(submissions: pd.DataFrame, passes: int) -> pd.Series:
    """Compute per-submission raking weights with a naive pandas implementation."""
    weighted_pdf = submissions.fillna({"year_group": "(none)"}).assign(weight=1.0)
    for (trust_id, _), period_pdf in weighted_pdf.groupby(
        ["trust_id", "survey_period"]
    ):
        weight = period_pdf.weight
        for margin in ["school_id", "year_group"] * passes:
            trust_counts = weighted_pdf[margin][
                weighted_pdf.trust_id == trust_id
            ].value_counts()[period_pdf[margin].unique()]
            target = period_pdf[margin].map(
                trust_counts * len(period_pdf) / trust_counts.sum()
            )
            weight = (
                weight * target / weight.groupby(period_pdf[margin]).transform("sum")
            )
        weighted_pdf.loc[period_pdf.index, "weight"] = weight
    return weighted_pdf.weight


def test_join_based_raking_of_large_groups_matches_reference(spark):
    rng = random.Random(6)
    cell_columns = ["trust_id", "survey_period", "school_id", "year_group"]
    rows = [
        ("large", rng.choice("pq"), rng.choice("aabcd"), rng.choice(["5", "6", None]))
        for _ in range(200)
    ]
    rows += [
        ("small", rng.choice("pq"), "a", rng.choice(["5", "6"])) for _ in range(20)
    ]
    submissions_df = create_df(
        spark, rows, ", ".join(f"{name} string" for name in cell_columns)
    )
    weights = mix.compute_raking_weights(submissions_df, max_cells_per_task=4).collect()
    expected = dict(
        zip(
            rows,
            reference_raking_weights(
                pd.DataFrame(rows, columns=cell_columns), mix.RAKING_PASSES
            ),
            strict=True,
        )
    )
    assert {
        tuple(row[name] for name in cell_columns): row.weight for row in weights
    } == pytest.approx(expected)


def test_peer_groups_handle_few_or_no_schools(spark):
    schema = "trust_id string, school_id string, profile array<double>"
    identical_profiles_df = create_df(
        spark, [("t", "a", [0.25, 0.5]), ("t", "b", [0.25, 0.5])], schema
    )
    assert collect_by_key(
        peers.assign_peer_groups(identical_profiles_df),
        "school_id",
        "peer_group",
        "distance",
    ) == {"a": (1, 0.0), "b": (1, 0.0)}
    assert peers.assign_peer_groups(create_df(spark, [], schema)).isEmpty()


def test_forecast_beats_naive_baseline_without_leakage(spark, data_dir):
    indicators_df = inputs.derive_models(spark, data_dir).staging(INDICATORS)[
        INDICATORS
    ]
    key_columns = ["trust_id", "school_id", "question_code"]

    def run_forecast(mart_df):
        return (
            forecast.forecast_rates(mart_df, "2025_summer")
            .toPandas()
            .set_index(key_columns)
            .sort_index()
        )

    forecasts = run_forecast(indicators_df)
    mse = ((forecasts.adverse_response_rate - forecasts.predicted_rate) ** 2).mean()
    assert (
        mse
        <= 0.8
        * (
            (forecasts.adverse_response_rate - forecasts.previous_adverse_response_rate)
            ** 2
        ).mean()
    )
    assert len(forecasts) >= 200 and forecasts.predicted_rate.between(0, 1).all()
    np.testing.assert_allclose(
        forecasts.surprise_pp,
        100 * (forecasts.adverse_response_rate - forecasts.predicted_rate),
    )

    is_held_out = F.col("survey_period") == "2025_summer"
    metric_columns = (
        "adverse_response_count",
        "answered_response_count",
        "adverse_response_rate",
    )
    perturbed_df = indicators_df.withColumns(
        {
            name: F.col(name) * F.when(is_held_out, 2).otherwise(1)
            for name in metric_columns
        }
    )
    perturbed_forecasts = run_forecast(
        perturbed_df.where(~is_held_out | (F.col("question_code") != "feels_low"))
    )
    np.testing.assert_allclose(
        perturbed_forecasts.predicted_rate,
        forecasts.predicted_rate[perturbed_forecasts.index],
        atol=1e-12,
    )


def make_rows_with_totals(
    trust_id: str, eligible: np.ndarray, answered: np.ndarray, adverse: np.ndarray
) -> list[tuple]:
    """Build rows from school-by-question count matrices, including row, column and grand totals."""
    rows = []
    for school, question in product(
        [*range(len(eligible)), None], [*range(eligible.shape[1]), None]
    ):
        indexer = np.ix_(
            *(
                range(n) if index is None else [index]
                for index, n in zip((school, question), eligible.shape)
            )
        )
        labels = (None if index is None else str(index) for index in (school, question))
        counts = (
            eligible[indexer].max(axis=1).sum(),
            answered[indexer].sum(),
            adverse[indexer].sum(),
        )
        rows.append((trust_id, next(labels), "p", "c", next(labels), *map(int, counts)))
    return rows
