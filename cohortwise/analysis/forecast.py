"""Forecast cohort-level adverse rates to highlight unexpected results. Individual pupils are never scored.

A cohort's latest rate is mostly sampling noise. The forecast uses the question's rate across all schools as a
baseline and adds the school's historical excess over it: by question, by category, overall, and in the previous
period. The weights are fitted by ridge regression, predicting each historical period from the periods before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.periods import period_sort_key
from cohortwise.operators.sizing import as_lookup
from cohortwise.storage.scratch import checkpointed, staged

# Pseudo-count of answers at the baseline rate, which shrinks each excess towards zero.
SHRINKAGE_PRIOR_ANSWERS = 30
# Fallback coefficients when there is no training history. The ridge penalty also shrinks the fit towards them.
DEFAULT_COEFFICIENTS = {
    "question_excess": 0.4,
    "category_excess": 0.4,
    "school_excess": 0.2,
    "last_excess": 0.0,
}
RIDGE_PENALTY = 1.0


def forecast_rates(indicators: DataFrame, period: str) -> DataFrame:
    """Forecast ``period`` for cohorts with an unsuppressed rate in both that period and the previous one."""
    is_historical = period_sort_key() < period_sort_key(F.lit(period))
    is_forecast = (F.col("survey_period") == period) & F.isnotnull(
        "previous_adverse_response_rate"
    )
    cohorts = staged(
        indicators.filter(
            F.isnotnull("adverse_response_rate") & (is_historical | is_forecast)
        ).select(
            "trust_id",
            "school_id",
            "question_code",
            "category_code",
            period_sort_key().alias("period"),
            "previous_adverse_response_rate",
            "adverse_response_rate",
            # Features use only these two columns, so nulling them in the forecast period prevents target leakage.
            F.when(is_historical, F.col("adverse_response_count")).alias("adverse"),
            F.when(is_historical, F.col("answered_response_count")).alias("answered"),
        )
    )
    features = checkpointed(_with_features(cohorts))
    coefficients = _fit_coefficients(features.filter(F.isnotnull("answered")))

    estimate = sum(
        (F.col(name) * weight for name, weight in coefficients.items()),
        F.col("usual_rate"),
    )
    predicted = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    return features.filter(F.isnull("answered")).select(
        "trust_id",
        "school_id",
        "question_code",
        "previous_adverse_response_rate",
        "adverse_response_rate",
        predicted.alias("predicted_rate"),
        (100 * (F.col("adverse_response_rate") - predicted)).alias("surprise_pp"),
    )


def _with_features(cohorts: DataFrame) -> DataFrame:
    """Add the baseline rate and excess features. Each window is bounded by one school's questions and periods."""
    baseline_rates = cohorts.groupBy("question_code").agg(
        (F.sum("adverse") / F.sum("answered")).alias("usual_rate")
    )
    excess = F.col("excess")
    answered = F.col("answered")

    def historical_excess(*partition_cols: str) -> Column:
        # The default frame of an ordered window includes the current period's rows, so subtract them.
        cumulative_window = Window.partitionBy(
            "trust_id", "school_id", *partition_cols
        ).orderBy("period")
        period_window = cumulative_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        total_excess, total_answered = (
            F.zeroifnull(F.sum(value).over(cumulative_window))
            - F.zeroifnull(F.sum(value).over(period_window))
            for value in (excess, answered)
        )
        return total_excess / (total_answered + SHRINKAGE_PRIOR_ANSWERS)

    series_window = Window.partitionBy(
        "trust_id", "school_id", "question_code"
    ).orderBy("period")
    return (
        cohorts.join(as_lookup(baseline_rates), "question_code")
        .withColumn("excess", F.col("adverse") - answered * F.col("usual_rate"))
        .repartition("trust_id", "school_id")
        .withColumns(
            {
                "question_excess": historical_excess("question_code"),
                "category_excess": historical_excess("category_code"),
                "school_excess": historical_excess(),
                "last_excess": F.lag(
                    excess / (answered + SHRINKAGE_PRIOR_ANSWERS), default=0.0
                ).over(series_window),
            }
        )
    )


def _fit_coefficients(training_data: DataFrame) -> dict[str, float]:
    """Fit weighted ridge regression via the normal equations, computed in a single distributed aggregation."""
    names = list(DEFAULT_COEFFICIENTS)
    weight = F.col("answered") / (F.col("answered") + SHRINKAGE_PRIOR_ANSWERS)
    terms = [*map(F.col, names), F.col("excess") / F.col("answered")]
    sums = training_data.agg(
        *(
            F.zeroifnull(F.sum(weight * F.col(name) * term))
            for name in names
            for term in terms
        )
    )
    moments = np.array(sums.first(), dtype=float).reshape(len(names), len(terms))
    solution = np.linalg.solve(
        moments[:, :-1] + RIDGE_PENALTY * np.eye(len(names)),
        moments[:, -1] + RIDGE_PENALTY * np.array(list(DEFAULT_COEFFICIENTS.values())),
    )
    # Round off floating-point noise that depends on the order in which partitions are summed.
    return dict(zip(names, solution.round(6).tolist(), strict=True))
