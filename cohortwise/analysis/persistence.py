"""Detect indicators that stay elevated across consecutive periods, a stronger signal than a single high rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.numbers import rate
from cohortwise.functions.periods import period_sort_key
from cohortwise.models.indicators import SIGNAL_PERCENT_THRESHOLDS

_SERIES_KEY = ("trust_id", "school_id", "question_code")


def find_elevated_streaks(indicators: DataFrame, min_periods: int = 3) -> DataFrame:
    """Return one row per streak of at least ``min_periods`` consecutive elevated results for a school and question.

    Periods with a suppressed or missing rate are skipped: they neither extend nor end a streak, and suppressed values
    are excluded from the totals. A streak ``is_ongoing`` if it includes the school's latest unsuppressed result.
    """
    adverse = "adverse_response_count"
    answered = "answered_response_count"
    is_elevated = (
        F.col(adverse) * 100 >= F.col(answered) * SIGNAL_PERCENT_THRESHOLDS["elevated"]
    )
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("period")
    return (
        indicators.filter(F.isnotnull("adverse_response_rate"))
        .withColumn("period", period_sort_key())
        .withColumn("breaks_so_far", F.count_if(~is_elevated).over(series_window))
        .withColumn("is_latest", F.isnull(F.lead("period").over(series_window)))
        .filter(is_elevated)
        .groupBy(*_SERIES_KEY, "breaks_so_far")
        .agg(
            F.min("period").period.alias("first_period"),
            F.max("period").period.alias("last_period"),
            F.count("*").alias("period_count"),
            F.sum(answered).alias(answered),
            F.sum(adverse).alias(adverse),
            rate(F.sum(adverse), F.sum(answered)).alias("pooled_rate"),
            F.bool_or("is_latest").alias("is_ongoing"),
        )
        .filter(F.col("period_count") >= min_periods)
        .drop("breaks_so_far")
    )
