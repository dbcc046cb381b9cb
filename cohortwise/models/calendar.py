"""Survey period dimension and per-trust data freshness models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.periods import (
    period_label,
    period_sort_key,
    period_year,
    season_rank,
)
from cohortwise.operators.ordered import with_row_number


def build_survey_periods(submissions: DataFrame) -> DataFrame:
    """Return the distinct periods of live submissions, with a chronological sort position and display label."""
    periods = (
        submissions.filter(F.isnotnull("survey_period"))
        .groupBy("survey_period")
        .agg(F.count("*").alias("submission_count"))
    )
    return with_row_number(periods, [], [period_sort_key()]).select(
        "survey_period",
        period_year("survey_period").alias("period_year"),
        season_rank("survey_period").alias("season_rank"),
        "sort_position",
        period_label().alias("period_label"),
        "submission_count",
    )


def data_freshness(events: DataFrame) -> DataFrame:
    """Return each trust's latest load and source update times. Events are deduplicated, so replays have no effect."""
    return (
        events.filter(F.isnotnull("trust_id"))
        .groupBy("trust_id")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.max("source_updated_at").alias("latest_source_updated_at"),
            F.count("*").alias("logical_event_count"),
        )
    )
