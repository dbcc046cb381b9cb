"""Helpers for periods such as ``2025_summer``, which sort by year and season rather than lexicographically."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.numbers import parse_whole_number
from cohortwise.functions.text import capitalised

# Seasons in chronological order within a year.
SEASONS = ("winter", "spring", "summer", "autumn")


def period_year(period: Column | str) -> Column:
    """Parse the year before the first underscore. Return null if it is not an integer."""
    return parse_whole_number(_period_part(period, 1), "int")


def season_rank(period: Column | str) -> Column:
    """Return the season's rank from 1 to 4 (case-insensitive), or 5 for an unknown season."""
    position = F.array_position(F.lit(list(SEASONS)), F.lower(_period_part(period, 2)))
    return F.coalesce(F.nullifzero(position), F.lit(len(SEASONS) + 1)).cast("int")


def period_sort_key(period: Column | str = "survey_period") -> Column:
    """Build a key for sorting and comparing periods by year (missing years last), then season, then raw string."""
    return F.named_struct(
        F.lit("year"),
        F.coalesce(period_year(period).cast("bigint"), F.lit(2**63 - 1)),
        F.lit("season"),
        season_rank(period),
        F.lit("period"),
        period,
    )


def period_between(
    start: Column, end: Column, period: Column | str = "survey_period"
) -> Column:
    """Check whether the period is in the inclusive range, comparing by year and season."""
    return period_sort_key(period).between(period_sort_key(start), period_sort_key(end))


def period_label(period: Column | str = "survey_period") -> Column:
    """Format ``2025_summer`` as ``Summer 2025``. Return null if the period has no underscore."""
    label = F.concat(
        capitalised(_period_part(period, 2)), F.lit(" "), _period_part(period, 1)
    )
    return F.when(F.contains(period, F.lit("_")), label)


def _period_part(period: Column | str, position: int) -> Column:
    return F.split_part(period, F.lit("_"), F.lit(position))
