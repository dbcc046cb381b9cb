"""Serve a single dashboard request, pushing its filters down to the mart scans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwise.dashboard import panels
from cohortwise.dashboard.options import resolve_request
from cohortwise.dashboard.panels import PeriodRange
from cohortwise.errors import InvalidRequestError
from cohortwise.models.graph import (
    CATEGORIES,
    DISTRIBUTION,
    FRESHNESS,
    INDICATORS,
    TableProvider,
)


@dataclass(frozen=True)
class Selection:
    """Resolved dashboard filters. A ``school_id`` of None selects all schools in the trust."""

    trust_id: str
    category_code: str
    question_code: str
    periods: PeriodRange
    school_id: str | None = None


def select(marts: TableProvider, trust_id: str, **filters: str | None) -> Selection:
    """Validate a user's filters against the trust's available options and apply defaults for omitted filters.

    Supported filters are ``school_id``, ``category_code``, ``question_code``, ``period_from`` and ``period_to``.
    ``trust_id`` must come from the authenticated user, never from the request.
    """
    resolved = resolve_request(marts[INDICATORS], trust_id, **filters).first()
    if resolved.outcome != "ok":
        raise InvalidRequestError(resolved.outcome)
    periods = PeriodRange(resolved.period_from, resolved.period_to)
    return Selection(
        trust_id,
        resolved.category_code,
        resolved.question_code,
        periods,
        resolved.school_id,
    )


def read_panels(marts: TableProvider, selection: Selection) -> dict[str, DataFrame]:
    """Return the five panels for a selection. The distribution and drivers panels cover only its last period."""
    trust = selection.trust_id
    school = selection.school_id
    periods = selection.periods
    question = selection.question_code
    category = selection.category_code
    return {
        "trend": panels.build_indicator_trend_panel(
            marts[INDICATORS], trust, question, periods, school
        ),
        "categories": panels.build_category_trend_panel(
            marts[CATEGORIES], trust, category, periods, school
        ),
        "distribution": panels.build_answer_panel(
            marts[DISTRIBUTION], trust, question, periods.last, school
        ),
        "drivers": panels.build_driver_panel(
            marts, trust, category, periods.last, school
        ),
        "freshness": panels.build_freshness_panel(marts[FRESHNESS], trust),
    }
