"""Model dependency graph: each model's transform, inputs and grain."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from cohortwise.models import (
    calendar,
    catalog,
    categories,
    changes,
    distribution,
    indicators,
    responses,
)
from cohortwise.models.privacy import COHORT_KEY
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Snapshot

RAW = "raw_deliveries"
VALID = "valid_deliveries"
EVENTS = "typed_changes"
LATEST = "latest_submissions"
CURRENT = "current_submissions"
DIMENSION = "indicator_answer_dim"
FACT = "response_fact"
TREND = "school_trend"
INDICATORS = "indicator_analysis"
CATEGORIES = "category_analysis"
CHANGE_DRIVERS = "change_drivers"
DISTRIBUTION = "response_distribution"
SIGNALS = "support_signals"
FRESHNESS = "data_freshness"

TRUST_SCOPED_TABLES = (
    TREND,
    INDICATORS,
    CATEGORIES,
    CHANGE_DRIVERS,
    DISTRIBUTION,
    SIGNALS,
)


class TableProvider(Protocol):
    """Interface for looking up a table by name, such as a store, :class:`DerivedModels` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Model:
    """A transform of the tables named in ``inputs`` that produces one row per ``key``."""

    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...]

    def derive(self, tables: TableProvider) -> DataFrame:
        return self.transform(*(tables[name] for name in self.inputs))


MODELS = {
    EVENTS: Model(changes.first_deliveries, (VALID,), ("event_id",)),
    LATEST: Model(changes.latest_versions, (EVENTS,), ("document_id",)),
    CURRENT: Model(changes.live_submissions, (LATEST,), ("document_id",)),
    DIMENSION: Model(
        catalog.answer_dimension,
        ("indicator_catalog", "answer_scales"),
        ("question_code", "answer_value"),
    ),
    FACT: Model(responses.clustered_fact, (CURRENT, DIMENSION), responses.FACT_KEY),
    TREND: Model(responses.school_trend, (FACT,), responses.TREND_KEY),
    INDICATORS: Model(indicators.indicator_analysis, (TREND, DIMENSION), COHORT_KEY),
    CATEGORIES: Model(
        categories.category_analysis,
        (CURRENT, TREND, DIMENSION),
        categories.CATEGORY_KEY,
    ),
    CHANGE_DRIVERS: Model(
        categories.change_drivers, (INDICATORS, CATEGORIES), COHORT_KEY
    ),
    DISTRIBUTION: Model(
        distribution.response_distribution,
        (FACT, DIMENSION),
        distribution.DISTRIBUTION_KEY,
    ),
    SIGNALS: Model(indicators.support_signals, (TREND, DIMENSION), responses.TREND_KEY),
    FRESHNESS: Model(calendar.data_freshness, (EVENTS,), ("trust_id",)),
}


class DerivedModels:
    """Provides the source tables, and derives every other model from them as a lazy view on first access."""

    def __init__(self, source_tables: Mapping[str, DataFrame] | Snapshot) -> None:
        self._given = source_tables
        self._resolved: dict[str, DataFrame] = {}

    @classmethod
    def from_history(
        cls, raw: DataFrame, questions: DataFrame, scales: DataFrame
    ) -> DerivedModels:
        valid = changes.get_valid_deliveries(changes.parse_deliveries(raw)).drop(
            "envelope"
        )
        return cls(
            {VALID: valid, "indicator_catalog": questions, "answer_scales": scales}
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._resolved:
            self._resolved[name] = (
                self._given[name] if name in self._given else MODELS[name].derive(self)
            )
        return self._resolved[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        self._resolved[name] = df

    def staging(self, *names: str) -> DerivedModels:
        """Materialise the named models so that downstream models reuse the results."""
        for name in names:
            self[name] = staged(self[name])
        return self
