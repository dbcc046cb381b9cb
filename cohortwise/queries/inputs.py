"""Inputs and reporting parameters shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.times import instant
from cohortwise.models import changes
from cohortwise.models.graph import CURRENT, TREND, DerivedModels
from cohortwise.plans.build import full_refresh, resolve_dependencies
from cohortwise.plans.history import adopt_history
from cohortwise.sources.tables import read_table, table_path
from cohortwise.storage.store import Store

AS_OF = datetime(2025, 8, 1, tzinfo=UTC)
LATEST_PERIOD = "2025_summer"
CREDIT_PRICE = Decimal("2.50")
# Load-time cutoffs used to simulate previous builds.
FIRST_BUILD_TIME = datetime(2024, 9, 1, tzinfo=UTC)
LAST_BUILD_TIME = datetime(2025, 3, 15, tzinfo=UTC)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def catalog(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the question catalogue and the answer scales."""
    return read_tables(spark, data_dir, "indicator_catalog", "answer_scales")


def read_typed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history and parse it into typed columns, keeping invalid rows."""
    return changes.parse_deliveries(read_table(spark, data_dir, "raw_deliveries"))


def read_valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid typed deliveries, including duplicates."""
    return changes.get_valid_deliveries(read_typed_deliveries(spark, data_dir))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated events, keeping each event's first valid delivery and its envelope."""
    return changes.first_deliveries(read_valid_deliveries(spark, data_dir))


def derive_models(
    spark: SparkSession, data_dir: str, trust_id: str | None = None
) -> DerivedModels:
    """Derive all models as lazy views over the raw history, optionally filtering current submissions to one trust.

    A submission can move between trusts, so the filter must be applied after the latest versions are selected.
    """
    models = DerivedModels.from_history(
        read_table(spark, data_dir, "raw_deliveries"), *catalog(spark, data_dir)
    )
    if trust_id is not None:
        models[CURRENT] = models[CURRENT].filter(F.col("trust_id") == trust_id)
    return models


def derive_category_models(
    spark: SparkSession, data_dir: str, trust_id: str | None = None
) -> DerivedModels:
    """Like :func:`derive_models`, but materialise the two models that the category marts read more than once."""
    return derive_models(spark, data_dir, trust_id).staging(CURRENT, TREND)


def history_store(
    spark: SparkSession, data_dir: str, build: Iterable[str] = ()
) -> Store:
    """Create a store, seed its raw history from ``raw_deliveries``, and build the named models."""
    store = Store.scratch(spark)
    with store.run() as run:
        adopt_history(run, table_path(data_dir, "raw_deliveries"))
        if required_models := resolve_dependencies(build):
            full_refresh(run, *catalog(spark, data_dir), required_models)
    return store


def split_by_load_time(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split rows by ``loaded_at``: before the first cutoff, between consecutive cutoffs, and from the last onwards."""
    before_cutoffs = [
        F.lit(False),
        *(F.col("loaded_at") < instant(cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(before_cutoffs)
    ]
