"""Full refresh: rebuild every model from the raw history, validating each before its downstream models start."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import Future
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.errors import DataQualityError
from cohortwise.models import changes
from cohortwise.models.graph import (
    CURRENT,
    DIMENSION,
    EVENTS,
    LATEST,
    MODELS,
    RAW,
    TRUST_SCOPED_TABLES,
    VALID,
    Model,
)
from cohortwise.models.privacy import SCHOOL_KEY
from cohortwise.operators.compare import repeated_keys
from cohortwise.operators.concurrent import background_actions
from cohortwise.operators.sizing import is_large_scan
from cohortwise.operators.skew import repartition_by_source_ranges
from cohortwise.quality.invariants import ambiguous_answers
from cohortwise.quality.payloads import find_incomplete_upserts
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Run

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "invalid_deliveries"
INCOMPLETE_UPSERTS_TABLE = "incomplete_upserts"
MODEL_CONSUMER = "models"
BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ModelOutcome:
    """Build result for one model. Counts are ``None`` if the model was skipped."""

    model: str
    status: str
    row_count: int | None = None
    repeated_keys: int | None = None


class BuildFailed(DataQualityError):
    """A model has duplicate keys. When raised inside a run, the store's previous build is preserved."""

    def __init__(self, outcomes: list[ModelOutcome]) -> None:
        super().__init__(
            "Repeated keys in "
            + ", ".join(o.model for o in outcomes if o.status == FAILED)
        )
        self.outcomes = outcomes


def split_deliveries(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the envelopes once and return the valid and invalid deliveries.

    Filtering for invalid rows reads five narrow columns. Partitioning by validity would require sorting all the data.
    """
    envelope_if_invalid = F.when(F.isnotnull("reason"), F.col("envelope"))
    parsed_df = staged(
        changes.parse_deliveries(raw_df).withColumn("envelope", envelope_if_invalid)
    )
    return changes.get_valid_deliveries(parsed_df).drop(
        "envelope"
    ), changes.get_invalid_deliveries(parsed_df)


def store_model(run: Run, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a model's table. Tenant-facing marts are sorted by trust so reads can skip other trusts' files."""
    if name in TRUST_SCOPED_TABLES:
        is_large = LATEST in run and is_large_scan(run[LATEST])
        partitioned_df = (
            repartition_by_source_ranges(rows, run[LATEST], SCHOOL_KEY)
            if is_large
            else rows.repartitionByRange(*SCHOOL_KEY)
        )
        rows = partitioned_df.sortWithinPartitions(*SCHOOL_KEY)
    return run.replace(name, rows)


def write_dimension(run: Run, questions: DataFrame, scales: DataFrame) -> DataFrame:
    """Write the question-by-answer dimension, raising if a question has case-insensitive duplicate answers."""
    dimension = run.replace(DIMENSION, MODELS[DIMENSION].transform(questions, scales))
    if not ambiguous_answers(dimension).isEmpty():
        raise DataQualityError("A question has the same answer twice, ignoring case")
    return dimension


def resolve_dependencies(
    targets: Iterable[str], models: Mapping[str, Model] = MODELS
) -> dict[str, Model]:
    """Return the target models and their transitive dependencies, in dependency order."""
    required = set(targets)
    for name in reversed(list(models)):
        if name in required:
            required.update(models[name].inputs)
    return {name: model for name, model in models.items() if name in required}


def full_refresh(
    run: Run,
    questions: DataFrame,
    scales: DataFrame,
    models: Mapping[str, Model] = MODELS,
) -> list[ModelOutcome]:
    """Rebuild the models from the entire raw history. ``models`` must be in dependency order.

    Invalid deliveries and incomplete upserts are written to report tables without failing the build. Duplicate keys
    fail a model: downstream models are skipped, the others still run, and :class:`BuildFailed` lists all outcomes.
    """
    valid_df, invalid_df = split_deliveries(run[RAW])
    run.take_unread(RAW, MODEL_CONSUMER)
    for name in MODELS:
        run.forget(name)
    tables = {VALID: valid_df, "indicator_catalog": questions, "answer_scales": scales}
    futures: dict[str, Future[ModelOutcome]] = {}

    def are_built(names: Iterable[str]) -> bool:
        return all(
            futures[name].result().status == BUILT for name in names if name in models
        )

    def build_model(name: str, model: Model) -> ModelOutcome:
        if not are_built(model.inputs):
            return ModelOutcome(name, SKIPPED)
        df = model.derive(tables)
        # Live submissions are a simple filter on the latest state, so they are not worth materialising.
        tables[name] = df if name == CURRENT else store_model(run, name, df)
        return _check_grain(name, tables[name], model.key)

    with background_actions(run.spark) as submit:
        submit(run.replace, QUARANTINE_TABLE, invalid_df)
        for name, model in models.items():
            futures[name] = submit(build_model, name, model)
        if LATEST in models and are_built([LATEST]):
            run.replace(
                INCOMPLETE_UPSERTS_TABLE,
                find_incomplete_upserts(tables[EVENTS], tables[LATEST]),
            )

    outcomes = [future.result() for future in futures.values()]
    if any(outcome.status != BUILT for outcome in outcomes):
        raise BuildFailed(outcomes)
    return outcomes


def require_empty_quarantine(run: Run) -> None:
    """Fail the run if any delivery was quarantined. Use for feeds where partial results are unacceptable."""
    if invalid_row := run[QUARANTINE_TABLE].drop("envelope").first():
        location = (
            f"Line {invalid_row.source_file_row_number} of {invalid_row.source_file}"
        )
        raise DataQualityError(
            f"{location} fails the requirement {invalid_row.reason!r}"
        )


def build_outcome_report(
    spark: SparkSession, outcomes: Iterable[ModelOutcome]
) -> DataFrame:
    """Return the build outcomes as a DataFrame with one row per model."""
    schema = "model string, status string, row_count bigint, repeated_keys bigint"
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(outcome) for outcome in outcomes]), schema
    )


def _check_grain(
    name: str, rows: DataFrame, key_columns: tuple[str, ...]
) -> ModelOutcome:
    duplicate_count_df = repeated_keys(rows, key_columns).agg(
        F.count("*").alias("repeated")
    )
    row_count, duplicate_count = duplicate_count_df.select(
        rows.select(F.count("*")).scalar(), "repeated"
    ).first()
    log.info(
        "Built %s with %d rows and %d repeated keys", name, row_count, duplicate_count
    )
    return ModelOutcome(
        name, FAILED if duplicate_count else BUILT, row_count, duplicate_count
    )
