"""Verify that incremental builds and a full refresh produce the same tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from cohortwise.errors import DataQualityError
from cohortwise.models.catalog import answer_dimension
from cohortwise.models.graph import FACT, LATEST, TREND
from cohortwise.operators.checksums import differing_parts
from cohortwise.operators.compare import union_by_name
from cohortwise.plans.build import full_refresh, resolve_dependencies
from cohortwise.plans.incremental import run_increment
from cohortwise.storage.scratch import checkpointed
from cohortwise.storage.store import Store

COMPARED_MODELS = (LATEST, FACT, TREND)


def verify_equivalence(
    store: Store,
    increments: Sequence[DataFrame],
    questions: DataFrame,
    scales: DataFrame,
) -> DataFrame:
    """Apply the increments, run a full refresh from the store's raw history, and raise if the results differ.

    Committed versions are immutable, so a snapshot preserves the incremental tables without copying them.
    """
    snapshots = []
    for increment_number, raw_df in enumerate(increments, 1):
        run_increment(
            store,
            raw_df,
            increment_number,
            answer_dimension(questions, scales),
            COMPARED_MODELS,
        )
        snapshots.append(store.snapshot())
    with store.run() as refresh_run:
        full_refresh(
            refresh_run, questions, scales, resolve_dependencies(COMPARED_MODELS)
        )

    def build_report(model: str) -> DataFrame:
        first_run_rows = snapshots[0][model].select(F.count("*")).scalar()
        comparison = compare_builds(snapshots[-1][model], refresh_run[model])
        return comparison.select(
            F.lit(model).alias("model"), first_run_rows.alias("first_run_rows"), "*"
        )

    reports = checkpointed(union_by_name(map(build_report, COMPARED_MODELS)))
    if mismatch := reports.filter(~F.col("is_equivalent")).first():
        raise DataQualityError(
            f"The incremental and the full build differ: {mismatch.asDict()}"
        )
    return reports


def compare_builds(incremental_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Return one row with each build's total and unmatched row counts, comparing all columns of the full build."""

    def to_comparable_column(name: str) -> Column:
        is_map = isinstance(full_df.schema[name].dataType, MapType)
        return (F.to_json(name) if is_map else F.col(name)).alias(name)

    columns = [to_comparable_column(name) for name in full_df.columns]
    builds = {"incremental": incremental_df, "full": full_df}
    mismatched_parts = differing_parts(
        **{side: df.select(*columns) for side, df in builds.items()}
    )
    tagged_df = union_by_name(
        df.withColumn(f"in_{side}", F.lit(True))
        for side, df in mismatched_parts.items()
    )
    occurrences = tagged_df.groupBy(*full_df.columns).agg(
        *(F.count(f"in_{side}").alias(f"in_{side}") for side in builds)
    )
    count_diff = F.col("in_incremental") - F.col("in_full")
    unmatched_counts = {
        "only_incremental_rows": F.greatest(count_diff, F.lit(0)),
        "only_full_rows": F.greatest(-count_diff, F.lit(0)),
    }
    summary = occurrences.agg(
        *(
            F.zeroifnull(F.sum(value)).alias(name)
            for name, value in unmatched_counts.items()
        )
    )
    row_counts = [
        df.select(F.count("*")).scalar().alias(f"{side}_rows")
        for side, df in builds.items()
    ]
    summary = summary.select(*row_counts, *unmatched_counts)
    return summary.withColumn(
        "is_equivalent", F.col("only_incremental_rows") + F.col("only_full_rows") == 0
    )
