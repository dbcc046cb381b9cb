"""Benchmarks adjusted for respondent mix.

A trust's rate can change simply because different schools or year groups responded. Raking reweights each
period to the trust's overall mix of both, so that any remaining change reflects the answers themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.models.catalog import join_question_texts
from cohortwise.models.privacy import filter_complete_school_period, suppress_if_small
from cohortwise.models.responses import count_responses, build_response_fact
from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.skew import with_group_totals
from cohortwise.storage.scratch import staged

RAKING_PASSES = 10
MAX_CELLS_PER_TASK = 200_000

_GROUP_KEY = ["trust_id", "survey_period"]
_MARGIN_COLUMNS = ["school_id", "year_group"]
_CELL_KEY = [*_GROUP_KEY, *_MARGIN_COLUMNS]


def compute_raking_weights(
    submissions: DataFrame,
    passes: int = RAKING_PASSES,
    max_cells_per_task: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Compute the per-submission ``weight`` for each cell (trust, period, school and year group).

    Submissions in a cell share one weight, so raking runs at cell level. A trust-period group with at most
    ``max_cells_per_task`` cells is raked in one partition without further shuffles; larger groups use joins.
    """
    cells = staged(
        filter_complete_school_period(submissions)
        .groupBy(*_CELL_KEY)
        .agg(F.count("*").alias("submissions"))
    )
    with_targets = with_group_totals(
        cells, _GROUP_KEY, "school_id", is_large=F.count("*") > max_cells_per_task
    )
    for margin in _MARGIN_COLUMNS:
        with_targets = null_safe_join(
            with_targets, _compute_margin_targets(cells, margin), [*_GROUP_KEY, margin]
        )
    with_targets = staged(
        with_targets.withColumn("mass", F.col("submissions").cast("double"))
    )

    raked = _rake_with_windows(with_targets.filter(~F.col("is_large")), passes)
    large_groups = with_targets.filter("is_large")
    if not large_groups.isEmpty():
        raked = raked.unionByName(_rake_with_joins(large_groups, passes))
    return raked.select(
        *_CELL_KEY, (F.col("mass") / F.col("submissions")).alias("weight")
    )


def compute_mix_adjusted_benchmark(
    submissions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute each trust's unweighted and reweighted adverse rates per period and catalogued question."""
    counts = count_responses(
        build_response_fact(filter_complete_school_period(submissions), dimension),
        [*_CELL_KEY, "question_code"],
    )
    adverse, answered, weight = map(
        F.col, ("adverse_response_count", "answered_response_count", "weight")
    )
    rates = (
        null_safe_join(counts, compute_raking_weights(submissions), _CELL_KEY)
        .groupBy(*_GROUP_KEY, "question_code")
        .agg(
            F.sum("eligible_submission_count").alias("eligible_submission_count"),
            F.try_divide(F.sum(adverse), F.sum(answered)).alias("plain_rate"),
            F.try_divide(F.sum(adverse * weight), F.sum(answered * weight)).alias(
                "adjusted_rate"
            ),
        )
    )
    suppression_exprs = {
        name: suppress_if_small(F.col(name)) for name in ("plain_rate", "adjusted_rate")
    }
    return (
        join_question_texts(rates, dimension)
        .select(*rates.columns)
        .withColumns(suppression_exprs)
    )


def _compute_margin_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Allocate each period's submissions to its observed margin values in proportion to their all-period totals."""
    period_counts = cells.groupBy(*_GROUP_KEY, margin).agg(
        F.sum("submissions").alias("present")
    )
    with_totals = period_counts.withColumn(
        "usual", F.sum("present").over(Window.partitionBy("trust_id", margin))
    )
    with_scale = with_group_totals(
        with_totals, _GROUP_KEY, margin, scale=F.sum("present") / F.sum("usual")
    )
    return with_scale.select(
        *_GROUP_KEY, margin, (F.col("usual") * F.col("scale")).alias(f"{margin}_target")
    )


def _rake_with_windows(cells: DataFrame, passes: int) -> DataFrame:
    """Rake with window functions. One shuffle co-locates each group, so all its windows run in the same task."""
    cells = cells.repartition(*_GROUP_KEY)
    for margin in _MARGIN_COLUMNS * passes:
        cells = _scale_to_target(
            cells, margin, F.sum("mass").over(Window.partitionBy(*_GROUP_KEY, margin))
        )
    return cells


def _rake_with_joins(cells: DataFrame, passes: int) -> DataFrame:
    """Rake with aggregations and joins, materialising each step so the query plan does not keep doubling."""
    for margin in _MARGIN_COLUMNS * passes:
        # Wrap the join key in an array so that null year groups match.
        keyed = cells.withColumn("value", F.array(margin))
        with_total = with_group_totals(
            keyed, [*_GROUP_KEY, "value"], "school_id", total=F.sum("mass")
        )
        cells = staged(
            _scale_to_target(with_total, margin, F.col("total")).drop("value", "total")
        )
    return cells


def _scale_to_target(cells: DataFrame, margin: str, total: Column) -> DataFrame:
    """Scale each cell's ``mass`` (the sum of its submission weights) so the margin total matches its target."""
    return cells.withColumn("mass", F.col("mass") * F.col(f"{margin}_target") / total)
