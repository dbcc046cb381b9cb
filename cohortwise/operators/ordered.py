"""Running aggregates and row numbers over groups of any size.

A window function processes an entire group in one task. These operators range-partition by key and sort order
instead, so a large group spans many partitions. Each partition computes a local window aggregate and merges it
with the prefix aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.operators.keyed import null_safe_join
from cohortwise.storage.scratch import checkpointed


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be combined with ``merge``."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def total(cls, value: Column) -> RunningAggregate:
        """Create a running sum, which is 0 for an empty window."""
        return cls(
            value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
        )

    @classmethod
    def least(cls, value: Column) -> RunningAggregate:
        return cls(value, F.min, F.least)

    @classmethod
    def greatest(cls, value: Column) -> RunningAggregate:
        return cls(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, excluding the current row. ``order`` must have no ties."""
    # Range boundaries are randomly sampled, so checkpoint to keep partition IDs stable across both reads.
    partitioned = checkpointed(
        df.repartitionByRange(*key, *order).withColumn("_slice", F.spark_partition_id())
    )
    preceding_partitions = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_slice", *key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    prefix_exprs = [
        spec.aggregate(spec.aggregate(spec.value))
        .over(preceding_partitions)
        .alias(name)
        for name, spec in aggregates.items()
    ]
    prefix_aggregates = (
        partitioned.groupBy("_slice", *key)
        .agg(
            F.struct(*prefix_exprs).alias("_carried"),
            F.count("_slice").over(preceding_partitions).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
        .drop("_earlier")
    )
    result_exprs = {
        name: spec.merge(
            F.col("_carried")[name], spec.aggregate(spec.value).over(preceding_rows)
        )
        for name, spec in aggregates.items()
    }
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined = null_safe_join(
        partitioned, F.broadcast(prefix_aggregates), ["_slice", *key], "left"
    )
    return joined.withColumns(result_exprs).drop("_slice", "_carried")


def with_row_number(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    output_col: str = "sort_position",
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``."""
    counted = with_running_aggregates(
        df, key, order, **{output_col: RunningAggregate.total(F.lit(1))}
    )
    return counted.withColumn(output_col, (F.col(output_col) + 1).cast("int"))
