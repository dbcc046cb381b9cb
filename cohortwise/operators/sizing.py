"""DataFrame size estimation for broadcast and repartitioning decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortwise.storage.scratch import staged

BROADCAST_LIMIT_SETTING = "spark.cohortwise.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 32 * 2**20
# Skip the size measurement job for files that would fit the broadcast limit even at this compression ratio.
MAX_COMPRESSION_RATIO = 4096
# Input bytes per core: below the first threshold a scan leaves most cores idle; at the second it uses all of them.
TINY_SHARE_BYTES = 2 * 2**20
FULL_SHARE_BYTES = 128 * 2**20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_large_scan(rows: DataFrame) -> bool:
    """Return whether the input is a simple file scan large enough that rescanning is cheaper than shuffling."""
    if rows.isStreaming:
        return False
    plan = rows._jdf.queryExecution().optimizedPlan()
    return _is_simple_scan(plan, ("Project", "Filter")) and not is_auto_broadcastable(
        rows
    )


def measure_decoded_bytes(rows: DataFrame) -> int:
    """Scan the data to approximate its in-memory size, which can be 100 times its size on disk."""
    column_sizes = [
        _variable_width_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in rows.schema
    ]
    return rows.agg(
        F.zeroifnull(F.sum(sum(column_sizes, F.lit(8 * (len(column_sizes) + 1)))))
    ).first()[0]


def _variable_width_bytes(value: Column, kind: DataType) -> Column:
    """Return the size of a value in bytes, excluding its fixed 8-byte slot."""
    if isinstance(kind, (StringType, BinaryType)):
        size = F.octet_length(value)
    elif isinstance(kind, StructType):
        size = sum(
            (
                8 + _variable_width_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(8),
        )
    elif isinstance(kind, ArrayType):
        element_sizes = F.transform(
            value, lambda element: 8 + _variable_width_bytes(element, kind.elementType)
        )
        size = F.aggregate(
            element_sizes, F.lit(16).cast("long"), lambda acc, x: acc + x
        )
    elif isinstance(kind, MapType):
        size = _variable_width_bytes(F.map_keys(value), ArrayType(kind.keyType))
        size += _variable_width_bytes(F.map_values(value), ArrayType(kind.valueType))
    else:
        size = F.lit(0)
    return F.coalesce(size.cast("long"), F.lit(0))


def as_lookup(rows: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """Prepare the smaller side of a join, broadcasting it if and only if its decoded size is within the limit.

    All but tiny inputs are measured, and are staged first if expensive to compute. Above the limit, the join
    shuffles two plain scans, a plan shape that lets adaptive query execution split skewed partitions.
    """
    return prepare_lookup(rows, limit_bytes)[0]


def prepare_lookup(
    rows: DataFrame, limit_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the lookup described in :func:`as_lookup` and whether it is broadcast."""
    limit_bytes = get_broadcast_limit(rows) if limit_bytes is None else limit_bytes
    plan = rows._jdf.queryExecution().optimizedPlan()
    estimate_within_limit = estimate_size_bytes(rows) <= limit_bytes
    if (
        estimate_within_limit
        and _estimate_source_bytes(plan) <= limit_bytes // MAX_COMPRESSION_RATIO
    ):
        return F.broadcast(rows), True
    if not _is_simple_scan(
        plan, ("Project", "Filter") if estimate_within_limit else ()
    ):
        rows = staged(rows)
    if estimate_size_bytes(rows) > limit_bytes:
        return rows, False
    if (
        estimate_size_bytes(rows) <= limit_bytes // MAX_COMPRESSION_RATIO
        or measure_decoded_bytes(rows) <= limit_bytes
    ):
        return F.broadcast(rows), True
    # Force a sort-merge join; otherwise Spark would auto-broadcast based on the compressed file size.
    return rows.hint("merge"), False


def get_broadcast_limit(rows: DataFrame) -> int:
    """Return the lookup broadcast limit, in decoded bytes, for the DataFrame's session."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES))
    )


def _estimate_source_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def _is_simple_scan(plan, allowed_nodes: tuple[str, ...]) -> bool:
    """Return whether the plan is a file scan with only ``allowed_nodes`` above it, making it cheap to recompute."""
    while plan.nodeName() in allowed_nodes:
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def repartition_small_input(
    rows: DataFrame, max_bytes_per_core: int = TINY_SHARE_BYTES, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive parsing.

    Larger inputs are returned unchanged, so the shuffle is bounded by cluster size rather than data volume.
    If high-cardinality columns are given in ``by``, all but tiny inputs are hash-partitioned on them, which avoids
    a sort, and only when the largest partition exceeds twice the average row count per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_size_bytes(rows) >= num_cores * max_bytes_per_core:
        return rows
    if not by or estimate_size_bytes(rows) < num_cores * TINY_SHARE_BYTES:
        return rows.repartition(num_cores)
    max_partition_rows, total_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return (
        rows.repartition(num_cores, *by)
        if total_rows and max_partition_rows * num_cores > 2 * total_rows
        else rows
    )
