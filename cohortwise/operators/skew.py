"""Data skew mitigation using range partitioning and salted joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.sizing import as_lookup, estimate_size_bytes, prepare_lookup

# One bucket per bit of a bigint, so a group's salts can be aggregated into a fixed-size bitmask.
NUM_SALT_BUCKETS = 64
SOURCE_BYTES_PER_RANGE = 32 * 2**20


def cluster_by_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Co-locate each small group in one partition and split large groups across as many as needed.

    Hash partitioning would put a large group in one partition, and salting would scatter the small groups. Range
    partitioning on ``group_cols`` and a unique ``id_col`` avoids both problems.
    """
    return df.repartitionByRange(*group_cols, id_col)


def repartition_by_source_ranges(
    df: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Range-partition by ``key``, balancing the distinct keys of a stored ``source`` across partitions.

    ``repartitionByRange`` would compute ``df`` twice, once just for sampling. Intended for aggregates of the
    source with few rows per key. Keys missing from the source go to the first partition.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(source) // SOURCE_BYTES_PER_RANGE,
    )
    key_ranges = (
        source.select(*key)
        .distinct()
        .repartitionByRange(num_partitions, *key)
        .withColumn("_range", F.spark_partition_id())
    )
    joined = null_safe_join(df, as_lookup(key_ranges), key, "left")
    return joined.repartitionById(num_partitions, F.zeroifnull("_range")).drop("_range")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join a much smaller lookup table without shuffling all rows of a hot key to one task.

    If the lookup is too large to broadcast, it is replicated once per salt bucket and ``df`` is salted on ``salt_by``.
    """
    lookup, is_broadcast = prepare_lookup(lookup)
    if is_broadcast:
        return df.join(lookup, list(key), "left")
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*key, "_salt"], "left").drop(
        "_salt"
    )


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    salt_by: str,
    details: DataFrame | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group-level aggregates to every row. The key must not be null.

    A window or a plain join with the totals would shuffle an entire group to one task. This join is salted on
    ``salt_by``, a column with high cardinality within large groups. Totals are replicated only for the salts
    present in each group, so the replicated rows never outnumber the input rows.

    If ``df`` is aggregated from ``details`` with the same key and ``salt_by`` columns, the totals are computed
    from ``details``, which avoids computing ``df`` twice.
    """
    salt = F.pmod(F.hash(salt_by), F.lit(NUM_SALT_BUCKETS))
    salted = df.withColumn("_salt", salt)
    source = salted if details is None else details.withColumn("_salt", salt)
    salt_mask = F.bit_or(F.expr("shiftleft(1L, _salt)"))
    replicated_totals = (
        source.groupBy(*key)
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            salt_mask.alias("_in_use"),
        )
        .withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        .filter(F.bit_get("_in_use", "_salt") == 1)
        # Already unique, but making that explicit lets the optimizer eliminate the join if no total is selected.
        .dropDuplicates([*key, "_salt"])
    )
    # Force a sort-merge join: the totals can have as many rows as the input, and highly compressed files could make
    # Spark underestimate their size and broadcast them.
    return salted.join(replicated_totals.hint("merge"), [*key, "_salt"], "left").select(
        *df.columns, *totals
    )
