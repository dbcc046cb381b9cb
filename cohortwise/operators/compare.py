"""Change detection between two versions of a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.rules import first_matching_rule
from cohortwise.operators.sieve import filter_matching_keys, with_bloom_filter_flag
from cohortwise.operators.sizing import is_large_scan, is_auto_broadcastable

CHANGE_TYPE_COLUMN = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
# Bits in a bigint, excluding the lowest bit, which is reserved for all other values.
_BITMASK_WIDTH = 63


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def symmetric_difference(**named_dfs: DataFrame) -> DataFrame:
    """Return distinct rows found in only one of two named DataFrames, with its name in ``side``. Nulls compare equal.

    A single aggregation covers both directions; two set differences would read and shuffle each side twice.
    """
    (left_name, left), (right_name, right) = named_dfs.items()
    tagged = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(2))
    )
    side_mask = F.bit_or("_side")
    side = first_matching_rule({left_name: side_mask == 1, right_name: side_mask == 2})
    compared = tagged.groupBy(*left.columns).agg(side.alias("side"))
    return compared.filter(F.col("side").isNotNull()).select("side", *left.columns)


def diff_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes that turn ``old`` into ``new``. The key must be unique and non-null.

    Returns the key, ``change_type`` and each side's non-key columns in the structs ``old`` and ``new``. A row is
    an update only if one of ``compare_cols`` differs under null-safe comparison.
    """

    def nest_non_key_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *key, F.struct(*(c for c in df.columns if c not in key)).alias(struct_name)
        )

    old_values, new_values = (
        F.struct(*(f"{side}.{c}" for c in compare_cols)) for side in ("old", "new")
    )
    change_type = first_matching_rule(
        {
            INSERT: F.col("old").isNull(),
            DELETE: F.col("new").isNull(),
            UPDATE: ~old_values.eqNullSafe(new_values),
        }
    )
    joined = nest_non_key_columns(old, "old").join(
        nest_non_key_columns(new, "new"), list(key), "full"
    )
    return joined.withColumn(CHANGE_TYPE_COLUMN, change_type).filter(
        F.col(CHANGE_TYPE_COLUMN).isNotNull()
    )


def drop_superseded(
    df: DataFrame, changes: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Drop rows whose key has an update or delete with a higher ``sequence_col``. A null sequence counts as oldest.

    Inserts never supersede a row and are excluded from the join, so its smaller side grows only with updates and
    deletes. When that side is too large to broadcast, a Bloom filter lets unaffected rows bypass the shuffle.
    """
    revisions = changes.filter(F.col(CHANGE_TYPE_COLUMN) != INSERT)
    key_conditions = [
        F.col(f"row.{column}").eqNullSafe(F.col(f"revision.{column}")) for column in key
    ]
    is_older = F.zeroifnull(f"row.{sequence_col}") < F.col(f"revision.{sequence_col}")

    def anti_join_revisions(candidates: DataFrame) -> DataFrame:
        return candidates.alias("row").join(
            revisions.alias("revision"), [*key_conditions, is_older], "anti"
        )

    if is_auto_broadcastable(revisions.select(*key, sequence_col)):
        return anti_join_revisions(df)
    flagged = with_bloom_filter_flag(df, revisions.select(*key), "_may_be_revised")
    return (
        flagged.filter("not _may_be_revised")
        .union(anti_join_revisions(flagged.filter("_may_be_revised")))
        .drop("_may_be_revised")
    )


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their count in ``occurrences``. Nulls compare equal."""
    if len(key) > 1 and is_large_scan(df):
        df = _filter_groups_with_duplicates(df.select(*key), key[:-1], key[-1])
    elif dict(df.dtypes)[key[0]] == "string" and is_large_scan(df):
        # Pre-filter by hash: hashes are much smaller than string IDs, and duplicate IDs always have duplicate hashes.
        hashed = df.select(*key, F.xxhash64(*key).alias("_digest"))
        df = filter_matching_keys(
            hashed, repeated_keys(hashed, ["_digest"]), ["_digest"]
        )
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def _filter_groups_with_duplicates(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows of groups with duplicates in ``value_col``, shuffling about one row per group.

    Each of the most frequent values is assigned a bit in a bitmask. A group has a duplicate among them if and only
    if its row count exceeds the number of set bits. Less frequent values are counted individually.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(value_col)
        .count()
        .orderBy(F.desc("count"))
    )
    frequent_values = [row[0] for row in value_counts.take(_BITMASK_WIDTH)]
    if not frequent_values:
        return df
    indexed = df.withColumn(
        "_place",
        F.zeroifnull(F.array_position(F.lit(frequent_values), F.col(value_col))).cast(
            "int"
        ),
    )
    rare_value = F.when(F.col("_place") == 0, F.col(value_col)).alias("_rare")
    has_duplicates = F.count("*") > F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, _place)"))
    )
    return filter_matching_keys(
        df,
        indexed.groupBy(*group_cols, rare_value)
        .agg(has_duplicates.alias("_repeats"))
        .filter("_repeats"),
        group_cols,
    )
