"""Key conflict resolution that avoids shuffling or sorting rows with unique keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.compare import repeated_keys, union_by_name
from cohortwise.operators.sieve import with_bloom_filter_flag
from cohortwise.operators.sizing import is_large_scan
from cohortwise.storage.scratch import staged


def resolve_key_conflicts(
    df: DataFrame,
    key: Sequence[str],
    resolve: Callable[..., DataFrame],
    *other_dfs: DataFrame,
) -> DataFrame:
    """Compute ``resolve(df, *other_dfs)``, where ``resolve`` processes each key independently.

    ``resolve`` must preserve rows whose key is unique across all inputs, with null in any columns it adds. For
    large table scans, these rows are identified by shuffling only key hashes, and they bypass ``resolve``. A hash
    collision is harmless: it only passes an extra row to ``resolve``.
    """
    if not is_large_scan(df):
        return resolve(df, *other_dfs)
    other_dfs = tuple(map(staged, other_dfs))
    key_hash = F.xxhash64(*key).alias("_digest")
    all_hashes = union_by_name(
        input_df.select(key_hash) for input_df in (df, *other_dfs)
    )
    duplicate_hashes = staged(repeated_keys(all_hashes, ["_digest"]).select("_digest"))
    flagged = with_bloom_filter_flag(
        df.select("*", key_hash), duplicate_hashes, "_contested"
    )
    conflict_candidates, unique_rows = (
        flagged.filter(condition).select(*df.columns)
        for condition in ("_contested", "not _contested")
    )
    return union_by_name([resolve(conflict_candidates, *other_dfs), unique_rows])
