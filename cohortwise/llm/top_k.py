"""Exact top-k inner-product search with the threshold algorithm of Fagin, Lotem and Naor (2001).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. For each (shard, block) pair,
a task sorts the shard by every dimension and scans these lists, descending for positive query components and
ascending for negative ones. Every visited row is scored in full. The inner product with the values at the current
scan depth is an upper bound for all unseen rows, so a query terminates once its k-th score exceeds that threshold.
Spark then merges the per-shard results.

Early termination depends on the data: it is effective when a few dimensions dominate and rare with many independent
dimensions. The result is exact either way.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cohortwise.operators.keyed import top_n_per_key

# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 2**20
_MAX_EXACT_DOUBLE_INT = 2.0**53
_MAX_SQUARED_NORM = {"bigint": 9e18, "double": 1e300}


class SortedListIndex:
    """An index over a shard's vectors, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._rows = vectors
        self._ascending = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._ascending, axis=0).astype(
            np.float64
        )
        self.scores_computed = 0

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, highest score first. Ties go to the lower index."""
        num_rows = len(self._rows)
        k = min(k, len(self._rows))
        # Seeding with the first k rows gives every query a k-th result and resolves all-zero queries immediately.
        indices = np.tile(np.arange(k), (len(queries), 1))
        indices, scores = _merge_top_k(
            indices[:, :0], indices[:, :0], np.arange(k), queries @ self._rows[:k].T, k
        )
        seen = np.arange(num_rows) < k
        active = np.flatnonzero(queries.any(axis=1))
        prev_depth, depth = 0, 1
        while len(active) and not seen.all():
            scanned = np.zeros(num_rows, bool)
            scanned[
                self._ascending[::-1][
                    prev_depth:depth, (queries[active] > 0).any(axis=0)
                ]
            ] = True
            scanned[
                self._ascending[prev_depth:depth, (queries[active] < 0).any(axis=0)]
            ] = True
            new_indices = np.flatnonzero(scanned & ~seen)
            seen |= scanned
            new_scores = queries[active] @ self._rows[new_indices].T
            self.scores_computed += new_scores.size
            indices[active], scores[active] = _merge_top_k(
                indices[active], scores[active], new_indices, new_scores, k
            )
            # Keep scanning on equality: an unseen row matching the k-th score could still win the tie-break.
            active = active[
                scores[active, -1]
                <= self._thresholds(queries[active], min(depth, num_rows - 1))
            ]
            prev_depth, depth = depth, 2 * depth
        return indices, scores

    def _thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return score upper bounds for rows beyond ``depth`` in every list, with a margin for rounding error."""
        terms = queries * np.where(
            queries > 0, self._values[-1 - depth], self._values[depth]
        )
        return terms.sum(axis=1) + 1e-12 * np.abs(terms).sum(axis=1)


def _merge_top_k(
    indices: np.ndarray,
    scores: np.ndarray,
    new_indices: np.ndarray,
    new_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's current results and keep the top ``k``."""
    indices = np.hstack([indices, np.broadcast_to(new_indices, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    is_candidate = scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    query_indices = np.nonzero(is_candidate)[0]
    indices = indices[is_candidate]
    scores = scores[is_candidate]
    query_offsets = np.searchsorted(query_indices, np.arange(len(is_candidate)))
    top_positions = np.lexsort((indices, -scores, query_indices))[
        query_offsets[:, None] + np.arange(k)
    ]
    return indices[top_positions], scores[top_positions]


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact integers if both inputs
    are integral, and doubles otherwise. Ties go to the smaller ``vec_id``, and a query with fewer than ``k``
    candidates returns all of them. Shorter vectors are zero-padded. Rows are dropped if their id or vector is null,
    a component is null or non-finite, or their score could overflow. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    sql_type = "bigint" if is_integral else "double"
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_queries))

    def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("vec_id"),
            block,
            k + exclude_self,
            np.int64 if is_integral else np.float64,
        )

    shards = _partition_and_replicate(
        _clean_vectors(vectors, sql_type), "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    blocks = _partition_and_replicate(
        _clean_vectors(queries, sql_type), "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    candidates = shards.cogroup(blocks).applyInArrow(
        search_cogroup, f"query_id bigint, vec_id bigint, score {sql_type}"
    )
    if exclude_self:
        candidates = candidates.filter(F.col("vec_id") != F.col("query_id"))
    ranked = top_n_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame, sql_type: str) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{sql_type}>")
    )
    # The norm filter also drops null and NaN components: nulls propagate, and Spark orders NaN above every number.
    squared_norm = F.aggregate(
        F.col("embedding").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    valid_vectors = typed.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM[sql_type])
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row to a hash bucket and replicate it once per bucket on the other side of the cogroup."""
    bucket_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int").alias(bucket_col)
    )
    return df.select(
        "*",
        bucket_id,
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, dtype: type) -> pa.Table:
    k = min(k, len(shard))
    top_indices = np.zeros((len(block), k), np.intp)
    top_scores = np.zeros((len(block), k), dtype)
    if top_indices.size:
        matrix = _to_padded_matrix(
            pa.chunked_array([*shard["embedding"].chunks, *block["embedding"].chunks]),
            dtype,
        )
        # Matrix multiplication is much faster on doubles than on integers, and is still exact below 2**53.
        if (
            np.square(matrix, dtype=np.float64).sum(axis=1).max()
            < _MAX_EXACT_DOUBLE_INT
        ):
            matrix = matrix.astype(np.float64)
        index = SortedListIndex(matrix[: len(shard)])
        queries = matrix[len(shard) :]
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(shard))
        for batch_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(block), batch_size)
        ):
            top_indices[batch_slice], top_scores[batch_slice] = index.best(
                queries[batch_slice], k
            )
    query_ids = np.repeat(block["vec_id"].to_numpy(), k)
    vec_ids = shard["vec_id"].to_numpy()[top_indices.ravel()]
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": top_scores.ravel()}
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
