from __future__ import annotations

import math

import numpy as np
import pytest

from cohortwise.llm.definitions import NEAREST_EMBEDDINGS_SQL
from cohortwise.llm.queries import nearest_embeddings
from cohortwise.llm.top_k import SortedListIndex, top_k_search
from tests.llm.corpus import run_reference_sql


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("dimensions, spread", [(1, 2), (3, 2), (3, 100), (40, 3)])
def test_sorted_list_index_matches_brute_force(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors, queries = (
        rng.integers(-spread, spread + 1, (size, dimensions)) for size in (500, 60)
    )
    top_indices, _ = SortedListIndex(vectors).best(queries, 6)
    assert (
        top_indices == np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :6]
    ).all()


def test_threshold_stops_search_early():
    rng = np.random.default_rng(1)
    index = SortedListIndex(rng.normal(size=(20_000, 3)))
    index.best(rng.normal(size=(50, 3)), 5)
    assert index.scores_computed < 0.25 * 50 * 20_000


def test_sharded_search_handles_duplicate_vectors_and_large_components(spark):
    rng = np.random.default_rng(2)
    vectors = {
        vec_id: [9, 9, 9, 9] if vec_id % 3 == 0 else rng.integers(-9, 10, 4).tolist()
        for vec_id in range(200)
    }
    vectors |= {200: [2**30 + 1, 3], 201: [2**30 + 1, 2], 205: [], 210: [0, 0, 0, 0]}
    df = spark.createDataFrame(
        list(vectors.items()), "vec_id long, embedding array<long>"
    )
    result_df = top_k_search(
        df, df.filter("vec_id % 5 = 0"), 4, shard_rows=30, block_queries=10
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 4
    )


def test_search_ignores_invalid_and_duplicate_rows(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [2.0, 2.0]),
        (None, [1.0, 1.0]),
        (50, None),
    ]
    rows += [
        (100, [1.0, None]),
        (150, [math.nan, 1.0]),
        (200, [1.0, -math.inf]),
        (250, [3e38, 1.0]),
    ]
    df = spark.createDataFrame(
        [(*row, "own") for row in rows],
        "vec_id long, embedding array<float>, score string",
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_embeddings(spark, str(tmp_path)).collect() == [(0, 1, 1, 127 * 256)]
    assert {
        row.vec_id for row in top_k_search(df, df, 9, exclude_self=False).collect()
    } == {0, 1, 250}
    assert (
        top_k_search(df.limit(0), df, 3).isEmpty()
        and top_k_search(df, df.limit(0), 3).isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(NEAREST_EMBEDDINGS_SQL, data_dir, "embeddings")
    assert (
        expected and sorted(nearest_embeddings(spark, data_dir).collect()) == expected
    )
