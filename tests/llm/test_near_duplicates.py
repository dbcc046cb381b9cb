from __future__ import annotations

import random
from itertools import combinations

import pytest

from cohortwise.llm.chosen_path import (
    TreeConfig,
    find_candidate_cells,
    compute_signatures,
)
from cohortwise.llm.definitions import NEAR_DUPLICATE_DOCUMENTS_SQL
from cohortwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cohortwise.llm.queries import near_duplicate_documents
from cohortwise.llm.tables import stored
from tests.llm.corpus import (
    collect_by_id,
    run_reference_sql,
    create_documents_df,
    plain_words,
    generate_text,
)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def brute_force_components(texts: list[str]) -> list[int]:
    """Label connected components, linking texts whose word bigrams have a Jaccard similarity of at least 0.8."""
    bigram_sets = [set(zip(words, words[1:])) for words in map(plain_words, texts)]
    components = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(bigram_sets), 2):
        if components[left_id] != components[right_id] and 9 * len(
            left & right
        ) >= 4 * (len(left) + len(right)):
            low, high = sorted((components[left_id], components[right_id]))
            components = [
                low if component == high else component for component in components
            ]
    return components


@pytest.mark.parametrize("task_node, chunk_docs", [(2048, 1024), (24, 16)])
def test_dense_chained_and_borderline_clusters_match_brute_force(
    spark, task_node, chunk_docs
):
    dense_cluster = [
        apply_random_edits(generate_text(1, 100), 1, seed) for seed in range(150)
    ]
    outliers = [
        apply_random_edits(dense_cluster[seed], 5, 1000 + seed) for seed in range(20)
    ]
    borderline = [
        apply_random_edits(generate_text(2, 100), 3, 2000 + seed) for seed in range(90)
    ]
    chain = [
        " ".join(generate_text(3, 500).split()[start : start + 100])
        for start in range(0, 400, 10)
    ]
    shared_prefix_texts = [
        f"{generate_text(4, 60)} {generate_text(seed, 5 + seed % 30)}"
        for seed in range(100, 250)
    ]
    texts = [
        *dense_cluster,
        *outliers,
        *borderline,
        *chain,
        *shared_prefix_texts,
        *[dense_cluster[7]] * 100,
    ]
    random.Random(0).shuffle(texts)
    actual = collect_by_id(
        cluster_near_duplicates(
            create_documents_df(spark, texts),
            2,
            task_node=task_node,
            chunk_docs=chunk_docs,
        )
    )
    assert [
        actual[doc_id].component_id for doc_id in range(len(texts))
    ] == brute_force_components(texts)


def test_pairs_at_threshold_share_a_cell_despite_node_splits_and_skew_joins(at_scale):
    shared_prefix = " ".join(f"shared{i}" for i in range(50))
    words_by_pair = [[f"pair{pair}word{i}" for i in range(50)] for pair in range(1200)]
    texts = [
        f"{shared_prefix} {' '.join(part)}"
        for words in words_by_pair
        for part in (words[:40], words[10:])
    ]
    signatures = stored(
        compute_signatures(
            create_documents_df(at_scale, texts)
            .select("doc_id", "text")
            .repartition(8),
            1,
        )
    )
    cells = find_candidate_cells(
        signatures, TreeConfig.for_recall(0.8, 0.9999), task_node=1500
    )
    candidate_pairs = (
        cells.selectExpr("cell", "doc_id div 2 as pair")
        .groupBy("cell", "pair")
        .count()
        .filter("count = 2")
    )
    assert candidate_pairs.select("pair").distinct().count() == len(words_by_pair)


def test_higher_recall_requires_more_trees():
    assert (
        TreeConfig.for_recall(0.8, 0.9).trees < TreeConfig.for_recall(0.8, 0.9999).trees
    )
    assert (
        TreeConfig.for_recall(1.0, 0.9999).radius
        == 0
        < TreeConfig.for_recall(0.5, 0.99).radius
    )
    with pytest.raises(ValueError):
        TreeConfig.for_recall(0.8, 1.0)


def test_threshold_is_inclusive_and_edge_case_rows_get_expected_clusters(spark):
    long_text = generate_text(5, 400_000)
    rows = [
        (1, "a b c d e f g h i", 5, 1),
        (2, "A b\tc  d e f g H", 4, 1),
        (3, "a b c d e f g x", 4, 3),
        (4, "too short", 1, 4),
        (5, "TOO short ", 1, 4),
        (6, "too", 1, 6),
        (6, "too", 1, 6),
        (7, None, 0, 7),
        (8, "", 0, 8),
        (9, " ", 0, 9),
        (10, long_text, 399_996, 10),
        (11, apply_random_edits(long_text, 100, 1), 399_996, 10),
        (None, "too", 1, None),
    ]
    docs = create_documents_df(
        spark, [row[1] for row in rows], [row[0] for row in rows]
    )
    clusters = stored(cluster_near_duplicates(docs))
    expected = [
        (doc_id, num_shingles, component, doc_id == component)
        for doc_id, _, num_shingles, component in rows
    ]
    assert sorted(map(tuple, clusters.collect()), key=str) == sorted(expected, key=str)
    deduplicated = drop_near_duplicates(docs, clusters)
    assert deduplicated.columns == docs.columns
    assert [
        row.doc_id for row in deduplicated.select("doc_id").orderBy("doc_id").collect()
    ] == [None, 1, 3, 4, 6, 7, 8, 9, 10]


def test_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(NEAR_DUPLICATE_DOCUMENTS_SQL, data_dir, "documents")
    assert not all(is_kept for *_, is_kept in expected)
    assert sorted(near_duplicate_documents(spark, data_dir).collect()) == expected
