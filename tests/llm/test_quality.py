from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortwise.llm.boosted_trees import BoostingConfig, fit_boosted_trees
from cohortwise.llm.labelled import in_fold
from cohortwise.llm.quality import (
    STATISTICS,
    fit_quality_model,
    keep_good_documents,
    quality_score,
    compute_text_statistics,
)
from cohortwise.llm.queries import train_quality_model, quality_scores
from cohortwise.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).uniform(size=(4000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(int)
    model = fit_boosted_trees(
        features[:3000], labels[:3000], BoostingConfig(trees=30, depth=3)
    )
    predicted = model.probabilities(features[3000:])
    assert np.mean((predicted >= 0.5) == labels[3000:]) > 0.97

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            model.bias + sum(get_leaf_value(tree, row) for tree in range(30))
            for row in features[3000:3050]
        ]
    )
    assert predicted[:50] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats = compute_text_statistics(pa.array([None, "Ho ho é!\na\na"]))
    assert not null_stats.any()
    assert {
        name: value for name, value in zip(STATISTICS, text_stats, strict=True) if value
    } == pytest.approx(
        {
            "characters": 12,
            "lower_share": 5 / 12,
            "upper_share": 1 / 12,
            "space_share": 2 / 12,
            "line_break_share": 2 / 12,
            "exclamation_share": 1 / 12,
            "non_ascii_share": 1 / 12,
            "words": 5,
            "word_length": 9 / 5,
            "one_letter_word_share": 2 / 5,
            "distinct_word_share": 3 / 5,
            "top_word_share": 1 / 5,
            "doubled_word_share": 2 / 5,
            "words_per_line": 5 / 3,
            "repeated_line_share": 1 / 3,
        }
    )


def test_quality_model_handles_edge_case_documents_and_labels(spark):
    junk_texts = ["$$$ " * (20 + i) for i in range(30)]
    texts = [
        *(generate_text(i, 20 + i) for i in range(30)),
        *junk_texts,
        generate_text(1, 500_000),
        junk_texts[0],
        generate_text(2, 30),
    ]
    docs_df = create_documents_df(
        spark,
        [*texts, generate_text(2, 30), *EDGE_CASE_TEXTS],
        [*range(62), None, None, *range(70, 75)],
    )
    labels = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(60)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        max_examples=50,
    )
    scores = collect_by_id(
        docs_df.select("doc_id", quality_score(model).alias("score"))
    )
    assert scores[70].score == scores[71].score and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    filtered_df = keep_good_documents(
        docs_df.filter("doc_id is null or doc_id < 70"), model
    )
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert [
        row.doc_id for row in filtered_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, None, *range(30), 60]


def test_scores_default_to_half_without_labels(spark):
    model = fit_quality_model(
        create_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert set(
        create_documents_df(spark, EDGE_CASE_TEXTS)
        .select(quality_score(model))
        .collect()
    ) == {(0.5,)}


def test_predicts_held_out_labels_without_leakage(spark, data_dir):
    scores = collect_by_id(quality_scores(spark, data_dir))
    assert len(scores) == len(read_sample_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out = [
        row
        for row in read_sample_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.93
    )

    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "quality",
        F.when(in_fold(1, 3), 1 - F.col("quality")).otherwise(F.col("quality")),
    )
    rescored_df = docs_df.repartition(3).select(
        "doc_id", quality_score(train_quality_model(docs_df, flipped_labels_df))
    )
    assert dict(rescored_df.collect()) == {
        doc_id: row.score for doc_id, row in scores.items()
    }
