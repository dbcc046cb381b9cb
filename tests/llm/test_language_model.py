from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.llm.language_model import (
    count_ngrams,
    fit_mixture_weights,
    maximise_likelihood,
    score_blocks,
    score_documents,
)
from cohortwise.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    plain_words,
    generate_text,
    read_sample_rows,
)

START, END = " start", " end"
TEXTS = [
    generate_text(seed, 5 + seed % 60, vocabulary=6 + seed % 25) for seed in range(160)
] + EDGE_CASE_TEXTS * 2
TRAINING_MASK = [doc_id % 4 != 1 for doc_id in range(len(TEXTS))]


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *plain_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_ngram_counts(texts) -> Counter:
    """Count all n-grams and their contexts. Context keys are marked by a trailing None."""
    ngrams = [
        trigram[-n:]
        for text in texts
        for trigram in extract_trigrams(text)
        for n in (1, 2, 3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def reference_estimates(text: str | None, counts: Counter, vocabulary_size: int):
    for trigram in extract_trigrams(text):
        bucket, estimates = 0, [1 / (vocabulary_size + 1)]
        for n in (1, 2, 3):
            if context_count := counts[(*trigram[-n:-1], None)]:
                bucket = 64 * n + (context_count.bit_length() - 1 if n > 1 else 0)
                estimates.append(counts[trigram[-n:]] / context_count)
        yield bucket, estimates


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a block size small enough that most n-grams occur in multiple blocks."""
    ngram_counts, corpus_size = count_ngrams(
        create_documents_df(spark, TEXTS), F.col("doc_id") % 4 != 1, block_bytes=700
    )
    return ngram_counts, corpus_size, fit_mixture_weights(ngram_counts, corpus_size)


def test_scores_match_reference_interpolation(model):
    _, corpus_size, weights = model
    counts = reference_ngram_counts(
        text for text, is_training in zip(TEXTS, TRAINING_MASK) if is_training
    )

    def compute_reference_score(text: str | None, counts: Counter) -> float:
        token_estimates = reference_estimates(text, counts, corpus_size.vocabulary)
        return sum(
            math.log10(weights[bucket, : len(estimates)] @ estimates)
            for bucket, estimates in token_estimates
        )

    actual = collect_by_id(score_blocks(*model))
    assert len(actual) == len(TEXTS)
    for doc_id, (text, is_training) in enumerate(zip(TEXTS, TRAINING_MASK)):
        assert actual[doc_id].score == pytest.approx(
            compute_reference_score(text, counts)
        )
        assert actual[doc_id].deleted_score == pytest.approx(
            compute_reference_score(
                text, counts - reference_ngram_counts([text] * is_training)
            )
        )


def test_fitted_weights_match_likelihood_of_per_token_fit(model):
    _, corpus_size, weights = model
    training_texts = [
        text for text, is_training in zip(TEXTS, TRAINING_MASK) if is_training
    ]
    counts = reference_ngram_counts(training_texts)
    held_out = defaultdict(list)
    for text in training_texts:
        for bucket, estimates in reference_estimates(
            text, counts - reference_ngram_counts([text]), corpus_size.vocabulary
        ):
            held_out[bucket].append(estimates)
    fitted_loglik = optimal_loglik = uniform_loglik = 0.0
    for bucket, rows in held_out.items():
        estimates = np.transpose(rows)
        fitted_loglik += np.log(weights[bucket, : len(estimates)] @ estimates).sum()
        optimal_loglik += np.log(
            maximise_likelihood(estimates, np.ones(len(rows))) @ estimates
        ).sum()
        uniform_loglik += np.log(estimates.mean(axis=0)).sum()
    assert weights.sum(axis=1) == pytest.approx(1)
    assert (
        fitted_loglik == pytest.approx(optimal_loglik, rel=1e-3)
        and fitted_loglik > uniform_loglik
    )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    assert maximise_likelihood(
        components, 1e6 * (np.array([0.3, 0.7]) @ components)
    ) == pytest.approx([0.3, 0.7], abs=1e-4)


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_documents(
    spark, data_dir
):
    tokens_by_id = {
        row["doc_id"]: [*plain_words(row["text"]), END]
        for row in read_sample_rows(data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total()
    actual = collect_by_id(language_model_scores(spark, data_dir))
    assert actual.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id][:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            n_known,
            total,
            pytest.approx(base_score),
        )
    assert sum(actual[doc_id].score for doc_id in held_out_ids) > 0.9 * sum(
        actual[doc_id].base_score for doc_id in held_out_ids
    )


def test_handles_duplicate_rows_null_ids_and_text_exceeding_block_size(spark):
    docs = create_documents_df(
        spark, ["a b", "a b", "a " * 3_300_000, "a"], [1, 1, 2, None]
    )
    actual = (
        score_documents(docs, F.col("doc_id") > 0, order=2).orderBy("doc_id").collect()
    )
    assert [row[:3] for row in actual] == [
        (None, True, 2),
        (1, False, 3),
        (1, False, 3),
        (2, False, 3_300_001),
    ]
    assert {row.train_tokens for row in actual} == {3_300_007}


def test_empty_input_and_empty_training_set(spark):
    assert score_documents(
        create_documents_df(spark, []), F.lit(True), order=1
    ).isEmpty()
    untrained_scores = score_documents(
        create_documents_df(spark, ["a b", None]), F.lit(False), order=2
    ).collect()
    assert {(row.n_known, row.base_score, row.score) for row in untrained_scores} == {
        (0, 0.0, 0.0)
    }
