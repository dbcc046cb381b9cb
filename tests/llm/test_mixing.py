from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cohortwise.llm.domains import fit_domain_model
from cohortwise.llm.mixing import sample_mixture, compute_mixture_rates
from cohortwise.llm.queries import (
    LANGUAGE_WEIGHTS,
    language_mixture,
    compute_language_rates,
)
from tests.llm.corpus import collect_by_id, create_documents_df, read_sample_rows

DOMAINS = ["law", "sport"]


def make_mixed_domain_text(law_words: int, sport_words: int) -> str:
    return "court " * law_words + "goal " * sport_words + "and the"


def expected_tokens(rows) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def create_domain_labels_df(spark, domains):
    return spark.createDataFrame(list(enumerate(domains)), "doc_id long, domain string")


@pytest.fixture(scope="module")
def model(spark):
    training_docs = create_documents_df(
        spark,
        [
            make_mixed_domain_text(20, 2),
            make_mixed_domain_text(2, 20),
            None,
            "unlabelled",
        ],
    )
    return fit_domain_model(
        training_docs,
        create_domain_labels_df(spark, ["law", "sport", "law", None]),
        [*DOMAINS, "never seen"],
    )


@pytest.fixture(scope="module")
def blended(spark):
    """Return a corpus skewed towards the law domain, with many mixed-domain documents."""
    return create_documents_df(
        spark, [make_mixed_domain_text(i % 9, i % 4) for i in range(400)]
    )


def test_expected_token_counts_meet_targets_with_soft_membership(blended, model):
    rows = compute_mixture_rates(
        blended, model, {"law": 1, "sport": 1, "never seen": 5}, token_budget=2000
    ).collect()
    assert model.domains == tuple(DOMAINS)
    assert sum(0.2 < row.posteriors[0] < 0.8 for row in rows) > 100
    assert expected_tokens(rows) == pytest.approx([1000, 1000], rel=0.01)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        2000, rel=0.1
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)


def test_rates_minimize_loss_within_bounds_for_infeasible_targets(blended, model):
    rows = compute_mixture_rates(
        blended, model, {"sport": 1}, max_rate=1.5, tolerance=1e-3
    ).collect()
    domain_tokens = np.array(
        [
            row.n_tokens * np.array(row.posteriors)
            for row in sorted(rows, key=lambda row: row.posteriors)
        ]
    )

    def compute_loss(totals: np.ndarray) -> float:
        return (
            (totals - [0, domain_tokens.sum()]) ** 2 / domain_tokens.sum(axis=0)
        ).sum()

    # With two domains, the optimal rate is max_rate for documents with the highest target posterior and 0 for the rest.
    min_loss = min(map(compute_loss, np.cumsum(1.5 * domain_tokens, axis=0)))
    assert compute_loss(expected_tokens(rows)) == pytest.approx(min_loss, rel=0.005)
    assert (min(row.rate for row in rows), max(row.rate for row in rows)) == (0, 1.5)


def test_sampled_copy_counts_for_edge_case_rows(spark, model):
    docs = create_documents_df(
        spark,
        [None, "", "court", "court", "goal " * 500_000, "goal"],
        [0, 1, 2, 2, 3, None],
    )
    rates = compute_mixture_rates(docs, model, {}, token_budget=2 * 500_003)
    sampled_docs = sample_mixture(docs, rates)
    assert sampled_docs.columns == [*docs.columns, "copy_number"]
    assert Counter(sampled_docs.select("doc_id", "copies").collect()) == {
        (2, "own"): 4,
        (3, "own"): 2,
        (None, "own"): 2,
    }


def test_empty_labels_empty_input_and_negative_weights(spark, blended, model):
    untrained_model = fit_domain_model(
        blended, create_domain_labels_df(spark, []), DOMAINS
    )
    assert {
        (row.domain, row.rate)
        for row in compute_mixture_rates(blended, untrained_model, {"law": 1}).collect()
    } == {(None, 1)}
    assert compute_mixture_rates(
        create_documents_df(spark, []), model, {"law": 1}
    ).isEmpty()
    with pytest.raises(ValueError):
        compute_mixture_rates(blended, model, {"law": -1})


def test_rare_languages_are_upsampled_to_target_weights(spark):
    counts = {"en": 875, "de": 100, "es": 20, "fr": 5}
    words = {
        "en": "the house ",
        "de": "das Haus ",
        "es": "una casa ",
        "fr": "cette maison ",
    }
    languages = [language for language, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, words[language] * 10, language)
        for doc_id, language in enumerate(languages)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sampled_counts = Counter(
        row.lang
        for row in sample_mixture(
            docs, compute_language_rates(docs, docs.select("doc_id"))
        ).collect()
    )
    assert {
        language: sampled_counts[language] / len(rows) for language in counts
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.03)


def test_query_meets_target_weights_for_ground_truth_languages(spark, data_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    unlabelled_ids = languages.keys() - {
        row["doc_id"] for row in read_sample_rows(data_dir, "labels")
    }
    actual = collect_by_id(language_mixture(spark, data_dir))
    assert (
        np.mean(
            [actual[doc_id].domain == languages[doc_id] for doc_id in unlabelled_ids]
        )
        > 0.95
    )
    total_tokens = sum(row.n_tokens for row in actual.values())
    assert expected_tokens(actual.values()) / total_tokens == pytest.approx(
        list(LANGUAGE_WEIGHTS.values()), abs=1e-3
    )
    for language, weight in LANGUAGE_WEIGHTS.items():
        token_share = (
            sum(
                row.rate * row.n_tokens
                for doc_id, row in actual.items()
                if languages[doc_id] == language
            )
            / total_tokens
        )
        assert token_share == pytest.approx(weight, abs=0.01)
