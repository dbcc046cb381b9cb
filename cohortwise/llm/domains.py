"""Soft domain classification with a naive Bayes model over hashed word features, trained on a labelled table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import matrix_to_list_array
from cohortwise.llm.labelled import sample_labelled_docs
from cohortwise.llm.words import TokenizedTexts, iter_text_slices
from cohortwise.operators.sizing import repartition_small_input

# Number of feature hashing buckets, which bounds the model size regardless of the vocabulary.
NUM_FEATURES = 2**16
# Smoothing weight: the fraction of each domain's word distribution taken from the pooled distribution.
_POOLED_SHARE = 0.05


@dataclass(frozen=True)
class DomainModel:
    """A fitted naive Bayes domain classifier.

    ``domains`` lists the classes that had training examples, in posterior order. ``None`` is the catch-all class.
    """

    domains: tuple[str | None, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return one row of class probabilities per text. A text with no words gets the priors.

        Words in a text are far from independent, so plain naive Bayes would be overconfident even on mixed-domain
        text. To compensate, the log-likelihood is divided by the square root of the word count.
        """
        features = _hash_features(tokenized)
        text_log_likelihoods = np.column_stack(
            [tokenized.totals(row[features]) for row in self.log_likelihoods]
        )
        scores = (
            self.log_priors
            + text_log_likelihoods / np.sqrt(np.maximum(tokenized.counts, 1))[:, None]
        )
        weights = np.exp(scores - scores.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 20_000,
) -> DomainModel:
    """Fit a classifier to ``labels`` (``doc_id``, ``domain``) using at most ``max_examples`` labelled documents.

    Labels outside ``domains`` form a catch-all class, and null labels are ignored. A class whose examples contain
    no words is dropped from the model. If no class remains, every text is assigned to the catch-all class.
    """
    classes = [*domains, None]

    def count_features(batches):
        counts = np.zeros(len(classes) * NUM_FEATURES, np.int64)
        for batch in iter_text_slices(batches):
            tokenized = TokenizedTexts.of(batch["text"])
            np.add.at(
                counts,
                batch["label"].to_numpy()[tokenized.owners] * NUM_FEATURES
                + _hash_features(tokenized),
                1,
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "words": counts[nonzero_indices]}
        )

    position = F.array_position(
        F.lit(list(domains)).cast("array<string>"), F.col("domain").cast("string")
    )
    encoded_labels = labels.select(
        "doc_id", F.pmod(position - 1, F.lit(len(classes))).alias("label")
    )
    partial_counts = sample_labelled_docs(
        docs, encoded_labels, max_examples
    ).mapInArrow(count_features, "cell bigint, words bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("words").alias("words")).toArrow()
    counts = np.zeros((len(classes), NUM_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["words"].to_numpy()

    observed = np.flatnonzero(counts.any(axis=1))
    if not len(observed):
        return DomainModel((None,), np.zeros(1), np.zeros((1, NUM_FEATURES)))
    counts = counts[observed]
    class_totals = counts.sum(axis=1)
    pooled = counts.sum(axis=0) + 1
    likelihoods = (1 - _POOLED_SHARE) * counts / class_totals[
        :, None
    ] + _POOLED_SHARE * pooled / pooled.sum()
    return DomainModel(
        tuple(classes[index] for index in observed),
        np.log(class_totals / class_totals.sum()),
        np.log(likelihoods),
    )


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return each document's ``doc_id``, word count (``n_tokens``) and domain ``posteriors``."""

    def predict_batches(batches):
        for batch in iter_text_slices(batches):
            tokenized = TokenizedTexts.of(batch["text"])
            posteriors = matrix_to_list_array(model.posteriors(tokenized))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokenized.counts,
                    "posteriors": posteriors,
                }
            )

    texts = repartition_small_input(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        predict_batches, "doc_id bigint, n_tokens bigint, posteriors array<double>"
    )


def _hash_features(tokenized: TokenizedTexts) -> np.ndarray:
    return (tokenized.vocabulary_hashes() % NUM_FEATURES).astype(np.intp)[
        tokenized.codes
    ]
