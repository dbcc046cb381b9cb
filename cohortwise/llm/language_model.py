"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

The probability of a token is a mixture of a uniform estimate and the maximum-likelihood estimates of orders 1 to
n. The weights depend on a *bucket*, defined by the longest context seen in training and the floor of the log2 of its
count. They are fitted by expectation-maximisation (EM) on leave-one-out counts: each training document is removed
from the counts in turn and predicted from the others, so every training token is used for both counting and fitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import find_run_boundaries, unpack_integers
from cohortwise.llm.ngram_counts import (
    TokenBlock,
    iter_block_rows,
    compute_ngram_totals,
    build_token_blocks,
)
from cohortwise.operators.sizing import repartition_small_input
from cohortwise.storage.scratch import releasing_shuffles

MAX_ORDER = 5
SCORE_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double,
    score double, deleted_score double"""

_TOKENS_PER_CHUNK = 2**15
_BUCKETS_PER_ORDER = 64
# Tokens whose estimate ratios match to within a factor of two are binned together, and EM uses the bin's mean.
_RATIO_LEVELS = 12
_MAX_EM_STEPS, _EM_TOLERANCE = 1000, 1e-7


@dataclass(frozen=True)
class CorpusStats:
    """Model order, training token count and vocabulary size."""

    order: int
    tokens: int
    vocabulary: int


def count_ngrams(
    docs: DataFrame, training: Column, order: int = 3, block_bytes: int = 6 * 2**20
) -> tuple[DataFrame, CorpusStats]:
    """Return token blocks for all documents, with n-gram training counts in ``totals_<n>``, and the corpus stats."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        training.eqNullSafe(True).alias("training"),
    )
    counted_blocks = blocks = build_token_blocks(
        repartition_small_input(texts), block_bytes
    )
    # Process one order at a time to limit peak disk usage to that of the largest shuffle.
    for n in range(order, 0, -1):
        totals = compute_ngram_totals(blocks, n)
        counted_blocks = counted_blocks.join(
            totals.select("block", F.col("totals").alias(f"totals_{n}")), "block"
        )
    n_tokens, vocab_size = totals.agg(
        F.sum("all_ngrams"), F.sum("distinct_ngrams")
    ).first()
    return counted_blocks, CorpusStats(order, n_tokens or 0, vocab_size or 0)


def fit_mixture_weights(counted_blocks: DataFrame, stats: CorpusStats) -> np.ndarray:
    """Fit the mixture weights, with one row per bucket and one column per order. Column 0 is the uniform estimate.

    A single pass aggregates all training tokens into a histogram whose size does not depend on the corpus. Buckets
    are independent, so they are then fitted in parallel.
    """
    estimate_cols = [f"estimate_{n}" for n in range(stats.order + 1)]

    def build_partial_histograms(batches):
        for block, _, deleted_counts in _iter_chunk_counts(batches, stats.order):
            buckets, estimates = _compute_estimates(
                block, deleted_counts, stats, deleted=True
            )
            train_mask = block.per_token(block.training)
            yield pa.record_batch(
                _build_histogram(buckets[train_mask], estimates[:, train_mask]),
                ["bucket", "cell", "n", *estimate_cols],
            )

    def fit_bucket(histogram: pa.Table) -> pa.Table:
        bucket = histogram["bucket"][0].as_py()
        counts = histogram["n"].to_numpy()
        active_cols = estimate_cols[: bucket // _BUCKETS_PER_ORDER + 1]
        weights = maximise_likelihood(
            np.array([histogram[name].to_numpy() for name in active_cols]) / counts,
            counts,
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    schema = ", ".join(
        [
            "bucket bigint, cell bigint, n bigint",
            *(f"{name} double" for name in estimate_cols),
        ]
    )
    sums = [F.sum(name).alias(name) for name in ("n", *estimate_cols)]
    histogram = (
        counted_blocks.mapInArrow(build_partial_histograms, schema)
        .groupBy("bucket", "cell")
        .agg(*sums)
    )
    with releasing_shuffles(counted_blocks.sparkSession):
        fitted_weights = dict(
            histogram.groupBy("bucket")
            .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
            .collect()
        )

    weights = np.zeros(((stats.order + 1) * _BUCKETS_PER_ORDER, stats.order + 1))
    for bucket, row in enumerate(weights):
        bucket_order = bucket // _BUCKETS_PER_ORDER
        same_order_buckets = sorted(
            other
            for other in fitted_weights
            if other // _BUCKETS_PER_ORDER == bucket_order
        )
        nearest_bucket = min(
            same_order_buckets, key=lambda other: abs(other - bucket), default=None
        )
        row[: bucket_order + 1] = fitted_weights.get(
            nearest_bucket, 1 / (bucket_order + 1)
        )
    return weights


def maximise_likelihood(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, where column ``i`` of ``estimates`` was observed ``counts[i]`` times.

    Each component gets a pseudocount of 1, so no weight becomes 0 and no text has zero probability.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_MAX_EM_STEPS):
        expected_counts = 1 + weights * (estimates @ (counts / (weights @ estimates)))
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def score_blocks(
    counted_blocks: DataFrame, stats: CorpusStats, weights: np.ndarray
) -> DataFrame:
    """Return a ``SCORE_SCHEMA`` row for each document in ``counted_blocks``. See ``score_documents`` for details."""

    def compute_log_probs(
        block: TokenBlock, counts: np.ndarray, deleted: bool
    ) -> np.ndarray:
        buckets, estimates = _compute_estimates(block, counts, stats, deleted)
        token_probs = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        return np.add.reduceat(np.log10(token_probs), block.starts)

    def score_batches(batches):
        for block, counts, deleted_counts in _iter_chunk_counts(batches, stats.order):
            baseline_log_probs = np.log10(
                (counts[0] + 0.5) / (stats.tokens + 0.5 * (stats.vocabulary + 1))
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block.doc_ids, pa.int64()),
                    "held_out": ~block.training,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(
                        counts[0] > 0, block.starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(block.lengths), stats.tokens),
                    "base_score": np.add.reduceat(baseline_log_probs, block.starts),
                    "score": compute_log_probs(block, counts, deleted=False),
                    "deleted_score": compute_log_probs(
                        block, deleted_counts, deleted=True
                    ),
                }
            )

    return counted_blocks.mapInArrow(score_batches, SCORE_SCHEMA)


def score_documents(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where ``training`` is true and return one ``SCORE_SCHEMA`` row per input row.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. ``score`` is the model's
    log10 probability of the text and is inflated for training documents. Filter on ``deleted_score`` instead, which
    excludes the document's own counts. ``base_score`` is a unigram baseline with add-half smoothing.

    A null or empty text consists of the end token only, and long texts are not truncated. Duplicate rows are each
    counted and scored. If there are no training rows, all scores are 0. Other columns are ignored.
    """
    counted_blocks, stats = count_ngrams(docs, training, order)
    return score_blocks(
        counted_blocks, stats, fit_mixture_weights(counted_blocks, stats)
    )


def _iter_chunk_counts(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[TokenBlock, np.ndarray, np.ndarray]]:
    """Yield small chunks of each block with two arrays of n-gram counts, indexed by order and end position.

    The first array covers all training documents; the second excludes the token's own document.
    """
    for row in iter_block_rows(batches):
        block = TokenBlock.of(row)
        ngram_indices = [block.ngrams(n)[1] for n in range(1, order + 1)]
        totals = [unpack_integers(row[f"totals_{n}"]) for n in range(1, order + 1)]
        for chunk, span in block.parts(_TOKENS_PER_CHUNK):
            counts = np.array(
                [total[indices[span]] for total, indices in zip(totals, ngram_indices)]
            )
            in_doc_counts = np.array(
                [
                    _count_within_documents(chunk, indices[span])
                    for indices in ngram_indices
                ]
            )
            yield chunk, counts, counts - in_doc_counts * chunk.per_token(
                chunk.training
            )


def _count_within_documents(block: TokenBlock, ngram_indices: np.ndarray) -> np.ndarray:
    """Count how often each token's n-gram occurs within the same document."""
    sorted_keys = np.sort(
        ngram_indices.astype(np.int64) << 32 | np.arange(len(ngram_indices))
    )
    positions = sorted_keys & 0xFFFFFFFF
    doc_indices = block.per_token(np.arange(len(block.lengths)))
    run_lengths = np.diff(
        find_run_boundaries(sorted_keys - positions + doc_indices[positions])
    )
    counts = np.empty(len(positions), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _compute_estimates(
    block: TokenBlock, counts: np.ndarray, stats: CorpusStats, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and per-order estimates. An unseen context has estimate 0 and gets no weight."""
    estimates = np.empty((stats.order + 1, len(block.tokens)))
    estimates[0] = 1 / (stats.vocabulary + 1)
    # A context's count is that of the preceding (n-1)-gram. The start-of-document context uses the end token's count.
    end_token_counts = counts[0][block.starts + block.lengths - 1]
    context_counts = block.per_token(
        stats.tokens - block.lengths * (block.training & deleted)
    )
    estimates[1] = counts[0] / np.maximum(context_counts, 1)
    buckets = (context_counts > 0) * _BUCKETS_PER_ORDER
    for n in range(2, stats.order + 1):
        context_counts = block.preceding(counts[n - 2], end_token_counts)
        estimates[n] = counts[n - 1] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            n * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1] - 1,
            buckets,
        )
    return buckets, estimates


def _build_histogram(buckets: np.ndarray, estimates: np.ndarray) -> list[np.ndarray]:
    """Return the bucket, bin ID, token count and summed relative estimates of each non-empty bin."""
    estimates /= estimates.max(axis=0)
    bin_ids = buckets
    for ratio in estimates:
        level = np.where(
            ratio > 0,
            np.clip(-np.frexp(ratio)[1], 0, _RATIO_LEVELS - 2),
            _RATIO_LEVELS - 1,
        )
        bin_ids = bin_ids * _RATIO_LEVELS + level
    encoded = pa.array(bin_ids).dictionary_encode()
    bin_ids = encoded.dictionary.to_numpy()
    bin_indices = encoded.indices.to_numpy()
    sums = [np.bincount(bin_indices, ratio).astype(np.float64) for ratio in estimates]
    return [
        bin_ids // _RATIO_LEVELS ** len(estimates),
        bin_ids,
        np.bincount(bin_indices),
        *sums,
    ]
