"""Resampling of a corpus to target domain weights, using soft domain assignments.

A document with ``n`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * n * p[k]`` tokens
to domain ``k``. The rates minimise the sum over domains of ``(expected[k] - target[k]) ** 2 / available[k]`` subject
to ``0 <= r <= max_rate``, using accelerated projected gradient descent from uniform initial rates.

With this error scaling and a token-weighted distance between rates, the gradient for a document is ``p . excess``,
where ``excess = (expected - target) / available``, and a step size of 1 is always safe. Each iteration is therefore
one distributed aggregation that produces one small vector. Intermediate rates are never materialized: any task can
recompute them from these vectors, which is also how failed tasks recover.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.domains import DomainModel, predict_domain_posteriors
from cohortwise.llm.tables import stored
from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.sizing import as_lookup


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history from which any document's sampling rate can be recomputed."""

    initial_rate: float
    max_rate: float
    excesses: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.initial_rate)
        for step, excess in enumerate(self.excesses):
            lookahead = _apply_momentum(rates, prev_rates, step)
            rates, prev_rates = (
                np.clip(lookahead - posteriors @ excess, 0, self.max_rate),
                rates,
            )
        return rates

    def rate_column(self) -> Column:
        @F.arrow_udf("double")
        def compute_rates(posteriors: pa.Array) -> pa.Array:
            return pa.array(
                self.rates(posteriors.flatten().to_numpy().reshape(len(posteriors), -1))
            )

        return compute_rates("posteriors")


def compute_mixture_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``posteriors``, top ``domain``, ``rate`` and sampled ``copies``.

    ``token_budget`` defaults to the corpus size and is split among the model's domains according to ``weights``.
    Domains without a weight get a target of 0. Infeasible targets are approximated as closely as the rates allow.
    The descent stops once no domain's expected token count changes by more than ``tolerance`` times the budget. If no
    weighted domain has tokens, the rates stay uniform. Rates are uncapped unless ``max_rate`` is set, so a rare domain
    is upsampled until it reaches its target.

    A rate of 2.3 gives two copies, plus a third with probability 0.3, based on a hash of ``doc_id`` and ``seed``.
    Null and empty texts have rate 0. Duplicate rows are each counted and get the same result. Other columns are
    ignored.
    """
    if min(weights.values(), default=0) < 0:
        raise ValueError("Mixture weights must not be negative")
    doc_posteriors = stored(predict_domain_posteriors(docs, model))
    available = _sum_domain_tokens(doc_posteriors, F.lit(1.0), len(model.domains))
    budget = available.sum() if token_budget is None else token_budget
    target_weights = np.array(
        [weights.get(domain, 0.0) for domain in model.domains]
    ) * (available > 0)

    state = DescentState(min(budget / max(available.sum(), 1), max_rate), max_rate)
    expected = prev_expected = state.initial_rate * available
    for step in range(max_steps if target_weights.any() else 0):
        excess = (
            _apply_momentum(expected, prev_expected, step)
            - budget * target_weights / target_weights.sum()
        )
        state = replace(
            state, excesses=(*state.excesses, excess / np.maximum(available, 1))
        )
        expected, prev_expected = (
            _sum_domain_tokens(doc_posteriors, state.rate_column(), len(model.domains)),
            expected,
        )
        if np.abs(expected - prev_expected).max() <= tolerance * budget:
            break

    domain_names = F.array(*(F.lit(domain).cast("string") for domain in model.domains))
    top_domain = F.element_at(
        domain_names,
        F.array_position("posteriors", F.array_max("posteriors")).cast("int"),
    )
    rate = state.rate_column() * F.signum("n_tokens")
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2**53
    doc_rates = doc_posteriors.withColumns({"domain": top_domain, "rate": rate})
    return doc_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def sample_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row by its ``copies`` from ``compute_mixture_rates``, adding a 1-based ``copy_number``.

    An existing ``copy_number`` column is replaced. Rows with the same ``doc_id``, including null, all use the maximum
    ``copies`` for that ID.
    """
    copy_counts = (
        rates.groupBy("doc_id")
        .agg(F.max("copies").alias("copies"))
        .filter("copies > 0")
    )
    rows = docs.select("doc_id", F.struct(docs.drop("copy_number")["*"]).alias("row"))
    sampled = null_safe_join(rows, as_lookup(copy_counts), ["doc_id"])
    return sampled.select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_number")
    )


def _apply_momentum(current: np.ndarray, previous: np.ndarray, step: int) -> np.ndarray:
    """Apply Nesterov momentum. The update is linear, so it works on both rates and their per-domain totals."""
    return current + max(step - 1, 0) / (step + 2) * (current - previous)


def _sum_domain_tokens(
    doc_posteriors: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    weighted = doc_posteriors.select(
        "posteriors", (rate * F.col("n_tokens")).alias("tokens")
    )
    totals = (
        F.zeroifnull(F.sum(F.col("tokens") * F.col("posteriors")[index]))
        for index in range(n_domains)
    )
    return np.array(weighted.agg(*totals).first())
