"""Discover identifiers from the context of known ones, based on Snowball (Agichtein and Gravano, 2000).

A *pattern* is the one or two words before or after a mention. Patterns and mentioned values form a bipartite
graph, and scores propagate across it iteratively: a pattern's confidence comes from the belief scores of its
values, and a candidate's belief is the highest confidence among its qualifying patterns. Newly accepted values let
more patterns qualify. Uses only Spark SQL expressions.

Each occurrence of a pattern next to an ordinary word counts as a negative match. This distinguishes "call me at"
from "the", even though both are often followed by a phone number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.mentions import CANDIDATE
from cohortwise.llm.tables import stored
from cohortwise.operators.sizing import as_lookup

_PATTERN_KEY = ["side", "phrase"]
# Penalty on a pattern for matching a candidate that is not yet accepted. The penalty for an ordinary word is 1.
_UNKNOWN_WEIGHT = 0.25
_FILTER_SLOTS = 2**20


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for pattern bootstrapping.

    A pattern must reach ``min_confidence`` and match at least ``min_support`` distinct accepted values. ``steps``
    caps the number of iterations to limit semantic drift.
    """

    min_confidence: float = 0.6
    min_support: int = 3
    steps: int = 5


def discover_identifiers(
    docs: DataFrame,
    mentions: DataFrame,
    known_entities: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return the candidates accepted as identifiers, with their ``value``, inferred ``kind`` and ``belief`` score.

    ``known_entities`` optionally supplies extra seeds, such as staff numbers, by ``value`` and ``kind``.
    """
    edges = stored(_build_pattern_value_edges(mentions))
    frequent_patterns = (
        edges.groupBy(*_PATTERN_KEY)
        .count()
        .filter(F.col("count") >= config.min_support)
    )
    occurrences = stored(
        _count_phrase_occurrences(docs, frequent_patterns.select("phrase"))
    )

    seeds = (
        (mentions.limit(0) if known_entities is None else known_entities)
        .select("value", "kind")
        .dropna()
    )
    accepted = seeds = stored(
        seeds.groupBy("value").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("belief")
        )
    )
    n_accepted = accepted.count()
    for _ in range(config.steps):
        patterns = as_lookup(
            stored(_select_confident_patterns(edges, accepted, occurrences, config))
        )
        matched = (
            edges.filter("seed_kind is null")
            .join(patterns, _PATTERN_KEY)
            .select("value", "kind", "confidence")
        )
        best = (
            seeds.union(matched)
            .groupBy("value")
            .agg(F.max(F.struct("belief", "kind")).alias("best"))
        )
        accepted = stored(best.select("value", "best.kind", "best.belief"))
        n_accepted, n_previous = accepted.count(), n_accepted
        if n_accepted == n_previous:
            break
    return accepted


def _extract_alpha_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _build_pattern_value_edges(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` per pattern and ``value``. ``seed_kind`` is null unless the value is a seed."""

    def build_pattern(side: str, n_words: int) -> Column:
        phrase = F.array_join(
            F.slice(side, -n_words if side == "before" else 1, n_words), " "
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.when(F.size(side) >= n_words, phrase).alias("phrase"),
        )

    sides = ("before", "after")
    tokenized = mentions.withColumns(
        {side: _extract_alpha_words(F.col(side)) for side in sides}
    )
    patterns = F.inline(
        F.array(*(build_pattern(side, n_words) for side in sides for n_words in (1, 2)))
    )
    edges = tokenized.select(
        "value",
        F.nullif("kind", F.lit(CANDIDATE)).alias("seed_kind"),
        "copies",
        patterns,
    )
    edges = edges.filter("phrase is not null").groupBy(
        *_PATTERN_KEY, "value", "seed_kind"
    )
    return edges.agg(F.sum("copies").alias("mentions"))


def _count_phrase_occurrences(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the occurrences of each phrase in the corpus. Hash collisions may add a few extra phrases.

    The phrases may be too many to broadcast, so filter on their hash slots, which number at most ``_FILTER_SLOTS``.
    """
    slot = F.pmod(F.hash("phrase"), F.lit(_FILTER_SLOTS)).alias("slot")
    # Use an outer explode: with an inner one, the optimizer tokenizes every text again just to filter out empty ones.
    words = docs.select(_extract_alpha_words(F.col("text")).alias("words"))
    words = words.select("words", F.posexplode_outer("words").alias("place", "word"))
    bigram = F.concat("word", F.lit(" "), F.get("words", F.col("place") + 1))
    ngrams = words.select(F.explode(F.array("word", bigram)).alias("phrase")).select(
        "phrase", slot
    )
    matched_ngrams = ngrams.join(F.broadcast(phrases.select(slot).distinct()), "slot")
    return matched_ngrams.groupBy("phrase").agg(F.count("*").alias("occurrences"))


def _select_confident_patterns(
    edges: DataFrame,
    accepted: DataFrame,
    occurrences: DataFrame,
    config: BootstrapConfig,
) -> DataFrame:
    belief = F.when(F.col("seed_kind").isNotNull(), 1.0).otherwise(
        F.zeroifnull("belief")
    )
    stats_by_kind = (
        edges.join(as_lookup(accepted), "value", "left")
        .groupBy(*_PATTERN_KEY, F.coalesce("seed_kind", "kind").alias("kind"))
        .agg(
            F.sum(F.col("mentions") * belief).alias("hits"),
            F.sum("mentions").alias("mentions"),
            F.count_if(belief > 0).alias("support"),
        )
    )
    patterns = stats_by_kind.groupBy(*_PATTERN_KEY).agg(
        F.max(F.struct("hits", "kind"))["kind"].alias("kind"),
        *(F.sum(name).alias(name) for name in ("hits", "mentions", "support")),
    )
    hits, mentions = F.col("hits"), F.col("mentions")
    misses = F.greatest(F.col("occurrences") - mentions, F.lit(0)) + _UNKNOWN_WEIGHT * (
        mentions - hits
    )
    scored = patterns.filter(F.col("support") >= config.min_support).join(
        occurrences, "phrase"
    )
    scored = scored.select(
        *_PATTERN_KEY,
        "kind",
        F.round(hits / (hits + misses + 1), 9).alias("confidence"),
    )
    return scored.filter(F.col("confidence") >= config.min_confidence)
