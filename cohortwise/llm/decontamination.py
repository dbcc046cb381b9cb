"""Detect benchmark items in documents using SimHash windows sized to the items. No Python runs in tasks.

Each document is covered by sliding windows of every size in the benchmark, with a stride of four words. An item's
window is three to six words shorter than the item and is indexed at every offset. Wherever a copy starts, one
document window therefore aligns with an item window, so exact copies are always found. The multi-index returns
every pair of fingerprints within the Hamming radius. The text around each candidate is then verified against the
item by exact weighted shingle overlap.

A truncated or edited copy can fall outside any practical radius, so the same scan also looks up every document
shingle among the item's anchors. Anchors are its highest-weight shingles, chosen so that no window can reach the
similarity threshold without one. All windows around an anchor are verified, so no qualifying copy is missed.

The corpus is scanned but never shuffled; only candidate windows are passed downstream.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.simhash import (
    STRIDE,
    WINDOW_LENGTHS,
    enumerate_flip_masks,
    shingle_hash,
    compute_window_fingerprints,
    with_index_keys,
    with_probe_keys,
)
from cohortwise.llm.tables import stored
from cohortwise.operators.ordered import with_row_number
from cohortwise.operators.sizing import as_lookup, repartition_small_input

PASSAGE_WORDS = WINDOW_LENGTHS[-1] + STRIDE - 1

# Extra words compared on each side of a candidate, to allow for insertions.
_MARGIN = 4
# Upper bound on the similarity error caused by rounding and summation order.
_ROUNDING_TOLERANCE = 1e-8


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item.

    ``similarity`` is the minimum fraction of the item's shingle weight that a window must contain. Shingles are
    weighted by inverse frequency, so shared boilerplate contributes little. Items shorter than ``min_words`` are
    skipped because they would match ordinary prose. ``max_index_rows`` caps the size of the broadcast index; a
    larger benchmark requires several scans.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 7
    min_words: int = 8
    max_index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        lower_bound = max(WINDOW_LENGTHS[0] + STRIDE - 1, self.shingle_words)
        if not lower_bound <= self.min_words <= PASSAGE_WORDS // 2:
            raise ValueError(
                f"min_words must be from {lower_bound} to {PASSAGE_WORDS // 2}"
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``similarity``, ``hamming_distance`` and ``start_word`` for each matching ``doc_id`` and ``item_id``.

    Words are runs of letters and digits; case and punctuation are ignored. An item longer than ``PASSAGE_WORDS``
    words is split evenly into passages, and matches if any passage does. The best match is reported, with ties
    broken by lowest Hamming distance and then by lowest zero-based word offset.

    A passage matches if and only if some window up to eight words longer than it reaches the similarity threshold.
    If the best window was found only through an anchor, ``hamming_distance`` is null and ``start_word`` is the
    offset of its first shared shingle.

    Null and empty texts on either side never match. Texts of any length are searched in full. Rows with the same
    id, including null, are reported once. Other columns are ignored.
    """
    item_passages = stored(_split_into_passages(benchmark, config))
    passages = stored(_compute_passage_weights(item_passages, config))
    tokenized = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", _tokenize(F.col("text")).alias("words")
    )
    matches = reduce(
        DataFrame.union,
        (
            stored(_find_shard_matches(tokenized, shard, config))
            for shard in _shard_passages(passages, config)
        ),
    )

    sort_key = F.struct(
        (-F.col("similarity")).alias("negated"),
        "anchored",
        "hamming_distance",
        "start_word",
    )
    item_lookup = as_lookup(item_passages.select("passage", "item_id"))
    best_matches = (
        matches.join(item_lookup, "passage")
        .groupBy("doc_id", "item_id")
        .agg(F.min(sort_key).alias("best"))
    )
    similarity = (-F.col("best.negated")).alias("similarity")
    return best_matches.select(
        "doc_id", "item_id", similarity, "best.hamming_distance", "best.start_word"
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``matches``, keeping all columns. Null ids are treated as equal."""
    contaminated = as_lookup(stored(matches.select("doc_id").distinct()))
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "anti"
    )


def _tokenize(text: Column) -> Column:
    casefolded = F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))
    return F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words_col: str, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, size), " ")
    )


def _weight_fraction(weights: Column) -> Column:
    """Return the sum of ``weights`` as a fraction of the passage's total shingle weight."""

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    return F.round(sum_array(weights) / sum_array(F.map_values("weights")), 9)


def _split_into_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Split items into passages, returning ``item_id``, ``words`` and a ``passage`` content hash."""
    items = benchmark.select("item_id", _tokenize(F.col("text")).alias("words"))
    items = items.selectExpr(
        "*", "bigint(size(words)) as n", f"ceil(n / {PASSAGE_WORDS}) as parts"
    )
    exploded = items.filter(F.col("n") >= config.min_words).selectExpr(
        "*", "explode(sequence(0, parts - 1)) as part"
    )
    words = F.expr(
        "slice(words, int(n * part div parts) + 1, int(n * (part + 1) div parts - n * part div parts))"
    )
    return exploded.select(
        "item_id", words.alias("words"), F.xxhash64(words).alias("passage")
    ).distinct()


def _compute_passage_weights(
    item_passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Deduplicate passages and add their window ``length`` and inverse-frequency shingle ``weights``."""
    passages = item_passages.select("passage", "words").distinct()
    distinct_shingles = F.array_distinct(_shingles("words", config.shingle_words))
    shingles = passages.select("passage", F.explode(distinct_shingles).alias("shingle"))
    repeated = stored(shingles.groupBy("shingle").count().filter("count > 1"))
    weight = F.log1p(F.lit(passages.count()) / F.coalesce("count", F.lit(1)))
    weight_map = F.map_from_entries(
        F.array_sort(F.collect_list(F.struct("shingle", weight)))
    )
    weights = (
        shingles.join(as_lookup(repeated), "shingle", "left")
        .groupBy("passage")
        .agg(weight_map.alias("weights"))
    )
    length = F.expr(f"int((size(words) - {STRIDE - 2}) div {STRIDE} * {STRIDE} - 1)")
    return passages.join(weights, "passage").withColumn("length", length)


def _shard_passages(passages: DataFrame, config: MatchConfig) -> list[DataFrame]:
    """Split passages into shards whose indexes each have at most ``max_index_rows`` rows."""
    max_anchors = int((1 - config.similarity + _ROUNDING_TOLERANCE) * PASSAGE_WORDS) + 1
    shard_size = max(
        1,
        config.max_index_rows
        // ((2 * STRIDE - 1) * len(enumerate_flip_masks(config.radius)) + max_anchors),
    )
    n_passages = passages.count()
    if n_passages <= shard_size:
        return [passages]
    numbered = stored(with_row_number(passages, [], ["length", "passage"], "number"))
    return [
        numbered.filter(F.col("number").between(start, start + shard_size - 1))
        for start in range(1, n_passages + 1, shard_size)
    ]


def _select_anchors(passages: DataFrame, config: MatchConfig) -> DataFrame:
    """Fingerprint each passage's highest-weight shingles until the rest cannot reach the threshold (prefix filter)."""
    entries = F.arrays_zip(
        F.map_values("weights").alias("weight"), F.map_keys("weights").alias("shingle")
    )
    ranked = passages.withColumn("ranked", F.sort_array(entries, asc=False))
    ranked = ranked.select("*", F.posexplode("ranked").alias("rank", "entry"))
    suffix_weights = F.slice("ranked.weight", F.col("rank") + 1, F.size("ranked"))
    anchors = ranked.filter(
        _weight_fraction(suffix_weights) >= config.similarity - _ROUNDING_TOLERANCE
    )
    hashes = F.transform(F.split("entry.shingle", " "), lambda word: F.xxhash64(word))
    fingerprint = shingle_hash(hashes, F.lit(0), config.shingle_words)
    return anchors.select("passage", "words", fingerprint.alias("fingerprint"))


def _find_shard_matches(
    docs: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find and verify matches for one shard of passages in a single scan of the documents."""
    lengths = (
        sorted(passages.agg(F.collect_set("length")).first()[0]) or WINDOW_LENGTHS[:1]
    )
    passage_windows = compute_window_fingerprints(
        passages.select("passage", "words", "length"), lengths, 1
    ).filter(
        (F.get(F.lit(list(lengths)), "size_class") == F.col("length"))
        & F.expr("start + length <= size(words)")
    )
    anchors = with_index_keys(
        _select_anchors(passages, config).withColumn("size_class", F.lit(len(lengths))),
        0,
    )
    index = with_index_keys(passage_windows, config.radius).unionByName(
        anchors, allowMissingColumns=True
    )
    index = index.selectExpr(
        "key",
        "fingerprint as indexed",
        "passage",
        "start as offset",
        "size(words) as n_words",
    )

    is_anchored = F.col("anchored")
    width = F.col("n_words") + 2 * _MARGIN
    # Anchor hits in the same bucket of ``width`` words share one candidate, spanning every window that contains one.
    anchor_span_start = F.col("start") - F.col("start") % width - width
    start = F.greatest(
        F.when(is_anchored, anchor_span_start).otherwise(
            F.col("start") - F.col("offset")
        ),
        F.lit(0),
    )
    aligned_window = F.slice("words", F.greatest(start - _MARGIN, F.lit(0)) + 1, width)
    candidate_window = F.when(
        is_anchored, F.slice("words", start + 1, 3 * width + STRIDE)
    ).otherwise(aligned_window)
    candidates = (
        with_probe_keys(
            compute_window_fingerprints(docs, lengths, STRIDE, config.shingle_words)
        )
        .join(F.broadcast(index), "key")
        .withColumn("anchored", F.col("size_class") == len(lengths))
        .withColumn("hamming_distance", F.expr("bit_count(fingerprint ^ indexed)"))
        .filter(
            F.col("hamming_distance") <= F.when(is_anchored, 0).otherwise(config.radius)
        )
        .groupBy(
            "doc_id",
            "passage",
            "anchored",
            start.alias("start_word"),
            candidate_window.alias("window"),
        )
        .agg(
            F.min(F.when(~is_anchored, F.col("hamming_distance"))).alias(
                "hamming_distance"
            )
        )
    )
    return _verify_candidates(candidates, passages, config)


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the candidate windows that reach the similarity threshold.

    SimHash candidates use the aligned window. Anchor candidates use every window starting with a shared shingle.
    """
    span = F.size("words") + 2 * _MARGIN - config.shingle_words + 1
    joined = candidates.join(
        F.broadcast(passages.select("passage", "weights", span.alias("span"))),
        "passage",
    )
    passage_shingles = F.map_keys("weights")
    window_shingles = _shingles("window", config.shingle_words)
    shared_weights = F.transform(
        F.array_intersect(passage_shingles, window_shingles),
        lambda shingle: F.col("weights")[shingle],
    )
    joined = joined.filter(_weight_fraction(shared_weights) >= config.similarity)

    # Map each window shingle to its 1-based index among the passage's shingles, or 0 if absent.
    joined = joined.withColumn(
        "numbers",
        F.transform(
            window_shingles,
            lambda shingle: F.array_position(passage_shingles, shingle).cast("int"),
        ),
    )
    windows = joined.select("*", F.posexplode_outer("numbers").alias("place", "number"))
    windows = windows.filter("if(anchored, number > 0, place = 0)")
    shared_indices = F.sort_array(
        F.array_distinct(
            F.array_remove(F.slice("numbers", F.col("place") + 1, F.col("span")), 0)
        )
    )
    similarity = _weight_fraction(
        F.transform(
            shared_indices, lambda index: F.element_at(F.map_values("weights"), index)
        )
    )
    windows = windows.withColumns(
        {"similarity": similarity, "start_word": F.col("start_word") + F.col("place")}
    )
    matches = windows.filter(F.col("similarity") >= config.similarity)
    return matches.select(
        "doc_id", "passage", "similarity", "anchored", "hamming_distance", "start_word"
    )
