"""Near-duplicate clustering with a chosen-path similarity join. Every edge is verified on the full shingle sets.

1. Documents with identical shingle sets are linked to one representative, and only that one is processed further.
2. The ``chosen_path`` trees group the remaining documents into candidate cells.
3. Each document is compared with those that share its anchor. This finds most edges while shuffling only one or two
   copies of each text.
4. Cells that still span multiple clusters get an all-pairs comparison, skipping pairs within their largest cluster.
   A very large group of near-duplicates is therefore clustered in linear time without missing edges to other documents.

Texts are compared in *tiles* of bounded size, which emit at most one edge per document rather than all pairs.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    iter_bounded_slices,
    find_run_boundaries,
    label_components_from_adjacency,
    rebatch_by_group,
)
from cohortwise.llm.chosen_path import (
    TreeConfig,
    find_candidate_cells,
    compute_signatures,
)
from cohortwise.llm.tables import repartition_and_sort, stored
from cohortwise.llm.words import SLICE_BYTES, ShingleSets, byte_lengths
from cohortwise.operators.components import connected_components
from cohortwise.operators.keyed import first_per_key
from cohortwise.operators.sizing import as_lookup, repartition_small_input

# A document uses one chunk slot plus another per this many shingles, so chunks of long texts hold fewer documents.
_SHINGLES_PER_SLOT = 512
_MAX_MATRIX_CELLS = 2**22


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    task_node: int = 2048,
    chunk_docs: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in its cluster) and ``kept``.

    Two documents share an edge if the Jaccard similarity of their word shingle sets is at least ``threshold``. Texts
    are split on ASCII whitespace and A-Z is lowercased. A pair exactly at the threshold is found with probability at
    least ``recall``, and more similar pairs are far less likely to be missed. ``task_node`` and ``chunk_docs`` only
    limit the work per task.

    A text shorter than a shingle counts as one shingle. Null and empty texts never match. Rows with the same
    ``doc_id`` are treated as one document, which can match on any of its texts. Rows with a null ID have no component
    and are kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signatures = stored(
        compute_signatures(repartition_small_input(texts), shingle_words)
    )
    valid_signatures = signatures.filter("n_shingles > 0 and doc_id is not null")
    distinct_sets = stored(first_per_key(valid_signatures, ["digest"], ["doc_id"]))
    cells = stored(
        find_candidate_cells(
            distinct_sets, TreeConfig.for_recall(threshold, recall), task_node
        )
    )

    doc_anchors = cells.groupBy("doc_id").agg(
        F.min("anchor").alias("anchor"), F.max("n_shingles").alias("n_shingles")
    )
    candidates = stored(texts.join(as_lookup(doc_anchors), "doc_id").distinct())
    anchor_edges = _find_verified_edges(
        _tile_by_anchor(candidates, chunk_docs), shingle_words, threshold
    )
    clusters = stored(connected_components(anchor_edges))
    unresolved_tiles = candidates.join(
        as_lookup(_tile_unresolved_cells(cells, clusters, chunk_docs)), "doc_id"
    )
    edges = (
        _find_verified_edges(unresolved_tiles, shingle_words, threshold)
        .union(clusters)
        .union(_find_identical_sets(valid_signatures))
    )

    components = as_lookup(connected_components(edges).toDF("doc_id", "component_id"))
    return signatures.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row for each cluster's minimum ``doc_id``, plus all rows with a null ID. All columns are preserved."""
    id_counts = clusters.filter("doc_id is not null").groupBy("doc_id", "kept").count()
    duplicates = stored(id_counts.filter("not kept or count > 1"))
    unique_docs = docs.join(
        as_lookup(duplicates.select("doc_id")), "doc_id", "anti"
    ).select(docs["*"])
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        as_lookup(repeated_ids), "doc_id", "semi"
    )
    return unique_docs.union(
        first_per_key(repeated_docs, ["doc_id"], [F.to_json("row")]).select("row.*")
    )


def _find_identical_sets(signatures: DataFrame) -> DataFrame:
    id_ranges = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = as_lookup(
        id_ranges.filter("first < last").select("digest", "first")
    )
    return signatures.join(duplicate_digests, "digest").select("doc_id", "first")


def _total_slots() -> Column:
    return F.sum(1 + F.col("n_shingles") / _SHINGLES_PER_SLOT)


def _num_chunks(n_slots: Column, n_docs: Column, chunk_docs: int) -> Column:
    return F.least(F.ceil(n_slots / chunk_docs), n_docs)


def _tile_by_anchor(candidates: DataFrame, chunk_docs: int) -> DataFrame:
    """Assign one tile per anchor. Oversized groups are split twice with different salts so that their tiles overlap."""
    chunk_counts = candidates.groupBy("anchor").agg(
        _num_chunks(_total_slots(), F.count("*"), chunk_docs).alias("chunks")
    )
    with_counts = candidates.join(
        as_lookup(stored(chunk_counts.filter("chunks > 1"))), "anchor", "left"
    ).fillna({"chunks": 1})
    salted = with_counts.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("chunks", F.lit(2))))
    )
    return salted.withColumn(
        "tile",
        F.xxhash64("anchor", "deal", F.pmod(F.xxhash64("doc_id", "deal"), "chunks")),
    )


def _tile_unresolved_cells(
    cells: DataFrame, clusters: DataFrame, chunk_docs: int
) -> DataFrame:
    """Return ``doc_id`` and ``tile`` rows pairing each member outside a cell's largest cluster with all other members.

    Members outside the largest cluster are hashed into the cell's first chunks, and that cluster into the rest.
    A tile is a pair of chunks, at least one of which is outside the largest cluster.
    """
    members = cells.join(as_lookup(clusters).toDF("doc_id", "class"), "doc_id", "left")
    members = members.withColumn("class", F.coalesce("class", "doc_id"))
    cluster_sizes = members.groupBy("cell", "class").agg(
        _total_slots().alias("places"), F.count("*").alias("docs")
    )
    cell_totals = cluster_sizes.groupBy("cell").agg(
        F.max(F.struct("places", "docs", "class")).alias("main"),
        F.sum("places").alias("places"),
        F.sum("docs").alias("docs"),
    )
    chunk_layouts = cell_totals.filter("docs > main.docs").select(
        "cell",
        F.col("main.class").alias("main_class"),
        _num_chunks(
            F.expr("places - main.places"), F.expr("docs - main.docs"), chunk_docs
        ).alias("outer_chunks"),
        _num_chunks(F.col("main.places"), F.col("main.docs"), chunk_docs).alias(
            "main_chunks"
        ),
    )
    in_main = F.col("class") == F.col("main_class")
    n_outer = F.col("outer_chunks")
    n_main = F.col("main_chunks")
    member_hash = F.xxhash64("doc_id", "cell")
    chunked = members.join(as_lookup(stored(chunk_layouts)), "cell").select(
        "cell",
        "doc_id",
        F.when(in_main, n_outer + F.pmod(member_hash, n_main))
        .otherwise(F.pmod(member_hash, n_outer))
        .alias("chunk"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(in_main, n_outer).otherwise(n_outer + n_main) - 1
            )
        ).alias("partner"),
    )
    tile = F.xxhash64(
        "cell", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    return chunked.filter("chunk != partner").select("doc_id", tile.alias("tile"))


def _find_verified_edges(
    tiled_docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compare all texts within each ``tile`` and link each document to the minimum ID of its component in that tile."""
    min_jaccard = Fraction(threshold).limit_denominator(10_000)

    def verify_tiles(batches):
        for batch in rebatch_by_group(batches, "tile"):
            tile_bounds = find_run_boundaries(batch["tile"].to_numpy())
            for tile_slice in iter_bounded_slices(
                np.add.reduceat(byte_lengths(batch["text"]), tile_bounds[:-1]),
                SLICE_BYTES,
            ):
                bounds = tile_bounds[tile_slice.start : tile_slice.stop + 1]
                rows = batch[bounds[0] : bounds[-1]]
                shingle_sets = ShingleSets.of(rows["text"], shingle_words)
                roots = [
                    start
                    + label_components_from_adjacency(
                        _compute_adjacency_matrix(
                            shingle_sets, start, stop, min_jaccard
                        )
                    )
                    for start, stop in pairwise(bounds - bounds[0])
                ]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "first": rows["doc_id"].take(np.concatenate(roots)),
                    }
                )

    grouped = repartition_and_sort(
        tiled_docs.select("tile", "doc_id", "text"), "tile", "doc_id"
    )
    return stored(
        grouped.mapInArrow(verify_tiles, "doc_id bigint, first bigint").filter(
            "doc_id != first"
        )
    )


def _compute_adjacency_matrix(
    shingle_sets: ShingleSets, start: int, stop: int, min_jaccard: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the set pairs in ``start:stop`` whose similarity is at least ``min_jaccard``.

    Intersection sizes come from multiplying the incidence matrix of shared shingles by its transpose.
    """
    sizes = np.diff(shingle_sets.bounds[start : stop + 1])
    hashes = shingle_sets.hashes[shingle_sets.bounds[start] : shingle_sets.bounds[stop]]
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(doc_freqs > 1)
    block_width = max(1, _MAX_MATRIX_CELLS // len(sizes))
    intersections = np.zeros((len(sizes), len(sizes)))
    for block_start in range(0, n_columns, block_width):
        in_block = columns // block_width == block_start // block_width
        incidence = np.zeros(
            (len(sizes), min(block_width, n_columns - block_start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    intersections *= min_jaccard.numerator + min_jaccard.denominator
    intersections -= min_jaccard.numerator * sizes
    return intersections >= min_jaccard.numerator * sizes[:, None]
