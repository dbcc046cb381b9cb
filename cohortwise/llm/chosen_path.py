"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document has a list of MinHash tokens, and two documents agree on a token with probability equal to their
Jaccard similarity. A tree node has several branches; each picks a few token positions by hashing its path and
routes documents to children by their tokens at those positions. A similar pair collides in about two children, so
it survives to any depth, while dissimilar pairs are quickly separated.

Spark splits a node until it fits in one task. The task keeps splitting until the nodes are small enough for an
all-pairs sketch comparison. As in the paper, documents similar to most of their node are not branched, since that
would replicate them without separating them. The output is *cells*: candidate groups to verify on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    matrix_to_binary_array,
    binary_array_to_buffer,
    matrix_to_list_array,
    mix64,
    find_run_boundaries,
    label_components_from_adjacency,
    label_components_from_edges,
    rebatch_by_group,
)
from cohortwise.llm.tables import repartition_and_sort, stored
from cohortwise.llm.words import ShingleSets, iter_text_slices
from cohortwise.operators.sizing import as_lookup

NUM_MINHASHES = 128
CELL_SCHEMA = "cell bigint, anchor bigint, doc_id bigint, n_shingles bigint"

# Node size limits. All tiny nodes in a batch are compared at once; each small node gets its own distance matrix.
_TINY_NODE, _SMALL_NODE = 16, 256
_DENSE_CORE_FRACTION = 1 / 3


@dataclass(frozen=True)
class TreeConfig:
    """Tree count, branches per node, tokens per branch, and the maximum Hamming distance of a candidate pair."""

    trees: int
    branches: int
    step_tokens: int
    radius: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> TreeConfig:
        """Return a config with the fewest trees that reach ``recall`` at similarity ``threshold``, at any depth."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        step_tokens = min(
            range(1, 9), key=lambda n_tokens: abs(threshold**n_tokens - 0.5)
        )
        distances = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(NUM_MINHASHES, n) for n in range(NUM_MINHASHES + 1)], np.float64
        )
        distance_pmf = (
            binomial_coeffs
            * (1 - threshold) ** distances
            * threshold ** (NUM_MINHASHES - distances)
        )
        # Allow the sketch comparison 1% of the false-negative budget.
        radius = min(
            int(np.searchsorted(distance_pmf.cumsum(), 1 - (1 - recall) / 100)),
            NUM_MINHASHES - 1,
        )
        collision_prob = (1 - distances / NUM_MINHASHES) ** step_tokens
        for n_branches in range(
            math.ceil(2 / threshold**step_tokens), 4 * NUM_MINHASHES
        ):
            survival_prob = (distances <= radius).astype(np.float64)
            for _ in range(1000):
                survival_prob = 1 - (1 - collision_prob * survival_prob) ** n_branches
            for n_trees in range(1, 17):
                if distance_pmf @ (1 - survival_prob) ** n_trees <= 1 - recall:
                    return cls(n_trees, n_branches, step_tokens, radius)
        raise ValueError(
            f"{NUM_MINHASHES} tokens cannot reach a recall of {recall} at a similarity of {threshold}"
        )


def compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each text's shingle count, 128-bit ``digest``, MinHash ``tokens`` and one-byte-per-token ``sketch``."""
    multipliers = (
        mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )

    def compute_batch_signatures(batches):
        for batch in iter_text_slices(batches):
            shingle_sets = ShingleSets.of(batch["text"], shingle_words)
            sizes = np.diff(shingle_sets.bounds)
            non_empty, starts = sizes > 0, shingle_sets.bounds[:-1][sizes > 0]
            hashes = shingle_sets.hashes.astype(np.uint32) | 1
            tokens = np.zeros((len(batch), NUM_MINHASHES), np.uint32)
            digests = np.zeros((len(batch), 2), np.uint64)
            tokens[non_empty] = np.transpose(
                [np.minimum.reduceat(hashes * factor, starts) for factor in multipliers]
            )
            digests[non_empty] = np.add.reduceat(
                [shingle_sets.hashes, mix64(shingle_sets.hashes)], starts, axis=1
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": matrix_to_binary_array(digests),
                    "tokens": matrix_to_list_array(tokens.view(np.int32)),
                    "sketch": matrix_to_binary_array(
                        mix64(tokens.astype(np.uint64)).astype(np.uint8)
                    ),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, tokens array<int>, sketch binary",
    )


def find_candidate_cells(
    signatures: DataFrame, config: TreeConfig, task_node: int
) -> DataFrame:
    """Return one ``CELL_SCHEMA`` row per cell member, given the materialized signatures of distinct shingle sets.

    A cell's ``anchor`` is its smallest ``doc_id``, or the smallest in the core for a dense-core cell.
    """
    roots = F.explode(
        F.sequence(F.lit(1).cast("long"), F.lit(config.trees).cast("long"))
    )
    signatures = signatures.withColumn("set", F.xxhash64("digest"))
    frontier = signatures.withColumn("node", roots)
    cells = []
    while True:
        members = _expand_branches(frontier, config)
        random_member = F.expr("min(set ^ node) ^ node").alias("set")
        sizes = stored(
            members.groupBy("node")
            .agg(F.count("*").alias("size"), random_member)
            .filter("size > 1")
        )
        small_nodes = sizes.filter(F.col("size") <= task_node)
        large_nodes = sizes.filter(F.col("size") > task_node)
        cells.append(
            _cluster_small_nodes(
                members.join(as_lookup(small_nodes.select("node")), "node", "semi"),
                config,
            )
        )
        if large_nodes.isEmpty():
            return reduce(DataFrame.unionByName, cells).distinct()
        pivots = signatures.join(as_lookup(large_nodes), "set").select(
            "node", F.col("tokens").alias("pivot")
        )
        dense_cells, remaining = _split_dense_cores(
            members.join(as_lookup(pivots), "node"), config
        )
        cells.append(dense_cells)
        frontier = remaining.select("node", "set").join(signatures, "set")


def _expand_branches(members: DataFrame, config: TreeConfig) -> DataFrame:
    branches = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(config.branches)))
    )
    positions = [
        F.pmod(F.hash("node", "branch", F.lit(n)), F.lit(NUM_MINHASHES))
        for n in range(config.step_tokens)
    ]
    child = F.xxhash64(
        "node", "branch", *(F.get("tokens", position) for position in positions)
    )
    return branches.withColumn("node", child).drop("branch")


def _split_dense_cores(
    members: DataFrame, config: TreeConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a cell for each large node that has a dense core, and the members that still need branching.

    The core contains the members within the radius of the ``pivot``, a random member. By the triangle inequality,
    any match for a core member lies within one more radius of the core's boundary. Members in that outer band are
    added to the cell and also continue branching.
    """
    distance = F.size(
        F.array_remove(
            F.zip_with("tokens", "pivot", lambda left, right: left == right), True
        )
    )
    distances = stored(
        members.select(
            "node", "doc_id", "n_shingles", "set", distance.alias("distance")
        )
    )

    in_core = F.col("distance") <= config.radius
    cores = distances.groupBy("node").agg(
        F.avg(in_core.cast("int")).alias("share"),
        F.min(F.when(in_core, F.col("doc_id"))).alias("anchor"),
        (F.max(F.when(in_core, F.col("distance"))) + config.radius).alias("reach"),
    )
    joined = distances.join(
        as_lookup(cores.filter(F.col("share") >= _DENSE_CORE_FRACTION)), "node", "left"
    )
    dense_cells = joined.filter("distance <= reach").select(
        F.col("node").alias("cell"), "anchor", "doc_id", "n_shingles"
    )
    return dense_cells, joined.filter(F.col("reach").isNull() | ~in_core)


def _cluster_small_nodes(members: DataFrame, config: TreeConfig) -> DataFrame:
    """Cluster each node that fits in one task into cells: connected components of sketches within the radius."""

    def cluster_batches(batches):
        for batch in rebatch_by_group(batches, "node"):
            sketches = binary_array_to_buffer(batch["sketch"], np.uint8)[0].reshape(
                -1, NUM_MINHASHES
            )
            nodes = batch["node"].to_numpy().view(np.uint64)
            doc_ids = batch["doc_id"].to_numpy()
            left, right = np.hstack(
                list(_iter_close_pairs(sketches, np.arange(len(batch)), nodes, config))
            )
            components = label_components_from_edges(len(batch), left, right)
            # Derive the cell id from its members, so a cell found by several trees is verified only once.
            cell_ids = np.zeros(len(batch), np.uint64)
            np.add.at(cell_ids, components, mix64(~doc_ids.view(np.uint64)))
            columns = [
                cell_ids.view(np.int64)[components],
                doc_ids[components],
                doc_ids,
                batch["n_shingles"],
            ]
            cells = pa.record_batch(columns, ["cell", "anchor", "doc_id", "n_shingles"])
            yield cells.filter(np.bincount(components)[components] > 1)

    member_sketches = members.select("node", "doc_id", "n_shingles", "sketch")
    return repartition_and_sort(member_sketches, "node", "doc_id").mapInArrow(
        cluster_batches, CELL_SCHEMA
    )


def _iter_close_pairs(
    sketches: np.ndarray, rows: np.ndarray, nodes: np.ndarray, config: TreeConfig
) -> Iterator[np.ndarray]:
    """Yield enough pairs of ``rows`` to connect the close sketches within each node. ``nodes`` must be sorted."""
    bounds = find_run_boundaries(nodes)
    sizes = np.diff(bounds)
    n_following = np.repeat(bounds[1:], sizes) - np.arange(len(rows)) - 1
    active = np.flatnonzero(np.repeat(sizes <= _TINY_NODE, sizes))
    for offset in count(1):
        active = active[n_following[active] >= offset]
        pairs = np.array([rows[active], rows[active + offset]])
        yield pairs[
            :, (sketches[pairs[0]] != sketches[pairs[1]]).sum(axis=1) <= config.radius
        ]
        if not len(active):
            break

    for start, size in zip(bounds[:-1][sizes > _TINY_NODE], sizes[sizes > _TINY_NODE]):
        members = rows[start : start + size]
        children = _compute_child_nodes(sketches[members], nodes[start], config)
        if (
            size > _SMALL_NODE
            and np.square(np.unique(children, return_counts=True)[1]).sum()
            < size**2 / 2
        ):
            order = np.argsort(children)
            yield from _iter_close_pairs(
                sketches, members[order // config.branches], children[order], config
            )
        else:
            distances = np.zeros((size, size), np.uint8)
            for column in np.ascontiguousarray(sketches[members].T):
                distances += (column[:, None] != column).view(np.uint8)
            yield np.array(
                [
                    members,
                    members[
                        label_components_from_adjacency(distances <= config.radius)
                    ],
                ]
            )


def _compute_child_nodes(
    sketches: np.ndarray, node: np.uint64, config: TreeConfig
) -> np.ndarray:
    """Return the child node id for each (member, branch) pair, flattened in row-major order."""
    path_hashes = mix64(np.arange(1, config.branches + 1, dtype=np.uint64) + node)
    children = path_hashes
    for _ in range(config.step_tokens):
        path_hashes = mix64(path_hashes)
        children = mix64(children + sketches[:, path_hashes % NUM_MINHASHES])
    return children.ravel()
