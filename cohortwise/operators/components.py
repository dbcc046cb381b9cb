"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A step never increases the edge count,
and path lengths shrink geometrically rather than by one edge per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.sizing import as_lookup
from cohortwise.storage.scratch import staged


def connected_components(
    edge_list: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its component, returned as ``parent``.

    Component roots and isolated nodes are omitted. The edge list is read twice, and ``edges_per_task`` bounds
    memory usage per task.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = edges.where(F.col("node") != F.col("parent"))

    def merge_and_stage(next_edges: DataFrame, size_reference: DataFrame) -> DataFrame:
        return staged(
            _merge_within_partitions(
                next_edges.repartition(1 + size_reference.count() // edges_per_task)
            )
        )

    edges = merge_and_stage(edges, size_reference=edges)
    while not _is_forest_of_stars(edges):
        edges = merge_and_stage(
            _small_star(staged(_large_star(edges))), size_reference=edges
        )
    return edges.distinct()


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("parent")).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = as_lookup(
        _get_min_parents(edges).withColumnRenamed("node", "parent")
    )
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(as_lookup(_get_min_parents(edges)), "node")
    return _deduplicate_edges(
        joined.select(child.alias("node"), F.col("smallest").alias("parent"))
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent after adding a self-loop to each parent."""
    with_self_loops = edges.unionByName(edges.withColumn("node", F.col("parent")))
    conflict_flags = with_self_loops.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("undecided")
    )
    return conflict_flags.where("undecided").isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Merge connected nodes within each partition to reduce the number of distributed iterations."""

    def union_find(batches):
        import numpy as np
        import pandas as pd

        if batches := list(batches):
            local_edges = pd.concat(batches)
            codes, nodes = pd.factorize(
                pd.concat([local_edges["node"], local_edges["parent"]]), sort=True
            )
            endpoints = codes.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pd.DataFrame({"node": nodes, "parent": nodes[root]})[
                root != np.arange(len(nodes))
            ]

    return edges.mapInPandas(union_find, edges.schema)
