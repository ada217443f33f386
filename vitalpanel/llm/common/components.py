"""Distributed connected components for graphs of any size.

Each task reduces its edges to a spanning forest. Across tasks, the large-star and small-star
operations of Kiveris et al. (Connected Components in MapReduce and Beyond, 2014) contract every
component into a star rooted at its minimum node, without ever increasing the edge count.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from vitalpanel.llm.common.tables import salted_join, materialize

EDGE_SCHEMA = "node bigint, parent bigint"

# About one million edges at Spark's default Arrow batch size.
_BATCHES_PER_UNION_FIND = 100


class UnionFind:
    """Vectorized union-find over a bounded batch of rows, where ``ids`` maps each row to a node."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._node_of_row = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._node_of_row[left_rows]
        right = self._node_of_row[right_rows]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the minimum node in its component."""
        non_root = self._roots != np.arange(len(self._ids))
        return pa.record_batch(
            {"node": self._ids[non_root], "parent": self._ids[self._roots[non_root]]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``component_id``, the minimum reachable node."""
    forest = _spanning_forest(edges, links_per_task)
    while not _is_star_forest(forest):
        forest = _spanning_forest(
            _small_star(materialize(_large_star(forest))), links_per_task
        )
    return forest.withColumnRenamed("parent", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    by_parent = _symmetrize_edges(edges).groupBy("parent")
    min_neighbours = by_parent.agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    joined = salted_join(edges, materialize(min_neighbours), ["parent"])
    return joined.select("node", least("parent", "smallest").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    by_node = edges.groupBy("node")
    min_parents = by_node.agg(
        F.min("parent").alias("smallest"), count("*").alias("size")
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = salted_join(edges, materialize(min_parents), ["node"])
    return joined.select(child.alias("node"), col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(F.min("parent").alias("smallest"), count("*").alias("degree"))
    return (
        degrees.filter((col("smallest") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _spanning_forest(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Reduce the edges while preserving components; each points to a smaller ``parent``.

    The reduction is more effective on larger partitions, so small ones are coalesced first.
    """
    materialized = materialize(edges)
    coalesced = materialized.coalesce(materialized.count() // links_per_task + 1)
    return materialize(coalesced.mapInArrow(_reduce_edges, EDGE_SCHEMA).distinct())


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_UNION_FIND):
        edges = pa.Table.from_batches(batch_group)
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        )
        rows = np.arange(len(edges))
        union_find.link(rows, rows + len(edges))
        yield union_find.links()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").union(edges.select("parent", "node"))
