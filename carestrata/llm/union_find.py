"""Local and distributed union-find. The root of each connected component is its smallest node."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from carestrata.llm.arrays import Batches, buffer_arrays
from carestrata.operators.keyed import lookup
from carestrata.sources.scratch import IterationCheckpointer

_TASK_EDGES = 1 << 19


def find_local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the root of each of ``size`` nodes, given the edges ``(a[i], b[i])``."""
    parent = np.arange(size)
    while (needs_union := a != b).any():
        high = np.maximum(a, b)[needs_union]
        low = np.minimum(a, b)[needs_union]
        np.minimum.at(parent, high, low)
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[high], parent[low]
    return parent


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, given edges between numeric ids ``a`` and ``b``.

    The forest is stored as a DataFrame. In each iteration, tasks first run a local union-find on a
    bounded number of edges. Every root with an edge to a smaller root is then linked to the
    smallest one (union), paths are halved until fully compressed (find), and only edges between
    different components are kept. The number of components halves at least every two iterations,
    and no component ever has to be collected in one place.
    """
    forest_checkpointer = IterationCheckpointer()
    edge_checkpointer = IterationCheckpointer()
    edges, num_edges = edge_checkpointer.advance(
        edges.select("a", "b").where("a != b"), lit(True)
    )
    forest = edges.toDF("node", "root").limit(0)
    while num_edges:
        root_edges = edges.coalesce(num_edges // _TASK_EDGES + 1).mapInArrow(
            _union_local_edges, "a long, b long"
        )
        edges, _ = edge_checkpointer.advance(root_edges, lit(True))
        forest = forest.union(edges.groupBy("a").agg(F.min("b")))
        changed = True
        while changed:
            compressed = _replace_with_parents(
                forest.withColumn("parent", col("root")), "root", forest
            )
            forest, changed = forest_checkpointer.advance(
                compressed, col("root") != col("parent")
            )
            forest = forest.select("node", "root")
        relabelled_edges = _replace_with_parents(
            _replace_with_parents(edges, "a", forest), "b", forest
        )
        edges, num_edges = edge_checkpointer.advance(
            relabelled_edges.where("a != b"), lit(True)
        )
    return forest


def _union_local_edges(batches: Batches) -> Batches:
    """Replace the input edges with one from each non-root node ``a`` to its local root ``b``."""
    edge_arrays = ((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches)
    for endpoints in buffer_arrays(edge_arrays, _TASK_EDGES):
        nodes, (a, b) = np.unique(np.array(endpoints, np.int64), return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), a, b)]
        yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _replace_with_parents(rows: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, leaving roots unchanged."""
    parents = forest.select(col("node").alias(column), col("root").alias("above"))
    joined = lookup(rows, parents, [column])
    return joined.withColumn(column, coalesce("above", column)).drop("above")
