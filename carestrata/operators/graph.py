"""Graph algorithms that converge in a logarithmic number of iterations, even on long paths.

Each iteration is checkpointed to shared storage to truncate the lineage and survive executor loss.
Only the latest checkpoint is retained.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from carestrata.operators.keyed import lookup
from carestrata.sources.scratch import IterationCheckpointer


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` with a single ``successor`` to its chain's ``end``, counting ``hops``.

    Both are null for a node that is on a cycle or leads into one. Uses pointer jumping, where each
    iteration doubles the distance covered. Every iteration resolves at least one node while an
    unresolved acyclic chain remains, so an iteration with no progress means only cycles are left.
    """
    initial_paths = links.select(
        "node",
        col("successor").alias("end"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("done"),
    )
    checkpointer = IterationCheckpointer()
    paths, unresolved_count = checkpointer.advance(initial_paths, ~col("done"))
    while unresolved_count:
        path_state = struct("end", "hops", "done")
        next_paths = paths.select(col("node").alias("end"), path_state.alias("on"))
        extended_paths = lookup(paths.where("NOT done"), next_paths, ["end"]).select(
            "node",
            coalesce("on.end", "end").alias("end"),
            (col("hops") + zeroifnull("on.hops")).alias("hops"),
            coalesce("on.done", lit(True)).alias("done"),
        )
        paths, remaining_count = checkpointer.advance(
            extended_paths.union(paths.where("done")), ~col("done")
        )
        if remaining_count == unresolved_count:
            break
        unresolved_count = remaining_count
    return paths.select(
        "node", *(when(col("done"), col(name)).alias(name) for name in ("end", "hops"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given edges (``a``, ``b``).

    The minimum nodes themselves are omitted. Alternates the large-star and small-star steps from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never
    collected; each node's minimum neighbour is aggregated and then joined back.
    """
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    checkpointer = IterationCheckpointer()
    edges, edge_count = checkpointer.advance(
        oriented_edges.where(col("high") != col("low")), lit(True)
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while edge_count and unchanged_steps < 2:
        edges, changed_count = checkpointer.advance(next(steps)(edges), col("moved"))
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    parents = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, parents, ["low"]).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    is_changed = col("low") != col("smallest")
    new_edges = lookup(edges, _smallest_neighbours(edges), ["high"], "inner").select(
        when(is_changed, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        is_changed.alias("moved"),
    )
    return new_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
