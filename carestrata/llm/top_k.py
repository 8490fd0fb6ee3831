"""Exact top-k maximum inner product search over sharded ball trees.

Shards are searched in waves that grow by a factor of four. After each wave, every query's current
``k``-th best score becomes its pruning threshold for the remaining shards, which return nothing
below it. A wave therefore returns about ``3k`` rows per query, regardless of its shard count.
Queries are processed in blocks of bounded size, and neither side is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from carestrata.llm.arrays import concat_ranges
from carestrata.llm.ball_tree import NO_SCORE, BallTree
from carestrata.operators.keyed import top_n_per_key
from carestrata.session import get_task_count
from carestrata.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
    materialized,
)

_QUERY_KEY = ["query_id", "variant"]
_HITS_SCHEMA = "query_id long, variant long, vec_id long, score long"
_WAVE_GROWTH = 4


@materialized
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = 16_384,
    block_size: int = 2048,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding those with its own id.

    Both inputs have ``vec_id`` and an integer array ``vector``. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties are broken by the smaller id, and a query with fewer
    than ``k`` candidates returns all of them.

    Rows are dropped if the id, the vector or any component is null, or if the norm is 2**31 or
    more, which could overflow a score. Shorter vectors are zero-padded. Duplicate candidates are
    ranked individually. Duplicate queries are deduplicated, but different vectors with the same id
    each get their own ranking.
    """
    if min(k, shard_size, block_size) < 1:
        raise ValueError("k and the sizes of shards and blocks must be positive")
    spark = queries.sparkSession
    trees, num_shards = _build_shard_trees(
        _filter_valid_vectors(candidates), k, shard_size
    )
    unique_queries, num_queries = materialize_with_count(
        _filter_valid_vectors(queries)
        .distinct()
        .select(
            col("vec_id").alias("query_id"),
            xxhash64("vector").alias("variant"),
            "vector",
        )
    )
    num_blocks = num_queries // block_size + 1
    unique_queries = unique_queries.withColumn(
        "block", pmod(xxhash64(*_QUERY_KEY), lit(num_blocks))
    )

    def explode_range(start: int, stop: int):
        return explode(
            sequence(lit(start).cast("bigint"), lit(stop - 1).cast("bigint"))
        )

    def group_by_task(rows: DataFrame):
        return rows.repartition(get_task_count(spark), "shard", "block").groupBy(
            "shard", "block"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    top_hits = spark.createDataFrame([], f"{_HITS_SCHEMA}, position int")
    checkpointer = IterationCheckpointer()
    next_shard = 0
    while next_shard < num_shards:
        wave = range(next_shard, min(num_shards, max(1, _WAVE_GROWTH * next_shard)))
        thresholds = top_hits.where(col("position") == k).select(
            *_QUERY_KEY, col("score").alias("floor")
        )
        wave_queries = unique_queries.join(thresholds, _QUERY_KEY, "left").withColumn(
            "shard", explode_range(next_shard, wave.stop)
        )
        wave_trees = trees.where(col("shard").between(wave[0], wave[-1]))
        cogrouped = group_by_task(wave_queries).cogroup(
            group_by_task(wave_trees.withColumn("block", explode_range(0, num_blocks)))
        )
        hits = cogrouped.applyInArrow(search, _HITS_SCHEMA).unionByName(
            top_hits.drop("position")
        )
        ranked = top_n_per_key(hits, _QUERY_KEY, [desc("score"), "vec_id"], k)
        (top_hits, _), next_shard = checkpointer.advance(ranked, lit(True)), wave.stop
    return top_hits.select("query_id", col("position").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.where(isnotnull("vec_id") & (squared_norm < 2.0**62))


def _build_shard_trees(
    candidates: DataFrame, k: int, shard_size: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one serialized ``tree`` per ``shard``, and the number of shards."""
    # Cap duplicates at k copies, since no more can appear in a top-k result.
    counts = candidates.groupBy("vec_id", "vector").agg(
        least(count("*"), lit(k)).alias("n")
    )
    rows, num_rows = materialize_with_count(
        counts.withColumn("n", explode(sequence(lit(1), "n")))
    )
    num_shards = -(-num_rows // shard_size)
    shard_id = pmod(xxhash64("vec_id", "vector"), lit(max(num_shards, 1)))
    sharded = rows.withColumn("shard", shard_id).repartition(
        get_task_count(rows.sparkSession), "shard"
    )
    trees = sharded.groupBy("shard").applyInArrow(
        _build_tree, "shard long, tree binary"
    )
    return materialize(trees), num_shards


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix.

    Components beyond ``width`` are truncated, since they would only be multiplied by zero.
    """
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(len(vectors)).repeat(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix[:, :width]


def _build_tree(rows: pa.Table) -> pa.Table:
    tree = BallTree.build(rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]))
    return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return pa.table(
            dict.fromkeys([*_QUERY_KEY, "vec_id", "score"], np.empty(0, np.int64))
        )
    tree = BallTree.from_bytes(shard["tree"][0].as_py())
    queries = _to_padded_matrix(block["vector"], tree.vectors.shape[1])
    thresholds = block["floor"].fill_null(NO_SCORE).to_numpy()
    top_hits = tree.search(block["query_id"].to_numpy(), queries, thresholds, k)
    hit_indices = np.nonzero(top_hits.scores != NO_SCORE)
    query_keys = {name: block[name].take(hit_indices[0]) for name in _QUERY_KEY}
    return pa.table(
        query_keys
        | {"vec_id": top_hits.ids[hit_indices], "score": top_hits.scores[hit_indices]}
    )
