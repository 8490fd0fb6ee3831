"""Cluster near-duplicate texts using MinHash LSH candidates and exact Jaccard verification.

Identical texts are treated as one throughout. Pairs within an LSH bucket are never enumerated:

1. Each candidate is compared with its *pivot*, the first text it shares a band with. Candidates
   close enough to the same pivot form a *clique*, whose pairs need no comparison. A group of
   near-duplicates therefore costs one comparison per member, regardless of its size.
2. Each pivot's texts are split into blocks of bounded size. Two blocks form a *block pair* if a
   bucket contains texts from both that are not in the same clique, and a task compares those texts
   with a matrix product. Two texts share at most one block pair, so no link is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from carestrata.llm.arrays import (
    Batches,
    byte_lengths,
    chunk_slices,
    runs,
    split_batches,
    split_batches_by_group,
)
from carestrata.llm.minhash import LshBanding
from carestrata.llm.shared_keys import Entries, find_shared_keys
from carestrata.llm.shingles import Shingles, ShingleSets, lowercase_texts
from carestrata.llm.union_find import find_local_roots, find_roots
from carestrata.operators.keyed import lookup
from carestrata.session import get_task_count
from carestrata.sources.scratch import materialize, materialized

FINGERPRINT = ["owner", "check"]

_SIGNED_SHINGLES = 1 << 16
_COMPARED_SHINGLES = 1 << 17
_BLOCK_SHINGLES = 100_000
_BLOCK_TEXTS = 500


def fingerprint(text: Column) -> list[Column]:
    """Return two 64-bit hashes that together identify a text.

    LSH buckets reference a text by the first hash alone. A collision on that hash only causes the
    texts to share each other's buckets.
    """
    return [xxhash64(text).alias("owner"), xxhash64(lit(1), text).alias("check")]


def join_similarity_classes(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Join rows to the ``similar_texts`` output and give each class a common fingerprint."""
    return lookup(rows, classes, FINGERPRINT).withColumns(
        {"owner": coalesce("root", "owner"), "check": coalesce("root", "check")}
    )


@materialized
def similar_texts(
    texts: DataFrame,
    rows: int,
    shingles: Shingles,
    banding: LshBanding,
    threshold: float,
    count_links: bool = False,
) -> DataFrame:
    """Group the ``text`` column, which must not contain nulls, into similarity classes.

    ``rows`` is the input row count. Two texts are linked if their lowercased shingle sets have a
    Jaccard similarity of at least ``threshold``. Returns each text's ``fingerprint`` and the id of
    its connected component (``root``); texts absent from the result have no links. ``count_links``
    adds ``linked_rows``, the number of rows containing a different text linked to this one.
    """
    link_threshold = Fraction(threshold).limit_denominator(10**6)
    # Jaccard distance is a metric, so texts within half the maximum distance of a pivot are all
    # linked pairwise. If only classes are needed, being connected through the pivot is enough.
    clique_threshold = (1 + link_threshold) / 2 if count_links else link_threshold

    hashed_texts = texts.select(*fingerprint(col("text")), "text")
    generate_entries = partial(_band_entries, shingles, banding)
    buckets = find_shared_keys(
        hashed_texts.drop("check"), generate_entries, rows * banding.bands
    )
    members = _assign_pivot_cliques(
        _find_candidates(hashed_texts, buckets), shingles, clique_threshold
    )
    links = _verify_block_pairs(
        _meetings(buckets, members, count_links), members, shingles, link_threshold
    )

    # A clique is identified by its pivot's node id, and that pivot may belong to another clique.
    pivots = members.select(col("clique").alias("node")).distinct()
    pivot_edges = (
        members.where("clique != node").join(pivots, "node").select("node", "clique")
    )
    components = find_roots(
        links.select("a", "b").union(pivot_edges)
    ).withColumnRenamed("node", "unit")
    with_classes = lookup(
        members.withColumn("unit", _union_find_node()), components, ["unit"]
    )
    with_classes = with_classes.withColumn("root", coalesce("root", "unit"))
    if not count_links:
        return with_classes.select(*FINGERPRINT, "root")
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("clique_rows"))
    verified_counts = links.groupBy("node").agg(F.sum("linked_rows").alias("met_rows"))
    linked_rows = zeroifnull(col("clique_rows") - col("copies")) + zeroifnull(
        "met_rows"
    )
    with_counts = lookup(with_classes, clique_sizes, ["clique"]).join(
        verified_counts, "node", "left"
    )
    return with_counts.select(*FINGERPRINT, "root", linked_rows.alias("linked_rows"))


def _union_find_node() -> Column:
    """Return a text's union-find node: its clique id, or its own id if it has no clique."""
    return coalesce("clique", "node")


def _band_entries(
    shingles: Shingles, banding: LshBanding, batches: Batches
) -> Iterator[Entries]:
    for batch in split_batches(
        batches, "text", _SIGNED_SHINGLES * shingles.bytes_per_unit
    ):
        keys = banding.keys(lowercase_texts(batch["text"]), shingles)
        yield keys.ravel(), np.tile(batch["owner"].to_numpy(), banding.bands)


@materialized
def _find_candidates(owned: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the distinct texts that share an LSH bucket.

    Each has a ``node`` id, a row count (``copies``) and its pivot's ``owner`` hash (``home``).
    """
    pivot_keys = buckets.groupBy("owner").agg(F.min("leader").alias("home"))
    candidate_rows = lookup(owned, pivot_keys, ["owner"], "inner")
    distinct_texts = candidate_rows.groupBy(*FINGERPRINT, "home", "text").agg(
        count("*").alias("copies")
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


@materialized
def _assign_pivot_cliques(
    candidates: DataFrame, shingles: Shingles, closeness: Fraction
) -> DataFrame:
    """Assign each candidate a ``block`` and, if similar enough, its pivot's id as ``clique``."""
    block_bytes = _BLOCK_SHINGLES * shingles.bytes_per_unit
    padded_size = octet_length("text").cast("bigint") + block_bytes // _BLOCK_TEXTS
    candidate_sizes = candidates.select("home", padded_size.alias("load"))
    pivots = (
        candidates.select(
            col("owner").alias("home"), struct("node", "text").alias("pivot")
        )
        .unionByName(candidate_sizes, allowMissingColumns=True)
        .groupBy("home")
        .agg(
            F.min("pivot").alias("pivot"),
            ceil(F.sum("load") / block_bytes).alias("blocks"),
        )
        .dropna()
    )

    @arrow_udf("boolean")
    def is_close(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
        sizes = byte_lengths(texts) + byte_lengths(pivot_texts)
        chunks = chunk_slices(sizes, _COMPARED_SHINGLES * shingles.bytes_per_unit)
        counts = [
            _intersection_union_sizes(texts[chunk], pivot_texts[chunk], shingles)
            for chunk in chunks
        ]
        return pa.array(_meets_threshold(*np.hstack(counts), closeness))

    is_not_pivot = col("node") != col("pivot.node")
    in_clique = is_close(
        when(is_not_pivot, col("text")), when(is_not_pivot, col("pivot.text"))
    )
    return lookup(candidates, pivots, ["home"], "inner").select(
        *candidates.drop("home").columns,
        when(in_clique, col("pivot.node")).alias("clique"),
        xxhash64("home", in_clique, pmod("check", "blocks")).alias("block"),
    )


def _intersection_union_sizes(
    texts: pa.Array, other_texts: pa.Array, shingles: Shingles
) -> np.ndarray:
    """Return each pair's shingle intersection and union sizes. Two nulls compare as equal."""
    all_texts = pa.concat_arrays([texts, other_texts]).fill_null("")
    interleaved = all_texts.take(np.arange(len(all_texts)).reshape(2, -1).T.ravel())
    sets = ShingleSets(lowercase_texts(interleaved), np.full(len(texts), 2), shingles)
    intersection_sizes = np.diff(sets.group_columns)
    return np.array(
        [intersection_sizes, sets.sizes[::2] + sets.sizes[1::2] - intersection_sizes]
    )


def _meets_threshold(
    intersection_sizes: np.ndarray, union_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _meetings(buckets: DataFrame, members: DataFrame, count_links: bool) -> DataFrame:
    """Return one row per ``node`` to compare in each (``low``, ``high``) block pair."""
    bucket_members = buckets.join(
        members.select("owner", "node", "clique", "block"), "owner"
    )
    # ``owner`` is a hash, so its minimum samples a clique with probability proportional to size.
    main_clique = min_by("clique", when(isnotnull("clique"), col("owner"))).alias(
        "main"
    )
    needs_comparison = F.min(_union_find_node()) < F.max(_union_find_node())
    if count_links:
        # A pivot with no clique shares a union-find node with its near-duplicates, but is not
        # included in their clique's row count.
        needs_comparison |= bool_or(isnull("clique"))
    bucket_stats = bucket_members.groupBy("key").agg(
        main_clique, needs_comparison.alias("mixed")
    )
    node_groups = materialize(
        lookup(bucket_members, bucket_stats.where("mixed"), ["key"], "inner")
        .groupBy("key", "main", "clique", "block")
        .agg(collect_set("node").alias("nodes"))
    )
    non_main_groups = node_groups.where(~_same_clique("clique", "main")).select(
        "key",
        *(col(name).alias(f"stray_{name}") for name in ("clique", "block", "nodes")),
    )
    nodes = array_distinct(flatten(collect_list(concat("nodes", "stray_nodes"))))
    is_self_pair = (col("block") == col("stray_block")) & (size("nodes") == 1)
    return (
        node_groups.join(non_main_groups, "key")
        .where(~_same_clique("clique", "stray_clique") & ~is_self_pair)
        .groupBy(
            least("block", "stray_block").alias("low"),
            greatest("block", "stray_block").alias("high"),
        )
        .agg(nodes.alias("nodes"))
        .select("low", "high", explode("nodes").alias("node"))
    )


def _same_clique(first: str, second: str) -> Column:
    return coalesce(col(first) == col(second), lit(False))


@materialized
def _verify_block_pairs(
    meetings: DataFrame, members: DataFrame, shingles: Shingles, threshold: Fraction
) -> DataFrame:
    """Return ``linked_rows`` and a spanning forest edge per block pair and linked ``node``."""
    texts = members.select(
        "node", _union_find_node().alias("unit"), "block", "copies", "text"
    )
    return (
        lookup(meetings, texts, ["node"], "inner")
        .repartition(get_task_count(members.sparkSession), "low", "high")
        .sortWithinPartitions("low", "high", "block")
        .mapInArrow(
            partial(_compare_block_pairs, shingles, threshold),
            "node long, linked_rows long, a long, b long",
        )
    )


def _compare_block_pairs(
    shingles: Shingles, threshold: Fraction, batches: Batches
) -> Batches:
    max_bytes = _COMPARED_SHINGLES * shingles.bytes_per_unit
    for batch in split_batches_by_group(batches, ["low", "high"], "text", max_bytes):
        low, high, block, unit, copies = (
            batch[name].to_numpy()
            for name in ("low", "high", "block", "unit", "copies")
        )
        starts, lengths = runs(low, high)
        sets = ShingleSets(lowercase_texts(batch["text"]), lengths, shingles)
        matches = []
        low_counts, high_counts = (
            np.add.reduceat(block == side, starts, dtype=int) for side in (low, high)
        )
        for pair_index, (start, stop) in enumerate(zip(starts, starts + lengths)):
            left = slice(start, start + low_counts[pair_index])
            right = slice(stop - high_counts[pair_index], stop)
            intersection_sizes = sets.intersections(pair_index, left, right)
            union_sizes = (
                sets.sizes[left, None] + sets.sizes[right] - intersection_sizes
            )
            matches.append(
                np.argwhere(
                    _meets_threshold(intersection_sizes, union_sizes, threshold)
                )
                + (start, right.start)
            )
        a, b = np.concatenate(matches).T
        a, b, linked_rows = a[a < b], b[a < b], np.zeros(len(batch), np.int64)
        np.add.at(linked_rows, a, copies[b])
        np.add.at(linked_rows, b, copies[a])
        edges = {"a": unit, "b": unit[find_local_roots(len(batch), a, b)]}
        result = pa.record_batch(
            {"node": batch["node"], "linked_rows": linked_rows} | edges
        )
        yield result.filter(linked_rows > 0)
