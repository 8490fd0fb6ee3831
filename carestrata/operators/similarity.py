"""Exact edit-distance similarity join that avoids comparing all pairs within a block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    sqrt,
    xxhash64,
)

from carestrata.operators.keyed import lookup
from carestrata.session import get_task_count

MAX_EDIT_DISTANCE = 2
_MAX_SEGMENTS = 32

# Possible length changes of two edited segments, in a text at least as long as the one it matches.
_SEGMENT_LENGTH_DELTAS = [(0, 0), (1, 0), (0, 1), (1, 1), (1, -1), (-1, 1)]


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Find pairs of texts in the same block with an edit distance of 1 or 2.

    Expects distinct ``block, text`` rows. Returns ``block, text, other, distance`` with each
    unordered pair once.
    """
    pairs = generate_candidate_pairs(texts).withColumn(
        "distance", levenshtein("text", "other", MAX_EDIT_DISTANCE)
    )
    return pairs.where(col("distance") > 0).distinct()


def generate_candidate_pairs(texts: DataFrame) -> DataFrame:
    """Return ``block, text, other`` candidates that include every similar pair at least once.

    Each text is split into segments. Two edits affect at most two segments, so similar texts are
    identical outside some pair of segments, and a hash of the remaining characters (the signature)
    serves as the join key (based on Li et al., "Pass-Join", 2011). Three segments produce few
    signatures and are usually enough. In blocks where many texts would share a signature, e.g.
    because of a placeholder, segments shrink to as few as two characters so that only
    near-identical texts are joined.
    """
    coarse_signatures = _build_segment_signatures(
        texts.withColumn("affordable", lit(0)), _SEGMENT_LENGTH_DELTAS[:1]
    )
    bucket_sizes = coarse_signatures.groupBy("block", "remainder").count()
    # Signatures per text are quadratic in the segment count and must not exceed the largest bucket.
    segment_limit = least(sqrt(F.max("count") / 16), lit(_MAX_SEGMENTS)).cast("int")
    texts = lookup(
        texts,
        bucket_sizes.groupBy("block").agg(segment_limit.alias("affordable")),
        ["block"],
    )
    # Repartition on a hash, or Spark would skip the shuffle for texts just deduplicated in a few tasks.
    texts = texts.repartition(
        get_task_count(texts.sparkSession), xxhash64("block", "text")
    )

    other_signatures = _build_segment_signatures(
        texts, _SEGMENT_LENGTH_DELTAS[:1]
    ).withColumnRenamed("text", "other")
    # Force a sort-merge join: Spark's size estimate ignores exploded rows, so a broadcast is unsafe.
    candidates = _build_segment_signatures(texts, _SEGMENT_LENGTH_DELTAS).join(
        other_signatures.hint("merge"), ["remainder", "block"]
    )
    is_canonical_order = (F.length("text") > F.length("other")) | (
        col("text") > col("other")
    )
    return candidates.where(is_canonical_order).select("block", "text", "other")


def _build_segment_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash the characters outside each pair of segments, for each pair of segment length deltas."""
    text, segments, first, second = map(col, ("text", "segments", "first", "second"))
    first_delta = col("growth")[0]
    second_delta = col("growth")[1]
    length = col("length")

    def segment_offset(segment: Column) -> Column:
        return floor(length * segment / segments).cast("int")

    prefix = left(text, segment_offset(first))
    middle = text.substr(
        segment_offset(first + 1) + first_delta + 1,
        segment_offset(second) - segment_offset(first + 1),
    )
    suffix = right(text, length - segment_offset(second + 1))
    segment_count = greatest(
        least(ceil(length / 2), "affordable"), lit(MAX_EDIT_DISTANCE + 1)
    )
    # Adjacent segments have no text between them to shift, so only their combined delta matters.
    is_redundant = (
        (second == first + 1) & (second_delta != 0) & (first_delta != second_delta)
    )
    signature = xxhash64(length, first, second, prefix, middle, suffix)
    return (
        texts.withColumn("growth", explode(lit([list(pair) for pair in length_deltas])))
        .withColumn("length", F.length(text) - first_delta - second_delta)
        .withColumn("segments", segment_count)
        .withColumn("first", explode(sequence(lit(0), segments - 2)))
        .withColumn("second", explode(sequence(first + 1, segments - 1)))
        .where(~is_redundant)
        .select("block", "text", signature.alias("remainder"))
    )
