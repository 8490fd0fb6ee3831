"""Remove exact and near-duplicate lines across a corpus, such as menus, footers and notices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
)

from carestrata.llm.minhash import LshBanding
from carestrata.llm.near_copies import (
    FINGERPRINT,
    join_similarity_classes,
    fingerprint,
    similar_texts,
)
from carestrata.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    pack_row,
    unpack_rows,
    text_or_empty,
)
from carestrata.llm.shingles import CharacterShingles
from carestrata.operators.keyed import first_per_key
from carestrata.sources.scratch import materialize_with_count, materialized


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    recall: float = 0.99,
    max_hashes: int = 140,
) -> DataFrame:
    """Keep the first line of each similarity class, ordered by ``doc_id`` and line number.

    Texts are split on ``\\n``. Two lines are linked if their sets of lowercased
    ``shingle_size``-character shingles have a Jaccard similarity of at least ``threshold``, and
    each connected component is a class. MinHash LSH finds a pair at the threshold with probability
    ``recall``, and more similar pairs with higher probability. Every link is verified on the
    shingles, so there are no false positives.

    Returns every input row with duplicate lines removed from ``text``. Adds ``n_lines`` (the
    original line count) and ``n_removed``, overwriting input columns with those names.

    Blank lines and null or empty texts are always preserved. A null ``doc_id`` sorts last.
    Duplicate rows are treated as one document and get the same result. Different texts with the
    same id are ordered by their hash.
    """
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    row_without_text = pack_row().withField("text", when(isnotnull("text"), lit("")))
    split = docs.select(
        *document_key(),
        F.split(text_or_empty(), "\n").alias("lines"),
        row_without_text.alias("row"),
    )
    retained_lines = _find_retained_lines(
        split, CharacterShingles(shingle_size), banding, threshold
    )
    line_numbers = coalesce("kept", array().cast("array<int>"))
    deduped_text = array_join(transform(line_numbers, lambda i: col("lines")[i]), "\n")
    return unpack_rows(
        split.join(retained_lines, DOCUMENT_KEY, "left"),
        text=when(isnotnull("row.text"), deduped_text),
        n_lines=size("lines").cast("bigint"),
        n_removed=(size("lines") - size(line_numbers)).cast("bigint"),
    )


@materialized
def _find_retained_lines(
    split: DataFrame, shingles: CharacterShingles, banding: LshBanding, threshold: float
) -> DataFrame:
    """Return the sorted line numbers to retain (``kept``), omitting documents that retain none."""
    line_key = [*DOCUMENT_KEY, "number"]
    text = col("text")
    # With a non-outer explode, Catalyst would add a filter that splits each text a second time.
    lines = split.select(
        *DOCUMENT_KEY, posexplode_outer("lines").alias("number", "text")
    )
    lines = lines.withColumn("blank", ltrim(text, lit(string.whitespace)) == "")
    fingerprints, line_count = materialize_with_count(
        lines.select(*line_key, "blank", *fingerprint(text))
    )
    classes = similar_texts(
        lines.where("NOT blank"), line_count, shingles, banding, threshold
    )
    first_occurrences = first_per_key(
        join_similarity_classes(fingerprints.where("NOT blank"), classes),
        FINGERPRINT,
        line_key,
    )
    return (
        first_occurrences.select(*line_key)
        .union(fingerprints.where("blank").select(*line_key))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("number")).alias("kept"))
    )
