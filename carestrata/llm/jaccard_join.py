"""Self-join a corpus on the Jaccard similarity of word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    to_json,
    xxhash64,
    zeroifnull,
)

from carestrata.llm.minhash import LshBanding
from carestrata.llm.near_copies import (
    FINGERPRINT,
    join_similarity_classes,
    fingerprint,
    similar_texts,
)
from carestrata.llm.rows import pack_row, unpack_rows, text_or_empty
from carestrata.llm.shingles import WordShingles
from carestrata.operators.keyed import first_per_key, lookup
from carestrata.sources.scratch import materialize, materialize_with_count


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Two documents are linked if their sets of lowercased ``ngram``-word shingles have a Jaccard
    similarity of at least ``threshold``. A text with fewer words has a single n-gram, so all null,
    empty and blank texts are duplicates of each other. LSH bands and rows are chosen within
    ``max_hashes`` so that a pair at the threshold becomes a candidate with probability ``recall``,
    and more similar pairs with higher probability. Every link is verified on the full n-gram sets,
    so there are no false positives.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256

    def classes(self, docs: DataFrame, row_count: int, count_links: bool) -> DataFrame:
        """Compute similarity classes by running ``similar_texts`` with this configuration."""
        banding = LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)
        texts = docs.select(text_or_empty().alias("text"))
        shingles = WordShingles(self.ngram)
        return similar_texts(
            texts, row_count, shingles, banding, self.threshold, count_links
        )


def jaccard_join(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the similarity class and link counts of each input row, without listing pairs.

    Returns ``doc_id``; ``class_id``, the smallest id in the row's connected component;
    ``class_size``, the component's row count; ``n_links``, the number of other rows directly linked
    to it; and ``n_copies``, how many of those have identical text. Duplicate rows and rows with a
    null id are counted normally. ``class_id`` is null only if every id in the class is null.
    """
    fingerprints, row_count = materialize_with_count(
        docs.select("doc_id", *fingerprint(text_or_empty()))
    )
    duplicate_counts = fingerprints.groupBy(*FINGERPRINT).agg(
        (count("*") - 1).alias("n_copies")
    )
    with_counts = lookup(fingerprints, duplicate_counts, FINGERPRINT)
    with_classes = materialize(
        join_similarity_classes(
            with_counts, likeness.classes(docs, row_count, count_links=True)
        )
    )
    class_stats = with_classes.groupBy(*FINGERPRINT).agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    n_links = (col("n_copies") + zeroifnull("linked_rows")).alias("n_links")
    with_stats = lookup(with_classes, class_stats, FINGERPRINT)
    return with_stats.select("doc_id", "class_id", "class_size", n_links, "n_copies")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``jaccard_join`` class.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the other columns.
    Only one copy of a duplicate row is kept.
    """
    classes = likeness.classes(docs, docs.count(), count_links=False)
    packed_rows = docs.select(pack_row(), *fingerprint(text_or_empty())).withColumn(
        "variant", col("check")
    )
    metadata_hash = xxhash64(to_json(col("row").dropFields("text")))
    with_classes = join_similarity_classes(
        packed_rows.withColumn("others", metadata_hash), classes
    )
    order_by = [asc_nulls_last("row.doc_id"), "variant", "others"]
    return unpack_rows(first_per_key(with_classes, FINGERPRINT, order_by))
