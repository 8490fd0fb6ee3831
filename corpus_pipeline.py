"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema.
``sf_dir`` is the input table directory, from which the first stage reads its labels.

Every stage processes texts of any length without truncation, treats null text as empty, preserves
nulls in other columns, drops extra columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from carestrata.llm import pieces, queries
from carestrata.llm.jaccard_join import drop_near_duplicates
from carestrata.llm.line_dedup import dedup_lines
from carestrata.sources.scratch import materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Identical texts get the same result."""
    meets_threshold = queries.fit_quality_score(docs, sf_dir) >= queries.MIN_QUALITY
    return docs.where(meets_threshold).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per near-duplicate cluster, and drop documents left blank as a result.

    Documents that were already blank are kept. Duplicate rows count as one document, and are kept
    or dropped together.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    retained_df = deduped_df.where(~is_changed | col("text").rlike(r"\S"))
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Blank documents form one cluster. Null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample oversized sources to their target weights, and sort into training order.

    Null is treated as a separate source. Rows are sampled without replacement.
    """
    mixture_df = queries.tempered_mixture(docs.select(*DOCUMENT_COLUMNS))
    return mixture_df.orderBy("position").select(*DOCUMENT_COLUMNS)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its round-trip-checked SentencePiece ids. No rows are dropped."""
    return pieces.encode(
        docs.select(*DOCUMENT_COLUMNS), queries.sentencepiece_model_path()
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.load_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
    return docs
