"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    regexp_extract,
    sha2,
    transform,
    when,
)

from carestrata.llm import pieces, pii, url_filter
from carestrata.llm.exact_dedup import find_exact_duplicates
from carestrata.llm.jaccard_join import jaccard_join
from carestrata.llm.line_dedup import dedup_lines
from carestrata.llm.mixing import mix_sources, tempered_sample_sizes
from carestrata.llm.pii_patterns import PATTERN_KINDS
from carestrata.llm.quality import quality_score, train_quality_model
from carestrata.llm.substring_dedup import remove_repeated_substrings
from carestrata.llm.top_k import top_inner_products
from carestrata.llm.url_filter import ALLOW, BLOCK
from carestrata.operators.keyed import lookup
from carestrata.sources.extracts import load, load_documents
from carestrata.sources.scratch import materialize

# Explicit (host, path prefix, verdict) rules, which take precedence over mined rules.
LISTED_URLS = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
MIN_QUALITY = 0.3
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table with a partition for every core."""
    return load_documents(spark, data_dir, "documents")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Rules are mined from two label sources: the ``LISTED_URLS`` verdicts and, for other URLs whose
    path ends in a labelled document's ID, that document's labels (block if low quality or toxic).
    """
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    listed_rules = spark.createDataFrame(
        LISTED_URLS, "host string, path string, verdict string"
    )
    should_block = bool_or((col("quality") == 0) | (col("toxic") == 1)).alias(
        "unwanted"
    )
    doc_labels = load(spark, data_dir, "labels").groupBy("doc_id").agg(should_block)
    doc_id = regexp_extract(url_filter.url_path(col("url")), r"/([0-9]+)(/|\.\w+)?$", 1)
    urls = lookup(pages, url_filter.listed_verdicts(pages, listed_rules), ["url"])
    doc_verdict = when(col("unwanted"), BLOCK).when(~col("unwanted"), ALLOW)
    labelled = lookup(
        urls.withColumn("doc_id", doc_id.try_cast("bigint")), doc_labels, ["doc_id"]
    )
    mined_rules = url_filter.mine_rules(
        labelled.withColumn("verdict", coalesce("verdict", doc_verdict))
    )
    return url_filter.classify_urls(pages, listed_rules, mined_rules).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    return dedup_lines(load_corpus(spark, data_dir).select("doc_id", "text"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts and digest, plus all PII spans as a string."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(matched, lambda span: span.kind == kind)).cast("bigint")

    docs = load_corpus(spark, data_dir)
    matched = col("personal_data.matched")
    tagged = col("personal_data.tagged")
    return pii.detect_pii(docs, pii.train_default_tagger(docs)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(matched), 256).alias("base_sha256"),
        format_spans(concat(matched, tagged)).alias("spans"),
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_quality_score(docs: DataFrame, data_dir: str) -> Column:
    """Train on ``docs`` and the non-holdout labels, and return the quality score of ``text``."""
    train_labels = load(docs.sparkSession, data_dir, "labels").where(~held_out())
    return quality_score(train_quality_model(docs, train_labels))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets ``MIN_QUALITY``."""
    docs = load_corpus(spark, data_dir)
    score = fit_quality_score(docs, data_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20.

    Vector components are quantised to steps of 1/64.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * 64
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    embeddings = load_documents(spark, data_dir, "embeddings")
    vectors = materialize(
        embeddings.select("vec_id", transform("embedding", quantise).alias("vector"))
    )
    return top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, 20)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Return each document's removal statistics and a digest of its remaining content.
    """
    return remove_repeated_substrings(load_corpus(spark, data_dir), 50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy to keep: the exact duplicate with the largest ID."""
    return find_exact_duplicates(load(spark, data_dir, "documents"), keep="largest")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and near-duplicate links (word 5-gram Jaccard threshold 0.8)."""
    return jaccard_join(load_corpus(spark, data_dir))


def tempered_mixture(docs: DataFrame, block_size: int = 4) -> DataFrame:
    """Mix documents, weighting sources larger than the median by the square root of their size."""
    blocks = {
        source: -(-size // block_size)
        for source, size in tempered_sample_sizes(docs).items()
    }
    return mix_sources(docs, blocks, block_size * sum(blocks.values()), block_size)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order: each document's position and slot in the tempered mixture."""
    return tempered_mixture(
        load(spark, data_dir, "documents").select("doc_id", "source")
    )


def sentencepiece_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the default model's path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they round-trip losslessly."""
    docs = load_corpus(spark, data_dir).select("doc_id", "text")
    return pieces.encode(docs, sentencepiece_model_path(tokenizer_dir)).drop("text")
