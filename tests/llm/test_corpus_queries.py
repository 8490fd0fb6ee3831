"""Tests for the corpus queries and pipeline on the sample tables."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull, when

import corpus_pipeline
from carestrata.llm import queries, queries_sql
from carestrata.sources.extracts import load
from carestrata.sources.scratch import materialized
from tests.helpers import assert_matches_sql, rows, sql_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.llm.test_pii import expected_pii_matches
from tests.llm.test_substring_dedup import expected_dedup_rows


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def test_identical_documents_matches_sql(spark, sample_dir):
    result_df = queries.identical_documents(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.IDENTICAL_DOCUMENTS, sample_dir)


def test_nearest_vectors_matches_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.NEAREST_VECTORS, sample_dir)


def test_nearest_vectors_excludes_invalid_embeddings(spark, tmp_path):
    invalid_vectors = [[1.0, float(x)] for x in ("nan", "inf", "-inf", "1e38")] + [
        None,
        [1.0, None],
    ]
    vectors = [
        (0, [0.5, -0.01]),
        (1, [-0.26, 2.0]),
        *((20 * n, v) for n, v in enumerate(invalid_vectors, 1)),
    ]
    embeddings_df = spark.createDataFrame(
        vectors, "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows(queries.nearest_vectors(spark, str(tmp_path))) == [
        (0, 1, 1, 32 * -17 - 128)
    ]


def test_rule_based_url_verdicts_match_sql(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert set(rows(result_df, "verdict")) == {("allow",), ("block",)}
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    rule_verdicts_df = result_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_matches_sql(rule_verdicts_df, queries_sql.LISTED_URL_VERDICTS, sample_dir)


def test_pii_detection_matches_reference(spark, sample_dir):
    texts = dict(sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    actual = rows(queries.personal_data(spark, sample_dir))
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *counts, digest, spans in actual:
        matches = expected_pii_matches(texts[doc_id])
        expected_counts = Counter(pii_type for pii_type, _, _ in matches)
        expected_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in matches
        )
        assert counts == [
            expected_counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(
            expected_spans.encode()
        ).hexdigest() and spans.startswith(expected_spans)
        extra_types = [
            span.split(":")[0]
            for span in spans[len(expected_spans) :].split(",")
            if span
        ]
        assert extra_types.count("secret") == texts[doc_id].lower().count('token = "')
        assert not extra_types or any(
            character.isdigit() for character in texts[doc_id]
        )


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = load(spark, sample_dir, "labels")
    scored_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    outcomes = rows(scored_df.where("held_out"), "predicted", "quality")
    assert (
        sum(predicted == quality for predicted, quality in outcomes)
        > 0.95 * len(outcomes)
        > 0
    )


def test_repeated_substrings_matches_reference(spark, small_dir):
    pairs = sql_rows("SELECT doc_id, text FROM documents", small_dir)
    assert rows(queries.repeated_substrings(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_dedup_rows(pairs, 50)
    ]


def test_every_stage_takes_effect_with_edge_case_rows(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    rng = Random(0)
    expected_dtypes = docs.dtypes
    high_quality = (
        "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1"
    )
    vocabulary = " ".join(
        text for (text,) in sql_rows(high_quality, sample_dir)
    ).split()
    clean_texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(300)]
    # Same words with different line breaks, so only the Jaccard join detects the duplicate.
    words = clean_texts[0].split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 60]) for start in range(0, len(words), 60)
    )
    extra_rows = [
        (2_000 + n, text, None, "hot", None)
        for n, text in enumerate([*clean_texts, rewrapped])
    ]
    extra_rows += [
        (None, text, None, None, None)
        for text in [*EDGE_CASE_TEXTS, random_text(rng, 9) + "$$$ " * 99]
    ]
    docs = with_conflicting_columns(
        docs.union(spark.createDataFrame([*extra_rows, extra_rows[1]], docs.schema))
    )

    id_counts_by_stage = {"input": Counter(rows(docs, "doc_id"))}
    for name, stage in corpus_pipeline.STAGES:
        assert name == "quality_classifier" or docs.dtypes == expected_dtypes
        docs = materialized(stage)(spark, docs, sample_dir)
        id_counts_by_stage[name] = Counter(rows(docs, "doc_id"))
    raw, high_quality, line_deduped, doc_deduped, mixed, encoded = (
        id_counts_by_stage.values()
    )
    assert raw > high_quality > line_deduped > doc_deduped > mixed == encoded
    assert [line_deduped[2_000,], line_deduped[2_001,], line_deduped[2_300,]] == [
        1,
        2,
        1,
    ]
    assert [doc_deduped[(n,)] for n in range(2_000, 2_301)] == [1] * 300 + [0]
    assert 90 < sum(mixed[(n,)] for n in range(2_000, 2_300)) < 130
    assert rows(docs.where("NOT lossless")) == []


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        load(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.count() == 0 and "token_ids" in tokens_df.columns
