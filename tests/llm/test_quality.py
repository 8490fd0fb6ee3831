"""Test the quality classifier on synthetic prose and low-quality text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import random_indexing
from carestrata.llm.network import fit_temperature, fit_network
from carestrata.llm.quality import quality_score, train_quality_model
from carestrata.llm.random_indexing import (
    DIMENSIONS,
    pool_word_vectors,
    train_word_vectors,
)
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, word

LABEL_SCHEMA = "doc_id long, quality int"


def random_low_quality_text(rng: Random) -> str:
    words = random_text(rng, rng.randint(20, 200)).split()
    repetitive_text = f"{word(rng)} " * len(words)
    return rng.choice([" | ".join(words), "!! ".join(words).upper(), repetitive_text])


def test_word_vectors_capture_context_and_are_independent_of_partitioning(
    spark, monkeypatch
):
    texts = [f"the {pet} eats food" for pet in ("cat", "dog")] + [
        "a red car drives fast",
        None,
    ]
    vectors = train_word_vectors(documents(spark, [*enumerate(texts)], 1))
    assert np.array_equal(
        vectors, train_word_vectors(documents(spark, [*enumerate(texts)], 4))
    )
    cat, dog, car = pool_word_vectors(pa.array(["cat", "dog", "car"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog > cat @ car + 0.2

    long_text = pa.array([random_text(Random(0), 500)])
    unbatched_result = pool_word_vectors(long_text, vectors)
    monkeypatch.setattr(random_indexing, "_POOLED_WORDS", 7)
    assert pool_word_vectors(long_text, vectors) == pytest.approx(
        unbatched_result, abs=1e-5
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2_000], labels[:2_000])
    assert (
        np.mean((network.probabilities(points[2_000:]) > 0.5) == labels[2_000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    rng = Random(0)
    is_high_quality = {n: n % 4 > 0 for n in range(800)}
    records = [
        (
            n,
            (
                random_text(rng, rng.randint(20, 200))
                if is_high_quality[n]
                else random_low_quality_text(rng)
            ),
        )
        for n in is_high_quality
    ]
    edge_cases = [
        (None, text) for text in [*EDGE_CASE_TEXTS, random_text(rng, 100_000)]
    ]
    labels = [(n, int(is_high_quality[n])) for n in range(500)]
    labels += [(1, 0), (2, None), (3, 7), (None, 1), (-1, 0)]
    docs_df = documents(spark, records + records[:9] + edge_cases)
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=400
    )
    scores = rows(docs_df, "doc_id", quality_score(model))
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == is_high_quality[n]
                for n, score in scores
                if (n or 0) >= 500
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_mean_when_a_class_is_missing(
    spark, labels, expected
):
    docs_df = documents(spark, [(1, "one"), (2, None)])
    score_col = quality_score(
        train_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    )
    assert rows(docs_df, score_col) == [(pytest.approx(expected),)] * 2
