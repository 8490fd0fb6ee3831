"""Score document quality with a small neural network over pooled random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from carestrata.llm.arrays import Batches, to_binary_array, split_arrays, split_batches
from carestrata.llm.network import Network, fit_network
from carestrata.llm.random_indexing import (
    POOLED_EMPHASIS,
    POOLED_SIZE,
    pool_word_vectors,
    train_word_vectors,
)
from carestrata.llm.rows import training_sample, text_or_empty

_POOLING_BATCH_BYTES = 1 << 18


class QualityModel(NamedTuple):
    """Broadcast word vectors and the network that scores their pooled features."""

    vectors: Broadcast
    network: Network


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Train word vectors on all ``docs`` and fit the network on ``labels`` (doc_id, quality).

    The network is fitted on up to ``max_examples`` labelled IDs with the lowest hashes, using text
    features only. Labels other than 0 and 1 are ignored, and the rest are averaged per ID. An ID
    with multiple texts contributes one example. Unless both classes are present, every score is
    the smoothed label mean.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(train_word_vectors(docs))
    valid_labels = labels.where(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sample = training_sample(mean_labels, max_examples, "doc_id")
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = (
        labelled.mapInArrow(
            partial(_pool_batches, vectors),
            "doc_id long, label double, features binary",
        )
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .collect()
    )
    examples.sort(key=lambda example: example.doc_id)
    features = np.frombuffer(
        b"".join(example.features for example in examples), np.float32
    )
    targets = np.array([example.label for example in examples])
    network = fit_network(features.reshape(-1, POOLED_SIZE), targets, POOLED_EMPHASIS)
    return QualityModel(vectors, network)


def _pool_batches(vectors: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _POOLING_BATCH_BYTES):
        features = pool_word_vectors(batch["text"], vectors.value).astype(np.float32)
        packed = to_binary_array(
            features.ravel(), features[0].nbytes * np.arange(len(batch) + 1)
        )
        doc_ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "label": batch["label"], "features": packed}
        )


def quality_score(model: QualityModel) -> Column:
    """Return the calibrated probability that the full ``text`` is high quality.

    Null text is scored as an empty string.
    """
    vectors, network = model

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_arrays(batches, _POOLING_BATCH_BYTES):
            yield pa.array(
                network.probabilities(pool_word_vectors(texts, vectors.value))
            )

    return score(text_or_empty())
