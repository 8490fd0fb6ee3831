"""Train word vectors by random indexing (Kanerva et al., 2000) and pool them per document.

Every word has a fixed sparse random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours throughout the corpus, rotated by their distance. Words are hashed into a
fixed number of slots, so the embedding table is 8 MB regardless of corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm.arrays import Batches, to_binary_array, flatten_bytes, split_batches
from carestrata.llm.rows import text_or_empty
from carestrata.llm.tokens import WORDS_AND_PUNCTUATION, token_bounds, token_hashes

SLOTS = 1 << 16
DIMENSIONS = 32
POOLED_SIZE = 2 * DIMENSIONS + 4
# Prior feature weights: each pooled vector as a whole has the same weight as one scalar feature.
POOLED_EMPHASIS = np.repeat([DIMENSIONS**-0.5, 1], [2 * DIMENSIONS, 4])

_SIGNS = (1, -1, 1, -1)
_WINDOW = 2
_BLOCKS = 256
_COUNTED_BYTES = 1 << 18
_POOLED_WORDS = 1 << 15


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train a unit vector per hash slot on all texts, weighting context and index vectors equally.

    The context vector groups words with similar usage; the index vector keeps them distinguishable.
    """
    schema = "block long, sums binary"
    partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_contexts, schema
    )
    contexts = np.zeros((_BLOCKS, SLOTS * DIMENSIONS // _BLOCKS), np.float32)
    for block, sums in (
        partial_sums.repartition("block").mapInArrow(_sum_blocks, schema).collect()
    ):
        contexts[block] = np.frombuffer(sums, np.float32)
    index_vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    np.put_along_axis(index_vectors, _index_positions().T, np.array([_SIGNS]), axis=1)
    return _l2_normalize(
        _l2_normalize(contexts.reshape(index_vectors.shape))
        + _l2_normalize(index_vectors)
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute ``POOLED_SIZE`` features over each full text, or zeros if it has no tokens.

    The features are the mean and standard deviation of the word vectors, the norm of the mean, the
    similarity of adjacent words, the log token count and the log type-token ratio.
    """
    slots, text_offsets = _token_slots(texts)
    features = np.zeros((len(texts), POOLED_SIZE))
    sums = features[:, :DIMENSIONS]
    squares = features[:, DIMENSIONS : 2 * DIMENSIONS]
    mean_norm, similarity, log_count, diversity = features[:, 2 * DIMENSIONS :].T
    for row, (start, stop) in enumerate(pairwise(text_offsets.tolist())):
        for offset in range(start, stop, _POOLED_WORDS):
            word_vecs = vectors.take(
                slots[offset : min(offset + _POOLED_WORDS + 1, stop)], axis=0
            )
            similarity[row] += np.einsum("ij,ij->", word_vecs[1:], word_vecs[:-1])
            word_vecs = word_vecs[:_POOLED_WORDS]
            sums[row] += np.einsum("ij->j", word_vecs)
            squares[row] += np.einsum("ij,ij->j", word_vecs, word_vecs)
        diversity[row] = np.count_nonzero(np.diff(np.sort(slots[start:stop]))) + (
            stop > start
        )
    counts = np.maximum(np.diff(text_offsets), 1)
    sums /= counts[:, None]
    squares[:] = np.sqrt((squares / counts[:, None] - sums**2).clip(min=0))
    mean_norm[:], similarity[:] = np.linalg.norm(sums, axis=1), similarity / counts
    log_count[:] = np.log1p(np.diff(text_offsets))
    diversity[:] = np.log1p(diversity) - log_count
    return features


def _token_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of every word and punctuation token, and per-text token offsets."""
    data, offsets = flatten_bytes(texts)
    starts, ends = token_bounds(data, offsets, WORDS_AND_PUNCTUATION)
    slots = token_hashes(data, starts, ends) & np.uint64(SLOTS - 1)
    return slots.astype(np.int32), np.searchsorted(starts, offsets)


def _index_positions() -> np.ndarray:
    """Return the positions of the index vectors' nonzero entries, indexed by sign and slot."""
    rng = np.random.default_rng(0)
    n_signs = len(_SIGNS)
    band_size = DIMENSIONS // n_signs
    positions = (
        rng.integers(band_size, size=(n_signs, SLOTS))
        + band_size * np.arange(n_signs)[:, None]
    )
    return ((positions + rng.integers(DIMENSIONS, size=SLOTS)) % DIMENSIONS).astype(
        np.int8
    )


def _count_contexts(batches: Batches) -> Batches:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    positions = _index_positions()
    for batch in split_batches(batches, "text", _COUNTED_BYTES):
        slots, text_offsets = _token_slots(batch["text"])
        text_idx = np.repeat(np.arange(len(batch)), np.diff(text_offsets))
        row_offsets = slots.astype(np.int64) * DIMENSIONS
        nonzero_dims = positions.take(slots, axis=1)
        for distance in range(1, _WINDOW + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_text = (text_idx[left] == text_idx[right]).astype(np.int64)
            for word, neighbour, shift in (
                (left, right, distance),
                (right, left, -distance),
            ):
                for sign, dims in zip(_SIGNS, nonzero_dims):
                    flat_idx = row_offsets[word] + (
                        (dims[neighbour] + shift) & (DIMENSIONS - 1)
                    )
                    np.add.at(sums, flat_idx, sign * same_text)
    blocks = sums.reshape(_BLOCKS, -1)
    nonzero = np.flatnonzero(blocks.any(axis=1))
    offsets = blocks[0].nbytes * np.arange(len(nonzero) + 1)
    yield pa.record_batch(
        {"block": nonzero, "sums": to_binary_array(blocks[nonzero].ravel(), offsets)}
    )


def _sum_blocks(batches: Batches) -> Batches:
    """Merge partial sums per block, using integers so totals do not depend on partitioning."""
    totals = defaultdict(int)
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] = totals[block] + np.frombuffer(sums.as_buffer(), np.int64)
    for block, sums in totals.items():
        yield pa.record_batch(
            {"block": [block], "sums": [sums.astype(np.float32).tobytes()]}
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
