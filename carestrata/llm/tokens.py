"""Vectorized tokenization and token hashing for batches of UTF-8 text."""

from __future__ import annotations

import string

import numpy as np

from carestrata.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix_bits,
)

# Byte classes: a separator, part of a word, or a single-byte token.
GAP, LETTER, MARK = range(3)


def _byte_kinds(punctuation: str) -> np.ndarray:
    kinds = np.full(256, LETTER, np.uint8)
    kinds[list(string.whitespace.encode())] = GAP
    kinds[list(punctuation.encode())] = MARK
    return kinds


WORDS = _byte_kinds("")
WORDS_AND_PUNCTUATION = _byte_kinds(string.punctuation + "\n")


def token_bounds(
    data: np.ndarray, offsets: np.ndarray, byte_kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each token in the texts at ``offsets``. Tokens never span texts."""
    kinds = np.frombuffer(data.tobytes().translate(byte_kinds.tobytes()), np.uint8)
    is_letter = kinds == LETTER
    in_token = kinds != GAP
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    is_boundary[offsets] = True
    return (
        np.flatnonzero(in_token & is_boundary[:-1]),
        np.flatnonzero(in_token & is_boundary[1:]) + 1,
    )


def token_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each token."""
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining_bytes = (ends - starts).repeat(block_counts) - block_offsets
    excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    blocks = (
        sliding_uint64(data)[starts.repeat(block_counts) + block_offsets]
        << excess_bits
        >> excess_bits
    )
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(
        mix_bits(mix_bits(blocks) + remaining_bytes.view(np.uint64)),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])
