"""Shingle batches of texts, producing hashes for signatures and exact IDs for verification."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carestrata.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    ngram_hashes,
    lengths_to_offsets,
    runs,
)
from carestrata.llm.tokens import WORDS, token_bounds, token_hashes

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class CharacterShingles:
    """Character n-grams of ``size`` code points. A shorter text yields a single shingle."""

    size: int = 5
    bytes_per_unit = 1

    def units(self, texts: pa.Array, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return an ID for each code point in the batch, and the code point count per text."""
        encoded = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
        char_ids = np.frombuffer(encoded, np.uint32)
        if exact:
            char_ids = np.cumsum(np.bincount(char_ids) > 0).take(char_ids)
        return char_ids, pc.utf8_length(texts).to_numpy()


@dataclass(frozen=True)
class WordShingles:
    """N-grams of ``size`` words, split on ASCII whitespace. A shorter text yields one shingle."""

    size: int = 5
    bytes_per_unit = 6

    def units(self, texts: pa.Array, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return an ID for each word in the batch, and the word count per text."""
        data, offsets = flatten_bytes(texts)
        starts, ends = token_bounds(data, offsets, WORDS)
        if exact:
            words = to_binary_array(
                data, np.append(np.column_stack([starts, ends]), len(data))
            )
            word_ids = _dictionary_encode(words.take(np.arange(0, len(words), 2))) + 1
        else:
            word_ids = token_hashes(data, starts, ends).astype(np.uint32)
        return word_ids, np.diff(np.searchsorted(starts, offsets))


# Exact unit IDs are small positive integers valid only within one batch. Non-exact IDs are stable
# across batches.
Shingles = CharacterShingles | WordShingles


def lowercase_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, replacing any invalid UTF-8 bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw])
    return pc.utf8_lower(texts)


def shingle_hashes(
    texts: pa.Array, shingles: Shingles
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's shingle hashes, including duplicates, and each text's start offset."""
    units, offsets = _pad_short_texts(
        *shingles.units(texts, exact=False), shingles.size
    )
    return (
        _replace_boundary_shingles(
            ngram_hashes(units, shingles.size), offsets, shingles.size
        ),
        offsets[:-1],
    )


class ShingleSets:
    """Exact shingle sets for texts arranged in consecutive groups of the given ``group_sizes``.

    ``sizes`` holds the size of each set. Each shingle shared by multiple texts in a group is a
    column of the incidence matrix. The columns of group ``n`` start at ``group_columns[n]``.
    """

    def __init__(
        self, texts: pa.Array, group_sizes: np.ndarray, shingles: Shingles
    ) -> None:
        units, offsets = _pad_short_texts(
            *shingles.units(texts, exact=True), shingles.size
        )
        self._firsts = lengths_to_offsets(group_sizes)
        position_bits = int(group_sizes.max()).bit_length()
        group_shift = 63 - len(group_sizes).bit_length()
        shingle_ids = _ngram_ids(units, shingles.size, group_shift - position_bits)
        group_ids = np.arange(len(group_sizes)).repeat(group_sizes)
        text_keys = (
            group_ids << group_shift | np.arange(len(texts)) - self._firsts[group_ids]
        )

        keys = (
            _replace_boundary_shingles(shingle_ids, offsets, shingles.size)
            << position_bits
        )
        keys |= text_keys.repeat(np.diff(offsets))[: len(keys)]
        keys.sort()
        keys = keys[runs(keys)[0]]
        rows = self._firsts[keys >> group_shift] + (keys & (1 << position_bits) - 1)
        starts, doc_freqs = runs(keys >> position_bits)
        is_shared = doc_freqs > 1
        self.sizes = np.bincount(rows, minlength=len(texts))
        self.group_columns = np.searchsorted(
            keys[starts[is_shared]] >> group_shift, np.arange(len(group_sizes) + 1)
        )
        self._rows = rows[is_shared.repeat(doc_freqs)]
        self._holders = doc_freqs[is_shared]
        self._column_starts = lengths_to_offsets(self._holders)

    def intersections(self, group: int, left: slice, right: slice) -> np.ndarray:
        """Count shared shingles for each pair of distinct ``left`` and ``right`` texts in a group."""
        first, stop = self._firsts[group : group + 2]
        left, right = (
            slice(side.start - first, side.stop - first) for side in (left, right)
        )
        counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
        for column in range(*self.group_columns[group : group + 2], _MATRIX_COLUMNS):
            end = min(column + _MATRIX_COLUMNS, self.group_columns[group + 1])
            rows = self._rows[self._column_starts[column] : self._column_starts[end]]
            incidence = np.zeros((stop - first, end - column), np.float32)
            incidence[
                rows - first, np.arange(end - column).repeat(self._holders[column:end])
            ] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts


def _pad_short_texts(
    units: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Right-pad texts shorter than one shingle with zeros, and return the units and text offsets."""
    pad_lengths = np.maximum(size - counts, 0)
    if pad_lengths.any():
        units = np.insert(units, np.repeat(np.cumsum(counts), pad_lengths), 0)
    return units, lengths_to_offsets(counts + pad_lengths)


def _replace_boundary_shingles(
    ngrams: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Overwrite each shingle that crosses a text boundary with its own text's first shingle."""
    ngrams[offsets[1:-1, None] - np.arange(1, size)] = ngrams[offsets[:-2], None]
    return ngrams


def _ngram_ids(units: np.ndarray, size: int, max_bits: int) -> np.ndarray:
    """Return a collision-free ID of at most ``max_bits`` bits for each n-gram of ``size`` units."""
    count = len(units) - size + 1
    base = int(units.max()) + 1
    ids, upper_bound = units[:count], base
    for offset in range(1, size):
        if upper_bound * base >= 2**63:
            ids = _dictionary_encode(pa.array(ids))
            upper_bound = count
        ids = ids * base + units[offset : offset + count]
        upper_bound = upper_bound * base
    return ids if upper_bound <= 2 ** max_bits else _dictionary_encode(pa.array(ids))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
