"""Numpy views of Arrow batches, and the hashing and ragged-array steps that tasks share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
Columns = tuple[np.ndarray, ...]

# The golden ratio as an odd 64-bit fraction, the usual multiplier of multiplicative hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each string or binary value; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items in portions that exceed ``limit`` by less than their last item."""
    starts, _ = runs(lengths_to_offsets(sizes + 1)[:-1] // limit)
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(sizes)]))


def split_batches(batches: Batches, column: str, limit: int) -> Batches:
    """Batches cut to about ``limit`` bytes of one column. Values are never cut."""
    for batch in batches:
        for rows in chunk_slices(byte_lengths(batch[column]), limit):
            yield batch[rows]


def split_batches_by_group(
    batches: Batches, keys: Sequence[str], column: str, limit: int
) -> Batches:
    """``small_batches`` that never part consecutive rows with equal ``keys``."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts, _ = runs(*(held[key].to_numpy() for key in keys))
        *full, rest = chunk_slices(
            np.add.reduceat(byte_lengths(held[column]), starts), limit
        )
        for groups in full:
            yield held[starts[groups.start] : starts[groups.stop]]
        held = held[starts[rest.start] :]
    if held is not None:
        yield held


def buffer_arrays(parts: Iterable[Columns], limit: int) -> Iterator[Columns]:
    """Tuples of arrays, joined until they have ``limit`` rows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= limit:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def split_arrays(columns: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """Arrays of text cut to about ``limit`` bytes. Values are never cut."""
    for texts in columns:
        for rows in chunk_slices(byte_lengths(texts), limit):
            yield texts[rows]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of an array without nulls, not copied, and their offsets."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the next eight bytes as one number; zeros stand beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of rows that are equal in all columns."""
    edge = np.zeros(len(columns[0]) + 1, bool)
    edge[0] = edge[-1] = True
    for values in columns:
        edge[1:-1] |= values[1:] != values[:-1]
    bounds = edge.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, concatenated."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one, non-linear mix of unsigned integers of any width."""
    bits = 8 * values.itemsize
    mixed = values * values.dtype.type(_GOLDEN_RATIO_64 >> (64 - bits))
    mixed ^= mixed >> values.dtype.type(bits // 2 - 1)
    return mixed


def doubling_steps(size: int) -> Iterator[int]:
    """By how much to widen a window of one, each time at most to double, to reach ``size``."""
    width = 1
    while width < size:
        yield (step := min(width, size - width))
        width += step


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive unsigned integers."""
    for step in doubling_steps(size):
        later = values[step:]
        values = mix_bits(values[:-step])
        values += later
    return mix_bits(values)
