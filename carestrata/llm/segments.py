"""Generate candidate PII segments and their span-level features for a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carestrata.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix_bits,
)
from carestrata.llm.tokens import (
    MARK,
    WORDS_AND_PUNCTUATION,
    token_bounds,
    token_hashes,
)

MAX_TOKENS = 14
FEATURE_BITS = 18

# Words that precede or appear in PII that may not contain a digit.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau mme sra dear name born birth birthday dob "
    "street avenue road lane drive boulevard password passwd secret token key bearer dot"
).split()

# A segment with no cue word or digit must start within this many tokens after one.
_CUE_DISTANCE = 3
_CONTEXT_TOKENS = 4
_STARTS_PER_BATCH = 1 << 13


class CandidateSegments(NamedTuple):
    """Segments of ``length`` tokens starting at ``first``, each with a row of hashed features."""

    first: np.ndarray
    length: np.ndarray
    features: np.ndarray


class Tokens:
    """Word and punctuation tokens for a batch. Text ``n`` starts at token ``firsts[n]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = flatten_bytes(texts)
        self.starts, self.ends = token_bounds(
            self.data, self.offsets, WORDS_AND_PUNCTUATION
        )
        self.firsts = np.searchsorted(self.starts, self.offsets)
        lowercased = np.frombuffer(self.data.tobytes().lower(), np.uint8)
        self.words = token_hashes(lowercased, self.starts, self.ends)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.firsts, token_indices, "right") - 1

    def code_points(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token in one text, in code points."""
        base = self.offsets[text_idx]
        token_slice = slice(*self.firsts[text_idx : text_idx + 2])
        char_offsets = lengths_to_offsets(
            self.data[base : self.offsets[text_idx + 1]] & 0xC0 != 0x80
        )
        return (
            char_offsets[self.starts[token_slice] - base],
            char_offsets[self.ends[token_slice] - base],
        )

    def candidates(self, anchored: bool = True) -> Iterator[CandidateSegments]:
        """Yield batches of single-line segments. If ``anchored``, yield only segments that
        contain or closely follow a cue word or a digit."""
        start_tokens = self._near_anchors() if anchored else np.arange(len(self.starts))
        for offset in range(0, len(start_tokens), _STARTS_PER_BATCH):
            yield _featurize_segments(
                self, start_tokens[offset : offset + _STARTS_PER_BATCH], anchored
            )

    def _near_anchors(self) -> np.ndarray:
        is_anchor = np.isin(self.words, _cue_word_hashes())
        digit_offsets = np.flatnonzero(self.data - np.uint8(ord("0")) < 10)
        is_anchor[np.searchsorted(self.starts, digit_offsets, "right") - 1] = True
        near_anchor = np.zeros(len(is_anchor), bool)
        anchor_indices = np.flatnonzero(is_anchor)
        for shift in range(1 - MAX_TOKENS, _CUE_DISTANCE + 1):
            near_anchor[(anchor_indices + shift).clip(0, len(near_anchor) - 1)] = True
        return np.flatnonzero(near_anchor)


def _cue_word_hashes() -> np.ndarray:
    data, offsets = flatten_bytes(pa.array(CUE_WORDS))
    return token_hashes(data, offsets[:-1], offsets[1:])


def _combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine several integer arrays into one element-wise hash."""
    result = mix_bits(arrays[0].astype(np.uint64) + np.uint64(1))
    for array in arrays[1:]:
        result = mix_bits(result + array.astype(np.uint64))
    return result


class _TokenAttributes(NamedTuple):
    """Per-token feature inputs. ``kind`` encodes letter case, digits and punctuation; ``shape``
    adds the length of numeric tokens and whether whitespace precedes the token."""

    word: np.ndarray
    kind: np.ndarray
    shape: np.ndarray
    digits: np.ndarray
    size: np.ndarray
    cue: np.ndarray
    mark: np.ndarray


def _token_attributes(tokens: Tokens, indices: np.ndarray) -> _TokenAttributes:
    starts = tokens.starts[indices]
    size = tokens.ends[indices] - tokens.starts[indices]
    token_bytes = tokens.data[concat_ranges(starts, size)]
    offsets = lengths_to_offsets(size)

    def count_per_token(mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[offsets])

    # UTF-8 encodes the uppercase letters U+00C0 to U+00DE as 0xC3 followed by a byte below 0x9F.
    is_accented_upper = (token_bytes == 0xC3) & (np.roll(token_bytes, -1) < 0x9F)
    digits = count_per_token(np.isin(token_bytes, list(string.digits.encode())))
    upper = count_per_token(
        np.isin(token_bytes, list(string.ascii_uppercase.encode())) | is_accented_upper
    )
    first_byte = tokens.data[starts]
    is_punct = WORDS_AND_PUNCTUATION[first_byte] == MARK
    word_kind = _combine_hashes(
        np.minimum(upper, 2), digits > 0, digits + upper < size, size >= 20
    )
    kind = np.where(is_punct, first_byte, word_kind)
    has_leading_space = tokens.ends[indices - 1] != starts
    shape = _combine_hashes(
        kind, has_leading_space, np.where(digits == size, np.minimum(size, 20), 0)
    )
    word = tokens.words[indices]
    return _TokenAttributes(
        word, kind, shape, digits, size, np.isin(word, _cue_word_hashes()), is_punct
    )


def _context_attributes(
    tokens: Tokens, start_tokens: np.ndarray
) -> tuple[_TokenAttributes, np.ndarray]:
    """Return each start token's attribute window, zeroed outside its line, and a validity mask."""
    window = start_tokens[:, None] + np.arange(-_CONTEXT_TOKENS, MAX_TOKENS + 2)
    text_idx = tokens.text_of(start_tokens)[:, None]
    valid = (window >= tokens.firsts[text_idx]) & (window < tokens.firsts[text_idx + 1])
    unique_indices, inverse = np.unique(
        window.clip(0, len(tokens.starts) - 1), return_inverse=True
    )
    attributes = _token_attributes(tokens, unique_indices)
    valid &= attributes.kind[inverse] != ord("\n")
    valid[:, _CONTEXT_TOKENS:] = np.logical_and.accumulate(
        valid[:, _CONTEXT_TOKENS:], axis=1
    )
    valid[:, _CONTEXT_TOKENS::-1] = np.logical_and.accumulate(
        valid[:, _CONTEXT_TOKENS::-1], axis=1
    )
    return _TokenAttributes(*(values[inverse] * valid for values in attributes)), valid


def _featurize_segments(
    tokens: Tokens, start_tokens: np.ndarray, anchored: bool
) -> CandidateSegments:
    (word, kind, shape, digits, size, is_cue, is_punct), valid = _context_attributes(
        tokens, start_tokens
    )
    span = slice(_CONTEXT_TOKENS, _CONTEXT_TOKENS + MAX_TOKENS)
    is_anchor = (is_cue | (digits > 0))[:, _CONTEXT_TOKENS - _CUE_DISTANCE : span.stop]
    eligible = np.logical_or.accumulate(is_anchor, axis=1)[:, _CUE_DISTANCE:] | (
        not anchored
    )
    row, last_offset = np.nonzero(eligible & valid[:, span])
    first = _CONTEXT_TOKENS
    last = _CONTEXT_TOKENS + last_offset

    def sum_span(values: np.ndarray) -> np.ndarray:
        return values[:, span].cumsum(axis=1)[row, last_offset]

    def hash_span(values: np.ndarray) -> np.ndarray:
        return sum_span(_combine_hashes(values, np.arange(values.shape[1])))

    # Whitespace before the first token belongs to the context, not to the segment.
    shape[:, first] = _combine_hashes(
        kind[:, first], np.minimum(digits * (digits == size), 20)[:, first]
    )
    # Find the two nearest words before the segment, skipping punctuation.
    nearest = np.argsort(is_punct[:, first - 1 :: -1], axis=1, kind="stable")[:, :2]
    prev_word, prev2_word = np.take_along_axis(
        word[:, first - 1 :: -1], nearest, axis=1
    )[row].T
    shape_hash = hash_span(shape)
    kind_hash = hash_span(kind)
    left_context = _combine_hashes(
        kind[row, first - 1], kind[row, first - 2] * is_punct[row, first - 1]
    )
    adjacent_to_prev = (
        tokens.ends[start_tokens - 1][row] == tokens.starts[start_tokens][row]
    )
    adjacent_to_prev &= valid[row, first - 1]
    templates = [
        (last_offset,),
        (shape_hash,),
        (kind_hash,),
        (np.minimum(sum_span(digits), 30), last_offset),
        (np.minimum(sum_span(size) // 4, 12), kind_hash),
        (sum_span(word * is_cue), kind[row, first], kind[row, last]),
        (hash_span(np.where(is_cue | (size <= 2) & (digits == 0), word, 0)),),
        (word[row, last], kind[row, first]),
        (word[row, last - 1] * (last_offset > 0), shape[row, last + 1]),
        (word[row, first + 1] * (last_offset > 0), kind[row, first]),
        (left_context, adjacent_to_prev, kind[row, first]),
        (kind[row, last], shape[row, last + 1]),
        (kind[row, last], shape[row, last + 1], shape[row, last + 2]),
        (word[row, last + 1], kind[row, last]),
        (prev_word, kind[row, first]),
        (prev_word, kind[row, first - 1], kind_hash),
        (prev_word, shape_hash),
        (
            prev_word * np.isin(prev_word, _cue_word_hashes()),
            sum_span(word * is_cue),
            kind_hash,
        ),
        (prev_word, left_context, kind[row, first], kind[row, last]),
        (prev_word, prev2_word, kind[row, first]),
    ]
    hashes = [
        _combine_hashes(*values, np.array([index]))
        for index, values in enumerate(templates)
    ]
    features = (np.column_stack(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(
        np.int32
    )
    return CandidateSegments(start_tokens[row], last_offset + 1, features)
