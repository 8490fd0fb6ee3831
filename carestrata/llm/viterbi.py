"""Tokenize a batch of words into subword pieces with a single Viterbi pass over their trie.

Iterating over sorted words is a depth-first traversal of their trie. The forward scores of a prefix
do not depend on what follows it, so each word reuses the scores of its common prefix with the
previous word, and every trie node is computed once.

A unigram model selects the pieces with the highest total score. Byte-pair encoding (BPE) is defined
by merges, but its output is the only sequence in which every adjacent pair, encoded in isolation,
yields the same two pieces. It is therefore also the best path when other transitions are disallowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf
from typing import NamedTuple

# SentencePiece scores an out-of-vocabulary character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class _Piece(NamedTuple):
    length: int
    text: str
    score: float
    may_follow: dict[str, bool]


class _State(NamedTuple):
    """Matcher state: the longest input suffix that starts a piece, and the pieces ending here."""

    text: str
    pieces: list[_Piece]
    successors: dict[str, _State]


class Segmenter:
    """Viterbi segmenter over a scored vocabulary. Caches states and transitions across calls."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool) -> None:
        self._scores = scores
        self._by_merging = by_merging
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self.forget()

    def forget(self) -> None:
        """Clear the state and transition caches."""
        self._pieces: dict[str, _Piece] = {}
        self._states = {"": _State("", [], {})}
        self.remembered = 0

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece.

        Input order does not affect the segmentation, but sorted input maximises prefix reuse.
        """
        # One (state, forward score, last piece) entry per node on the current trie path.
        path = [(self._states[""], 0.0, "")]
        prev_word = ""
        by_merging = self._by_merging
        for word in words:
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            state = path[-1][0]
            for character in word[prefix_len:]:
                state = state.successors.get(character) or self._advance(
                    state, character
                )
                best_score, last_piece = -inf, character
                for length, text, score, may_follow in state.pieces:
                    _, prev_score, prev_piece = path[-length]
                    if by_merging:
                        allowed = may_follow.get(prev_piece)
                        if allowed is None:
                            allowed = may_follow[prev_piece] = self._stay_apart(
                                prev_piece, text
                            )
                        if allowed:
                            best_score, last_piece = prev_score + score, text
                            break
                    elif prev_score + score > best_score:
                        best_score, last_piece = prev_score + score, text
                path.append((state, best_score, last_piece))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(last_piece := path[end][2])
                end -= len(last_piece)
            pieces.reverse()
            yield pieces

    def _advance(self, state: _State, character: str) -> _State:
        text = state.text + character
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        if text not in self._states:
            suffixes = [
                text[i:] for i in range(len(text) - 1) if text[i:] in self._scores
            ]
            self._states[text] = _State(
                text, [*map(self._piece, [*suffixes, character])], {}
            )
        state.successors[character] = self._states[text]
        self.remembered += 1
        return self._states[text]

    def _piece(self, text: str) -> _Piece:
        score = self._scores.get(text, self._unknown_score)
        return self._pieces.setdefault(text, _Piece(len(text), text, score, {}))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that BPE (best merge first, leftmost on ties) reproduces this pair of pieces."""
        self.remembered += 1
        symbols = list(left + right)
        get_score = self._scores.get
        merge_scores = [get_score(a + b, -inf) for a, b in pairwise(symbols)]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], -inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols == ([left, right] if left else [right])
