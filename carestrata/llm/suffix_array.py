"""Suffix array construction by grouping (GSACA), without recursion or renaming.

Implements the two-phase algorithm from Baier, "Linear-time Suffix Sorting: A New Approach for
Suffix Array Construction" (2016). The groups of one string must be processed sequentially, so the
work is vectorized across strings: each step processes the next group of every string.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from carestrata.llm.arrays import concat_ranges, runs

# Three positions must fit into one 64-bit sort key.
_POSITION_BITS = 21
MAX_POSITIONS = 1 << _POSITION_BITS


class _RefinementStep(NamedTuple):
    """Finalized groups. Each suffix is its Lyndon prefix ``repeats`` times, then suffix ``rest``."""

    suffixes: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each byte string at ``offsets``, as positions in ``data``."""
    string_ids = np.arange(len(offsets) - 1)
    if len(data) + len(offsets) > MAX_POSITIONS:
        raise ValueError(f"at most {MAX_POSITIONS} positions can be sorted at once")
    # A sentinel smaller than any byte precedes each string and follows the last one.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.int32) + 1, offsets[:-1], 0)
    symbols += np.repeat(string_ids * 257, np.diff(sentinels)).astype(np.int32)

    groups = _SuffixGroups(symbols)
    steps = _group_by_lyndon_prefix(groups, sentinels)
    rank = _rank_within_groups(groups.head, steps)
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[
        np.delete(rank, sentinels) - np.repeat(string_ids + 1, np.diff(offsets))
    ] = _positions(data)
    return suffix_array


def _positions(values: np.ndarray) -> np.ndarray:
    return np.arange(len(values))


class _SuffixGroups:
    """Groups of suffixes, each a range of suffix array slots identified by its first slot (head).

    A group's member list is written once, in text order, when the group is created. Members that
    move to another group are deleted lazily (skipped on read), which at most doubles the work.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        sorted_keys = np.sort(
            symbols.astype(np.int64) << _POSITION_BITS | _positions(symbols)
        )
        self.head, self.size, self._ending, self._list_start, self._list_size = (
            np.zeros((5, size), np.int64)
        )
        self._lists = np.empty(2 * size, np.int64)
        self._listed = 0
        starts, sizes = runs(sorted_keys >> _POSITION_BITS)
        self._form(sorted_keys & (MAX_POSITIONS - 1), starts, sizes, starts)

    def ending_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the heads and members of the groups that end at ``slots``."""
        heads = self._ending[slots]
        sizes = self._list_size[heads]
        members = self._lists[concat_ranges(self._list_start[heads], sizes)]
        return heads, members[self.head[members] == heads.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, priorities: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, in ascending priority order."""
        keys = (
            self.head[suffixes] << _POSITION_BITS | priorities
        ) << _POSITION_BITS | suffixes
        keys.sort()
        old_heads = keys >> 2 * _POSITION_BITS
        run_starts, num_moved = runs(old_heads)
        old_heads = old_heads[run_starts]
        self.size[old_heads] = num_remaining = self.size[old_heads] - num_moved
        self._ending[old_heads + np.maximum(num_remaining, 1) - 1] = old_heads
        starts, sizes = runs(keys >> _POSITION_BITS)
        slots = concat_ranges(old_heads + num_remaining, num_moved)
        self._form(keys & (MAX_POSITIONS - 1), starts, sizes, slots[starts])

    def _form(
        self,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        heads: np.ndarray,
    ) -> None:
        self.head[suffixes] = heads.repeat(sizes)
        self.size[heads] = self._list_size[heads] = sizes
        self._ending[heads + sizes - 1] = heads
        self._list_start[heads] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> list[_RefinementStep]:
    """Phase one: refine the groups in descending order until each has a single Lyndon prefix.

    The current prefixes of all unfinished suffixes partition the text into segments. For a member
    of the greatest unfinished group, the previous smaller suffix therefore starts at the segment
    before its run of members. That segment is extended over the run, which sorts its suffix after
    the rest of its own group.
    """
    prev_start = np.arange(-1, sentinels[-1])
    next_start = np.arange(1, sentinels[-1] + 1)
    lower_bounds = sentinels[:-1]
    slots = sentinels[1:] - 1
    steps = []
    while (is_active := slots > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        heads, members = groups.ending_at(slots[is_active])
        ends = next_start[members]
        bounds = np.concatenate([[True], members[1:] != ends[:-1], [True]]).nonzero()[0]
        run_lengths = bounds[1:] - bounds[:-1]
        prev_smaller = prev_start[members[bounds[:-1]]]
        rest = ends[bounds[1:] - 1]
        next_start[prev_smaller], prev_start[rest] = rest, prev_smaller
        groups.promote(prev_smaller, run_lengths)
        repeats = bounds[1:].repeat(run_lengths) - _positions(members)
        steps.append(_RefinementStep(members, repeats, rest.repeat(run_lengths)))
        slots = heads - 1
    return steps


def _rank_within_groups(head: np.ndarray, steps: list[_RefinementStep]) -> np.ndarray:
    """Phase two: sort each group, lowest first, by the smaller suffix that follows its prefix."""
    rank = np.zeros(len(head) + 1, np.int64)
    while steps:
        suffixes, repeats, rest = steps.pop()
        heads = head[suffixes]
        order = (
            (heads << _POSITION_BITS | repeats) << _POSITION_BITS | rank[rest]
        ).argsort()
        starts, sizes = runs(heads)
        rank[suffixes[order]] = concat_ranges(heads[starts], sizes)
    return rank
