"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed span features.

A text is segmented into entities of bounded length and single non-entity tokens, which score zero.
An entity's score is the sum of its feature weights for its entity type, plus a transition weight
if it directly follows another entity.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from carestrata.llm.arrays import concat_ranges
from carestrata.llm.segments import FEATURE_BITS, MAX_TOKENS, CandidateSegments

_BATCH_TEXTS = 32
_LEARNING_RATE = 0.35
# Score of a segment with no learned weights. Negative because few segments are entities.
_PRIOR_SCORE = -8.0


class Entity(NamedTuple):
    """An entity spanning tokens ``[first, stop)``. ``kind`` is the index of its entity type."""

    first: int
    stop: int
    kind: int
    score: float = 0.0


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with ``weights`` per feature and type, and ``transitions`` per adjacent type pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity type."""
        return sum(
            (self.weights.take(column, axis=0) for column in features.T), _PRIOR_SCORE
        )

    def promising(self, candidates: CandidateSegments) -> list[Entity]:
        """Return candidate entities, pruning those that cannot improve any segmentation's score."""
        scores = self.scores(candidates.features)
        gains = self.transitions.clip(min=0)
        row, kind = np.nonzero(scores + gains.max(axis=0) + gains.max(axis=1) > 0)
        first = candidates.first[row]
        columns = (first, first + candidates.length[row], kind, scores[row, kind])
        return list(map(Entity, *(column.tolist() for column in columns)))

    def best_segmentation(self, entities: list[Entity]) -> list[Entity]:
        """Return the best-scoring non-overlapping entities, decoding spans and types jointly."""
        entities_by_start = defaultdict(list)
        paths_by_end = defaultdict(list)
        for entity in entities:
            entities_by_start[entity.first].append(entity)
        # A path is a score and a linked list of entities. ``best_outside`` is the best path ending
        # in a non-entity token. ``paths_by_end`` holds paths ending in an entity, by end position.
        best_outside = (0.0, ())
        for position in sorted(
            {boundary for entity in entities for boundary in entity[:2]}
        ):
            adjacent_paths = paths_by_end.pop(position, [])
            for entity in entities_by_start[position]:
                incoming = self.transitions[:, entity.kind]
                paths = [
                    (score + incoming[node[0].kind], node)
                    for score, node in adjacent_paths
                ]
                score, node = max([best_outside, *paths], key=_path_score)
                paths_by_end[entity.stop].append((score + entity.score, (entity, node)))
            best_outside = max([best_outside, *adjacent_paths], key=_path_score)
        selected, node = [], best_outside[1]
        while node:
            entity, node = node
            selected.append(entity)
        return selected[::-1]


def _path_score(path: tuple) -> float:
    return path[0]


def fit(
    segments: CandidateSegments,
    offsets: np.ndarray,
    labels: np.ndarray,
    num_types: int,
    epochs: int = 3,
) -> SemiCrf:
    """Train with AdaGrad to maximise the likelihood of the segment ``labels`` (-1: non-entity).

    The segments of text ``n`` lie between ``offsets[n]`` and ``offsets[n + 1]``, with tokens indexed
    from 0 in each text. Texts should be short: a batch takes one step per token of its longest text.
    """
    weights = np.zeros((1 << FEATURE_BITS, num_types), np.float32)
    model = SemiCrf(weights, np.zeros((num_types, num_types)))
    weight_sum_sq = np.full_like(weights, 0.3)
    transition_sum_sq = np.ones((num_types, num_types))
    rng = np.random.default_rng(0)
    sizes = np.diff(offsets)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(sizes))
        for start in range(0, len(order), _BATCH_TEXTS):
            texts = order[start : start + _BATCH_TEXTS]
            rows, text_idx = concat_ranges(offsets[texts], sizes[texts]), np.arange(
                len(texts)
            )
            batch = CandidateSegments(*(column[rows] for column in segments))
            score_grad, transition_grad = _compute_gradients(
                model, batch, text_idx.repeat(sizes[texts]), labels[rows]
            )

            row, kind = np.nonzero(np.abs(score_grad) > 1e-4)
            flat_idx = batch.features[row] * num_types + kind[:, None]
            active_idx, inverse = np.unique(flat_idx.ravel(), return_inverse=True)
            weight_grad = np.bincount(
                inverse, score_grad[row, kind].repeat(flat_idx.shape[1])
            )
            weight_sum_sq.flat[active_idx] += weight_grad**2
            weights.flat[active_idx] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_sum_sq.flat[active_idx])
            )
            transition_sum_sq += transition_grad**2
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_sum_sq)
            )
    return model


def _compute_gradients(
    model: SemiCrf, batch: CandidateSegments, text_idx: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed counts for each (segment, type) pair and each transition."""
    score_grad, transition_grad = forward_backward(model, batch, text_idx)
    entity_rows = np.flatnonzero(labels >= 0)
    score_grad[entity_rows, labels[entity_rows]] -= 1
    prev, curr = entity_rows[:-1], entity_rows[1:]
    adjacent = (text_idx[prev] == text_idx[curr]) & (
        batch.first[prev] + batch.length[prev] == batch.first[curr]
    )
    np.subtract.at(transition_grad, (labels[prev[adjacent]], labels[curr[adjacent]]), 1)
    return score_grad, transition_grad


def forward_backward(
    model: SemiCrf, batch: CandidateSegments, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return marginal probabilities per (segment, type) pair and expected transition counts."""
    stop = batch.first + batch.length
    num_steps = stop.max()
    num_texts = text_idx.max() + 1
    num_types = len(model.transitions)
    factors = np.exp(model.scores(batch.features).clip(max=20), dtype=np.float64)
    factors_by_start = np.zeros((num_steps, MAX_TOKENS, num_texts, num_types))
    factors_by_start[batch.first, batch.length - 1, text_idx] = factors
    transition_factors = np.exp(model.transitions)

    # Forward pass: total weight of the prefixes where an entity ends or starts at each position.
    alpha_end, alpha_start = np.zeros((2, num_steps + MAX_TOKENS, num_texts, num_types))
    alpha_outside = np.ones((num_texts, 1))
    for pos in range(num_steps):
        alpha_start[pos] = alpha_outside + alpha_end[pos] @ transition_factors
        alpha_end[pos + 1 : pos + 1 + MAX_TOKENS] += (
            alpha_start[pos] * factors_by_start[pos]
        )
        alpha_outside = alpha_outside + alpha_end[pos].sum(axis=1, keepdims=True)

    # Backward pass: total weight of the suffixes that follow or start with an entity, by position.
    beta_end = np.ones_like(alpha_end)
    beta_start = np.zeros_like(alpha_end)
    normalizer = np.ones((num_texts, 1))
    for pos in reversed(range(num_steps)):
        beta_start[pos] = (
            factors_by_start[pos] * beta_end[pos + 1 : pos + 1 + MAX_TOKENS]
        ).sum(axis=0)
        beta_end[pos] = normalizer + beta_start[pos] @ transition_factors.T
        normalizer = normalizer + beta_start[pos].sum(axis=1, keepdims=True)

    marginals = (
        alpha_start[batch.first, text_idx]
        * factors
        * beta_end[stop, text_idx]
        / normalizer[text_idx]
    )
    return marginals, transition_factors * np.einsum(
        "ptk,ptl->kl", alpha_end / normalizer, beta_start
    )
