"""Ball tree for branch-and-bound maximum inner product search over integer vectors.

For any vector within ``radius`` of ``centre``, the inner product with ``q`` is at most
``q . centre + |q| radius`` (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012).
"""

from __future__ import annotations

from heapq import heappop, heappush
from io import BytesIO
from typing import NamedTuple

import numpy as np

from carestrata.llm.arrays import runs

NO_SCORE = np.iinfo(np.int64).min

_LEAF_SIZE = 128
# Relative padding for radii, well above rounding error, so upper bounds are never underestimated.
_TOLERANCE = 1e-9


class TopKResult(NamedTuple):
    """Top-k scores (descending) and IDs, one row per query. ``NO_SCORE`` pads short rows."""

    scores: np.ndarray
    ids: np.ndarray

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k in place, breaking ties by smallest ID."""
        updated_queries = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.concatenate([updated_queries.repeat(k), query_indices])
        scores = np.concatenate([self.scores[updated_queries].ravel(), scores])
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[runs(query_indices[order])[0][:, None] + np.arange(k)]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


class BallTree(NamedTuple):
    """A complete binary tree. Node ``n`` covers the vectors in index range ``spans[n]``; its
    children are nodes ``2n + 1`` and ``2n + 2``."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        """Build a tree by median-splitting each node along the axis between two distant pivots."""
        order = np.arange(len(ids))
        points = vectors.astype(np.float64)
        num_internal_nodes = 2 ** ((len(ids) - 1) // _LEAF_SIZE).bit_length() - 1
        spans, centres, radii = [(0, len(ids))], [], []
        for node, (start, stop) in enumerate(spans):
            node_points = points[order[start:stop]]
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(
                distances.max() * (1 + _TOLERANCE)
                + np.linalg.norm(centres[-1]) * _TOLERANCE
            )
            if node < num_internal_nodes:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:stop] = order[start:stop][
                    np.argsort(node_points @ (pivot_a - pivot_b))
                ]
                spans += [(start, (start + stop) // 2), ((start + stop) // 2, stop)]
        downcast_vectors = vectors.astype(
            np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
        )
        return cls(
            ids[order], downcast_vectors[order], *map(np.array, (spans, centres, radii))
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(stream := BytesIO(), **self._asdict())
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(BytesIO(data)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKResult:
        """Return each query's top ``k`` matches at or above its minimum score, excluding its own ID.

        All queries traverse the tree as one batch, visiting the node with the highest upper bound
        first. A node is pruned for any query whose current ``k``-th score exceeds its bound.
        """
        top_k = TopKResult(*np.full((2, len(query_ids), k), NO_SCORE))
        points = queries.astype(np.float64)
        thresholds = min_scores.copy()
        norms = np.linalg.norm(points, axis=1)
        score_bound = norms.max() * (np.linalg.norm(self.centres[0]) + self.radii[0])
        # Multiplying doubles is faster, and exact as long as every partial sum fits in 53 bits.
        query_matrix = points if score_bound < 2**53 else queries
        heap = [(0.0, 0, np.arange(len(query_ids)), np.full(len(query_ids), np.inf))]
        while heap:
            _, node, active_queries, bounds = heappop(heap)
            active_queries = active_queries[bounds >= thresholds[active_queries]]
            if not len(active_queries):
                continue
            if 2 * node + 1 < len(self.spans):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = points[active_queries] @ self.centres[child]
                    bounds += norms[active_queries] * self.radii[child]
                    heappush(heap, (-bounds.max(), child, active_queries, bounds))
                continue
            leaf = slice(*self.spans[node])
            scores = (
                query_matrix[active_queries]
                @ self.vectors[leaf].T.astype(query_matrix.dtype)
            ).astype(np.int64)
            non_self_mask = query_ids[active_queries, None] != self.ids[leaf]
            row, column = np.nonzero(
                (scores >= thresholds[active_queries, None]) & non_self_mask
            )
            top_k.offer(
                active_queries[row], scores[row, column], self.ids[leaf][column]
            )
            np.maximum(thresholds, top_k.scores[:, -1], out=thresholds)
        return top_k
