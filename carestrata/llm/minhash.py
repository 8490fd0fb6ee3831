"""MinHash signatures and LSH banding sized for a target recall."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from carestrata.llm.arrays import mix_bits
from carestrata.llm.shingles import Shingles, shingle_hashes


@dataclass(frozen=True)
class LshBanding:
    """A signature of ``bands`` x ``rows`` hashes. Texts matching on a full band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity share a band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(self, texts: pa.Array, shingles: Shingles) -> np.ndarray:
        """Return the band hashes as an array of shape ``(bands, len(texts))``."""
        hashes, starts = shingle_hashes(texts, shingles)
        num_permutations = self.bands * self.rows
        multipliers = mix_bits(
            mix_bits(np.arange(1, num_permutations + 1, dtype=np.uint64))
        ) | np.uint64(1)
        signatures = np.empty((num_permutations, len(texts)), np.uint32)
        # Each odd multiplier gives a new permutation of the hash space.
        for multiplier, min_hashes in zip(multipliers.astype(np.uint32), signatures):
            hashes *= multiplier
            np.minimum.reduceat(hashes, starts, out=min_hashes)
        mixed_hashes = mix_bits((signatures + np.uint64(1)) * multipliers[:, None])
        return mixed_hashes.reshape(self.bands, self.rows, -1).sum(axis=1)
