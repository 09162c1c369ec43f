"""Shingling, MinHash signatures and exact Jaccard similarity within a bounded group of sets."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from adweave.llm.batches import Words, mix64, lengths_to_offsets, sum_runs
from adweave.operators.components import find_local_roots

_COORDINATE_BITS = 8
_VALUE_BITS = 40


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. A pair exactly at the threshold is missed with probability
    below ``miss_rate``, and more similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 2e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("Shingles need a word, and percent must be from 1 to 100.")
        if self.coordinates > 1 << _COORDINATE_BITS or self.min_matches < 1:
            raise ValueError(
                "Use at most 256 coordinates, and enough of them to meet miss_rate."
            )

    @property
    def min_matches(self) -> int:
        """The highest candidate threshold on matching coordinates that satisfies ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        hashes, offsets = Words.of(texts, lower=True).shingles(self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return hashes[is_first[:-1]], lengths_to_offsets(
            sum_runs(is_first[:-1], offsets)
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a signature per non-empty set. Each token packs a coordinate and its MinHash."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        permuted = np.empty_like(hashes)
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in mix64(coordinates + 1) | 1
        ]
        values = mix64(np.stack(min_hashes, axis=1)) >> (64 - _VALUE_BITS)
        return (coordinates << _VALUE_BITS | values).view(np.int64)

    def linked_roots(
        self, hashes: np.ndarray, offsets: np.ndarray, num_targets: int
    ) -> np.ndarray:
        """Compare every set with the last ``num_targets`` sets by exact Jaccard similarity.

        Returns, for each set, the lowest index in its connected component of near-duplicates.
        """
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        sizes = np.diff(offsets)
        first_target = len(offsets) - 1 - num_targets
        in_current_set = np.zeros(len(unique_hashes), np.int32)
        adjacency = np.zeros((len(sizes), len(sizes)), bool)
        for i in range(len(sizes) - 1 if num_targets else 0):
            current_ids = shingle_ids[offsets[i] : offsets[i + 1]]
            start = max(i + 1, first_target)
            in_current_set[current_ids] = 1
            hits = in_current_set[shingle_ids[offsets[start] :]]
            intersection = np.add.reduceat(
                hits, offsets[start:-1] - offsets[start], dtype=np.int64
            )
            in_current_set[current_ids] = 0
            union = sizes[i] + sizes[start:] - intersection
            adjacency[i, start:] = 100 * intersection >= self.percent * union
        return find_local_roots(*np.nonzero(adjacency), len(sizes))
