"""Inner product bounds computed from per-segment means and standard deviations.

Over a segment of n components, the inner product is n times the product of the means plus n times
the covariance, and the covariance is bounded by the product of the standard deviations. Shorter
segments give tighter bounds, so candidate pairs are pruned at progressively finer levels and only
the remaining pairs are scored exactly.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Exclusive bounds on scores, which are 64-bit integers.
LOWEST, HIGHEST = -(1 << 62), 1 << 62

# Summaries are float32, so bounds are widened per segment by this fraction of the norms' product.
_ROUNDING_TOLERANCE = 2.0**-20
_ANCHORS_PER_BATCH = 64
_FIRST_ROWS, _MOST_ROWS = 256, 4_096
_PRODUCTS_PER_BATCH = 1 << 18


def summarise_segments(matrix: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each row's interleaved segment means and stddevs, zero-padding the last segment."""
    padded = np.pad(
        matrix.astype(float), [(0, 0), (0, -matrix.shape[1] % segment_length)]
    )
    segments = padded.reshape(
        len(matrix), padded.shape[1] // segment_length, segment_length
    )
    stats = np.stack([segments.mean(axis=2), segments.std(axis=2)], axis=2)
    return stats.reshape(len(matrix), 2 * segments.shape[1]).astype(np.float32)


class Block(NamedTuple):
    """Integer vectors with their labels, norms and per-level segment statistics."""

    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(
        cls, labels: np.ndarray, vectors: np.ndarray, summaries: Sequence[np.ndarray]
    ):
        norms = np.linalg.norm(vectors, axis=1).astype(np.float32)
        means, deviations = (
            [summary[:, offset::2].copy() for summary in summaries] for offset in (0, 1)
        )
        return cls(labels, vectors, norms, means, deviations)


class BandSearch:
    """Top-k search for the ``count`` highest-scoring rows in each score band of each anchor.

    Rows must be sorted in tie-breaking order. Once a band has ``count`` matches, its lower bound is
    raised to just above their lowest score, so pruning tightens as the scan proceeds. ``work``
    counts the pairs evaluated at each segment length, with exactly scored pairs under key 1.
    """

    def __init__(self, anchors: Block, rows: Block, lengths: Sequence[int], count: int):
        self.anchors = anchors
        self.rows = rows
        self.lengths = lengths
        self.count = count
        self.work = Counter()

    def run(
        self,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        same_label: bool,
        excluded: np.ndarray,
    ) -> np.ndarray:
        """Return the matches as an array with four rows: anchor, band, row and score.

        ``min_scores`` and ``max_scores`` have one row per anchor and one column per band.
        ``excluded`` holds the half-open ``[start, end)`` range of rows to skip for each anchor.
        """
        label_order = np.argsort(self.anchors.labels, kind="stable")
        batches = np.split(
            label_order, range(_ANCHORS_PER_BATCH, len(label_order), _ANCHORS_PER_BATCH)
        )
        matches = (
            self._scan(b, min_scores[b], max_scores[b], same_label, excluded[b])
            for b in batches
        )
        return np.concatenate(list(matches), axis=1)

    def _scan(
        self,
        batch: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        same_label: bool,
        excluded: np.ndarray,
    ) -> np.ndarray:
        top_k = np.zeros((3, 0), np.int64)
        start = 0
        n_bands = min_scores.shape[1]
        while (
            start < len(self.rows.labels)
            and (is_active := min_scores <= max_scores).any()
        ):
            end = min(
                start + np.clip(start, _FIRST_ROWS, _MOST_ROWS), len(self.rows.labels)
            )
            rows, start = np.arange(start, end), end
            is_candidate = (
                self.anchors.labels[batch, None] == self.rows.labels[rows]
            ) == same_label
            is_candidate &= (rows < excluded[:, :1]) | (rows >= excluded[:, 1:])
            min_score = min_scores.min(
                axis=1, where=is_active, initial=HIGHEST, keepdims=True
            )
            max_score = max_scores.max(
                axis=1, where=is_active, initial=LOWEST, keepdims=True
            )
            anchor_idx, row_idx = self._survivors(
                batch, rows, is_candidate, min_score, max_score
            )
            scores = self._scores(batch[anchor_idx], row_idx)[:, None]
            pair, band = np.nonzero(
                (scores >= min_scores[anchor_idx]) & (scores <= max_scores[anchor_idx])
            )

            top_k = np.c_[
                top_k,
                [anchor_idx[pair] * n_bands + band, row_idx[pair], scores[pair, 0]],
            ]
            top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
            rank = np.arange(top_k.shape[1]) - top_k[0].searchsorted(top_k[0])
            full_bands, _, kth_score = top_k[:, rank == self.count - 1]
            min_scores.flat[full_bands], top_k = (
                kth_score + 1,
                top_k[:, rank < self.count],
            )
        return np.array(
            [batch[top_k[0] // n_bands], top_k[0] % n_bands, top_k[1], top_k[2]]
        )

    def _survivors(
        self,
        batch: np.ndarray,
        rows: np.ndarray,
        is_candidate: np.ndarray,
        min_score: np.ndarray,
        max_score: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose bounds overlap the score range at every level."""
        anchor_block, row_block = self.anchors, self.rows
        for level, length in enumerate(self.lengths):
            self.work[length] += np.count_nonzero(is_candidate)
            row_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            is_candidate = is_candidate[:, row_mask]
            centre = (
                length
                * anchor_block.means[level][batch]
                @ row_block.means[level][rows].T
            )
            radius = (
                length
                * anchor_block.deviations[level][batch]
                @ row_block.deviations[level][rows].T
            )
            tolerance = _ROUNDING_TOLERANCE * anchor_block.means[level].shape[1]
            radius += np.outer(
                tolerance * anchor_block.norms[batch], row_block.norms[rows]
            )
            is_candidate &= (centre + radius >= min_score) & (
                centre - radius <= max_score
            )
        anchor_idx, row_idx = np.nonzero(is_candidate)
        return anchor_idx, rows[row_idx]

    def _scores(self, anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        self.work[1] += len(row_idx)
        scores = np.empty(len(row_idx), np.int64)
        batch_size = _PRODUCTS_PER_BATCH // (self.rows.vectors.shape[1] + 1) + 1
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            anchor_vecs = self.anchors.vectors[anchor_idx[batch]]
            row_vecs = self.rows.vectors[row_idx[batch]]
            scores[batch] = np.einsum("ij,ij->i", anchor_vecs, row_vecs)
        return scores
