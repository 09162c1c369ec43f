"""Maximum-entropy language model with feature hashing and a hierarchical softmax.

A token is predicted by following a path through a class tree from the root to the token's leaf
(Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each node is a small softmax whose
logits are the log priors from corpus counts plus one hashed weight row per context feature.
With all weights at zero this reduces to the unigram model, which training then refines.

The gradient for a weight is the observed count of its branch minus the expected count. Both are
sums over tokens, so the update does not depend on how the data is partitioned across tasks.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

from adweave.llm.batches import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
)
from adweave.operators.matrices import expand_ranges

BRANCHING_FACTOR = 16
TOKENS_PER_BATCH = 2048

_ONES = np.ones(BRANCHING_FACTOR, np.float32)
# Pseudocount that sets the strength of the prior on each weight.
_PRIOR_EVIDENCE = 8.0
# Quantisation step for weights serialised to tasks.
_WEIGHT_UNIT = np.float32(2**-8)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress mostly small integers using zigzag encoding, byte shuffling and Zstandard."""
    values = values.astype(np.int64).ravel()
    encoded = values << 1 ^ values >> 63
    encoded = encoded.astype(np.min_scalar_type(encoded.max(initial=0)))
    return zstandard.compress(
        encoded.view(np.uint8).reshape(-1, encoded.itemsize).T.tobytes(), 1
    )


def unpack_integers(data: bytes, shape: tuple[int, ...]) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        -1, math.prod(shape)
    )
    encoded = (
        byte_planes.T.copy()
        .view(f"<u{len(byte_planes)}")
        .astype(np.int64)
        .reshape(shape)
    )
    return encoded >> 1 ^ -(encoded & 1)


class ClassTree:
    """Huffman tree of classes over 0-based token ids, giving frequent tokens short paths.

    ``tail_freqs`` splits the last token into one token per entry, with consecutive ids starting at
    its own. Tail tokens all have the same depth, so their paths are the digits of their indices.
    """

    def __init__(self, token_freqs: np.ndarray, tail_freqs: Sequence[float] = ()):
        self.tokens = len(token_freqs)
        num_padding = (
            -(self.tokens - 1) % (BRANCHING_FACTOR - 1)
            if self.tokens > 1
            else BRANCHING_FACTOR - 1
        )
        num_leaves = self.tokens + num_padding
        heap = [
            (freq, node)
            for node, freq in enumerate([*token_freqs.tolist(), *[0.0] * num_padding])
        ]
        heapq.heapify(heap)
        classes = []
        while len(heap) > 1:
            classes.append([heapq.heappop(heap) for _ in range(BRANCHING_FACTOR)])
            heapq.heappush(
                heap,
                (sum(freq for freq, _ in classes[-1]), num_leaves + len(classes) - 1),
            )

        layers = [np.array([[freq for freq, _ in children] for children in classes])]
        level_freqs = tail_freqs
        while len(level_freqs) > 1:
            layers.append(
                np.pad(level_freqs, (0, -len(level_freqs) % BRANCHING_FACTOR)).reshape(
                    -1, BRANCHING_FACTOR
                )
            )
            level_freqs = layers[-1].sum(axis=1)
        tail_starts = np.cumsum([*map(len, layers)])[:-1]
        child_freqs = np.concatenate(layers)
        priors = child_freqs / child_freqs.sum(axis=1, keepdims=True)
        self.shares = priors.astype(np.float32)
        paths = {num_leaves + len(classes) - 1: []}
        for class_id in reversed(range(len(classes))):
            for branch, (_, node) in enumerate(classes[class_id]):
                paths[node] = [
                    *paths[num_leaves + class_id],
                    class_id * BRANCHING_FACTOR + branch,
                ]
        tail_indices = np.arange(max(len(tail_freqs), 1))
        tail_steps = [
            np.full(len(tail_indices), step) for step in paths[self.tokens - 1]
        ]
        for height, start in reversed(list(enumerate(tail_starts))):
            tail_steps.append(
                start * BRANCHING_FACTOR + tail_indices // BRANCHING_FACTOR**height
            )
        head_paths = [paths[token] for token in range(self.tokens - 1)]
        self._steps = np.append(
            [*chain(*head_paths)], np.column_stack(tail_steps)
        ).astype(np.int32)
        depths = [*map(len, head_paths), *[len(tail_steps)] * len(tail_indices)]
        self._starts = lengths_to_offsets(np.array(depths))
        self.depth = max(depths)

    def choices(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token index, class and branch for each step on the paths to ``tokens``."""
        token_indices, step_indices = expand_ranges(
            self._starts[tokens], self._starts[tokens + 1]
        )
        classes = (steps := self._steps[step_indices].astype(int)) // BRANCHING_FACTOR
        return token_indices, classes, steps - classes * BRANCHING_FACTOR


class MaxentModel:
    """Model weights for a class tree, with ``2 ** hash_bits`` separate rows per feature.

    A feature is a list of look-back distances: (1, 2) is a trigram and (2,) is a skip bigram.
    Context tokens are identified by their 64-bit ``hashes`` if given, otherwise by their ids.
    """

    def __init__(
        self, tree: ClassTree, features: Sequence[Sequence[int]], hash_bits: int
    ):
        self.tree = tree
        self.features = features
        self.hash_bits = hash_bits
        self.weights = np.zeros(
            (len(features) << hash_bits, BRANCHING_FACTOR), np.float32
        )
        self._class_factors = (
            mix64(np.arange(1, len(tree.shares) + 1, dtype=np.uint64)) | 1
        )

    def __getstate__(self) -> dict:
        return vars(self) | {
            "weights": pack_integers(np.rint(self.weights / _WEIGHT_UNIT))
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        quantised = unpack_integers(
            self.weights, (len(self.features) << self.hash_bits, BRANCHING_FACTOR)
        )
        self.weights = quantised.astype(np.float32) * _WEIGHT_UNIT

    def log10_probabilities(
        self, tokens: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each token given its context, for concatenated texts."""
        log_probs = [np.zeros(0)]
        for token_indices, _, scores, branches in self._choices(
            tokens, offsets, hashes
        ):
            probs = scores.take(
                np.arange(0, scores.size, BRANCHING_FACTOR) + branches
            ) / (scores @ _ONES)
            log_probs.append(
                np.bincount(
                    token_indices, np.log10(probs.clip(np.finfo(np.float32).tiny))
                )
            )
        return np.concatenate(log_probs)

    def empty_tally(self) -> np.ndarray:
        """Return a zeroed accumulator of observed and expected counts for every weight."""
        return np.zeros((2, *self.weights.shape), np.float32)

    def count(
        self,
        counts: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        hashes: np.ndarray | None = None,
    ) -> None:
        """Add the observed and expected counts for concatenated texts to ``counts`` in place."""
        # View each pair of counts as one complex number to halve the cost of the scatter-add.
        observed = counts[0].ravel()
        expected = counts[1].view(np.complex64).T
        for _, weight_rows, scores, branches in self._choices(tokens, offsets, hashes):
            scores *= (1 / (scores @ _ONES))[:, None]
            packed_probs = scores.view(np.complex64).T.copy()
            for feature_rows in weight_rows:
                np.add.at(
                    observed, feature_rows * BRANCHING_FACTOR + branches, _ONES[0]
                )
                for column, probs in zip(expected, packed_probs):
                    np.add.at(column, feature_rows, probs)

    def step(
        self, counts: np.ndarray, cumulative_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Update each weight along its gradient and accumulate ``counts`` in ``cumulative_counts``.

        The update is log(observed / expected), with both smoothed by the cumulative counts. This
        approximates a Newton step when the two are close, and cannot overshoot when they are not.
        """
        observed, expected = counts + (cumulative_counts + _PRIOR_EVIDENCE)
        self.weights += learning_rate * np.log(observed / expected)
        cumulative_counts += learning_rate * counts.mean(axis=0)

    def _contexts(
        self, tokens: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None
    ) -> np.ndarray:
        """Return a context hash per feature and token, masking positions before a text's start."""
        positions = positions_in_runs(offsets)
        hashes = tokens.astype(np.uint64) + 1 if hashes is None else hashes
        contexts = np.ones((len(self.features), len(tokens)), np.uint64)
        for context, distances in zip(contexts, self.features):
            for distance in distances:
                context[:] = combine_hashes(
                    context, np.roll(hashes, distance) * (positions >= distance)
                )
        return contexts

    def _choices(
        self, tokens: np.ndarray, offsets: np.ndarray, hashes: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of path steps as (token indices, weight rows, scores, branches).

        Scores are unnormalised softmax values. Their buffer is overwritten by the next batch.
        """
        contexts = self._contexts(tokens, offsets, hashes)
        exp_weights = np.exp(self.weights)
        row_offsets = (np.arange(len(self.features)) << self.hash_bits)[:, None]
        buffer = np.empty(
            (2, TOKENS_PER_BATCH * self.tree.depth, BRANCHING_FACTOR), np.float32
        )
        for start in range(0, len(tokens), TOKENS_PER_BATCH):
            token_indices, classes, branches = self.tree.choices(
                tokens[start : start + TOKENS_PER_BATCH]
            )
            hashed = (
                contexts.take(start + token_indices, axis=1)
                * self._class_factors[classes]
            )
            weight_rows = (hashed >> (64 - self.hash_bits)).view(np.int64) + row_offsets
            scores, factors = buffer[:, : len(token_indices)]
            self.tree.shares.take(classes, axis=0, out=scores, mode="clip")
            for feature_rows in weight_rows:
                scores *= exp_weights.take(
                    feature_rows, axis=0, out=factors, mode="clip"
                )
            yield token_indices, weight_rows, scores, branches
