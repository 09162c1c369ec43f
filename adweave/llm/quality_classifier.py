"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on each document or abstain. Expectation-maximisation estimates
each function's accuracy on junk and on good text from their agreement alone (Dawid and Skene,
1979). The resulting soft labels train a linear model on hashed features, which can also score
texts on which every labelling function abstains.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from adweave.llm.batches import (
    Words,
    limit_batch_bytes,
    combine_hashes,
    list_array,
    flatten_lists,
    offsets_to_run_ids,
    sum_runs,
)
from adweave.llm.documents import fingerprint, sanitized_text
from adweave.runtime import temporary_tables

JUNK, ABSTAIN, GOOD = -1, 0, 1
FEATURE_BITS = 18
# Smoothing term added to the word count, so one unusual word cannot dominate a short text's score.
NEUTRAL_WORDS = 4

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _NOT_ASCII = range(6)
_BYTE_CLASSES = np.where(np.arange(256) < 128, _SYMBOL, _NOT_ASCII).astype(np.uint8)
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LOWER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,;:?'\"()-")] = _PUNCTUATION


@dataclass(frozen=True)
class LabellingFunction:
    """Votes based on the fraction of words with ``trait``, abstaining outside both ranges."""

    trait: str
    good: tuple[float, float]
    junk: tuple[float, float]
    min_words: int = 5

    def votes(self, fractions: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        in_range = [
            (low <= fractions) & (fractions <= high)
            for low, high in (self.good, self.junk)
        ]
        return np.where(
            n_words >= self.min_words, np.select(in_range, [GOOD, JUNK]), ABSTAIN
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("has_symbol", good=(0, 0.05), junk=(0.25, 1)),
    LabellingFunction("has_no_letter", good=(0, 0.05), junk=(0.3, 1)),
    LabellingFunction("is_shouted", good=(0, 0.05), junk=(0.4, 1)),
    LabellingFunction("is_plain", good=(0.6, 1), junk=(0, 0.45), min_words=30),
    LabellingFunction(
        "is_short_and_plain", good=(0.15, 0.7), junk=(0, 0.08), min_words=30
    ),
    LabellingFunction("echoes", good=(0, 0.1), junk=(0.3, 1), min_words=10),
    LabellingFunction("repeats_phrase", good=(0, 0.2), junk=(0.6, 1), min_words=30),
    LabellingFunction("is_new", good=(0.4, 1), junk=(0, 0.15), min_words=30),
)


def _mark_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Flag hashes that occurred earlier. Low bits are replaced by the index and not compared."""
    bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[sorted_keys[1:] & (1 << bits) - 1] = (
        sorted_keys[1:] >> bits == sorted_keys[:-1] >> bits
    )
    return is_duplicate


class _WordFeatures:
    """Per-word features for a batch of texts, shared by the labelling functions and classifier."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.offsets = words.offsets
        self.n_words = np.diff(words.offsets)
        self.hashes = words.hashes()
        self.lengths = np.diff(words.bounds)
        byte_classes = _BYTE_CLASSES[words.data]
        self.last_kind = byte_classes[words.bounds[1:] - 1]
        self.kinds = np.bitwise_or.reduceat(
            np.uint8(1) << byte_classes, words.bounds[:-1]
        )

        word_keys = combine_hashes(
            offsets_to_run_ids(self.offsets).view(np.uint64), self.hashes
        )
        padded_keys = np.concatenate([np.zeros(2, np.uint64), word_keys])
        lag1, lag2 = padded_keys[1:-1], padded_keys[:-2]
        is_plain = ~self._has(_UPPER, _DIGIT, _SYMBOL) & self._has(_LOWER, _NOT_ASCII)
        self.traits = {
            "has_symbol": self._has(_SYMBOL),
            "has_no_letter": ~self._has(_LOWER, _UPPER, _NOT_ASCII),
            "is_shouted": self._has(_UPPER) & ~self._has(_LOWER) & (self.lengths > 2),
            "is_plain": is_plain,
            "is_short_and_plain": is_plain & (self.lengths <= 4),
            "echoes": (word_keys == lag1) | (word_keys == lag2),
            "repeats_phrase": _mark_duplicates(
                combine_hashes(combine_hashes(lag2, lag1), word_keys)
            ),
            "is_new": ~_mark_duplicates(word_keys),
        }

    def _has(self, *byte_classes: int) -> np.ndarray:
        return self.kinds & sum(1 << byte_class for byte_class in byte_classes) > 0

    def votes(self, labellers: Sequence[LabellingFunction]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        counts = (
            sum_runs(self.traits[labeller.trait], self.offsets)
            for labeller in labellers
        )
        fractions = (count / np.maximum(self.n_words, 1) for count in counts)
        votes = [
            labeller.votes(fraction, self.n_words)
            for labeller, fraction in zip(labellers, fractions)
        ]
        return np.stack(votes, axis=1).astype(np.int8)

    def features(self) -> np.ndarray:
        """Return one row of hashed features per word: identity, byte classes, shape, repetition."""
        shape = (np.minimum(self.lengths, 12) << 3 | self.last_kind) << 8 | self.kinds
        traits = self.traits
        repetition = (
            traits["echoes"] + 2 * traits["repeats_phrase"] + 4 * traits["is_new"]
        )
        values = (self.hashes, self.kinds, shape, repetition)
        hashed = [
            combine_hashes(value.astype(np.uint64), salt)
            for salt, value in enumerate(values, 1)
        ]
        return (np.stack(hashed, axis=1) >> (64 - FEATURE_BITS)).astype(np.int32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and the per-class accuracy of each labelling function."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_weights = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = math.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == JUNK) @ junk_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, n_iterations: int = 200
) -> LabelModel:
    """Fit the label model by EM on distinct ``votes`` patterns, weighted by ``counts``.

    A prior weighted at about 1% of the corpus assumes that labelling functions beat chance. This
    prevents label switching and avoids splitting a corpus with no junk into two classes.
    """
    n_labellers = votes.shape[1]
    prior_strength = 2 + counts.sum() / 100
    prior = model = LabelModel(
        0.8, np.full(n_labellers, 0.95), np.full(n_labellers, 0.6)
    )

    def estimate_accuracy(
        weights: np.ndarray, label: int, prior_accuracy: np.ndarray
    ) -> np.ndarray:
        correct = weights @ (votes == label)
        total = weights @ (votes != ABSTAIN)
        return (correct + prior_strength * prior_accuracy) / (total + prior_strength)

    for _ in range(n_iterations):
        good_counts = counts * model.posterior(votes)
        model = LabelModel(
            (good_counts.sum() + prior_strength * prior.good_share)
            / (counts.sum() + prior_strength),
            estimate_accuracy(good_counts, GOOD, prior.accuracy_on_good),
            estimate_accuracy(counts - good_counts, JUNK, prior.accuracy_on_junk),
        )
    return model


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model with ``2 ** FEATURE_BITS`` weights, and the label model used to train it."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""

        def score(texts: pa.Array) -> pa.Array:
            batches = limit_batch_bytes([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self._scores(batch["text"]) for batch in batches)]
                )
            )

        return arrow_udf(score, "double")(text)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        word_features = _WordFeatures(texts)
        features = word_features.features()
        weight_sums = sum_runs(
            self.weights[features.ravel()], word_features.offsets * features.shape[1]
        )
        logits = self.bias + weight_sums / (word_features.n_words + NEUTRAL_WORDS)
        return np.where(word_features.n_words > 0, _sigmoid(logits), 0.0)


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns, at most ``3 ** len(labellers)``, and their counts."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            votes = _WordFeatures(batch["text"]).votes(labellers)
            yield pa.record_batch(
                {"votes": pa.array(map(np.ndarray.tobytes, votes), pa.binary())}
            )

    pattern_counts = (
        texts.select("text")
        .mapInArrow(compute_votes, "votes binary")
        .groupBy("votes")
        .count()
    )
    pattern_counts = sorted(pattern_counts.collect())
    votes = np.frombuffer(b"".join(pattern for pattern, _ in pattern_counts), np.int8)
    return votes.reshape(-1, len(labellers)), np.array(
        [count for _, count in pattern_counts], float
    )


def _build_training_examples(
    sample: DataFrame, label_model: LabelModel, labellers: Sequence[LabellingFunction]
) -> DataFrame:
    """Return each text's soft ``label`` and sparse vector of ``features`` and ``values``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            word_features = _WordFeatures(batch["text"])
            keys = (
                offsets_to_run_ids(word_features.offsets)[:, None] << FEATURE_BITS
                | word_features.features()
            )
            keys, counts = np.unique(keys, return_counts=True)
            text_idx, feature_idx = np.divmod(keys, 1 << FEATURE_BITS)
            values = counts / (word_features.n_words[text_idx] + NEUTRAL_WORDS)
            offsets = text_idx.searchsorted(np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "fingerprint": batch["fingerprint"],
                    "label": label_model.posterior(word_features.votes(labellers)),
                    "features": list_array(feature_idx.astype(np.int32), offsets),
                    "values": list_array(values.astype(np.float32), offsets),
                }
            ).filter(word_features.n_words > 0)

    schema = (
        "fingerprint bigint, label double, features array<int>, values array<float>"
    )
    return sample.mapInArrow(featurize, schema).dropDuplicates(["fingerprint"])


def _limit_examples(examples: DataFrame, count: int, max_features: int) -> pa.Table:
    """Collect materialised examples in fingerprint order, without truncating any.

    The result has at most ``count`` rows and ``max_features`` feature entries in total.
    """
    sizes = (
        examples.select("fingerprint", F.size("features"))
        .orderBy("fingerprint")
        .take(count)
    )
    n_selected = np.cumsum([size for _, size in sizes]).searchsorted(
        max_features, "right"
    )
    is_selected = (
        col("fingerprint") <= sizes[n_selected - 1][0] if n_selected else lit(False)
    )
    return examples.filter(is_selected).toArrow().sort_by("fingerprint")


def _fit_weights(examples: pa.Table, bias: float, steps: int = 150) -> np.ndarray:
    """Fit a logistic regression to soft labels using gradient descent with momentum."""
    features, offsets = flatten_lists(examples["features"].combine_chunks())
    values, _ = flatten_lists(examples["values"].combine_chunks())
    features = features.astype(int)
    labels = examples["label"].to_numpy()
    sizes = np.diff(offsets)
    weights, velocity = np.zeros((2, 1 << FEATURE_BITS))
    for _ in range(steps if len(labels) else 0):
        errors = (
            _sigmoid(bias + sum_runs(weights.take(features) * values, offsets)) - labels
        )
        gradient = np.bincount(features, errors.repeat(sizes) * values, len(weights))
        velocity = 0.95 * velocity - 4 * gradient / len(labels)
        weights += velocity
    return weights


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = 4096,
    max_sample_features: int = 1 << 21,
) -> QualityClassifier:
    """Fit the label model on all documents and the classifier on a bounded sample.

    The sample contains at most ``sample_size`` complete documents, whose distinct feature counts
    sum to at most ``max_sample_features``. Sampling is hash-based, so the model does not depend on
    partitioning and duplicate rows count as one example. Empty input produces a model that accepts
    every text with at least one word.
    """
    texts = docs.select(fingerprint(), sanitized_text())
    votes, counts = _count_vote_patterns(texts, labellers)
    label_model = fit_label_model(votes, counts)
    sample_modulus = max(1, math.ceil(counts.sum() / sample_size))
    sample = texts.filter(pmod("fingerprint", lit(sample_modulus)) == 0)
    with temporary_tables(docs.sparkSession) as store:
        examples = store(_build_training_examples(sample, label_model, labellers))
        examples = _limit_examples(examples, sample_size, max_sample_features)
    # The bias is fixed so that a text with no quality signal is kept regardless of the corpus.
    bias = math.log(4)
    return QualityClassifier(label_model, _fit_weights(examples, bias), bias)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the quality ``score`` and a ``kept`` flag for each row of ``docs``.

    ``min_score`` is inclusive. Null and empty texts score 0, so any positive threshold rejects
    them. Null and duplicate ids pass through, and empty input returns no rows. Each text must fit
    in one task's memory.
    """
    scored = docs.select("doc_id", classifier.score(sanitized_text()).alias("score"))
    return scored.withColumn("kept", col("score") >= min_score)
