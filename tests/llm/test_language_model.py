import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from adweave.llm import language_model
from adweave.llm.language_model import (
    ModelSettings,
    fit_language_model,
    score_documents,
)
from adweave.llm.maxent import ClassTree, MaxentModel
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tests.support import assert_rows, rows

SMALL_MODEL_SETTINGS = ModelSettings(
    vocabulary_size=300, modelled_tokens=100, hash_bits=12
)


def tokenize_text(text: str | None) -> list[str | None]:
    return [*words_of(text, lower=True), None]


def run_training_step(
    model: MaxentModel, tokens: np.ndarray, offsets: np.ndarray
) -> None:
    model.count(counts := model.empty_tally(), tokens, offsets)
    model.step(counts, np.zeros_like(model.weights), 0.5)


def make_patterned_documents(seed: int, count: int) -> list[tuple]:
    """Generate documents where each word is usually determined by the word two positions back."""
    rng, records = random.Random(seed), []
    for doc_id in range(count):
        word_ids = rng.choices(range(40), k=2)
        while len(word_ids) < 200:
            word_ids.append(
                (word_ids[-2] + 7) % 40 if rng.random() < 0.9 else rng.randrange(40)
            )
        records.append((doc_id, " ".join(f"w{word_id}" for word_id in word_ids)))
    return records


@pytest.mark.parametrize("size", [1, 2, 16, 17, 300])
def test_model_initializes_to_unigram_and_stays_normalized(size):
    rng = np.random.default_rng(size)
    masses = 1 / np.arange(1, size + 1)
    model = MaxentModel(ClassTree(masses), [(1,), (1, 2), (2,)], hash_bits=8)

    def get_next_token_probs() -> np.ndarray:
        tokens = np.array([[size - 1, 0, token] for token in range(size)]).ravel()
        return 10 ** model.log10_probabilities(tokens, np.arange(size + 1) * 3)[2::3]

    assert get_next_token_probs() == pytest.approx(masses / masses.sum(), rel=1e-4)
    run_training_step(model, rng.integers(size, size=9_000), np.array([0, 9_000]))
    assert get_next_token_probs().sum() == pytest.approx(1, rel=1e-4)


def test_counts_and_base_scores_are_exact_for_out_of_vocabulary_tokens(spark):
    rng = random.Random(0)
    train_rows = [
        (n, generate_text(rng, 100)) for n in range(60)
    ] + make_edge_case_rows()
    eval_rows = train_rows + [
        (n, generate_text(rng, 100, rng.choice(["en", "de"]))) for n in range(60, 80)
    ]
    counts = Counter(
        token for _, text, *_ in train_rows for token in tokenize_text(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in eval_rows:
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )

    model = fit_language_model(documents(spark, train_rows), SMALL_MODEL_SETTINGS)
    scores_df = score_documents(documents(spark, eval_rows), model)
    assert 100 < len(model.vocabulary) <= 300 < len(counts)
    assert_rows(scores_df.drop("score", "perplexity"), expected)
    assert all(-math.inf < score < 0 for (score,) in rows(scores_df, "score"))


def test_skip_gram_features_predict_held_out_but_not_shuffled_texts(spark):
    model = fit_language_model(
        documents(spark, make_patterned_documents(0, 600)), SMALL_MODEL_SETTINGS
    )
    held_out = make_patterned_documents(1, 20)
    shuffled = [
        (n + 20, " ".join(random.Random(n).sample(t.split(), 200))) for n, t in held_out
    ]
    scores_df = score_documents(documents(spark, held_out + shuffled), model)
    for doc_id, base_score, score in rows(scores_df, "doc_id", "base_score", "score"):
        assert score > 0.5 * base_score if doc_id < 20 else score < base_score


def test_word_order_affects_scores_of_out_of_vocabulary_words(spark):
    common, rare = (
        [f"{prefix}{n}" for n in range(300)] for prefix in ("common", "rare")
    )
    train_texts = [" ".join(common[:200])] * 30 + [" ".join(rare)] * 20
    model = fit_language_model(
        documents(spark, enumerate(train_texts)).coalesce(1), SMALL_MODEL_SETTINGS
    )
    assert not any(token.startswith(b"rare") for token in model.vocabulary.to_pylist())
    eval_texts = [" ".join(rare), " ".join(random.Random(0).sample(rare, 300))]
    scores_df = score_documents(documents(spark, enumerate(eval_texts)), model)
    (_, base_score, ordered_score), (_, _, shuffled_score) = rows(
        scores_df, "doc_id", "base_score", "score"
    )
    assert ordered_score > max(base_score, shuffled_score) + 100


@pytest.mark.parametrize("size", [1, 2, 16, 17, 300])
def test_model_with_tail_initializes_to_unigram_and_stays_normalized(size):
    rng = np.random.default_rng(size)
    masses = 1 / np.arange(1, size + 21)
    tree = ClassTree(np.append(masses[:20], masses[20:].sum()), masses[20:])
    model = MaxentModel(tree, [(1,)], hash_bits=8)
    offsets = np.arange(size + 21)
    probs = 10 ** model.log10_probabilities(offsets[:-1], offsets)
    assert probs == pytest.approx(masses / masses.sum(), rel=1e-4)
    run_training_step(model, rng.integers(size + 20, size=9_000), np.arange(9_001))
    assert (
        10 ** model.log10_probabilities(offsets[:-1], offsets)
    ).sum() == pytest.approx(1, rel=1e-4)


def reference_scores(texts: list[str], model, settings: ModelSettings) -> list[float]:
    """Train and score one token at a time, reusing only the model's classes and hashes."""
    tree, weights = model.maxent.tree, np.zeros(model.maxent.weights.shape)
    counts = Counter(token for text in texts for token in tokenize_text(text))
    num_classes = len(model.place_masses) - tree.tokens + 1

    def score_and_accumulate(
        text: str, observed: np.ndarray, expected: np.ndarray
    ) -> float:
        tokens, offsets = language_model._tokens(pa.array([text]))
        token_ids = language_model._tokens_to_ids(tokens, model.vocabulary)
        hashes = language_model._hash_tokens(tokens)
        log_prob = 0.0
        leaf_ids = language_model._to_leaf_ids(token_ids, hashes, tree, num_classes)
        features = next(model.maxent._choices(leaf_ids, offsets, hashes))[1].T
        for feature_ids, _, node, branch in zip(features, *tree.choices(leaf_ids)):
            odds = tree.shares[node] * np.exp(weights[feature_ids].sum(axis=0))
            observed[feature_ids, branch] += 1
            expected[feature_ids] += odds / odds.sum()
            log_prob += math.log10(odds[branch] / odds.sum())
        smoothed_counts = np.array(
            [counts[token] + 0.5 for token in tokenize_text(text)]
        )
        return log_prob + np.log10(smoothed_counts / model.place_masses[leaf_ids]).sum()

    pseudocounts = np.full(weights.shape, 8.0)
    bounds = 1.3 ** np.arange(settings.slices + 1) - 1
    for low, high in pairwise(bounds / bounds[-1] * 2**32):
        observed, expected = np.zeros((2, *weights.shape))
        for text in texts:
            if low <= zlib.crc32(text.encode()) < high:
                score_and_accumulate(text, observed, expected)
        weights += settings.learning_rate * np.log(
            (pseudocounts + observed) / (pseudocounts + expected)
        )
        pseudocounts += settings.learning_rate * (observed + expected) / 2
    return [score_and_accumulate(text, observed, expected) for text in texts]


@pytest.mark.parametrize("partitions", [1, 16])
def test_scores_match_reference_regardless_of_partitioning(
    spark, partitions, monkeypatch
):
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 1)
    rng = random.Random(1)
    input_rows = make_patterned_documents(2, 40) + [
        (n, generate_text(rng, 150)) for n in range(40, 80)
    ]
    model = fit_language_model(
        documents(spark, input_rows, partitions), SMALL_MODEL_SETTINGS
    )
    actual = rows(
        score_documents(documents(spark, input_rows), model), "doc_id", "score"
    )
    expected = reference_scores(
        [text for _, text in input_rows], model, SMALL_MODEL_SETTINGS
    )
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-3)


def test_frequent_long_token_is_stored_compactly_in_vocabulary(spark):
    # Synthetic URL.
    url = "https://example.org/" + "path/" * 40
    docs_df = documents(spark, [(n, f"{url} {url}{n}") for n in range(400)])
    model = fit_language_model(docs_df, replace(SMALL_MODEL_SETTINGS, slices=1))
    assert len(model.vocabulary) == 2 and model.vocabulary.nbytes < 100
    assert {*rows(score_documents(docs_df, model), "n_known")} == {(3,)}


def test_handles_empty_input(spark):
    untrained_model = fit_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    assert rows(score_documents(documents(spark, []), untrained_model)) == []
    scores_df = score_documents(documents(spark, [(1, "two words")]), untrained_model)
    assert_rows(scores_df, [(1, 3, 0, 0, 0.0, 0.0, 1.0)])
