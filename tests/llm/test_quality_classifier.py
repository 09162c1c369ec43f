import random
import re

import numpy as np
import pyarrow as pa
import pytest

from adweave.llm.quality_classifier import (
    LABELLING_FUNCTIONS,
    _WordFeatures,
    classify_quality,
    fit_label_model,
    fit_quality_classifier,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    junk,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import rows


def make_mixed_quality_documents(seed: int, count: int) -> list[tuple]:
    """Generate a corpus in which every fifth document is junk."""
    rng = random.Random(seed)
    clean_texts = (
        generate_text(rng, rng.randrange(3, 300), rng.choice([*SYLLABLES]))
        for _ in range(count)
    )
    return [
        (n, text if n % 5 else junk(rng, n // 5)) for n, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_quality_classifier(
        documents(spark, make_mixed_quality_documents(0, 400) + make_edge_case_rows())
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    good_accuracy, junk_accuracy = np.array(
        [[0.97, 0.9, 0.8, 0.95, 0.6], [0.9, 0.6, 0.85, 0.7, 0.55]]
    )
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, good_accuracy, junk_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(good_accuracy, abs=0.03)
    assert model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.03)
    is_good = true_labels[:, 0] == 1
    majority_vote_accuracy = ((votes.sum(axis=1) >= 0) == is_good).mean()
    assert (
        (model.posterior(votes) > 0.5) == is_good
    ).mean() > majority_vote_accuracy + 0.02


def reference_feature_ratios(text: str) -> dict[str, float]:
    words = [word.encode() for word in words_of(text)]
    trigrams = [tuple(words[max(n - 2, 0) : n + 1]) for n in range(len(words))]

    def extract_word_features(index: int, word: bytes) -> dict[str, bool]:
        lower, upper, non_ascii = (
            re.search(pattern, word) for pattern in (b"[a-z]", b"[A-Z]", b"[\x80-\xff]")
        )
        symbol = re.search(rb"""[^a-zA-Z0-9.,;:?'"()\x80-\xff-]""", word)
        is_plain = (lower or non_ascii) and not (
            upper or symbol or re.search(rb"\d", word)
        )
        return {
            "has_symbol": symbol,
            "has_no_letter": not (lower or upper or non_ascii),
            "is_shouted": upper and not lower and len(word) > 2,
            "is_plain": is_plain,
            "is_short_and_plain": is_plain and len(word) <= 4,
            "echoes": word in trigrams[index][:-1],
            "repeats_phrase": trigrams[index] in trigrams[:index],
            "is_new": word not in words[:index],
        }

    features = [
        extract_word_features(*indexed_word) for indexed_word in enumerate(words)
    ]
    return {
        name: sum(bool(flags[name]) for flags in features) / len(features)
        for name in features[0]
    }


def test_classifier_matches_reference_trained_on_full_texts(spark):
    input_rows = make_mixed_quality_documents(5, 60)
    votes = []
    for _, text in input_rows:
        ratios, word_count = reference_feature_ratios(text), len(words_of(text))
        in_range = [
            [a <= ratios[lf.trait] <= b for a, b in (lf.good, lf.junk)]
            for lf in LABELLING_FUNCTIONS
        ]
        votes.append(
            [
                (g - j) * (word_count >= lf.min_words)
                for (g, j), lf in zip(in_range, LABELLING_FUNCTIONS)
            ]
        )
    labels = fit_label_model(np.array(votes), np.ones(60)).posterior(np.array(votes))

    features = [_WordFeatures(pa.array([text])).features() for _, text in input_rows]
    feature_ids = np.unique(np.concatenate(features))
    counts = [
        np.bincount(feature_ids.searchsorted(ids.ravel()), minlength=len(feature_ids))
        for ids in features
    ]
    feature_matrix = np.array(counts) / [[len(ids) + 4] for ids in features]
    weights = velocity = np.zeros(len(feature_ids))
    for _ in range(151):
        scores = 1 / (1 + np.exp(-feature_matrix @ weights) / 4)
        velocity = 0.95 * velocity - 4 * (scores - labels) @ feature_matrix / 60
        weights = weights + velocity

    docs_df = documents(spark, input_rows)
    actual = rows(classify_quality(docs_df, fit_quality_classifier(docs_df)))
    assert [score for _, score, _ in actual] == pytest.approx(scores, abs=1e-4)


def test_rejects_junk_and_keeps_prose_on_held_out_data(spark, classifier):
    result_df = classify_quality(
        documents(spark, make_mixed_quality_documents(1, 300)), classifier
    )
    assert rows(result_df, "doc_id", "kept") == [(n, n % 5 > 0) for n in range(300)]


def test_classification_uses_full_text(spark, classifier):
    rng = random.Random(2)
    text = " ".join([generate_text(rng, 1_000), *(junk(rng, 0) for _ in range(60))])
    assert rows(
        classify_quality(documents(spark, [(1, text)]), classifier), "kept"
    ) == [(False,)]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(
        spark, [row for row in make_mixed_quality_documents(3, 200) if row[0] % 5]
    )
    assert {
        *rows(classify_quality(docs_df, fit_quality_classifier(docs_df)), "kept")
    } == {(True,)}


def test_training_sample_is_independent_of_partitioning(spark):
    model_a, model_b = (
        fit_quality_classifier(
            documents(spark, make_mixed_quality_documents(4, 200), partitions),
            sample_size=60,
        )
        for partitions in (1, 5)
    )
    assert model_a.weights.any() and np.allclose(
        model_a.weights, model_b.weights, rtol=0, atol=1e-9
    )


def test_classifies_every_edge_case_row(spark, classifier):
    actual = rows(classify_quality(documents(spark, make_edge_case_rows()), classifier))
    assert len(actual) == len(make_edge_case_rows())
    assert [doc_id for doc_id, score, _ in actual if score == 0] == [None, -3, -2, -1]
    assert all(kept for doc_id, _, kept in actual if doc_id in (-6, -8))


def test_classifier_fitted_on_empty_input_keeps_documents(spark):
    untrained_model = fit_quality_classifier(documents(spark, []))
    assert rows(classify_quality(documents(spark, []), untrained_model)) == []
    assert rows(
        classify_quality(documents(spark, [(1, "###")]), untrained_model), "kept"
    ) == [(True,)]
