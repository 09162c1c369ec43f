import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from adweave.llm import near_duplicates as module
from adweave.llm.minhash import MinHashSettings
from adweave.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words_of
from tests.support import assert_rows, rows


def brute_force_components(input_rows, shingle_size: int) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) rows using all-pairs Jaccard similarity."""
    tokenized = [words_of(text, lower=True) for _, text, *_ in input_rows]
    shingles = [
        {*zip(*(words[i:] for i in range(min(shingle_size, len(words)))))}
        for words in tokenized
    ]
    labels = list(range(len(input_rows)))
    for a, b in combinations(range(len(input_rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            labels[a] != labels[b]
            and overlap
            and 100 * overlap >= 80 * len(shingles[a] | shingles[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, *_) in zip(labels, input_rows):
        ids_by_label[label] += [doc_id] * (doc_id is not None)
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return list(zip((row[0] for row in input_rows), map(len, shingles), component_ids))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_documents() -> list[tuple]:
    """Generate a corpus for near-duplicate detection.

    Includes edited copies above and below the similarity threshold, a chain of successive
    edits, documents that share a passage, and unrelated documents.
    """
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [
        apply_random_edits(rng, original, rng.randrange(14)) for _ in range(160)
    ] + [original.upper()] * 20
    texts.append(generate_text(rng, 150))
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(2, 40))}" for _ in range(80)
    ]
    texts += [generate_text(rng, rng.randrange(1, 60)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, block_nodes", [(2, 8), (5, 512)])
def test_components_match_brute_force(spark, tiny_batches, width, block_nodes):
    input_rows = make_near_duplicate_documents() + make_edge_case_rows()
    result_df = find_near_duplicates(
        documents(spark, input_rows), MinHashSettings(width), block_nodes
    )
    assert_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        brute_force_components(input_rows, width),
    )
    actual = rows(result_df, "doc_id", "component_id", "kept")
    assert all(
        kept == (doc_id == component_id)
        for doc_id, component_id, kept in actual
        if doc_id != -8
    )
    assert [kept for doc_id, _, kept in actual if doc_id == -8] == [False, True, True]


def test_threshold_is_exact_and_large_clusters_scale_linearly(spark, monkeypatch):
    rng, row_counts = random.Random(1), []
    original_fn = module._meetings
    base_text = generate_text(rng, 200)
    monkeypatch.setattr(
        module,
        "_meetings",
        lambda *args: row_counts.append(args[0].count()) or original_fn(*args),
    )
    text_specs = [("a", 101), ("a", 81), ("b", 101), ("b", 80)]
    texts = [
        " ".join(f"{prefix}{n}" for n in range(length)) for prefix, length in text_specs
    ]
    texts += [apply_random_edits(rng, base_text, 2) for _ in range(3_000)]
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHashSettings(2), block_nodes=64
    )
    assert rows(result_df.groupBy("component_id").count()) == [
        (0, 2),
        (2, 1),
        (3, 1),
        (4, 3_000),
    ]
    assert sum(row_counts) < 3_000


def test_handles_empty_input(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_signature_match_counts_follow_binomial_distribution():
    spans = [(pair, start) for pair in range(1_000) for start in (0, 10)]
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair, start in spans
    ]
    settings = MinHashSettings(shingle_words=1)
    signatures = settings.signatures(*settings.shingle_sets(pa.array(texts)))
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (match_counts.mean(), match_counts.std()) == pytest.approx(
        (0.8 * 64, 3.2), abs=0.3
    )
    assert match_counts.min() > settings.min_matches >= 32


def test_rejects_too_few_signature_coordinates():
    with pytest.raises(ValueError, match="miss_rate"):
        MinHashSettings(coordinates=4)


def test_templated_pages_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    original_fn = module._confirmed_links
    row_counts = []
    monkeypatch.setattr(
        module,
        "_confirmed_links",
        lambda *args: row_counts.append(args[0].count()) or original_fn(*args),
    )
    template = " ".join(f"shared{n}" for n in range(160))

    def count_verified_texts(num_pages: int) -> int:
        texts = [
            " ".join([template, *(f"own{p}-{n}" for n in range(40))])
            for p in range(num_pages)
        ]
        texts += [f"{text} again" for text in texts[:30]]
        row_counts.clear()
        result_df = find_near_duplicates(
            documents(spark, enumerate(texts)), MinHashSettings(2)
        )
        dropped = rows(result_df.filter("NOT kept"), "component_id", "doc_id")
        assert dropped == [(page, num_pages + page) for page in range(30)]
        return sum(row_counts)

    assert count_verified_texts(6_000) < 4 * count_verified_texts(2_000)
