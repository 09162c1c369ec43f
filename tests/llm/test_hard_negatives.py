import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import expr, lit

from adweave.llm import hard_negatives, queries
from adweave.llm.hard_negatives import MiningSettings, mine_hard_negatives
from adweave.llm.segment_bounds import (
    HIGHEST,
    LOWEST,
    BandSearch,
    Block,
    summarise_segments,
)
from adweave.runtime import small_frame
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, run_sql

ANCHOR_FILTER = "vec_id % 10 = 0"


def embeddings(spark, input_rows):
    df = small_frame(
        spark, input_rows, "vec_id bigint, embedding array<double>, label int"
    )
    conflicting_columns = {
        name: lit("extra") for name in ("id", "vector", "is_anchor", "floors", "band")
    }
    return with_conflicting_columns(df).withColumns(conflicting_columns).repartition(3)


def brute_force_triplets(input_rows, anchor_interval: int = 10) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in input_rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e7 for x in vector)
    ]
    triplets = []
    anchors = {
        row[0]: row
        for row in sorted(valid_rows, reverse=True)
        if row[0] % anchor_interval == 0
    }
    for anchor_id, anchor_label, anchor_vec in anchors.values():
        scored = [
            (-math.sumprod(anchor_vec[: len(v)], v[: len(anchor_vec)]), n, label)
            for n, label, v in valid_rows
        ]
        ranked = [
            (n, -s, label == anchor_label)
            for s, n, label in sorted(scored)
            if n != anchor_id
        ]
        negatives = [(n, score) for n, score, same_label in ranked if not same_label]
        for positive_id, positive_score, _ in [row for row in ranked if row[2]][:5]:
            band = [
                (n, s)
                for n, s in negatives
                if 80 * positive_score <= 100 * s <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, r, n, positive_score, s)
                for r, (n, s) in enumerate(band[:5], 1)
            ]
    return triplets


@given(arrays(np.int64, (2, 13), elements=st.integers(-999, 999)), st.integers(1, 16))
def test_segment_means_and_deviations_bound_inner_product(pair, segment_length):
    products = segment_length * summarise_segments(pair, segment_length).astype(
        float
    ).prod(axis=0)
    centre = products[::2].sum()
    radius = products[1::2].sum()
    assert (
        abs(pair[0] @ pair[1] - centre)
        <= radius + 1e-6 * np.linalg.norm(pair, axis=1).prod()
    )


def test_each_level_prunes_smooth_vector_pairs_without_losing_matches():
    rng = np.random.default_rng(0)
    lengths = (32, 8, 2)
    matrix = rng.normal(scale=20, size=(8_000, 64)).cumsum(axis=1).astype(np.int64)
    anchors, candidates = (
        Block.of(
            np.zeros(len(vectors)),
            vectors,
            [summarise_segments(vectors, length) for length in lengths],
        )
        for vectors in (matrix[:80], matrix[80:])
    )
    search = BandSearch(anchors, candidates, lengths, 5)
    limits = np.ones((80, 1), np.int64)
    *_, scores = search.run(limits * LOWEST, limits * HIGHEST, True, np.zeros((80, 2)))
    assert np.array_equal(
        scores.reshape(80, 5), -np.sort(-matrix[:80] @ matrix[80:].T)[:, :5]
    )
    assert search.work[32] > search.work[8] > search.work[2] > search.work[1]
    assert search.work[1] < 0.05 * search.work[32]


@pytest.mark.parametrize("block_components", [500, hard_negatives.BLOCK_COMPONENTS])
def test_triplets_match_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block_components)
    rng = np.random.default_rng(0)
    matrix = rng.integers(-3, 4, (700, 11)) / 7
    matrix[::3] = matrix[0]
    labels = rng.choice(4, 700, p=[0.6, 0.2, 0.1, 0.1]).tolist()
    input_rows = list(zip(range(-100, 600), matrix.tolist(), labels))
    valid_vec = input_rows[1][1]
    input_rows += [
        input_rows[7],
        input_rows[10],
        (20, valid_vec, 3),
        (None, valid_vec, 1),
        (610, valid_vec, None),
    ]
    input_rows += [
        (620, None, 1),
        (630, [], 1),
        (640, [1.0], 2),
        (650, valid_vec * 3, 0),
        (660, valid_vec, 9),
    ]
    input_rows += [
        (670 + n, [x, *valid_vec], 0)
        for n, x in enumerate([None, math.nan, math.inf, 1e300])
    ]
    input_rows += [(680, [1.0] * 11, 7), (681, [-1.0] * 11, 7)]
    result_df = mine_hard_negatives(embeddings(spark, input_rows), expr(ANCHOR_FILTER))
    assert_rows(result_df, brute_force_triplets(input_rows))


def test_scores_stay_exact_beyond_double_precision(spark):
    offsets = np.random.default_rng(0).integers(0, 3, (120, 4))
    input_rows = [
        (n, (2e6 + offset / 256).tolist(), n % 3) for n, offset in enumerate(offsets)
    ]
    settings = MiningSettings(segment_lengths=(3, 1))
    result_df = mine_hard_negatives(
        embeddings(spark, input_rows), expr(ANCHOR_FILTER), settings
    )
    assert_rows(result_df, brute_force_triplets(input_rows))


@pytest.mark.parametrize("given", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(0, [], 0)]])
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, given):
    assert mine_hard_negatives(embeddings(spark, given), expr(ANCHOR_FILTER)).isEmpty()


def test_job_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    _, input_rows = run_sql(data_dir, "SELECT vec_id, embedding, label FROM embeddings")
    assert_rows(
        queries.hard_negatives(spark, data_dir), brute_force_triplets(input_rows, 100)
    )
