"""Test the tiled and iterative operators against brute force, using very small tiles."""

import random
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    floor,
    lit,
    spark_partition_id,
)

from adweave.operators import cooccurrence, descent, far_field, neighbours, svd
from adweave.operators.centrality import pagerank
from adweave.operators.components import connected_components
from adweave.operators.cooccurrence import explode_baskets, count_pairs
from adweave.operators.density import (
    NOISE,
    find_flat_clusters,
    find_hierarchical_clusters,
)
from adweave.operators.layout import compute_layout, compute_repulsion
from adweave.operators.matrices import from_matrix, to_matrix
from adweave.operators.neighbour_graph import neighbour_graph
from adweave.operators.neighbours import SparseIndex, nearest_neighbours
from adweave.plans.graph.communities import BROAD, find_communities
from adweave.runtime import small_frame
from tests.support import assert_rows, get_executed_plan, rows, normalize_rows


def name(number: int) -> str:
    return f"n{number:05d}"


def to_entries_df(spark, matrix):
    entries = [(name(i), name(j), matrix[i, j]) for i, j in zip(*np.nonzero(matrix))]
    return small_frame(spark, entries, "row string, column string, value double")


def to_vectors_df(spark, matrix):
    vectors = [(name(i), row.tolist()) for i, row in enumerate(matrix)]
    return small_frame(spark, vectors, "id string, vector array<double>")


def find_connected_components(edges) -> list[set]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return groups


def make_sparse_topic_matrix(seed: int = 0) -> np.ndarray:
    """Build rows across six topics that share a hub column; a quarter have only that column set."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((160, 61))
    matrix[:, 60] = 1
    for row in range(120):
        matrix[row, row % 6 * 10 + rng.choice(10, rng.integers(3, 10))] = rng.integers(
            1, 4
        )
    return normalize_rows(matrix)


def make_blobs(sizes, spreads, strays: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    points = (
        np.eye(60)[labels]
        + rng.normal(size=(len(labels), 60)) * np.array(spreads)[labels, None]
    )
    points = np.vstack([points, rng.normal(size=(strays, 60))])
    return normalize_rows(points), np.append(labels, np.full(strays, NOISE))


@pytest.fixture
def tiny_tiles(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(cooccurrence, "RANGE_BITS", 7)
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 10)
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 16)
    monkeypatch.setattr(neighbours, "PIECE_NUMBERS", 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pair_counts_are_exact_when_baskets_and_batches_are_split(spark, tiny_tiles):
    rng = random.Random(0)
    items = [name(number) for number in range(40)]
    baskets = [
        rng.choices(items[: rng.randrange(1, 41)], k=rng.randrange(30))
        for _ in range(25)
    ]
    baskets += [["rare"] + ["repeated"] * 6] + [items[25:]] * 12
    df = small_frame(spark, enumerate(baskets), "id int, items array<string>")
    counts = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    assert_rows(
        count_pairs(explode_baskets(df, "id", "items"), 6, block_items=4),
        [(a, b, count) for (a, b), count in counts.items() if a <= b and count >= 6],
    )


def test_hub_pair_counts_are_aggregated_across_tasks(spark, many_partitions):
    baskets = [["hub", name(number % 9_000)] for number in range(18_000)]
    df = small_frame(spark, enumerate(baskets), "id int, items array<string>")
    counts_df = count_pairs(explode_baskets(df, "id", "items"), 2)
    actual = rows(counts_df.withColumn("task", spark_partition_id()))
    assert [row[:3] for row in actual] == [
        ("hub", name(number), 2) for number in range(9_000)
    ]
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 2


def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, many_partitions
):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(500, n) for n in range(400, 480)]
        + [(900, 900)]
    )
    df = small_frame(spark, edges, "a bigint, b bigint").repartition(8, "a", "b")
    assert_rows(
        connected_components(df, links_per_task=40),
        [
            (node, min(group), len(group))
            for group in find_connected_components(edges)
            for node in group
        ],
    )


def test_pagerank_solves_the_linear_system(spark):
    weights = np.triu(np.random.default_rng(0).integers(1, 9, (30, 30))) * np.eye(
        30, k=1
    )
    weights[0, :12] = 50
    weights[19, 20] = 0
    weights = weights + weights.T
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(30) - 0.85 * transition_matrix.T, np.full(30, 0.15 / 30)
    )
    actual = np.array(
        [rank for _, rank in rows(pagerank(to_entries_df(spark, weights)))]
    )
    assert np.abs(actual - expected).sum() < 1e-8


def test_projection_captures_top_components_of_flat_spectrum(spark):
    rng = np.random.default_rng(0)
    matrix = normalize_rows(
        rng.random((450, 450)) * (rng.random((450, 450)) < 0.02) + np.eye(450)
    )
    projected = np.array(
        [v for _, v in rows(svd.project_rows(to_entries_df(spark, matrix), 40))]
    )
    max_energy = (np.linalg.svd(matrix, compute_uv=False)[:40] ** 2).sum()
    assert 0.98 * max_energy <= (projected**2).sum() <= max_energy + 1e-9
    assert np.linalg.eigvalsh(matrix @ matrix.T - projected @ projected.T).min() > -1e-9


def test_warm_start_reduces_passes_without_losing_accuracy(spark, monkeypatch):
    rng = np.random.default_rng(0)
    calls = []
    multiply = svd._multiply
    monkeypatch.setattr(
        svd, "_multiply", lambda *args: calls.append(1) or multiply(*args)
    )

    def project(matrix: np.ndarray, start=None):
        calls.clear()
        projected_df = svd.project_rows(
            to_entries_df(spark, normalize_rows(matrix)), 40, start=start
        )
        max_energy = (
            np.linalg.svd(normalize_rows(matrix), compute_uv=False)[:40] ** 2
        ).sum()
        assert (
            np.array([vector for _, vector in rows(projected_df)]) ** 2
        ).sum() >= 0.98 * max_energy
        return projected_df, len(calls) // 2

    new_matrix = rng.random((450, 450)) * (rng.random((450, 450)) < 0.02) + np.eye(450)
    previous_df, cold_passes = project(
        (new_matrix * rng.uniform(0.9, 1.1, new_matrix.shape))[:-3, :-3]
    )
    assert project(new_matrix, start=previous_df)[1] <= cold_passes / 2
    # A warm start from an unrelated matrix must not reduce accuracy.
    project(new_matrix[::-1], start=previous_df)


def test_projection_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        svd.project_rows(to_entries_df(spark, np.diag(np.arange(1.0, 60))), 2)


def test_vector_is_routed_only_to_tiles_containing_its_entries(spark):
    ring_df = spark.range(9_000).select(col("id") % 3_000, col("id") % 3_001, lit(1.0))
    for grid_size in (8, 500):
        assert (
            svd.tiles_by_source(ring_df, grid_size)
            .agg(F.sum(F.size("tiles")))
            .first()[0]
            <= 9_000
        )


def test_matrix_products_do_not_shuffle_cached_entries(spark, monkeypatch):
    plans, checkpoint = [], svd.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        plans.append(get_executed_plan(df))
        return checkpointed_df

    monkeypatch.setattr(svd, "checkpoint", checkpoint_spy)
    svd.project_rows(to_entries_df(spark, np.diag(np.arange(1.0, 9))), 2)
    product_plans = [
        plan.split("FlatMapCoGroupsInArrow")[1] for plan in plans if "CoGroups" in plan
    ]
    assert product_plans and all(
        "InMemoryTableScan" in plan.split("Exchange")[0] for plan in product_plans
    )


def test_projection_of_low_rank_matrix_is_exact_and_padded(spark, monkeypatch):
    monkeypatch.setattr(svd, "TILE_IDS", 3)
    monkeypatch.setattr(svd, "_GRAMS_PER_SUM", 2)
    matrix = np.kron(np.eye(2), np.ones((4, 4)) / 2)
    projected = np.array(
        [v for _, v in rows(svd.project_rows(to_entries_df(spark, matrix), 200))]
    )
    assert projected.shape == (8, 8)
    assert projected @ projected.T == pytest.approx(matrix @ matrix.T, abs=1e-9)


def test_nearest_neighbours_are_exact(spark, tiny_tiles):
    matrix = make_sparse_topic_matrix()
    index = SparseIndex(to_entries_df(spark, matrix))
    expected = []
    for i, similarities in enumerate((matrix @ matrix.T).round(9).tolist()):
        ranked = sorted(
            (-value, j) for j, value in enumerate(similarities) if j != i and value > 0
        )
        expected += [
            (name(i), name(j), -value, n + 1) for n, (value, j) in enumerate(ranked[:5])
        ]
    assert_rows(nearest_neighbours(index, 5), expected)

    routes_df = index.routes(index.vectors.select("id", lit(0.9).alias("floor")))
    assert (
        routes_df.count()
        < len(matrix) * index.vectors.select("cell").distinct().count() * 0.6
    )


def test_vector_is_sent_once_and_compared_only_with_routed_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 10)
    index = SparseIndex(to_entries_df(spark, make_sparse_topic_matrix()))
    sizes = index.vectors.groupBy("cell").count()
    routes_df = (
        index.vectors.drop("cell")
        .crossJoin(sizes)
        .filter(F.hash("id", "cell") % 4 != 0)
    )

    def count_compared(queries, _, similarities) -> pa.Table:
        return pa.table(
            {"id": queries["id"], "met": np.isfinite(similarities).sum(axis=1)}
        )

    copies = rows(
        neighbours.compare_routed_vectors(
            routes_df, index.pieces, count_compared, "id string, met bigint"
        )
    )
    assert len(copies) == 160 < routes_df.count() / 5
    assert copies == rows(routes_df.groupBy("id").agg(F.sum("count")))


def test_hub_vector_is_indexed_in_chunks(spark, tiny_tiles):
    matrix = normalize_rows(np.vstack([np.ones(100), np.eye(100)]))
    index = SparseIndex(to_entries_df(spark, matrix))
    assert index.pieces.agg(F.max(F.size("features"))).first()[0] <= 16
    edges_to_hub = [(name(i), name(0), 0.1, 1) for i in range(1, 101)]
    assert_rows(
        nearest_neighbours(index, 1), [(name(0), name(1), 0.1, 1), *edges_to_hub]
    )


def test_exact_search_scales_linearly_when_clusters_share_only_a_hub(spark):
    def count_copies_and_pairs(count: int) -> np.ndarray:
        number = col("id")
        weights = create_map(lit(-1), lit(0.8), floor(number / 40), lit(0.6))
        index = SparseIndex(
            spark.range(count).select(number.cast("string"), explode(weights))
        )
        routes_df = index.routes(index.vectors.select("id", lit(0.7).alias("floor")))
        routed_cells_df = routes_df.join(index.vectors.groupBy("cell").count(), "cell")
        return np.array(routed_cells_df.agg(F.count("*"), F.sum("count")).first())

    copy_ratio, pair_ratio = count_copies_and_pairs(24_000) / count_copies_and_pairs(
        8_000
    )
    assert copy_ratio == 3 and pair_ratio < 3.5


def test_flat_clusters_match_brute_force(spark, tiny_tiles):
    matrix = make_sparse_topic_matrix()
    adjacency = (matrix @ matrix.T).round(9) >= 0.6
    is_core = adjacency.sum(axis=1) >= 6
    components = find_connected_components(
        zip(*np.nonzero(adjacency & np.outer(is_core, is_core)))
    )
    clusters = sorted(
        (component for component in components if len(component) >= 12), key=min
    )
    assert 1 < len(clusters) < len(components)
    labels = {i: label for label, cluster in enumerate(clusters) for i in cluster}
    assert_rows(
        find_flat_clusters(SparseIndex(to_entries_df(spark, matrix)), 0.6, 6, 12),
        [
            (name(i), int(adjacency[i].sum()), bool(is_core[i]), labels.get(i, NOISE))
            for i in range(160)
        ],
    )


def test_finds_clusters_of_varying_density(spark):
    points, labels = make_blobs(
        [40, 30, 25, 30, 8], [0.0, 0.005, 0.03, 0.08, 0.01], strays=12
    )
    # The two densest clusters are closer to each other than the points within the sparsest one.
    points[labels == 1] = normalize_rows(points[labels == 1] + 2 * np.eye(60)[0])
    actual = rows(
        find_hierarchical_clusters(
            neighbour_graph(to_vectors_df(spark, points), 9), 10, 20
        )
    )
    assert [cluster for _, cluster in actual] == np.where(
        labels == 4, NOISE, labels
    ).tolist()


def test_point_between_two_dense_subclusters_is_not_noise(spark):
    points, labels = make_blobs([25, 25, 1], [0.005, 0.005, 0.0])
    points = normalize_rows(points + np.eye(60)[2])
    actual = rows(
        find_hierarchical_clusters(
            neighbour_graph(to_vectors_df(spark, points), 9), 10, 20
        )
    )
    *core_labels, border_label = (cluster for _, cluster in actual)
    assert core_labels == labels[:-1].tolist() and border_label != NOISE


def test_cluster_is_split_only_when_subclusters_are_more_stable(spark):
    points, labels = make_blobs([25] * 4, [0.01] * 4)
    # The first two blobs are separated by little more than their spread, the last two by much more.
    offsets = np.eye(60)[labels] * np.array([0.9, 0.9, 0.5, 0.5])[labels, None]
    points = normalize_rows(points - offsets + np.eye(60)[10 + labels // 2])
    actual = rows(
        find_hierarchical_clusters(
            neighbour_graph(to_vectors_df(spark, points), 9), 10, 20
        )
    )
    assert [cluster for _, cluster in actual] == [0] * 50 + [1] * 25 + [2] * 25


def test_finds_single_dense_cluster_in_noise(spark):
    points, labels = make_blobs([30], [0.02], strays=25)
    actual = rows(
        find_hierarchical_clusters(
            neighbour_graph(to_vectors_df(spark, points), 9), 10, 20
        )
    )
    assert [cluster for _, cluster in actual] == labels.tolist()


def make_clustered_points(count: int, size: int, spread: float = 0.4) -> np.ndarray:
    rng = np.random.default_rng(count)
    centres = np.repeat(rng.normal(size=(count // size, 48)), size, axis=0)
    return normalize_rows(centres + rng.normal(scale=spread, size=centres.shape))


def make_clusters_of_forty(count: int) -> np.ndarray:
    return make_clustered_points(count, 40)


def test_finds_every_minimum_size_community_in_large_graph(spark):
    points = make_clusters_of_forty(24_000)
    graph = neighbour_graph(to_vectors_df(spark, points), BROAD.min_neighbours - 1)
    actual = np.array(
        [community for _, community in rows(find_communities(graph, BROAD))]
    )
    assert np.array_equal(actual, np.arange(24_000) // 40)


@pytest.fixture(scope="module")
def graphs(spark) -> dict:
    return {
        n: neighbour_graph(to_vectors_df(spark, make_clusters_of_forty(n)), 15)
        for n in (8_000, 24_000)
    }


def find_top_ten_neighbours(points: np.ndarray, query_id: int) -> set[int]:
    return set(np.argsort(-(points @ points[query_id]))[1:11].tolist())


def count_comparisons(graph) -> np.ndarray:
    """Return the number of pairs scored in the initial tiled rounds and during refinement."""
    sizes = np.array(rows(graph.tiles.groupBy("round", "tile").count(), "count"))
    return np.array([(sizes**2).sum(), sum(step.pairs for step in graph.settling)])


def compute_recall(graph, points: np.ndarray, count: int) -> float:
    """Return recall@k, counting any neighbour at least as similar as the true k-th one as a hit."""
    query_ids = range(0, len(points), 7)
    thresholds = {
        name(i): np.sort(points @ points[i])[-count - 1] - 1e-6 for i in query_ids
    }
    actual = rows(graph.nearest.filter(col("id").isin(*thresholds)), "id", "similarity")
    return (
        sum(similarity >= thresholds[node] for node, similarity in actual)
        / len(query_ids)
        / count
    )


def test_refinement_scales_linearly_for_clusters_smaller_than_k(spark):
    small, large = (
        neighbour_graph(to_vectors_df(spark, make_clustered_points(n, 20)), 39)
        for n in (3_000, 9_000)
    )
    assert count_comparisons(large).sum() < 4 * count_comparisons(small).sum()
    assert count_comparisons(large)[1] < 9_000 * 39**2
    assert max(step.vectors_sent for step in large.settling) <= 3 * 9_000
    assert compute_recall(large, make_clustered_points(9_000, 20), 39) >= 0.9


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(descent, "BLOCK_VECTORS", descent.TILE_VECTORS)
    points = make_clustered_points(9_000, 30)
    points[:3_000] = points[0]
    graph = neighbour_graph(to_vectors_df(spark, points), 15)
    assert (
        count_comparisons(graph)[1] < 3_000**2 / 20
        and compute_recall(graph, points, 15) >= 0.97
    )
    assert graph.links.select("number", "other").distinct().count() == 9_000 * 15


def test_neighbour_graph_scales_linearly_with_high_recall(graphs):
    small, large = (count_comparisons(graphs[count]).sum() for count in (8_000, 24_000))
    assert large == pytest.approx(3 * small, rel=0.05)
    points = make_clusters_of_forty(24_000)
    query_ids = range(0, 24_000, 61)
    nearest_df = graphs[24_000].nearest.filter(col("id").isin([*map(name, query_ids)]))
    expected = {
        (name(i), name(j))
        for i in query_ids
        for j in find_top_ten_neighbours(points, i)
    }
    assert len(expected & set(rows(nearest_df, "id", "neighbour"))) > 0.97 * len(
        expected
    )


def neighbour_preservation_rate(graph, points: np.ndarray) -> float:
    positions = np.array([position for _, *position in rows(compute_layout(graph))])
    preserved = [
        find_top_ten_neighbours(points, query_id)
        & set(
            np.linalg.norm(positions - positions[query_id], axis=1)
            .argsort()[:41]
            .tolist()
        )
        for query_id in range(0, len(points), 61)
    ]
    return np.mean([len(neighbour_ids) for neighbour_ids in preserved]) / 10


def test_layout_preserves_neighbours_with_many_clusters(graphs):
    assert (
        neighbour_preservation_rate(graphs[24_000], make_clusters_of_forty(24_000))
        >= 0.9
    )


def test_layout_preserves_neighbours_with_diffuse_clusters(spark):
    points = make_clustered_points(12_000, 40, spread=0.9)
    assert (
        neighbour_preservation_rate(
            neighbour_graph(to_vectors_df(spark, points), 15), points
        )
        >= 0.9
    )


def test_far_field_repulsion_counts_each_point_outside_tile_once(spark):
    x, y = np.random.default_rng(0).normal(scale=40, size=(2, 20_000))
    points = x + 1j * y
    tiles = np.where(np.hypot(x - 30, y) < 5, 0, 1 + (x > 0))
    records = zip(tiles.tolist(), x.tolist(), y.tolist())
    cells_df = far_field.build_far_field_cells(
        small_frame(spark, records, "tile int, x double, y double")
    )
    inside = points[tiles == 0]
    outside = points[tiles > 0]
    centres, masses = far_field.far_field_masses(
        cells_df.filter("tile = 0").toArrow(), inside
    )
    assert masses.sum() == len(outside) and len(masses) < 1_000
    assert centres @ masses == pytest.approx(outside.sum(), abs=1)
    (approximate, _), (exact, _) = compute_repulsion(
        inside, centres, masses
    ), compute_repulsion(inside, outside, 1)
    assert np.linalg.norm(approximate - exact) < 0.25 * np.linalg.norm(exact)


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_merging_hub_counts_uses_less_memory_than_input_batch():
    partners = np.tile(np.arange(1_000, dtype=np.int16), (3_000, 1))
    list_arrays = from_matrix(partners), from_matrix(np.ones(partners.shape, int))
    ranges = np.arange(3).repeat(1_000) << 32
    batch = pa.record_batch([ranges, *list_arrays], ["range", "partners", "counts"])
    merged, peak_bytes = measure_peak_memory(
        lambda: list(cooccurrence._merge_partial_counts(iter([batch]), 1))
    )
    totals = [tuple(row.values()) for row in pa.Table.from_batches(merged).to_pylist()]
    assert totals == [(a, b, 1_000) for a in range(3) for b in range(1_000)]
    assert peak_bytes < batch.nbytes


def test_candidate_generation_does_not_copy_bitset_per_two_hop_neighbour():
    rng = np.random.default_rng(0)
    count = 4_000
    k = 40
    via = np.arange(count) + descent.TILE_VECTORS
    slots = rng.integers(2_048, size=(count, 1))
    neighbour_ids = rng.choice(via, (count, k))
    is_new = rng.random((count, k)) < 0.5
    columns = [
        np.zeros(count, int),
        via,
        *map(from_matrix, (np.int16(slots), neighbour_ids, is_new)),
    ]
    batch = pa.record_batch(columns, ["tile", "via", "slots", "other", "fresh"])
    candidates, peak_bytes = measure_peak_memory(
        lambda: descent._generate_tile_candidates(batch)
    )

    expected = set()
    for first_hop, (slot,), second_hops, new_mask in zip(
        via, slots, neighbour_ids, is_new
    ):
        reachable = [first_hop, *second_hops] if slot % 2 else second_hops[new_mask]
        expected |= {(number, slot // 2) for number in reachable}
    row_indices, members = np.unpackbits(
        to_matrix(candidates["bits"]).view(np.uint8), axis=1
    ).nonzero()
    assert set(zip(candidates["number"].to_numpy()[row_indices], members)) == expected
    assert peak_bytes < count * k * descent.TILE_VECTORS / 8
