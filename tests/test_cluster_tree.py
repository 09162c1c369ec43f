"""Check the cluster hierarchy against a brute-force, top-down reference implementation."""

import random

import numpy as np
import pytest

from adweave.operators import cluster_tree as module
from adweave.operators import neighbours
from adweave.operators.cluster_tree import build_cluster_tree
from adweave.plans.graph import expected_sql
from adweave.plans.graph.hierarchy import app_community_hierarchy
from adweave.runtime import small_frame
from tests.support import assert_rows, history, rows, run_sql, normalize_rows


def compute_connectivity_levels(levels: np.ndarray) -> np.ndarray:
    """Return the level at which each pair of points disconnects (all-pairs widest path)."""
    for k in range(len(levels)):
        levels = np.maximum(levels, np.minimum.outer(levels[k], levels[k]))
    return levels


def reference_cluster_tree(
    levels, min_size, members=None, birth=0.0, depth=0, parent=None
) -> list[list]:
    """Build the cluster tree recursively, identifying each cluster by its first member.

    Each row is [depth, cluster ID, parent ID, members, birth level, stability, selected].
    """
    members = np.arange(len(levels)) if members is None else members
    components, stability = [members], 0.0
    for level in np.unique(levels[levels > birth]).tolist():
        (remaining,) = components
        connected = levels[np.ix_(remaining, remaining)] > level
        representatives = np.unique(
            connected[connected.sum(axis=1) >= min_size].argmax(axis=1)
        )
        components = [remaining[mask] for mask in connected[representatives]]
        stability += (level - birth) * (
            len(remaining) - (len(components[0]) if len(components) == 1 else 0)
        )
        if len(components) != 1:
            break
    cluster_id = int(members[0])
    descendants = sum(
        (
            reference_cluster_tree(
                levels, min_size, child, level, depth + 1, cluster_id
            )
            for child in components
        ),
        [],
    )
    if selected := depth > 0 and stability >= sum(
        row[5] for row in descendants if row[6]
    ):
        descendants = [[*row[:6], False] for row in descendants]
    return [
        [depth, cluster_id, parent, members.tolist(), birth, stability, selected],
        *descendants,
    ]


def reference_hierarchy(
    data_dir: str, min_overlaps: int, num_neighbours: int, min_apps: int
) -> list[tuple]:
    sql = expected_sql.APP_COVISIT_EDGES
    edges = [edge for edge in run_sql(data_dir, sql)[1] if edge[2] >= min_overlaps]
    apps = sorted({edge[0] for edge in edges})
    matrix = np.zeros((len(apps), len(apps)))
    app_index = {app: n for n, app in enumerate(apps)}
    for a, b, overlaps, _ in edges:
        matrix[app_index[a], app_index[b]] = overlaps
    similarities = (normalize_rows(matrix) @ normalize_rows(matrix).T).round(9)
    distances = np.sqrt(2 - 2 * similarities).clip(min=1e-5)
    core_distances = np.sort(distances, axis=1)[:, num_neighbours]
    levels = 1 / np.maximum(distances, np.maximum.outer(core_distances, core_distances))
    tree = reference_cluster_tree(compute_connectivity_levels(levels), min_apps)
    get_app = dict(enumerate(apps)).get
    return [
        (depth, get_app(cluster), get_app(parent), [*map(get_app, members)], *rest)
        for depth, cluster, parent, members, *rest in tree
    ]


@pytest.mark.parametrize(
    "band_links, distinct_levels", [(10_000, 6), (130, 6), (130, 1_000)]
)
def test_cluster_tree_matches_reference_for_any_band_count(
    spark, monkeypatch, band_links, distinct_levels
):
    monkeypatch.setattr(module, "BAND_LINKS", band_links)
    rng = random.Random(distinct_levels)
    levels = np.ones((500, 500))
    order = rng.sample(range(500), 480)
    pairs = [
        (order[n], order[n - rng.randint(1, 3)]) for n in rng.choices(range(480), k=880)
    ]
    edges = [(*pair, (2 + rng.randrange(distinct_levels)) ** 0.7) for pair in pairs]
    for a, b, level in edges:
        levels[a, b] = levels[b, a] = max(levels[a, b], level)
    expected = reference_cluster_tree(compute_connectivity_levels(levels), 5)
    assert max(row[0] for row in expected) >= 3

    edges = small_frame(spark, edges, "a bigint, b bigint, level double")
    tree = build_cluster_tree(spark.range(500).toDF("number"), edges, 5, base_level=1.0)
    clusters = {row.cluster: row for row in tree.clusters.collect()}
    members = {None: [None]} | {cluster: [] for cluster in clusters}
    for point_id, cluster, selected_cluster in rows(
        tree.points, "number", "cluster", "chosen"
    ):
        while cluster is not None:
            members[cluster].append(point_id)
            assert clusters[cluster].selected == (cluster == selected_cluster)
            cluster = clusters[cluster].parent
    actual = [
        [
            depth,
            members[cluster_id][0],
            members[parent][0],
            members[cluster_id],
            birth,
            pytest.approx(stability),
            selected,
        ]
        for cluster_id, parent, depth, birth, stability, selected in clusters.values()
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("others, min_apps", [(40, 40), (3, 5)])
def test_hierarchy_matches_reference_on_sample_data(
    spark, samples, out, monkeypatch, others, min_apps
):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", 20)
    data_dir = str(samples / "sf0.01")
    expected = reference_hierarchy(data_dir, 15, others, min_apps)
    assert_rows(
        app_community_hierarchy(spark, data_dir, out, 15, others, min_apps), expected
    )

    selected = sorted(row[3] for row in expected if row[6])
    community_by_app = {
        app: community for community, members in enumerate(selected) for app in members
    }
    stored_df = spark.read.parquet(f"{out}/community_hierarchy/communities")
    assert_rows(
        stored_df, [(app, community_by_app.get(app, -1)) for app in expected[0][3]]
    )


def test_hierarchy_of_identical_and_unrelated_apps(spark, tables):
    groups = [
        [f"{name}{n}" for n in range(size)] for name, size in zip("abc", (4, 3, 2))
    ]
    # Add self co-visits so that all apps in a group have identical vectors.
    visits = groups * 16 + [[app, app] for group in groups for app in group] * 8
    tables.add("user_histories", [history(n, apps) for n, apps in enumerate(visits)])
    unrelated_level = 0.5**0.5
    identical_level = 100_000
    assert_rows(
        app_community_hierarchy(spark, tables.dir, neighbours=2, min_apps=3),
        [
            (0, "a0", None, sum(groups, []), 0.0, 9 * unrelated_level, False),
            (
                1,
                "a0",
                "a0",
                groups[0],
                unrelated_level,
                4 * (identical_level - unrelated_level),
                True,
            ),
            (
                1,
                "b0",
                "a0",
                groups[1],
                unrelated_level,
                3 * (identical_level - unrelated_level),
                True,
            ),
        ],
    )
    assert app_community_hierarchy(spark, tables.dir, neighbours=9).isEmpty()
