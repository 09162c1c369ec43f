"""Check the graph ML jobs on sample data against NumPy and pure Python references."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from adweave.plans.expected_sql import APP_ENTRIES
from adweave.plans.graph import (
    communities,
    covisits,
    expected_sql,
    shared_audiences,
    similarity,
)
from adweave.sources.sinks import date_partition_path
from tests.support import (
    assert_rows,
    history,
    read_data_file_lines,
    rows,
    run_sql,
    normalize_rows,
)


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def overlaps(data_dir) -> np.ndarray:
    """Return the co-visit matrix, with apps sorted by name."""
    _, edges = run_sql(data_dir, expected_sql.APP_COVISIT_EDGES)
    app_index = {app: i for i, app in enumerate(sorted({edge[0] for edge in edges}))}
    matrix = np.zeros((len(app_index), len(app_index)))
    for a, b, count, _ in edges:
        matrix[app_index[a], app_index[b]] = count
    return matrix


def load_user_communities(spark, data_dir, out, condition):
    """Return each matching user's communities and metrics, plus the saved app-to-community map."""
    map_df = spark.read.parquet(str(next(out.rglob("map"))))
    community_by_app = dict(rows(map_df, "app_bundle_id", "community"))
    _, users = run_sql(
        data_dir,
        f"""WITH {APP_ENTRIES} SELECT app_list, coalesce(impressions, 0), coalesce(installs, 0)
        FROM listed WHERE {condition}""",
    )
    user_communities = [
        (
            sorted({community_by_app.get(app, -2) for app in apps}) or [-2],
            np.array([1, *metrics]),
        )
        for apps, *metrics in users
    ]
    return user_communities, community_by_app


def neighbour_preservation_rate(coords: np.ndarray, cosines: np.ndarray) -> float:
    """Return the fraction of each app's 10 most similar apps among its 40 nearest in the layout."""
    distance_ranks = (
        np.linalg.norm(coords[:, None] - coords, axis=2).argsort(axis=1).argsort(axis=1)
    )
    return (
        np.take_along_axis(distance_ranks, (-cosines).argsort(axis=1)[:, :10], axis=1)
        < 40
    ).mean()


def test_centrality_matches_exact_pagerank(spark, data_dir, overlaps):
    actual = np.array(
        [value for _, value in rows(covisits.app_centrality(spark, data_dir))]
    )
    transitions = overlaps / overlaps.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(transitions)) - 0.85 * transitions.T,
        np.full(len(transitions), 0.15 / len(transitions)),
    )
    assert actual == pytest.approx(expected, rel=1e-7)


def test_embeddings_preserve_row_dot_products(spark, data_dir, overlaps):
    _, embeddings, captured = zip(
        *rows(similarity.app_embeddings(spark, data_dir, dimensions=20))
    )
    embeddings = np.array(embeddings)
    captured = np.array(captured)
    matrix = normalize_rows(overlaps)
    assert (
        np.linalg.norm(embeddings, axis=1) == pytest.approx(1)
        and embeddings.shape[1] == 20
    )
    assert (
        captured.sum()
        >= 0.98 * (np.linalg.svd(matrix, compute_uv=False)[:20] ** 2).sum()
    )
    projected = embeddings * np.sqrt(captured)[:, None]
    error_bound = np.sqrt(np.outer(1 - captured, 1 - captured)) + 1e-6
    assert (np.abs(projected @ projected.T - matrix @ matrix.T) <= error_bound).all()


def test_layout_preserves_nearest_neighbours(spark, data_dir, overlaps):
    coords = np.array(
        [point for _, *point in rows(similarity.app_map_layout(spark, data_dir))]
    )
    assert (
        neighbour_preservation_rate(
            coords, normalize_rows(overlaps) @ normalize_rows(overlaps).T
        )
        > 0.85
    )


def test_communities_are_cohesive_and_reproducible_on_resume(
    spark, data_dir, overlaps, out, monkeypatch
):
    apps = rows(communities.app_community_map(spark, data_dir, out))
    _, popularity, x, y, labels = map(np.array, zip(*apps))
    cosines = normalize_rows(overlaps) @ normalize_rows(overlaps).T
    assert popularity.tolist() == overlaps.sum(axis=1).tolist()
    assert neighbour_preservation_rate(np.column_stack([x, y]), cosines) > 0.85
    assert labels.max() >= 1 and (labels >= 0).mean() > 0.7
    for community in range(labels.max() + 1):
        is_member = labels == community
        assert is_member.sum() >= 40
        assert (
            cosines[is_member][:, is_member].mean()
            > 2 * cosines[is_member][:, ~is_member].mean()
        )

    # Remove covisit_edges so that the rerun can only succeed by reading the checkpointed edges.
    monkeypatch.delattr(communities, "covisit_edges")
    assert rows(communities.app_community_map(spark, data_dir, out)) == apps


def test_changed_histories_invalidate_edge_checkpoint(spark, tables, out):
    def get_linked_apps() -> list[tuple]:
        return rows(
            communities.load_or_build_edges(
                spark, tables.dir, str(out), 1, resume=True
            ),
            "app_a",
        )

    tables.add("user_histories", [history(1, ["a", "b"])])
    assert get_linked_apps() == [("a",), ("b",)]
    tables.add("user_histories", [history(2, ["c", "d"])])
    assert get_linked_apps() == [("a",), ("b",), ("c",), ("d",)]


APP_GROUPS = [[f"{group}{number:02d}" for number in range(60)] for group in "ab"]
APP_GROUP_LABELS = [
    (app, label) for label, apps in enumerate(APP_GROUPS) for app in apps
]


def test_embeddings_warm_start_from_latest_prior_run(spark, tables, out, monkeypatch):
    warm_start_paths = []
    original_embed = communities.embed_apps
    monkeypatch.setattr(
        communities,
        "embed_apps",
        lambda *args: warm_start_paths.append(args[2]) or original_embed(*args),
    )
    monkeypatch.setattr(communities, "neighbour_graph", lambda vectors, _: vectors)
    tables.add(
        "user_histories", [history(n, apps) for n, apps in enumerate(APP_GROUPS * 15)]
    )
    edges_df = communities.load_or_build_edges(
        spark, tables.dir, str(out), 15, resume=False
    )
    run_dirs = [
        date_partition_path(f"{out}/maps", date(2024, 3, day))
        for day in (9, 11, 10, 11)
    ]
    for run_dir in run_dirs:
        assert (
            communities.build_app_graph(edges_df, communities.BROAD, run_dir).count()
            == 120
        )
    assert warm_start_paths == [
        None,
        *(f"{run_dirs[run]}/embeddings" for run in (0, 0, 2)),
    ]


def test_slightly_denser_subgroups_do_not_split_community(spark, tables, out):
    subgroups = [
        apps[start : start + 12] for apps in APP_GROUPS for start in range(0, 60, 12)
    ]
    popular_apps = [[f"popular{number}"] for number in range(20)]
    visits = APP_GROUPS * 40 + subgroups * 10 + popular_apps * 60
    tables.add("user_histories", [history(n, apps) for n, apps in enumerate(visits)])
    communities.niche_community_conversion(spark, tables.dir, out)
    map_df = spark.read.parquet(str(next(out.rglob("map"))))
    assert rows(map_df, "app_bundle_id", "community") == APP_GROUP_LABELS


def test_disjoint_low_density_groups_form_separate_communities(spark, tables):
    visits = APP_GROUPS * 15 + [[app, app] for app, _ in APP_GROUP_LABELS] * 200
    tables.add("user_histories", [history(n, apps) for n, apps in enumerate(visits)])
    map_df = communities.app_community_map(spark, tables.dir)
    assert rows(map_df, "app_bundle_id", "community") == APP_GROUP_LABELS


def test_combo_report_is_consistent_with_saved_map(spark, data_dir, out):
    report_df = communities.community_combo_report(spark, data_dir, out)
    totals = defaultdict(int)
    for community_ids, metrics in load_user_communities(
        spark, data_dir, out, "impressions > 0"
    )[0]:
        totals[str(community_ids)] += metrics
    assert_rows(
        report_df,
        [(key, *sums.tolist(), sums[2] / sums[1]) for key, sums in totals.items()],
    )


def test_value_report_is_consistent_with_saved_map(spark, data_dir, out):
    report_df = communities.community_value_report(spark, data_dir, out)
    users, community_by_app = load_user_communities(
        spark, data_dir, out, "impressions > 0"
    )
    expected = []
    for community in {
        community for community_ids, _ in users for community in community_ids
    }:
        user_count, impressions, installs = sum(
            metrics for community_ids, metrics in users if community in community_ids
        ).tolist()
        members = sorted(
            app for app, label in community_by_app.items() if label == community
        )
        rates = installs / user_count, installs / impressions
        expected.append((community, members, user_count, impressions, installs, *rates))
    assert_rows(report_df, expected)


def test_niche_report_is_consistent_with_map_excluding_top_apps(spark, data_dir, out):
    report_df = communities.niche_community_conversion(
        spark, data_dir, out, report_above_users=100
    )
    users, community_by_app = load_user_communities(
        spark, data_dir, out, "apps IS NOT NULL"
    )
    top_apps = rows(
        covisits.most_popular_apps(covisits.read_app_histories(spark, data_dir), 20)
    )
    assert not any(app in community_by_app for app, _ in top_apps)
    user_counts = Counter(str(community_ids) for community_ids, _ in users)
    installers = Counter(
        str(community_ids) for community_ids, metrics in users if metrics[2] > 0
    )
    expected = [
        (k, n, installers[k], installers[k] / n, n > 100)
        for k, n in user_counts.items()
    ]
    assert_rows(report_df, expected)
    ((_, *report_lines),) = read_data_file_lines(next(out.rglob("report")))
    expected_counts = sorted(
        (count for count in user_counts.values() if count > 100), reverse=True
    )
    assert [int(line.split(",")[-3]) for line in report_lines] == expected_counts


def test_exports_only_high_conversion_community(spark, tables, out):
    good_apps, poor_apps = (
        [f"{prefix}{number}" for number in range(45)] for prefix in ("good", "poor")
    )
    tables.add(
        "user_histories",
        [history(f"g{n}", good_apps, installs=int(n >= 2)) for n in range(15)]
        + [history(f"p{n}", poor_apps, installs=None) for n in range(15)]
        + [history("unreached", [good_apps[0], "unknown"], impressions=None)],
    )
    prospects_df = communities.community_audience_export(spark, tables.dir, out)
    assert_rows(prospects_df, [(0, user, 2.0) for user in ("g0", "g1", "unreached")])
    assert sorted(sum(read_data_file_lines(next(out.rglob("community=0"))), [])) == [
        "g0",
        "g1",
        "unreached",
    ]


def test_similarity_is_exact_for_small_audiences(spark, data_dir):
    sql = f"FROM ({expected_sql.EXACT_AUDIENCE_SIMILARITY}) WHERE similarity >= 0.25"
    _, pairs = run_sql(data_dir, sql)
    assert_rows(shared_audiences.approx_shared_audience_apps(spark, data_dir), pairs)


def test_sketch_estimates_approximate_exact_jaccard_similarity(spark, tables):
    rng = random.Random(0)
    spans = [
        (rng.randrange(10_000), rng.choice([1_000, 3_000, 9_000, 20_000]))
        for _ in range(14)
    ]
    audiences = {
        f"a{n:02d}": set(range(start, start + size))
        for n, (start, size) in enumerate(spans)
    }
    tables.add(
        "user_histories",
        [
            history(n, [app for app, user_ids in audiences.items() if n in user_ids])
            for n in range(30_000)
        ],
    )
    pairs = rows(shared_audiences.approx_shared_audience_apps(spark, tables.dir))
    estimates = {(a, b): estimate for a, b, estimate in pairs}
    assert len(estimates) > 10
    for a, b in combinations(audiences, 2):
        jaccard = len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        assert (
            estimates[a, b] == pytest.approx(jaccard, abs=0.05)
            if (a, b) in estimates
            else jaccard < 0.3
        )
