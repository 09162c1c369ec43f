import math
from datetime import date

from adweave.plans.audiences import lookalikes, segments
from adweave.plans.users import exposure, histories
from adweave.sources.keyed_table import KeyedTable
from tests.support import (
    TableWriter,
    compute_roc_auc,
    assert_rows,
    event,
    history,
    read_data_file_lines,
    rows,
    session,
)


def test_segment_export_limits_file_size_and_rerun_removes_stale_files(
    spark, tables, out
):
    on_time = event("engagement", "2024-03-10 00:08:00")
    engaged = [session(n, on_time, on_time, user_id=f"u{n}") for n in range(5)]
    early = session(9, event("engagement", "2024-03-10 00:07:59"), user_id="early")
    tables.add("won_sessions", engaged * 2 + [early])
    segments.audience_segment_export(spark, tables.dir, out, max_lines=2)
    uploads = read_data_file_lines(
        out / "audiences" / "run_date=2024-03-11" / "dst=T1" / "tag=267"
    )
    assert max(map(len, uploads)) == 2
    assert sorted(sum(uploads, [])) == [f"u{n}|ns-267" for n in range(5)]

    rules = [segments.AudienceRule("engagement", 1, 5)]
    segments.audience_segment_export(spark, tables.dir, out, rules=rules, namespace="x")
    assert sorted(sum(read_data_file_lines(out), [])) == [f"u{n}|x-5" for n in range(5)]


def test_additions_and_removals_are_written_to_separate_partitions(spark, tables, out):
    clicks = {
        "new": "2024-03-10 09:00",
        "stays": "2024-03-01 09:00",
        "gone": "2024-02-09 09:00",
    }
    tables.add(
        "won_sessions",
        [
            session(user, event("click_through", time), user_id=user)
            for user, time in clicks.items()
        ],
    )
    segments.audience_daily_changes(spark, tables.dir, out)
    partition_dir = out / "audience_changes" / "run_date=2024-03-11"
    assert read_data_file_lines(partition_dir / "movement=add") == [["new|ns-88"]]
    assert read_data_file_lines(partition_dir / "movement=remove") == [["gone|ns-88"]]


def test_retargeting_excludes_installers_of_same_campaign_only(spark, tables, out):
    engaged = [
        session(c, event("engagement"), campaign_id=c, user_id="AB")
        for c in ("c1", "c2")
    ]
    tables.add(
        "won_sessions", engaged + [session(3, event("app_install", None), user_id="ab")]
    )
    segments.retargeting_audience(spark, tables.dir, out)
    assert (
        read_data_file_lines(out)
        == read_data_file_lines(next(out.rglob("campaign_id=c2")))
        == [["ab"]]
    )


def test_lookalikes_rank_held_out_installers_first(spark, samples, out):
    users = rows(lookalikes.lookalike_audience(spark, str(samples / "sf0.1"), out))
    _, labels, scores, _ = zip(*users)
    assert compute_roc_auc(scores, labels) > 0.6
    candidates = sorted(
        (-score, user) for user, is_installer, score, _ in users if not is_installer
    )
    top_decile = sorted(
        user for _, user in candidates[: math.ceil(len(candidates) / 10)]
    )
    assert [user for user, *_, selected in users if selected] == top_decile
    assert sorted(sum(read_data_file_lines(out), [])) == top_decile


def test_lookalike_score_ignores_own_label_and_app_order(spark, tables):
    other_users = [
        history(n, [f"a{n % 7}", f"b{n % 5}"], installs=n % 3 // 2) for n in range(60)
    ]
    scores = []
    for installs in (0, 1):
        writer = TableWriter(tables.folder / str(installs))
        same_app_users = [
            history("me", ["a1", "b1"], installs=installs),
            history("twin", "[b1,a1, a1]"),
        ]
        writer.add(
            "user_histories", other_users + same_app_users + [history("none", None)]
        )
        scored_df = lookalikes.lookalike_audience(spark, writer.dir)
        scores.append(dict(rows(scored_df, "user_id", "score")))
    assert scores[0]["me"] == scores[1]["me"] == scores[1]["twin"]
    assert scores[0] != scores[1] and "none" not in scores[0]


def test_recent_users_are_filtered_by_all_time_latest_visit(spark, tables, out):
    dates = ["[20240315, 20240101, 20240101]", "[20240102]", "[20240210]"]
    tables.add(
        "user_histories", [history(n, dates=text) for n, text in enumerate(dates)]
    )
    report_df = exposure.user_newness_report(
        spark, tables.dir, out, date(2024, 2, 10), days=1
    )
    assert_rows(
        report_df, [(date(2024, 2, 10), 3, 4, math.sqrt(1 / 3), 2, 3, math.sqrt(1 / 2))]
    )
    all_lines, recent_lines = read_data_file_lines(out)
    assert all_lines[1].startswith("2024-02-10,3,4,") and recent_lines[1].startswith(
        "2024-02-10,2,3,"
    )


def test_user_history_merge_is_incremental_and_idempotent(spark, tables, out):
    tables.add(
        "user_histories", [history("u1", ["z"], "[20240310, 20240101, 20240310]", None)]
    )
    tables.add("user_histories", [history("idle"), history("cut off", [], "[202401")])
    tables.add("won_sessions", [session(3, d=20240311, app_bundle_id="b")])
    tables.add(
        "won_sessions", [session(1, event("app_install")), session(2, user_id="u2")]
    )
    first_run = rows(histories.user_history_merge(spark, tables.dir, out))
    assert rows(histories.user_history_merge(spark, tables.dir, out)) == first_run
    histories.user_history_merge(spark, tables.dir, out, date(2024, 3, 12))
    stored_df = KeyedTable.open(spark, f"{out}/users").read()
    assert rows(stored_df.drop("inserted_on", "updated_on")) == [
        ("cut off", [], None, "[202401", 1, 0),
        ("idle", [], None, None, 1, 0),
        (
            "u1",
            ["app", "b", "z"],
            [(20240101, 1), (20240310, 3), (20240311, 1)],
            None,
            2,
            1,
        ),
        ("u2", ["app"], [(20240310, 1)], None, 1, 0),
    ]


def test_history_export_is_readable_by_downstream_jobs(spark, tables, out):
    tables.add(
        "won_sessions", [session(1), session(1), session(2), session(3, d=20240301)]
    )
    histories.user_history_export(spark, tables.dir, out)
    views_df = exposure.user_cumulative_views(spark, f"{out}/history_export")
    assert rows(views_df, "day_views", "views_to_date") == [(1, 1), (2, 3)]


def test_smaller_sample_is_prefix_of_larger_sample_with_same_seed(spark, tables):
    tables.add("user_histories", [history(n) for n in range(30)])
    small_sample, full_sample, reseeded_sample = (
        rows(histories.user_sample(spark, tables.dir, size, seed), "draw_no", "user_id")
        for size, seed in [(5, 1), (50_000, 1), (5, 2)]
    )
    assert len(full_sample) == 30 and full_sample[:5] == small_sample != reseeded_sample
