from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from adweave.plans.reporting import activity, cohorts, engagement, estimates
from adweave.sources.tables import read_table
from tests.support import (
    assert_rows,
    at,
    event,
    read_data_file_lines,
    rows,
    run_sql,
    session,
)

MARCH_10 = date(2024, 3, 10)
MARCH_11 = date(2024, 3, 11)


def purchase(day: int, amount) -> dict:
    return event(
        "post_install", f"2024-03-{day:02d} 00:00", f"{{name=purchase, value={amount}}}"
    )


@pytest.fixture
def three_days(tables):
    tables.add("won_sessions", [session(day, d=20240300 + day) for day in (8, 9, 10)])
    tables.add("campaign_info", [("T1", "1", "c1", "Spring", "Acme")])
    return tables


def test_activity_report_is_sorted_with_null_advertisers_last(spark, tables, out):
    advertisers = {"1": None, "2": "B", "3": "A", "4": "A"}
    tables.add(
        "campaign_info",
        [("T1", n, f"c{n}", "x", name) for n, name in advertisers.items()],
    )
    tables.add(
        "won_sessions",
        [session(n, line_item_id=item_id) for n, item_id in enumerate("1112344")],
    )
    activity.campaign_activity_report(spark, tables.dir, out)
    ((header, *lines),) = read_data_file_lines(
        out / "campaign_activity" / "run_date=2024-03-11"
    )
    assert header.startswith("advertiser_name,campaign_id,campaign_name,impressions")
    assert [line.split(",")[1] for line in lines] == ["c4", "c3", "c2", "c1"]


def test_rerun_overwrites_only_its_own_partition(spark, three_days, out):
    for day in (MARCH_10, MARCH_11):
        activity.campaign_activity_report(spark, three_days.dir, out, day)
    three_days.add(
        "won_sessions", [session("late", rpm_micros=None), session("x", d=20240309)]
    )
    rerun_df = activity.campaign_activity_report(spark, three_days.dir, out, MARCH_11)
    assert_rows(rerun_df, [("Acme", "c1", "Spring", 2, 2_000, 2_000_000, 1.998)])
    assert [lines[1].split(",")[3] for lines in read_data_file_lines(out)] == ["1", "2"]


def test_backfill_skips_completed_dates_and_rewrites_partial_ones(
    spark, three_days, out
):
    activity.campaign_activity_backfill(spark, three_days.dir, out, MARCH_10)
    incomplete_dir = out / "campaign_activity" / "run_date=2024-03-10"
    (incomplete_dir / "_SUCCESS").unlink()
    # Simulate an interrupted write with a synthetic truncated file.
    (incomplete_dir / "part-99999.csv").write_text("advertiser_name\nAc")
    three_days.add(
        "won_sessions", [session(f"x{d}", d=d) for d in (20240308, 20240309)]
    )
    for _ in range(2):
        reports_df = activity.campaign_activity_backfill(spark, three_days.dir, out)
        expected = [(date(2024, 3, 9), 1), (MARCH_10, 2), (MARCH_11, 1)]
        assert rows(reports_df, "run_date", "impressions") == expected


def test_same_value_from_different_events_is_counted_in_one_column(spark, tables, out):
    tables.add("campaign_info", [("T1", "1", "c1", None, None, "iOS")] * 2)
    event_names = ["gameOver", "video", "heartbeat", "heartbeat", "heartbeat"]
    timestamp = at("2024-03-10 23:59")
    properties = {"line_item_id": "1", "value": "win"}
    tables.add(
        "product_events",
        [
            (n, "T1", "s", timestamp, timestamp, name, properties)
            for n, name in enumerate(event_names)
        ],
    )
    engagement.engagement_report(spark, tables.dir, out, labels=["win", "No Show"])
    assert read_data_file_lines(out / "engagement" / "last_day=2024-03-10") == [
        [
            "event_date,device_group,n_win,n_no_show,heartbeat_seconds",
            "2024-03-10,iOS,2,0,30",
        ]
    ]


def test_revenue_horizons_include_last_day(spark, tables):
    purchases = [purchase(10 + age, 2**n) for n, age in enumerate([0, 3, 4, 14, 15])]
    excluded = [
        session(2, purchase(10, 1), campaign_id="c2"),
        session(3, purchase(10, 1), dst="T2"),
    ]
    tables.add("won_sessions", [session(1, *purchases, purchase(10, "n/a")), *excluded])
    report_df = cohorts.cohort_revenue_report(
        spark, tables.dir, campaigns=["c1"], tenants=["T1"]
    )
    assert_rows(report_df, [("c1", MARCH_10, "app", 3.0, 7.0, 15.0, 2.0)])


def test_rolling_yield_window_counts_rows_not_days(spark, tables, out):
    days = [1, 2, 4, 8, 9, 15, 20, 30]
    tables.add(
        "won_sessions",
        [
            session(n, purchase(day, 2 * n), d=20240300 + day)
            for n, day in enumerate(days, start=1)
        ],
    )
    cohorts.rolling_yield_report(spark, tables.dir, out, last_day=date(2024, 3, 31))
    ((_, *lines),) = read_data_file_lines(out)
    assert [line.split(",")[-1] for line in lines] == [""] * 6 + ["4.0", "5.0"]


def test_forecast_is_accurate_on_held_out_cohorts(spark, samples):
    data_dir = str(samples / "sf0.1")
    forecast_df = cohorts.cohort_revenue_forecast(spark, data_dir, date(2024, 2, 28))
    cohorts_df = cohorts.campaign_cohorts(
        read_table(spark, data_dir, "won_sessions"), MARCH_11
    )
    actual_df = cohorts_df.where("matured").select(
        "campaign_id", "cohort_date", "revenue14"
    )
    joined_pdf = forecast_df.join(actual_df, ["campaign_id", "cohort_date"]).toPandas()
    assert joined_pdf.cohort_date.nunique() == 11
    assert joined_pdf.forecast14.sum() == pytest.approx(
        joined_pdf.revenue14.sum(), rel=0.15
    )
    forecast_error, baseline_error = (
        (joined_pdf[column] - joined_pdf.revenue14).abs().sum()
        for column in ("forecast14", "revenue3")
    )
    assert forecast_error < 0.8 * baseline_error


def test_approx_reach_is_within_five_percent(spark, samples):
    _, exact = run_sql(
        samples / "sf0.1",
        """SELECT campaign_id, d, count(*), count(DISTINCT user_id) FROM won_sessions
        WHERE impression_time IS NOT NULL AND campaign_id IS NOT NULL AND user_id IS NOT NULL
        GROUP BY campaign_id, ROLLUP (d)""",
    )
    estimated = rows(estimates.approx_campaign_reach(spark, str(samples / "sf0.1")))
    assert {row[:3]: row[3] for row in estimated} == {
        row[:3]: pytest.approx(row[3], rel=0.05) for row in exact
    }


def test_approx_price_quantiles_are_within_rank_error_tolerance(spark, samples):
    _, exact = run_sql(
        samples / "sf0.1",
        """SELECT app_bundle_id, list(win_price_micros ORDER BY win_price_micros)
        FROM won_sessions WHERE win_price_micros IS NOT NULL GROUP BY ALL""",
    )
    prices_by_app = dict(exact)
    estimated = rows(estimates.approx_price_quantiles(spark, str(samples / "sf0.1")))
    assert len(estimated) == len(prices_by_app)
    for app, auction_count, *quantiles in estimated:
        prices = prices_by_app[app]
        assert auction_count == len(prices)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(prices, price)
            upper_rank = bisect_right(prices, price)
            assert lower_rank < upper_rank
            assert (
                lower_rank / auction_count - 0.005
                <= probability
                <= upper_rank / auction_count + 0.005
            )
