"""Small test cases with expected results computed by hand, independently of any SQL."""

from datetime import date, timedelta
from statistics import NormalDist

from adweave.plans.apps.screening import underperforming_apps
from adweave.plans.bidding.drift import bid_feature_drift
from adweave.plans.bidding.evaluation import (
    published_model_backtest,
    published_model_calibration,
)
from adweave.plans.bidding.priors import prior_overlay_upsert
from adweave.plans.bidding.training import score_linear_fit
from adweave.plans.reporting import response
from adweave.plans.reporting.attribution import install_attribution
from adweave.plans.reporting.engagement import event_segmentation
from adweave.plans.reporting.step_flow import play_step_flow
from adweave.plans.users.exposure import user_retention
from tests.support import assert_rows, at, event, history, session

INSTALL_EVENT = event("app_install")


def test_frequency_response(spark, tables):
    early_time = at("2024-03-10 08:00")
    first = session("z", event("engagement"), impression_time=early_time)
    tied = [
        session("a", INSTALL_EVENT, INSTALL_EVENT),
        session("b"),
        session("c", INSTALL_EVENT),
    ]
    others = [session("d", user_id="u2"), session("e", user_id=None)]
    tables.add(
        "won_sessions",
        [first, first, *tied, *others, session("f", impression_time=None)],
    )
    assert_rows(
        response.frequency_response(spark, tables.dir, last_exposure=3),
        [("c1", 1, 2, 1, 0, 0.0), ("c1", 2, 1, 0, 1, 1.0), ("c1", 3, 2, 0, 1, 0.5)],
    )


def test_segment_lift(spark, tables):
    converted = session(1, INSTALL_EVENT, segment_ids=["x", "x", "y", "", None])
    unconverted = [
        session(2, segment_ids=["y"]),
        session(3, segment_ids=["Y"]),
        session(4),
    ]
    unconverted_c2 = session(5, campaign_id="c2", segment_ids=["x"])
    tables.add("won_sessions", [converted, converted, *unconverted, unconverted_c2])
    # The baseline install rate for c1 is one in four sessions.
    assert_rows(
        response.segment_lift(spark, tables.dir),
        [
            ("c1", "x", 1, 1, 1.0, 4.0),
            ("c1", "y", 2, 1, 0.5, 2.0),
            ("c1", "Y", 1, 0, 0.0, 0.0),
            ("c2", "x", 1, 0, 0.0, None),
        ],
    )


def test_install_lag(spark, tables):
    def make_session(session_id: int, *install_times: str | None, **columns) -> dict:
        events = (
            event("app_install", time and f"2024-03-{time}") for time in install_times
        )
        return session(
            session_id, *events, impression_time=at("2024-03-01 00:00"), **columns
        )

    # The install lags for c1 are 0.5 s, 60 s, exactly two days, and two days plus 1 s.
    times = [
        ("05 00:00", "01 00:00:00.5"),
        ("01 00:01", None),
        ("03 00:00",),
        ("03 00:00:01",),
    ]
    sessions = [
        make_session(i, *install_times) for i, install_times in enumerate(times)
    ]
    negative_lag = session(8, event("app_install", "2024-03-01"), campaign_id=None)
    tables.add(
        "won_sessions", [*sessions, sessions[3], make_session(7, None), negative_lag]
    )
    assert_rows(
        response.install_lag(spark, tables.dir),
        [("c1", 4, 0, 1, 60.0, 172_801.0), (None, 1, 1, 0, None, None)],
    )


def test_install_attribution(spark, tables):
    def make_impression(session_id: int, app: str | None, time: str, *events) -> dict:
        return session(
            session_id, *events, app_bundle_id=app, impression_time=at(f"2024-{time}")
        )

    # The first install is at 12:01 on 10 March, in a session with no impression.
    in_window = [
        make_impression(1, "a", "02-09 12:01"),
        make_impression(2, "a", "03-01"),
        make_impression(3, "b", "03-10 12:01"),
    ]
    in_window += [make_impression(4, None, "03-10 12:01")] * 2
    too_early = make_impression(5, "c", "02-09 12:00:59")
    too_late = make_impression(
        6, "c", "03-10 13:00", event("app_install", "2024-03-10 14:00")
    )
    converted = session(7, INSTALL_EVENT, impression_time=None)
    tables.add("won_sessions", [*in_window, too_early, too_late, converted])
    assert_rows(
        install_attribution(spark, tables.dir),
        [
            ("c1", "a", 2, 1, 0, 0.5),
            ("c1", "b", 1, 0, 0, 0.25),
            ("c1", None, 1, 0, 1, 0.25),
        ],
    )


def test_bid_feature_drift(spark, tables):
    training = [
        session(f"t{n}", d=20240308, city=city) for n, city in enumerate("xxxy")
    ]
    current = [session(f"c{n}", d=20240309, city=city) for n, city in enumerate("xyyz")]
    others = [session("old", d=20240226), session("new", campaign_id="c2")]
    tables.add("won_sessions", training + current + current[:1] + others)
    assert_rows(
        bid_feature_drift(spark, tables.dir).filter("feature = 'city'"),
        [("c1", "city", 4, 4, 0.5, 0.25), ("c2", "city", 0, 1, None, 1.0)],
    )


def test_campaign_new_reach(spark, tables):
    user_days = [("a", 1), ("a", 1), ("b", 1), ("a", 2), ("c", 2), ("b", 4), (None, 4)]
    tables.add(
        "won_sessions",
        [
            session(n, user_id=user, d=20240300 + day)
            for n, (user, day) in enumerate(user_days)
        ],
    )
    assert_rows(
        response.campaign_new_reach(spark, tables.dir).drop("campaign_id"),
        [(20240301, 2, 2, 1.0, 2), (20240302, 2, 1, 0.5, 3), (20240304, 1, 0, 0.0, 3)],
    )


def test_underperforming_apps(spark, tables):
    good = [session(n, INSTALL_EVENT, app_bundle_id="good") for n in range(16)]
    poor = [session(n, app_bundle_id="poor") for n in range(16, 32)]
    tables.add("won_sessions", good + poor + poor)
    # At an install rate of 0.5, 16 impressions give 8 expected installs (standard deviation 2).
    p_value = NormalDist(8, 2).cdf(0.5)
    assert_rows(
        underperforming_apps(spark, tables.dir), [("poor", 16, 16_000, 0, 8.0, p_value)]
    )


def test_published_model_calibration(spark, tables):
    model = [
        ("installRate", "", "", 0.1),
        ("scalingFactors", "device", "", 1.0),
        ("meanAndVariance", "device", "strong", 0.2, 0.01),
        ("coordinates", "", "1", 0.4, 0.05),
        ("coordinates", "", "2", 0.6, 0.1),
        ("coordinates", "", "3", 0.9, 0.3),
    ]
    tables.add("model_store", [("87", date(2024, 3, 1), *row) for row in model])
    unknown = [session(1), session(2), session(3), session(4, INSTALL_EVENT)]
    strong = [session(5, INSTALL_EVENT, device="strong"), session(6, device="strong")]
    tables.add("won_sessions", unknown + strong + strong[:1])
    # An unknown device scores 0.5, halfway between two bins. The "strong" device is one
    # standard deviation above the baseline install rate and scores 0.84.
    assert_rows(
        published_model_calibration(spark, tables.dir),
        [("c1", 1, 0.05, 4, 1, 0.25), ("c1", 3, 0.3, 2, 1, 0.5)],
    )


def make_in_ad_event(
    event_id: int, name, seconds: float = 0, play="p", **properties
) -> tuple:
    time = at("2024-03-10 23:59:00") + timedelta(seconds=seconds)
    return (
        event_id,
        "T1",
        play,
        time,
        time,
        name,
        list(({"line_item_id": "1"} | properties).items()),
    )


def test_event_segmentation(spark, tables):
    valid_events = [make_in_ad_event(1, "choice", value="A")] * 2 + [
        make_in_ad_event(2, "choice", value="a ")
    ]
    valid_events += [
        make_in_ad_event(3, "screen", value="A"),
        make_in_ad_event(4, "screen", 60, reason=""),
    ]
    valid_events += [
        make_in_ad_event(5, "Choice", value="A"),
        make_in_ad_event(6, "clickthru", source="end"),
    ]
    tables.add(
        "product_events",
        [
            *valid_events,
            make_in_ad_event(7, None),
            make_in_ad_event(8, "video", line_item_id=None),
        ],
    )
    day1_key, day2_key = ((date(2024, 3, day), "T1", "1") for day in (10, 11))
    assert_rows(
        event_segmentation(spark, tables.dir),
        [
            (*day1_key, "choice", "A", 2),
            (*day1_key, "choice", "a ", 1),
            (*day1_key, "screen", None, 1),
            (*day2_key, "screen", "", 1),
            (*day1_key, "Choice", None, 1),
            (*day1_key, "clickthru", "end", 1),
        ],
    )


def test_play_step_flow(spark, tables, many_partitions):
    long_play = [
        make_in_ad_event(1, "go"),
        make_in_ad_event(2, "heartbeat", 1),
        make_in_ad_event(3, "go", 1.5),
        make_in_ad_event(4, "go", 5.5),
    ]
    tied = [
        make_in_ad_event(6, "choice", play="q", value=""),
        make_in_ad_event(5, "go", play="q"),
    ]
    tables.add(
        "product_events",
        [*long_play, *tied, *tied, make_in_ad_event(7, "go", play=None)],
    )
    assert_rows(
        play_step_flow(spark, tables.dir).drop("dst", "line_item_id"),
        [
            (None, "go", 2, 2, 1.0, None),
            ("go", "go", 2, 1, 0.5, 1.5),
            ("go", "choice:", 1, 1, 0.25, 0.0),
            ("go", None, 1, 1, 0.25, None),
            ("choice:", None, 1, 1, 1.0, None),
        ],
    )


def test_prior_overlay_upsert(spark, tables):
    stored = [
        ("device", "", 0.1, 0.2),
        ("device", "x", 0.3, 0.4),
        ("hour", "5", 0.5, None),
    ]
    recent = [("device", "x", 0.6, None), ("dayOfWeek", "0", 0.7, 0.8)]
    prior_sets = {
        "history": stored,
        "recent": recent,
        "Recent": [("device", "", 0.9, 0.9)],
    }
    tables.add(
        "model_priors",
        [("c1", name, *row) for name, priors in prior_sets.items() for row in priors],
    )
    assert_rows(
        prior_overlay_upsert(spark, tables.dir).drop("campaign_id"),
        [
            ("device", "", 0.1, 0.2, "kept"),
            ("device", "x", 0.6, None, "replaced"),
            ("hour", "5", 0.5, 1e-6, "kept"),
            ("dayOfWeek", "0", 0.7, 1e-6, "inserted"),
        ],
    )


def test_score_linear_fit(spark, tables):
    def make_sessions(
        campaign_id: str, device: str, *install_counts: int
    ) -> list[dict]:
        columns = {"d": 20240305, "campaign_id": campaign_id, "device": device}
        return [
            session(device + str(i), *[INSTALL_EVENT] * n, **columns)
            for i, n in enumerate(install_counts)
        ]

    with_priors = make_sessions("c1", "sure", 1, 1, 0, 1) + make_sessions(
        "c1", "undefined", 1
    )
    tables.add(
        "won_sessions",
        with_priors
        + make_sessions("c1", "new", 0, 1, 0, 0)
        + make_sessions("c2", "any", 1, 0),
    )
    priors = [
        ("c1", "sure", 1.0, 1e-9),
        ("c1", "undefined", 0.5, 0.0),
        ("c2", "sure", 1.0, 1.0),
    ]
    tables.add("model_priors", [(c, "history", "device", *rest) for c, *rest in priors])
    tables.add(
        "model_store", [("87", date(2024, 1, 1), "scalingFactors", "device", "", 0.5)]
    )
    # Device "sure" scores 0.5 with an install rate of 3/4; "new" scores 0.25 with a rate of 1/4.
    expected = [("c1", 8, 0.5, 2.0, -0.25), ("c2", 2, 0.5, None, None)]
    assert_rows(score_linear_fit(spark, tables.dir), expected)


def test_published_model_backtest(spark, tables):
    model = [("installRate", "", "", 0.1), ("scalingFactors", "device", "", 1.0)]
    model += [("meanAndVariance", "device", "good", 0.3, 0.01)]
    tables.add("model_store", [("87", date(2024, 1, 1), *row) for row in model])
    sunday = [
        session(1, INSTALL_EVENT, device="good"),
        session(2, INSTALL_EVENT),
        session(3),
        session(4),
    ]
    sunday += [session(5, device="good"), session(6, campaign_id=None), sunday[0]]
    tables.add(
        "won_sessions", [*sunday, session(7, bid_request_time=at("2024-03-11 00:00"))]
    )
    # AUC over six positive-negative pairs: session 1 ranks higher in two and ties in one,
    # and session 2 ties in two.
    assert_rows(
        published_model_backtest(spark, tables.dir),
        [
            ("c1", date(2024, 3, 4), 5, 2, 3.5 / 6),
            ("c1", date(2024, 3, 11), 1, 0, None),
        ],
    )


def test_user_retention(spark, tables):
    visit_dates = [
        "[20240318, 20240310, 20240304, 20240324]",
        "[20240230, 20240310, 20240311]",
    ]
    visit_dates += ["[20240311]", "[20240304", '["20240304"]', "[]", None]
    tables.add(
        "user_histories",
        [history(n, dates=dates) for n, dates in enumerate(visit_dates)],
    )
    week1, week2 = date(2024, 3, 4), date(2024, 3, 11)
    assert_rows(
        user_retention(spark, tables.dir),
        [
            (week1, 0, 2, 2, 1.0),
            *((week1, n, 1, 2, 0.5) for n in (1, 2)),
            (week2, 0, 1, 1, 1.0),
        ],
    )
