"""Small synthetic test tables full of edge cases.

Only the basic data contracts hold: required columns are non-null, and duplicate rows are identical.
"""

from datetime import date, datetime, timedelta
from random import Random

from adweave.functions.dates import to_date_key
from adweave.plans.bidding.features import SCORED_FEATURES
from tests.support import TableWriter, at

USER_IDS = [
    None,
    "",
    " ",
    "AB",
    "ab",
    "é",
    "É",
    "0" * 8,
    "0" * 8,
    *(f"u{n}" for n in range(12)),
]
CAMPAIGN_IDS = [None, "", "87", "c1", "c1", "c1", "c2", "C2", "c/3=%"]
LINE_ITEM_IDS = [None, "", "1", "1.0", "01", "2", "3 "]
APP_IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "b",
    "c",
    "7",
    "7.5",
    "007",
    "7\n",
    "9" * 30,
    "😀",
    "\uffff",
]
SEGMENTS = [
    None,
    [],
    [None],
    ["0"],
    ["ns-63", "ns-267"],
    ["ns-267", "ns-63"],
    ["6", "", "6"],
]
PARAMETERS = [
    None,
    "{name=purchase, value=4.99}",
    "{NAME=PF7, VALUE= 2 }",
    "{name=purchase_pf7, value=-1.25, value=3}",
    "{name=purchase, value=1e3}",
    "{name=purchase, value=5.}",
    "{name=purchase, value=7\n}",
    "purchase value=12",
    "{name=level_up, value=8}",
]
NAMES = [None, "", ' Q1, "Spring" ', "two\nlines", "back\\slash\r\n", "#1", "\uffff"]
VENDOR_FILES = {
    "plain.csv": [
        "user_id,audience,opens",
        "AB,x,1",
        "ab,x,+2",
        "",
        " ",
        'u1,"a, ""b""",',
        "u2",
    ],
    "odd [1].csv": [
        "spend,user_id,day,flag",
        "1e3,É,2024-02-30,TRUE",
        ".5,,2024-02-03,false,more",
    ],
    "no ids.csv": ["a,,a", '"",1,x', "a,,a"],
    "header only.csv": ["user_id,audience"],
}


def _random_timestamp(rng: Random, days_back: int) -> datetime:
    time_of_day = rng.choice(
        ["00:07:59.999999", "00:08:00", "02:30:00", "07:00:00", "23:59:59.5"]
    )
    return at(f"2024-03-11 {time_of_day}") - timedelta(days=rng.randrange(days_back))


def _maybe_null(rng: Random, value):
    return value if rng.random() < 0.9 else None


def _random_ad_event(rng: Random, request_time: datetime) -> tuple | None:
    event_types = [
        "engagement",
        "click_through",
        "app_install",
        "App_Install",
        *["post_install"] * 4,
    ]
    lag = timedelta(
        rng.choice([-1, 0, 0, 1, 2, 3, 4, 7, 8, 14, 15]), rng.choice([0, 0, 1])
    )
    fields = rng.choice(event_types), request_time + lag, rng.choice(PARAMETERS)
    return _maybe_null(rng, tuple(_maybe_null(rng, field) for field in fields))


def _random_session(rng: Random, index: int) -> dict:
    choice = rng.choice
    request_time = _random_timestamp(rng, rng.choice([3, 10, 10, 35]))
    date_keys = [to_date_key(request_time)] * 20 + [
        to_date_key(request_time + timedelta(days=1))
    ]
    prices = [None, -5, 0, 1_000, 2_000_000, 3_000_000_000]
    return {
        "session_id": f"s{index}",
        "user_id": choice(USER_IDS),
        "dst": choice(["T1", "T1", "T2", "t1", ""]),
        "d": choice([*date_keys, 20240230, 20240300, 0, -20240310, 240310]),
        "campaign_id": choice(CAMPAIGN_IDS),
        "line_item_id": choice(LINE_ITEM_IDS),
        "app_bundle_id": choice(APP_IDS),
        "device_type": choice([None, "Phone", "Phone", "phone"]),
        "operating_system": choice([None, "Android", "iOS", "ios"]),
        "device": choice([None, "0", "1.0"]),
        "city": choice(APP_IDS),
        "metro": choice(LINE_ITEM_IDS),
        "segment_ids": choice(SEGMENTS),
        "bid_request_time": request_time,
        "impression_time": _maybe_null(rng, request_time),
        "win_price_micros": choice(prices),
        "rpm_micros": choice(prices),
        "ad_events": _maybe_null(
            rng, [_random_ad_event(rng, request_time) for _ in range(rng.randrange(5))]
        ),
    }


def _random_line_item(rng: Random) -> tuple:
    groups = [None, "", "iOS, Tablet"]
    return tuple(
        map(
            rng.choice,
            (["T1", "T2"], LINE_ITEM_IDS[1:], CAMPAIGN_IDS[1:], NAMES, NAMES, groups),
        )
    )


def _random_store_entry(rng: Random, app_id: str) -> tuple:
    descriptions = [
        None,
        "Free VPN",
        'anti"virus",\r\n ok ',
        "zombie virus",
        "ＶＰＮ",
        "vİrus",
        "a\rvpn",
    ]
    return app_id, *map(
        rng.choice, (["Android", "iOS"], NAMES, [None, 3, 10], descriptions)
    )


def _random_counter_row(rng: Random) -> tuple:
    keys = map(rng.choice, (["T1", "T2"], LINE_ITEM_IDS, APP_IDS[:4], [1, 2, 2, 3]))
    return (
        _random_timestamp(rng, 4),
        *keys,
        *rng.choices([None, 0, 3, 10, 9_000, 30_000], k=3),
    )


def _random_product_event(rng: Random, event_id: int, session: dict) -> tuple:
    choice = rng.choice
    delays = [-1, 0, 0.0019, 60, 60.001, 360, 660.000001, 1000]
    ts = session["bid_request_time"] + timedelta(seconds=choice(delays))
    properties = {
        "line_item_id": choice(LINE_ITEM_IDS),
        choice(["value", "reason"]): choice([None, "", "win"]),
    }
    return (
        event_id,
        session["dst"],
        _maybe_null(rng, session["session_id"]),
        ts,
        ts + timedelta(seconds=choice([0, 3_600, 3_601])),
        choice(
            [
                None,
                "game visible",
                "heartbeat",
                "heartbeat",
                "gameOver",
                "screen",
                "other",
            ]
        ),
        choice([None, {}, *[properties] * 6]),
    )


def _random_user_history(rng: Random, user_id: str) -> tuple:
    choice = rng.choice
    app_ids = [*(f"app{index}" for index in range(26)), *APP_IDS[1:]]
    apps = (
        "["
        + choice([", ", ","]).join(rng.choices(app_ids, k=choice([0, 1, 2, 9, 30])))
        + "]"
    )
    date_keys = [
        20220101,
        20230412,
        20240105,
        20240209,
        20240311,
        20240312,
        20240230,
        0,
        -1,
        10**25,
    ]
    dates = str(rng.choices(date_keys, k=rng.randrange(8)))
    malformed_dates = [
        None,
        dates[:-1],
        dates + " x",
        "[20240105.0]",
        '["20240105"]',
        "[20240105, null]",
    ]
    counts = rng.choices([None, 0, 1, 7], k=2)
    return (
        user_id,
        _maybe_null(rng, apps),
        choice([choice(malformed_dates), dates, dates]),
        *counts,
    )


def _random_feature_weights(rng: Random) -> list[tuple]:
    means = [None, -0.1, 0.0, *[0.01, 0.1, 0.2, 0.3] * 8]
    variances = [None, 0.0, *[1e-6, 0.001, 0.01] * 15]
    return [
        (feature.published, value, rng.choice(means), rng.choice(variances))
        for feature in SCORED_FEATURES
        for value in rng.sample(["", "0", "1", "2", "7", "23", "a", "267,63"], 5)
    ]


def _random_model_run(
    rng: Random, model_id: str, day: int, *omitted_sections: str
) -> list[tuple]:
    choice = rng.choice
    scaling_factors = [None, 0.0, 0.1, 0.25, 0.3]
    model_rows = [
        ("installRate", "", "", choice([0.1, 0.2]), None),
        *(
            ("scalingFactors", f.published, "", choice(scaling_factors), None)
            for f in SCORED_FEATURES[1:]
        ),
        *(("coordinates", "", str(n), n / 10, choice([None, 0.5])) for n in (1, 2, 10)),
        *(
            ("meanAndVariance", *weight_row)
            for weight_row in _random_feature_weights(rng)
        ),
    ]
    invalid_rows = [
        ("installRate", "x", "", 0.0, None),
        ("coordinates", "", "31", 1.0, 1.0),
    ]
    rows = [row for row in model_rows if row[0] not in omitted_sections] + invalid_rows
    return [(model_id, date(2024, 3, day), *row) for row in rows]


def populate_tables(tables: TableWriter, seed: int = 0) -> None:
    """Write all SQL-readable tables.

    To simulate skew, duplicates of one session and one event each make up a third of their table.
    """
    rng = Random(seed)
    sessions = [_random_session(rng, index) for index in range(900)]
    sessions[0] |= {
        "campaign_id": "c1",
        "d": 20240305,
        "impression_time": at("2024-03-05"),
    }
    tables.add("won_sessions", sessions + sessions[:1] * 300)
    tables.add("won_sessions", rng.sample(sessions, 60) + sessions[:1] * 220)
    events = [
        _random_product_event(rng, event_id, rng.choice(sessions[:25]))
        for event_id in range(300)
    ]
    tables.add("product_events", events + events[:1] * 150)

    tables.add("campaign_info", [_random_line_item(rng) for _ in range(25)] * 2)
    tables.add(
        "app_catalog", [_random_store_entry(rng, app_id) for app_id in APP_IDS[1:-2]]
    )
    tables.add("delivery_buckets", [_random_counter_row(rng) for _ in range(700)])
    user_ids = dict.fromkeys([*USER_IDS[1:], *(f"h{index}" for index in range(70))])
    tables.add(
        "user_histories", [_random_user_history(rng, user_id) for user_id in user_ids]
    )
    for file_name, lines in VENDOR_FILES.items():
        tables.add(
            "user_file_lines",
            [(file_name, *line) for line in enumerate(lines, start=1)],
        )

    for campaign_id in ("", "c1", "c2", "idle"):
        prior_sets = ("history", "recent", "other")
        tables.add(
            "model_priors",
            [
                (campaign_id, s, *row)
                for s in prior_sets
                for row in _random_feature_weights(rng)
            ],
        )
    runs = [("87", 1), ("87", 2, "coordinates"), ("c1", 3), ("c1", 11, "installRate")]
    for run in [*runs, ("c2", 4, "scalingFactors", "coordinates")]:
        tables.add("model_store", _random_model_run(rng, *run))
