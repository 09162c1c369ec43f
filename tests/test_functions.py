import csv
import io
import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from adweave.functions import arrays, dates, numbers, sessions, text
from adweave.runtime import small_frame
from tests.support import at


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to typed values, preserving their order."""

    def evaluate(func, values, data_type="string"):
        df = small_frame(spark, [(value,) for value in values], f"value {data_type}")
        return df.select(func(col("value"))).toArrow()[0].to_pylist()

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(func, cases: dict, data_type="string"):
        assert dict(zip(cases, apply(func, cases, data_type))) == cases

    return assert_cases


def test_day_key_to_date_returns_null_for_invalid_keys(check):
    cases = {
        20240229: date(2024, 2, 29),
        20230229: None,
        20180100: None,
        240229: None,
        -1: None,
    }
    out_of_range = dict.fromkeys(
        [20240001, 20241301, 20240132, 20240199, 2**31 - 1, -(2**31), None]
    )
    check(dates.day_key_to_date, cases | out_of_range | {99991231: date.max}, "int")


def test_parse_report_date_accepts_us_and_iso_formats(check):
    valid = dict.fromkeys(
        ["03/04/2024", "3/4/2024", "2024-03-04", "2024-3-4"], date(2024, 3, 4)
    )
    invalid = dict.fromkeys(
        ["2/30/2024", "3/4/24", "2024-03", "2024-03-04 ", "tbd", "", None]
    )
    check(dates.parse_report_date, valid | invalid)


def test_floor_time_ignores_session_time_zone_dst(check):
    cases = {at("2024-03-10 02:44:59.9"): at("2024-03-10 02:30:00")}
    check(lambda ts: dates.floor_time(ts, 15), cases, "timestamp_ntz")


def test_utc_to_local_applies_dst(check):
    cases = {
        at("2024-03-10 06:00"): at("2024-03-10 01:00"),
        at("2024-03-10 07:00"): at("2024-03-10 03:00"),
    }
    check(
        lambda utc: dates.utc_to_local(utc, "America/New_York"), cases, "timestamp_ntz"
    )


def test_parse_bracket_list_preserves_order_and_duplicates(check):
    cases = {"[b, a,a]": ["b", "a", "a"], "[ , x y]": ["xy"], "[]": [], None: []}
    check(text.parse_bracket_list, cases)


def test_parse_json_integers_returns_null_for_invalid_input(check):
    invalid_inputs = [
        "[1, 2",
        "[1,]",
        "[1.0]",
        '["1"]',
        "[01]",
        "[null]",
        "[1] x",
        "1",
        None,
    ]
    null_cases = dict.fromkeys(invalid_inputs)
    check(
        text.parse_json_integers,
        null_cases | {" [ ] ": [], "[-1,0, 99999999999]": [-1, 0, None]},
    )


def test_parsers_handle_very_long_strings(apply):
    assert apply(text.parse_json_integers, [str([20240101] * 100_000)]) == [
        [20240101] * 100_000
    ]
    assert apply(text.csv_fields, ['"' + 'a""' * 100_000 + '",b']) == [
        ['a"' * 100_000, "b"]
    ]


def test_csv_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert apply(text.csv_fields, buffer.getvalue().splitlines()) == records


def test_canonical_number_normalizes_numeric_ids_to_integers(check):
    unchanged = {
        value: value
        for value in ["com.x", "5.", ".5", "-5.0", "5.0 ", "5.0\n", "", None]
    }
    cases = {"501.0": "501", "0501.9": "501", "000": "0", "9" * 40 + ".5": "9" * 40}
    check(text.canonical_number, cases | unchanged)


def test_contains_any_is_case_insensitive_for_ascii_only(check):
    cases = {
        "Free VPN": True,
        "antiVirus": True,
        "ＶＰＮ": False,
        "vİruſ": False,
        "axb": False,
    }
    check(
        lambda value: text.contains_any(value, ["vpn", "virus", "a.b"]),
        cases | {None: None},
    )


def test_purchase_amount_parses_value_or_defaults_to_zero(check):
    cases = {
        "{name=Purchase, value=4.99}": 4.99,
        "{VALUE= -2 , name=pf7}": -2.0,
        "value=3": 3.0,
    }
    invalid = dict.fromkeys(
        ["{name=purchase}", "{value=NaN}", "{value=1e3}", "{value=, value=2}"], 0.0
    )
    check(sessions.purchase_amount, cases | invalid)


def test_canonical_segments_sorts_lexicographically(apply):
    segment_lists = [["ns-63", "ns-267", "ns-88"], ["ns-5", None, "5--x"], [], None]
    actual = apply(sessions.canonical_segments, segment_lists, "array<string>")
    assert actual == ["267,63,88", "5,5,x", "", None]


def test_normal_tail_matches_erfc(apply):
    z_scores = [step / 20 for step in range(-200, 201)] + [-1e300, 1e300]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores]
    assert apply(numbers.normal_tail, z_scores, "double") == pytest.approx(
        expected, rel=0, abs=1e-15
    )


def test_sorted_runs(apply):
    runs, empty_result, null_result = apply(
        arrays.sorted_runs, [[5, 2, 5, 9, 5], [], None], "array<int>"
    )
    assert [tuple(run.values()) for run in runs] == [
        (2, 1, 1, 5),
        (5, 3, 4, 9),
        (9, 1, 5, None),
    ]
    assert (empty_result, null_result) == ([], None)
