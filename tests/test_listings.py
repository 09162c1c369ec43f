"""Tests for app store chart pages. All pages here, including the malformed ones, are synthetic."""

import re
import subprocess
import sys
from html import unescape

import pytest
from pyspark import cloudpickle

from adweave.plans.apps import listings, screening
from adweave.sources.store_pages import parse_chart
from tests.support import TableWriter, assert_rows, at, rows, run_sql, session


def make_chart_html(*entries: str) -> str:
    return f"<div id=content><section><ul>{''.join(entries)}</ul></section></div>"


def entry(link: str, name: str = "", category: str = "") -> str:
    return f'<li><h3><a href="{link}">{name}</a></h3><h4><a>{category}</a></h4></li>'


def names(html: str) -> list[str | None]:
    return [listing["app_name"] for listing in parse_chart(html)]


def test_fields_are_parsed_as_html():
    html = make_chart_html(
        "<LI><img src=no><a><IMG data-src=no SRC='i.png'><img src=no></a><H3 class='a>b'>"
        "<A HREF='/x?a=1&amp;b=2'>\n Tom &amp; <!-- no -->Jo&#233; <em>no</em> no</A><a>no</a></H3>"
        "<h4><span><a>no</a></span><a>Ga<script>'<b>'</script>mes</a></h4></LI>"
    )
    assert [tuple(listing.values()) for listing in parse_chart(html)] == [
        ("Tom & Joé", "/x?a=1&b=2", "Games", "i.png")
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        (make_chart_html("<li><h3>no link</h3></li>", entry("/b", "B")), [None, "B"]),
        (
            make_chart_html("<li><h3><a>A</a></h3><ul><li>x<li>y</ul>", "<li><h3><a>B"),
            ["A", "B"],
        ),
        (
            make_chart_html(
                f"<!-- {entry('/a', 'A')} -->", "</p></span>", entry("/b", "B")
            ),
            ["B"],
        ),
        (
            make_chart_html(entry("/a", "A")).replace(
                "<section>", "<p>intro<br><section>"
            ),
            ["A"],
        ),
        (make_chart_html(entry("/a", "A")).replace("<section>", "<div><section>"), []),
        (make_chart_html(entry("/a", "A")).replace("content", "Content"), []),
        (make_chart_html(entry("/a", "A")) + f"<section><ul>{entry('/b', 'B')}", ["A"]),
        (make_chart_html(entry("/a", "A"))[:-20] + "<![broken <a href='", ["A"]),
        (None, []),
    ],
)
def test_parses_only_entries_matching_chart_selector(html, expected):
    assert names(html) == expected


def test_parses_entire_page_with_many_unclosed_tags():
    assert names(
        make_chart_html("<li>" + "<span></b><p>x</p>" * 20_000, entry("/b", "B"))
    ) == [None, "B"]


def test_pickled_parser_runs_without_package_installed():
    payload = cloudpickle.dumps((parse_chart, make_chart_html(entry("/a", "A"))))
    script = "import pickle, sys; parse, html = pickle.load(sys.stdin.buffer); assert parse(html)"
    subprocess.run([sys.executable, "-I", "-c", script], input=payload, check=True)


def test_extract_returns_one_row_per_listing_with_position(spark, tables):
    pages = [make_chart_html("<li></li>", entry("/b", "B", "Games")), None, "<h1>503"]
    tables.add(
        "listing_pages",
        [(n, "u", at("2024-03-01"), html) for n, html in enumerate(pages)],
    )
    result_df = listings.store_listing_extract(spark, tables.dir)
    assert_rows(
        result_df, [(0, 1, None, None, None, None), (0, 2, "B", "/b", "Games", None)]
    )


def test_upsert_is_independent_of_batch_order(spark, tables, out):
    old = [
        (
            1,
            "top",
            at("2024-03-01"),
            make_chart_html(entry("/a", "Old", "Games"), entry("/b", "B")),
        )
    ]
    new = [
        (
            2,
            "top",
            at("2024-03-02"),
            make_chart_html(entry("", "None"), entry("/a", "Lower page")),
        ),
        (
            3,
            "new",
            at("2024-03-02"),
            make_chart_html("<li>", entry("/a", "New"), entry("/a", "Lower")),
        ),
    ]
    for run_id, batches in enumerate([[old, new], [new, old, []]]):
        writer = TableWriter(tables.folder / str(run_id))
        for pages in batches:
            writer.add("listing_pages", pages)
            apps_df = listings.store_listing_upsert(
                spark, writer.dir, out / str(run_id)
            )
        assert rows(apps_df) == [
            ("/a", "New", "Games", None, 1, 2, at("2024-03-02")),
            ("/b", "B", None, None, 2, 1, at("2024-03-01")),
        ]


def test_keyword_screen_writes_one_report_per_os(spark, tables, out):
    description = 'A "casino",\nwith dice'
    tables.add("app_catalog", [("app", "Android", None, None, description)])
    tables.add("won_sessions", [session(1)])
    result_df = screening.app_keyword_screen(
        spark, tables.dir, out, keywords=["CASINO"]
    )
    assert_rows(result_df, [("T1", "Android", "app", description)])
    report_dir = out / "keyword_screen" / "last_day=2024-03-10"
    assert sorted(path.name for path in report_dir.iterdir()) == ["Android", "iOS"]


def test_extract_matches_regex_reference_on_sample_pages(spark, samples):
    def extract_first(pattern: str, markup: str) -> str | None:
        match = re.search(pattern, re.sub(" title='.*?'", "", markup), re.I)
        return match and unescape(match["value"]).strip() or None

    quoted_value = r"""(["'])(?P<value>.*?)\1"""
    patterns = [
        r"<h3[^>]*>\s*<a[^>]*>(?P<value>[^<]*)",
        rf"<h3[^>]*>\s*<a[^>]*href={quoted_value}",
        r"<h4[^>]*>\s*<a[^>]*>(?P<value>[^<]*)",
        rf"<img[^>]*? src={quoted_value}",
    ]
    expected = []
    for page_id, html in run_sql(
        samples / "sf0.1", "SELECT page_id, html FROM listing_pages"
    )[1]:
        content = re.sub("(?s)<!--.*?-->", "", html or "").partition("<aside>")[0]
        for position, markup in enumerate(content.split("<li><strong>")[1:], start=1):
            expected.append(
                (
                    page_id,
                    position,
                    *(extract_first(pattern, markup) for pattern in patterns),
                )
            )
    assert_rows(listings.store_listing_extract(spark, str(samples / "sf0.1")), expected)
