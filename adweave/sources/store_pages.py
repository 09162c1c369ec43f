"""Parse app listings from the HTML of app store chart pages."""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

LISTING_FIELDS = ("app_name", "appstore_link", "category", "img_src")

# Void elements (no content), elements whose content is not visible text, and block elements
# that implicitly close an open paragraph.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = {"script", "style"}
_BLOCK_TAGS = set(
    "article aside div footer h1 h2 h3 h4 h5 h6 header li nav ol p section ul".split()
)


class _Element(NamedTuple):
    tag: str
    is_content: bool
    listing: dict | None


class _ChartParser(HTMLParser):
    """Collects listings at ``#content > section > ul > li``, scoping fields to their own item."""

    def __init__(self):
        super().__init__()
        self.listings: list[dict] = []
        self._open: list[_Element] = []
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self._reading: tuple[dict, str] | None = None
        self._hidden = False

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN_TAGS:
            self._hidden = True
            return
        self._reading = None
        self._close_implied(tag)
        attributes = dict(reversed(attrs))
        parent_tag, _, listing = self._open[-1] if self._open else (None, False, None)
        if tag == "li" and self._in_chart():
            self.listings.append(listing := {})
        elif listing is not None:
            self._take_field(listing, parent_tag, tag, attributes)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(_Element(tag, attributes.get("id") == "content", listing))

    def handle_endtag(self, tag):
        self._hidden = False
        self._close(tag)

    def handle_data(self, data):
        if self._reading and not self._hidden:
            listing, field = self._reading
            listing[field] += data

    def _in_chart(self) -> bool:
        ancestors = self._open[-3:]
        return [element.tag for element in ancestors[1:]] == [
            "section",
            "ul",
        ] and ancestors[0].is_content

    def _take_field(
        self, listing: dict, parent_tag: str, tag: str, attributes: dict
    ) -> None:
        if (parent_tag, tag) == ("h3", "a") and "app_name" not in listing:
            listing.update(app_name="", appstore_link=attributes.get("href"))
            self._reading = listing, "app_name"
        elif (parent_tag, tag) == ("h4", "a") and "category" not in listing:
            listing["category"] = ""
            self._reading = listing, "category"
        elif (parent_tag, tag) == ("a", "img"):
            listing.setdefault("img_src", attributes.get("src"))

    def _close_implied(self, tag: str) -> None:
        """Close any open paragraph, list item or link that this start tag implicitly ends."""
        if tag in _BLOCK_TAGS:
            self._close("p", unless_inside=_BLOCK_TAGS)
        if tag in ("li", "a"):
            self._close(tag, unless_inside={"ul", "ol"} if tag == "li" else _BLOCK_TAGS)

    def _close(self, tag: str, unless_inside=()) -> None:
        """Close the innermost open ``tag``, unless an ``unless_inside`` tag is open within it."""
        depth = self._depths[tag][-1]
        if depth < 0 or any(self._depths[other][-1] > depth for other in unless_inside):
            return
        self._reading = None
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def parse_chart(html: str | None) -> list[dict]:
    """Return a page's listings in order. On a parse error, return those parsed so far."""
    parser = _ChartParser()
    with suppress(AssertionError, ValueError):
        parser.feed(html or "")
        parser.close()
    for listing in parser.listings:
        for field in ("app_name", "category"):
            listing[field] = listing.get(field, "").strip()
    return [
        {name: listing.get(name) or None for name in LISTING_FIELDS}
        for listing in parser.listings
    ]


def parse_chart_listings(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per listed app.

    Each row has the page columns except ``html``, a 1-based ``list_position`` and listing fields.
    """
    listing_type = pa.list_(pa.struct([(name, pa.string()) for name in LISTING_FIELDS]))

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: string' for name in LISTING_FIELDS)}>>"
    )
    def parse_listings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([parse_chart(html.as_py()) for html in batch], listing_type)

    page_cols = pages_df.drop("html").columns
    return pages_df.select(*page_cols, posexplode(parse_listings("html"))).select(
        *page_cols, (col("pos") + 1).alias("list_position"), "col.*"
    )
