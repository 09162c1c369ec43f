"""Constants and expressions for the auction log: served sessions, events, segments, purchases."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    regexp_extract,
    sort_array,
    split,
    trim,
    when,
    zip_with,
)

from adweave.functions.dates import to_date_key
from adweave.functions.text import contains_any

# Event types nested in a session.
ENGAGEMENT = "engagement"
CLICK = "click_through"
INSTALL = "app_install"
POST_INSTALL = "post_install"

# The prefix of this buyer's segment ids, as in "ns-63".
NAMESPACE = "ns"

# Substrings in an event's parameters that mark a post-install event as a purchase.
PURCHASE_MARKERS = ("purchase", "pf7")


def is_served() -> Column:
    """Check whether the won auction resulted in an impression."""
    return col("impression_time").isNotNull()


def in_partition_range(start_date: date, end_date: date) -> Column:
    """Check whether ``d`` is in the inclusive date range. Enables partition pruning on ``d``."""
    return col("d").between(to_date_key(start_date), to_date_key(end_date))


def has_event(event_type: str) -> Column:
    """Check whether the session has an event of this type. Never returns null."""
    return array_contains("ad_events.ad_event_type", event_type).eqNullSafe(True)


def count_events(event_type: str) -> Column:
    """Count the session's events of this type."""
    matching = F.filter(
        "ad_events.ad_event_type", lambda ad_event_type: ad_event_type == event_type
    )
    return coalesce(array_size(matching), lit(0))


def first_event_time(event_type: str) -> Column:
    """Return the earliest non-null time of the session's events of this type, or null."""
    event_times = zip_with(
        "ad_events.ad_event_type",
        "ad_events.ad_event_time",
        lambda ad_event_type, ad_event_time: when(
            ad_event_type == event_type, ad_event_time
        ),
    )
    return array_min(event_times)


def canonical_segments(segment_ids: Column, namespace: str = NAMESPACE) -> Column:
    """Normalize segment ids to a string, e.g. ``[ns-63, ns-267]`` to ``267,63``.

    Strips the namespace, sorts lexicographically and keeps duplicates.
    """
    parts = split(array_join(segment_ids, "-"), "-")
    return array_join(sort_array(array_remove(array_remove(parts, namespace), "")), ",")


def is_purchase(event_type: Column, parameters: Column) -> Column:
    return (event_type == POST_INSTALL) & contains_any(parameters, PURCHASE_MARKERS)


def purchase_amount(parameters: Column) -> Column:
    """The first ``value=`` of map text such as ``{name=purchase, value=4.99}``.

    Anything but a plain decimal counts as 0, so a bad amount never stops a report.
    """
    value = trim(regexp_extract(parameters, r"(?i)value=([^,}]*)", 1))
    return when(
        value.rlike(r"^-?\d++(?:\.\d++)?\z"), value.try_cast("double")
    ).otherwise(0.0)
