"""The eight session features, normalised to the format that models and priors expect."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, hour, lit, weekday

from adweave.functions.sessions import INSTALL, canonical_segments, has_event, is_served
from adweave.functions.text import canonical_number
from adweave.jobs import job
from adweave.sources.tables import read_table

MISSING_VALUE = "0"


class Feature(NamedTuple):
    """A feature's names in rankings and published models, and its value and rate column names."""

    name: str
    published: str
    column: str
    rate_column: str


LINE_ITEM = Feature("line_item_id", "line_item_id", "line_item_id", "line_item_rate")
SEGMENTS = Feature("segment_ids", "segments", "segments", "segments_rate")
WEEKDAY = Feature("weekday", "dayOfWeek", "day_of_week", "weekday_rate")
HOUR = Feature("hour", "hour", "hour_of_day", "hour_rate")
FEATURES = (
    Feature("app_bundle_id", "publisherBundleId", "app_bundle_id", "app_rate"),
    Feature("device", "device", "device", "device_rate"),
    Feature("city", "city", "city", "city_rate"),
    LINE_ITEM,
    Feature("metro", "metro", "metro", "metro_rate"),
    SEGMENTS,
    WEEKDAY,
    HOUR,
)

# The line item gets a weight like the other features, but is excluded from the session score.
SCORED_FEATURES = tuple(feature for feature in FEATURES if feature != LINE_ITEM)


def feature_value_columns() -> list[Column]:
    """Return the normalised value column of each feature. Each is row-local and never null."""
    normalised = {
        "app_bundle_id": canonical_number(col("app_bundle_id")),
        "device": col("device"),
        "city": canonical_number(col("city")),
        "metro": canonical_number(col("metro")),
        LINE_ITEM.column: canonical_number(col("line_item_id")),
        SEGMENTS.column: canonical_segments(col("segment_ids")),
        WEEKDAY.column: weekday("bid_request_time").cast("string"),
        HOUR.column: hour("bid_request_time").cast("string"),
    }
    return [
        coalesce(value, lit(MISSING_VALUE)).alias(name)
        for name, value in normalised.items()
    ]


def label(target_event: str = INSTALL) -> Column:
    """Return the binary label ``install``: 1 if the session has the target event, otherwise 0."""
    return has_event(target_event).cast("int").alias("install")


@job
def bid_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised bid model features and the label for every served session."""
    sessions = read_table(spark, data_dir, "won_sessions").filter(is_served())
    return sessions.select(
        "session_id", "campaign_id", "d", *feature_value_columns(), label()
    )
