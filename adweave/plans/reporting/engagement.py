"""In-ad engagement reports for playable ads."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    to_date,
    when,
)

from adweave.functions.dates import days_before
from adweave.functions.numbers import total
from adweave.functions.sessions import INSTALL, has_event, is_served
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.runtime import resolve_output_root
from adweave.sources.sinks import date_partition_path, write_report
from adweave.sources.tables import read_table

GAME_VISIBLE = "game visible"
GAME_OVER = "gameOver"
HEARTBEAT = "heartbeat"
SECONDS_PER_HEARTBEAT = 10

# Maps each reported event to the property it is segmented by, or None if it is not segmented.
SEGMENTATION_RULES = {
    GAME_VISIBLE: None,
    "engagement": None,
    "engagement secondary": None,
    "charge": None,
    "opponent": None,
    "bonus": None,
    "score": None,
    "scoreLost": None,
    "replay": None,
    HEARTBEAT: None,
    "ageGate": "value",
    "choice": "value",
    GAME_OVER: "value",
    "video": "value",
    "screen": "reason",
    "clickthru": "source",
}

# Event names and property values that are pivoted into columns of the engagement report.
REPORT_LABELS = (
    GAME_VISIBLE,
    "engagement",
    "engagement secondary",
    "kartA",
    "kartB",
    "default",
    "marble",
    "domino",
    "dice",
    "laneswitch",
    "boost",
    "win",
    "lose_2nd_place",
    "lose_damage",
    "replay",
    "button",
    "endscreen",
)


def split_value(rules: Mapping[str, str | None]) -> Column:
    """Return the value of the event's segmentation property, or null if ``rules`` defines none."""
    event_name = col("event_name")
    properties = col("properties")
    return coalesce(
        *(
            when(event_name == event, properties[key])
            for event, key in rules.items()
            if key
        ),
        lit(None).cast("string"),
    )


def count_events_by_segment(
    events: DataFrame, rules: Mapping[str, str | None]
) -> DataFrame:
    """Count events by day, tenant, line item, event name and segmentation property value."""
    event_name = col("event_name")
    properties = col("properties")
    return (
        events.filter(event_name.isNotNull() & properties["line_item_id"].isNotNull())
        .groupBy(
            to_date("ts").alias("event_date"),
            "dst",
            properties["line_item_id"].alias("line_item_id"),
            "event_name",
            split_value(rules).alias("split_value"),
        )
        .agg(count("*").alias("event_count"))
    )


def pivot_by_device_group(
    event_counts: DataFrame,
    campaign_info: DataFrame,
    rules: Mapping[str, str | None],
    labels: Sequence[str],
) -> DataFrame:
    """Pivot segmented event counts into one zero-filled row per day and device group.

    Segmented events are labelled by property value only, so different events with the same value
    are summed into the same column.
    """
    event_name = col("event_name")
    is_segmented = event_name.isin([event for event, key in rules.items() if key])
    event_label = when(is_segmented, col("split_value")).otherwise(event_name)
    device_groups = (
        campaign_info.select("dst", "line_item_id", "device_group").dropna().distinct()
    )

    def count_for(label: str) -> Column:
        return total(when(event_label == label, col("event_count")))

    return (
        event_counts.filter(event_name.isin(list(rules)))
        .join(device_groups, ["dst", "line_item_id"])
        .groupBy("event_date", "device_group")
        .agg(
            *(
                count_for(label).alias("n_" + label.lower().replace(" ", "_"))
                for label in labels
            ),
            (count_for(HEARTBEAT) * SECONDS_PER_HEARTBEAT).alias("heartbeat_seconds"),
        )
    )


@job
def event_segmentation(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, str | None] = SEGMENTATION_RULES,
) -> DataFrame:
    """Count in-ad events per day and line item, segmented according to ``rules``."""
    return count_events_by_segment(read_table(spark, data_dir, "product_events"), rules)


@job
def engagement_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 10,
    rules: Mapping[str, str | None] = SEGMENTATION_RULES,
    labels: Sequence[str] = REPORT_LABELS,
) -> DataFrame:
    """Write recent in-ad event counts by day and device group to a date-partitioned CSV report."""
    end_date = days_before(run_date, 1)
    events = read_table(spark, data_dir, "product_events").filter(
        to_date("ts").between(days_before(run_date, days), end_date)
    )
    report = pivot_by_device_group(
        count_events_by_segment(events, rules),
        read_table(spark, data_dir, "campaign_info"),
        rules,
        labels,
    )
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/engagement", end_date, "last_day"
    )
    return write_report(report.orderBy("event_date", "device_group"), output_path)


@job
def play_depth_conversion(
    spark: SparkSession, data_dir: str, longest_seconds: int = 60
) -> DataFrame:
    """Compute completions, installs and install rate by campaign and play duration.

    Durations are capped at ``longest_seconds``, so longer plays fall into the last bucket.
    """
    event_name = col("event_name")
    plays = (
        read_table(spark, data_dir, "product_events")
        .groupBy("session_id")
        .agg(
            count_distinct(when(event_name == HEARTBEAT, col("event_id"))).alias(
                "heartbeats"
            ),
            bool_or(event_name == GAME_OVER).alias("finished"),
        )
    )
    # Deduplicate on the join key alone so that the join can reuse the same shuffle.
    sessions = (
        read_table(spark, data_dir, "won_sessions")
        .filter(is_served())
        .select("session_id", "campaign_id", has_event(INSTALL).alias("installed"))
        .dropDuplicates(["session_id"])
    )
    play_seconds = least(
        col("heartbeats") * SECONDS_PER_HEARTBEAT, lit(longest_seconds)
    )
    return (
        sessions.join(plays, "session_id")
        .groupBy("campaign_id", play_seconds.cast("int").alias("play_seconds"))
        .agg(
            count("*").alias("sessions"),
            count_if("finished").alias("finished"),
            count_if("installed").alias("installs"),
        )
        .withColumn("install_rate", col("installs") / col("sessions"))
    )
