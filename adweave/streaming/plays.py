"""Streaming jobs that incrementally maintain tables from playable ad events."""

from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    to_date,
    window,
)

from adweave.functions.dates import floor_time, seconds_between
from adweave.functions.sessions import is_served
from adweave.jobs import job
from adweave.plans.reporting.engagement import GAME_OVER, GAME_VISIBLE, HEARTBEAT
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.tables import read_stream
from adweave.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_stream,
    upsert_stream,
    run_stream,
)

LATENESS_THRESHOLD = timedelta(hours=1)

# An inactivity gap longer than this ends a play.
PLAY_GAP_MINUTES = 5
PLAY_KEY = ["session_id", "play_start"]
PLAY_SCHEMA = """
    session_id string, play_start timestamp_ntz, play_end timestamp_ntz, event_count bigint,
    heartbeats bigint, finished boolean, first_day date, last_day date
"""

# An ad counts as visible if its game is displayed within this window after the impression.
VISIBILITY_WINDOW_MINUTES = 1


def _read_event_stream(
    spark: SparkSession, data_dir: str, pacing: TriggerConfig
) -> DataFrame:
    return read_stream(spark, data_dir, "product_events", pacing.files_per_batch)


def aggregate_play_fragments(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one play fragment per session and time bucket.

    Buckets are as long as the inactivity gap, so a session's events in one bucket belong to the
    same play. This leaves at most one row per bucket to sort, regardless of event volume.
    """
    event_name = col("event_name")
    time_bucket = floor_time(col("ts"), PLAY_GAP_MINUTES)
    fragments = events.groupBy("session_id", time_bucket.alias("slot")).agg(
        F.min("ts").alias("play_start"),
        F.max("ts").alias("play_end"),
        count("*").alias("event_count"),
        count_if(event_name == HEARTBEAT).alias("heartbeats"),
        bool_or(event_name.eqNullSafe(GAME_OVER)).alias("finished"),
    )
    return fragments.drop("slot")


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge a session's fragments or plays that overlap or fall within the inactivity gap."""
    window_spec = Window.partitionBy("session_id").orderBy("play_start")
    max_previous_end = F.max("play_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_play = col("play_start") > max_previous_end + timedelta(
        minutes=PLAY_GAP_MINUTES
    )
    return (
        fragments.withColumn("after_gap", is_new_play)
        .withColumn("play_no", count_if("after_gap").over(window_spec))
        .groupBy("session_id", "play_no")
        .agg(
            F.min("play_start").alias("play_start"),
            F.max("play_end").alias("play_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("heartbeats").alias("heartbeats"),
            bool_or("finished").alias("finished"),
        )
        .drop("play_no")
    )


def _with_day_bounds(plays: DataFrame) -> DataFrame:
    """Add the first and last day on which an event could still belong to each play."""
    gap = timedelta(minutes=PLAY_GAP_MINUTES)
    first_day = to_date(col("play_start") - gap)
    last_day = to_date(col("play_end") + gap)
    return plays.withColumns({"first_day": first_day, "last_day": last_day})


def overlaps_fragment_days(fragments: DataFrame) -> Column:
    """Build a predicate for stored plays whose day bounds overlap any fragment's day.

    The predicate uses literal date ranges to allow file skipping. Plays only ever grow, so it also
    matches any play that has superseded a matching one.
    """
    days = sorted(fragments.agg(collect_set(to_date("play_start"))).first()[0])
    consecutive_runs = groupby(
        enumerate(days), lambda indexed_day: indexed_day[1].toordinal() - indexed_day[0]
    )
    spans = ([day for _, day in run] for _, run in consecutive_runs)
    predicates = [
        f"(first_day <= DATE'{span[-1]}' AND last_day >= DATE'{span[0]}')"
        for span in spans
    ]
    return expr(" OR ".join(predicates) or "false")


def find_mergeable_plays(plays: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the plays that new fragments from the same session may extend or merge."""
    gap = timedelta(minutes=PLAY_GAP_MINUTES)
    session_bounds = fragments.groupBy("session_id").agg(
        (F.min("play_start") - gap).alias("earliest"),
        (F.max("play_end") + gap).alias("latest"),
    )
    overlaps_bounds = (col("play_end") >= col("earliest")) & (
        col("play_start") <= col("latest")
    )
    return (
        plays.join(session_bounds, "session_id")
        .filter(overlaps_bounds)
        .select(plays.columns)
    )


@job
def stream_play_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize incoming in-ad events into uninterrupted plays to measure play duration.

    Session windows would require a watermark and drop late events. Instead, each micro-batch is
    merged with nearby stored plays, replacing those it extends or merges. Only the days affected
    by the micro-batch are read.
    """
    stream_dir = f"{resolve_output_root(spark, out_dir)}/live_plays"
    table = KeyedTable(spark, f"{stream_dir}/table", PLAY_SCHEMA, PLAY_KEY)

    def merge_batch(new_events: DataFrame, batch_id: int) -> None:
        fragments = checkpoint(aggregate_play_fragments(new_events))
        affected_plays = checkpoint(
            find_mergeable_plays(
                table.read(overlaps_fragment_days(fragments)), fragments
            )
        )
        plays = _with_day_bounds(
            merge_fragments(fragments.union(affected_plays.select(fragments.columns)))
        )
        plays = checkpoint(plays.sortWithinPartitions("last_day"))
        superseded_plays = affected_plays.join(plays, PLAY_KEY, "left_anti")
        table.upsert(plays, label=f"batch-{batch_id}", removed=superseded_plays)

    events = _read_event_stream(spark, data_dir, pacing).filter(
        col("session_id").isNotNull()
    )
    events = events.select("event_id", "session_id", "ts", "event_name")
    run_stream(
        deduplicate_stream(events, "event_id", pacing), stream_dir, pacing, merge_batch
    )
    return table.read().drop("first_day", "last_day")


@job
def stream_event_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count total and late-arriving in-ad events per line item in sliding one-hour windows."""
    keys = ["dst", "line_item_id", "event_name"]
    events = (
        _read_event_stream(spark, data_dir, pacing)
        .withColumn("line_item_id", col("properties")["line_item_id"])
        .withColumn("is_late", col("received_at") > col("ts") + LATENESS_THRESHOLD)
        .select("event_id", "ts", *keys, "is_late")
    )
    counts = (
        deduplicate_stream(events, "event_id", pacing)
        .groupBy(window("ts", "60 minutes", "30 minutes"), *keys)
        .agg(count("*").alias("event_count"), count_if("is_late").alias("late_count"))
        .select(
            col("window.start").alias("window_start"),
            *keys,
            "event_count",
            "late_count",
        )
    )
    stream_dir = f"{resolve_output_root(spark, out_dir)}/live_event_counts"
    return upsert_stream(counts, ["window_start", *keys], stream_dir, pacing)


@job
def stream_impression_visibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match incoming impressions to in-ad events to measure visibility and time to visibility.

    A stream-stream outer join would delay unmatched rows until the watermark passes, so the
    streams are unioned and aggregated by session and time bucket instead. Each visibility event is
    assigned to its own bucket and the previous one, so an impression's bucket contains all its
    possible matches regardless of arrival order. State per group is bounded by two buckets' worth
    of distinct timestamps, even for high-volume sessions.
    """
    max_delay = timedelta(minutes=VISIBILITY_WINDOW_MINUTES)

    def time_bucket(column: str) -> Column:
        return floor_time(col(column), VISIBILITY_WINDOW_MINUTES)

    impressions = (
        read_stream(spark, data_dir, "won_sessions", pacing.files_per_batch)
        .filter(is_served())
        .select("session_id", "campaign_id", "impression_time")
        .withColumn("slot", time_bucket("impression_time"))
    )
    visibility_events = (
        _read_event_stream(spark, data_dir, pacing)
        .filter((col("event_name") == GAME_VISIBLE) & col("session_id").isNotNull())
        .select("session_id", "ts")
        .withColumn(
            "slot", explode(array(time_bucket("ts"), time_bucket("ts") - max_delay))
        )
    )
    impression_time = col("impression_time")
    matching_times = F.filter(
        "sightings", lambda ts: ts.between(impression_time, impression_time + max_delay)
    )
    visibility = (
        impressions.unionByName(visibility_events, allowMissingColumns=True)
        .groupBy("session_id", "slot")
        .agg(
            F.max("campaign_id").alias("campaign_id"),
            F.max(impression_time).alias("impression_time"),
            collect_set("ts").alias("sightings"),
        )
        .filter(impression_time.isNotNull())
        .withColumn("visible_at", array_min(matching_times))
        .withColumn(
            "delay_ms",
            (seconds_between(impression_time, col("visible_at")) * 1000).cast("bigint"),
        )
        .drop("slot", "sightings")
    )
    stream_dir = f"{resolve_output_root(spark, out_dir)}/live_visibility"
    return upsert_stream(visibility, ["session_id"], stream_dir, pacing)
