"""Rule-based audiences: users with a given ad event within a lookback window."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    bool_or,
    col,
    concat,
    count_if,
    datediff,
    inline,
    lit,
    lower,
    struct,
    to_date,
    try_divide,
    when,
    zip_with,
)

from adweave.functions.dates import days_before
from adweave.functions.sessions import CLICK, ENGAGEMENT, INSTALL, NAMESPACE, has_event
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.plans.auction_log import deduplicate_sessions, with_event_fields
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources.sinks import (
    MAX_UPLOAD_LINES,
    date_partition_path,
    write_upload_files,
)
from adweave.sources.tables import read_table


class AudienceRule(NamedTuple):
    """Users with an event of this type in the last ``days`` days form the audience ``tag``."""

    event_type: str
    days: int
    tag: int


# Default audiences for every tenant.
AUDIENCE_RULES = (
    AudienceRule(ENGAGEMENT, 1, 267),
    AudienceRule(ENGAGEMENT, 30, 63),
    AudienceRule(CLICK, 30, 88),
    AudienceRule(INSTALL, 30, 89),
)

# Offset from midnight at which an audience day starts.
DAY_START_OFFSET = timedelta(minutes=8)


def audience_day(timestamp: Column) -> Column:
    return to_date(timestamp - lit(DAY_START_OFFSET))


def segment_line(namespace: str) -> Column:
    """Format a membership for upload to the exchange: ``<user_id>|<namespace>-<tag>``."""
    return concat("user_id", lit(f"|{namespace}-"), col("tag").cast("string"))


def match_rule_events(sessions: DataFrame, rules: Sequence[AudienceRule]) -> DataFrame:
    """Return one row per event and rule of the same event type, with the rule's tag and days.

    Events without a user ID or timestamp are dropped. All rules are evaluated in a single scan,
    and streaming DataFrames are supported.
    """
    rules_array = array(
        *(
            struct(
                lit(event_type).alias("kind"),
                lit(days).alias("days"),
                lit(tag).alias("tag"),
            )
            for event_type, days, tag in rules
        )
    )
    return (
        with_event_fields(sessions, "ad_event_type", "ad_event_time")
        .filter(col("user_id").isNotNull())
        .select("dst", "user_id", inline("ad_events"))
        .filter(col("ad_event_time").isNotNull())
        .select("*", inline(rules_array))
        .filter(col("ad_event_type") == col("kind"))
        .select("dst", "tag", "days", "user_id", "ad_event_time")
    )


def _event_age_days(run_date: date) -> Column:
    return datediff(lit(run_date), audience_day(col("ad_event_time")))


def audience_members(
    sessions: DataFrame,
    rules: Sequence[AudienceRule],
    run_date: date,
    later_events: bool = True,
) -> DataFrame:
    """Return each tenant's ``(tag, user_id)`` memberships for a run date.

    Events since the start of the run date are included; disable ``later_events`` to backfill a
    past day. Old sessions can receive new events, so the log's date partitions cannot be pruned.
    """
    qualifying_events = match_rule_events(sessions, rules).filter(
        _event_age_days(run_date) <= col("days")
    )
    if not later_events:
        qualifying_events = qualifying_events.filter(_event_age_days(run_date) > 0)
    return qualifying_events.select("dst", "tag", "user_id").distinct()


@job
def audience_segment_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Sequence[AudienceRule] = AUDIENCE_RULES,
    namespace: str = NAMESPACE,
    max_lines: int = MAX_UPLOAD_LINES,
    later_events: bool = True,
) -> DataFrame:
    """Build each tenant's audiences from recent ad events and export them as upload files."""
    sessions = read_table(spark, data_dir, "won_sessions")
    members = checkpoint(audience_members(sessions, rules, run_date, later_events))
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/audiences", run_date
    )
    write_upload_files(
        members, segment_line(namespace), output_path, ["dst", "tag"], max_lines
    )
    return members.withColumn("segment_line", segment_line(namespace))


@job
def audience_daily_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Sequence[AudienceRule] = AUDIENCE_RULES,
    namespace: str = NAMESPACE,
    max_lines: int = MAX_UPLOAD_LINES,
) -> DataFrame:
    """Export each audience's additions and removals since the previous day for incremental upload.

    Both days' memberships are computed in one pass over the log, each using only the events before
    the start of that day.
    """
    age_days = _event_age_days(run_date)
    lookback_days = col("days")
    change_type = when(col("today"), "add").otherwise("remove")
    changes = checkpoint(
        match_rule_events(read_table(spark, data_dir, "won_sessions"), rules)
        .filter(age_days.between(1, lookback_days + 1))
        .groupBy("dst", "tag", "user_id")
        .agg(
            bool_or(age_days <= lookback_days).alias("today"),
            bool_or(age_days > 1).alias("yesterday"),
        )
        .filter(col("today") != col("yesterday"))
        .select("dst", "tag", "user_id", change_type.alias("movement"))
    )
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/audience_changes", run_date
    )
    partition_columns = ["movement", "dst", "tag"]
    write_upload_files(
        changes, segment_line(namespace), output_path, partition_columns, max_lines
    )
    return changes


@job
def audience_overlap(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rules: Sequence[AudienceRule] = AUDIENCE_RULES,
) -> DataFrame:
    """Compute the pairwise overlap of each tenant's audiences, including empty audiences.

    Each user is aggregated to one membership flag per audience, which avoids a self-join.
    """
    sessions = read_table(spark, data_dir, "won_sessions")
    tags = sorted({tag for _, _, tag in rules})
    if len(tags) < 2:
        raise ValueError("An overlap needs rules for at least two audiences.")
    tag_pairs = list(combinations(tags, 2))
    member_counts = (
        match_rule_events(sessions, rules)
        .filter(_event_age_days(run_date) <= col("days"))
        .groupBy("dst", "user_id")
        .agg(*(bool_or(col("tag") == tag).alias(f"in_{tag}") for tag in tags))
        .groupBy("dst")
        .agg(
            *(count_if(f"in_{tag}").alias(f"in_{tag}") for tag in tags),
            *(
                count_if(col(f"in_{a}") & col(f"in_{b}")).alias(f"in_{a}_{b}")
                for a, b in tag_pairs
            ),
        )
    )
    pair_structs = (
        struct(
            lit(a).alias("tag_a"),
            lit(b).alias("tag_b"),
            col(f"in_{a}").alias("users_a"),
            col(f"in_{b}").alias("users_b"),
            col(f"in_{a}_{b}").alias("users_both"),
        )
        for a, b in tag_pairs
    )
    union_size = col("users_a") + col("users_b") - col("users_both")
    tenants = sessions.select("dst").distinct()
    return (
        tenants.join(member_counts, "dst", "left")
        .fillna(0)
        .select("dst", inline(array(*pair_structs)))
        .withColumn("jaccard", try_divide("users_both", union_size))
    )


@job
def retargeting_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = 30,
    max_lines: int = MAX_UPLOAD_LINES,
) -> DataFrame:
    """Export, per campaign, the users who recently engaged or clicked but never installed."""

    def get_touch_time(event_type: Column, event_time: Column) -> Column:
        is_recent = audience_day(event_time) >= days_before(run_date, days)
        return when(event_type.isin(ENGAGEMENT, CLICK) & is_recent, event_time)

    touch_times = zip_with(
        "ad_events.ad_event_type", "ad_events.ad_event_time", get_touch_time
    )
    active_sessions = (
        read_table(spark, data_dir, "won_sessions")
        .filter(col("campaign_id").isNotNull() & col("user_id").isNotNull())
        .filter(has_event(ENGAGEMENT) | has_event(CLICK) | has_event(INSTALL))
        .transform(with_event_fields, "ad_event_type", "ad_event_time")
        .withColumn("touch_times", array_compact(touch_times))
    )
    sessions = deduplicate_sessions(
        active_sessions,
        "campaign_id",
        lower("user_id").alias("user_id"),
        array_size("touch_times").alias("touches"),
        array_max("touch_times").alias("last_touch"),
        has_event(INSTALL).alias("installed"),
    )
    audience = checkpoint(
        sessions.groupBy("campaign_id", "user_id")
        .agg(
            F.sum("touches").alias("touches"),
            F.max("last_touch").alias("last_touch"),
            bool_or("installed").alias("installed"),
        )
        .filter((col("touches") > 0) & ~col("installed"))
        .drop("installed")
    )
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/retargeting", run_date
    )
    write_upload_files(
        audience, col("user_id"), output_path, ["campaign_id"], max_lines
    )
    return audience
