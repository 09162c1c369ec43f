"""Streaming jobs that incrementally maintain tables from the auction log."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    lit,
    size,
    to_date,
)

from adweave.functions.numbers import micros_to_currency, total
from adweave.functions.sessions import is_served
from adweave.jobs import job
from adweave.plans.audiences.segments import (
    AUDIENCE_RULES,
    AudienceRule,
    audience_day,
    match_rule_events,
)
from adweave.plans.bidding.features import feature_value_columns
from adweave.plans.bidding.scoring import published_scorer
from adweave.plans.bidding.store import ModelStore
from adweave.runtime import resolve_output_root
from adweave.sources.tables import read_stream
from adweave.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_stream_idempotently,
    deduplicate_stream,
    upsert_stream,
)

# The approx_top_k sketch grows only with the number of distinct days seen, and is exact below its
# capacity. This capacity covers a user who is served every day for 273 years.
_DAYS_TRACKED = 100_000


def _read_session_stream(
    spark: SparkSession, data_dir: str, pacing: TriggerConfig
) -> DataFrame:
    return read_stream(spark, data_dir, "won_sessions", pacing.files_per_batch)


@job
def stream_campaign_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily impressions, cost and gross revenue per campaign, deduplicated by session."""
    keys = ["impression_date", "dst", "campaign_id"]
    impressions = (
        _read_session_stream(spark, data_dir, pacing)
        .filter(is_served())
        .withColumn("impression_date", to_date("impression_time"))
        .select("session_id", *keys, "win_price_micros", "rpm_micros")
    )
    totals = (
        deduplicate_stream(impressions, "session_id", pacing)
        .groupBy(*keys)
        .agg(
            count("*").alias("impressions"),
            total("win_price_micros").alias("cost_micros"),
            total("rpm_micros").alias("gross_micros"),
        )
        .withColumn(
            "net_revenue", micros_to_currency(col("gross_micros") - col("cost_micros"))
        )
    )
    return upsert_stream(
        totals, keys, f"{resolve_output_root(spark, out_dir)}/live_activity", pacing
    )


@job
def stream_audience_membership(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    rules: Sequence[AudienceRule] = AUDIENCE_RULES,
) -> DataFrame:
    """Maintain each user's audience memberships, with the last run date each is valid for."""
    keys = ["dst", "tag", "user_id"]
    expiry = date_add(audience_day(col("ad_event_time")), col("days"))
    memberships = (
        match_rule_events(_read_session_stream(spark, data_dir, pacing), rules)
        .groupBy(*keys)
        .agg(
            F.max("ad_event_time").alias("last_event_time"),
            F.max(expiry).alias("valid_through"),
        )
    )
    return upsert_stream(
        memberships,
        keys,
        f"{resolve_output_root(spark, out_dir)}/live_audiences",
        pacing,
    )


@job
def stream_user_exposure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain exposure metrics per user and campaign for frequency capping.

    Daily counts live in the streaming state, so a micro-batch does not read any stored table.
    """
    keys = ["campaign_id", "user_id"]
    impressions = _read_session_stream(spark, data_dir, pacing).select(
        "session_id", *keys, "impression_time"
    )
    capacity = lit(_DAYS_TRACKED)
    top_days = call_function(
        "approx_top_k", to_date("impression_time"), capacity, capacity
    )
    exposure = (
        deduplicate_stream(impressions.dropna(), "session_id", pacing)
        .groupBy(*keys)
        .agg(
            count("*").alias("impressions"),
            F.min("impression_time").alias("first_seen"),
            F.max("impression_time").alias("last_seen"),
            size(top_days).alias("active_days"),
            top_days[0]["count"].alias("peak_day_impressions"),
        )
    )
    return upsert_stream(
        exposure, keys, f"{resolve_output_root(spark, out_dir)}/live_exposure", pacing
    )


@job
def stream_bid_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming auction once, using its campaign's latest model or the default model.

    Models are reloaded when the store version changes, so new models apply without a restart.
    """
    output_root = resolve_output_root(spark, out_dir)
    store = ModelStore(spark, data_dir, output_root)
    get_scorer = lru_cache(maxsize=1)(lambda _: published_scorer(store.latest()))
    features = (
        _read_session_stream(spark, data_dir, pacing)
        .filter(col("campaign_id").isNotNull())
        .select("session_id", "campaign_id", *feature_value_columns())
    )
    return append_stream_idempotently(
        deduplicate_stream(features, "session_id", pacing),
        lambda auctions: get_scorer(store.version())(auctions),
        "session_id string, campaign_id string, gamma double",
        f"{output_root}/live_scores",
        pacing,
    )
