"""Multi-touch attribution of installs to the apps in which a user saw the campaign."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from adweave.functions.sessions import INSTALL, first_event_time, has_event, is_served
from adweave.jobs import job
from adweave.plans.auction_log import deduplicate_sessions
from adweave.runtime import scratch_table
from adweave.sources.tables import read_table

INSTALL_KEY = ["campaign_id", "user_id"]


def install_touchpoints(sessions: DataFrame, lookback: timedelta) -> DataFrame:
    """Return impressions in the lookback window before each user's first install per campaign."""
    valid_sessions = sessions.dropna(subset=INSTALL_KEY)
    installs = scratch_table(
        valid_sessions.filter(has_event(INSTALL))
        .groupBy(INSTALL_KEY)
        .agg(F.min(first_event_time(INSTALL)).alias("installed_at"))
    )
    installed_at = col("installed_at")
    in_lookback_window = col("impression_time").between(
        installed_at - lookback, installed_at
    )
    touchpoints = (
        valid_sessions.filter(is_served())
        .join(installs, INSTALL_KEY)
        .filter(in_lookback_window)
    )
    return deduplicate_sessions(
        touchpoints, *INSTALL_KEY, "app_bundle_id", "impression_time"
    )


@job
def install_attribution(
    spark: SparkSession, data_dir: str, lookback_hours: int = 720
) -> DataFrame:
    """Attribute installs to publisher apps using first-touch, last-touch and linear attribution.

    Touchpoints are aggregated rather than sorted, so a skewed user id does not overload a task.
    """
    sessions = read_table(spark, data_dir, "won_sessions")
    order_key = struct("impression_time", "session_id")
    app_touches = scratch_table(
        install_touchpoints(sessions, timedelta(hours=lookback_hours))
        .groupBy(*INSTALL_KEY, "app_bundle_id")
        .agg(
            count("*").alias("touches"),
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
        )
    )
    install_touches = app_touches.groupBy(INSTALL_KEY).agg(
        F.sum("touches").alias("all_touches"),
        F.min("first").alias("very_first"),
        F.max("last").alias("very_last"),
    )
    return (
        app_touches.join(scratch_table(install_touches), INSTALL_KEY)
        .groupBy("campaign_id", "app_bundle_id")
        .agg(
            F.sum("touches").alias("touches"),
            count_if(col("first") == col("very_first")).alias("first_touch_installs"),
            count_if(col("last") == col("very_last")).alias("last_touch_installs"),
            F.sum(col("touches") / col("all_touches")).alias("shared_installs"),
        )
    )
