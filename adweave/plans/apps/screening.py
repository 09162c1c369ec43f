"""Identify apps to exclude from ad serving, based on store description or performance."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    sqrt,
    try_divide,
    when,
)

from adweave.functions.dates import days_before
from adweave.functions.numbers import normal_tail, total
from adweave.functions.sessions import INSTALL, in_partition_range, has_event, is_served
from adweave.functions.text import contains_any
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.joins import broadcast_if_small
from adweave.plans.auction_log import deduplicate_sessions
from adweave.runtime import checkpoint, resolve_output_root, run_concurrently
from adweave.sources.sinks import date_partition_path, write_report
from adweave.sources.tables import read_table

# A description is flagged if it contains any flagged keyword and no exemption keyword.
FLAGGED_KEYWORDS = ("vpn", "virus")
EXEMPTION_KEYWORDS = ("zombie",)

OPERATING_SYSTEMS = ("Android", "iOS")
APP_KEY = ["operating_system", "app_bundle_id"]


def is_flagged(keywords: Sequence[str], exempting_words: Sequence[str]) -> Column:
    description = col("description")
    return contains_any(description, keywords) & ~contains_any(
        description, exempting_words
    )


def _read_recent_served_sessions(
    spark: SparkSession, data_dir: str, run_date: date, days: int
) -> DataFrame:
    is_recent = in_partition_range(
        days_before(run_date, days), days_before(run_date, 1)
    )
    return read_table(spark, data_dir, "won_sessions").filter(is_served() & is_recent)


@job
def app_keyword_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    keywords: Sequence[str] = FLAGGED_KEYWORDS,
    exempting_words: Sequence[str] = EXEMPTION_KEYWORDS,
    days: int = 7,
) -> DataFrame:
    """Report flagged apps that served ads on phones in the last ``days`` days, per OS."""
    served_apps = (
        _read_recent_served_sessions(spark, data_dir, run_date, days)
        .filter(
            (col("device_type") == "Phone")
            & col("operating_system").isin(*OPERATING_SYSTEMS)
        )
        .select("dst", *APP_KEY)
        .distinct()
    )
    catalog = read_table(spark, data_dir, "app_catalog")
    flagged_apps = catalog.filter(is_flagged(keywords, exempting_words))
    matched_apps = checkpoint(
        served_apps.join(flagged_apps, APP_KEY).select("dst", *APP_KEY, "description")
    )

    output_root = resolve_output_root(spark, out_dir)
    output_path = date_partition_path(
        f"{output_root}/keyword_screen", days_before(run_date, 1), "last_day"
    )
    report_writers = (
        partial(
            write_report,
            matched_apps.filter(col("operating_system") == os_name),
            f"{output_path}/{os_name}",
        )
        for os_name in OPERATING_SYSTEMS
    )
    return reduce(DataFrame.union, run_concurrently(spark, report_writers))


@job
def flagged_app_spend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    keywords: Sequence[str] = FLAGGED_KEYWORDS,
    exempting_words: Sequence[str] = EXEMPTION_KEYWORDS,
    days: int = 7,
) -> DataFrame:
    """Break down campaign spend in the last ``days`` days by flagged, clear and unknown apps."""
    verdict = when(is_flagged(keywords, exempting_words), "flagged").otherwise("clear")
    app_verdicts = (
        read_table(spark, data_dir, "app_catalog")
        .filter(col("description").isNotNull())
        .select(*APP_KEY, verdict.alias("verdict"))
    )
    sessions = _read_recent_served_sessions(spark, data_dir, run_date, days)
    campaign_cost = F.sum("cost_micros").over(Window.partitionBy("campaign_id"))
    return (
        deduplicate_sessions(sessions, "campaign_id", *APP_KEY, "win_price_micros")
        .groupBy("campaign_id", *APP_KEY)
        .agg(
            count("*").alias("impressions"),
            total("win_price_micros").alias("cost_micros"),
        )
        .join(app_verdicts, APP_KEY, "left")
        .fillna({"verdict": "unknown"})
        .groupBy("campaign_id", "verdict")
        .agg(
            F.sum("impressions").alias("impressions"),
            count_distinct("app_bundle_id").alias("app_count"),
            F.sum("cost_micros").alias("cost_micros"),
        )
        .withColumn("cost_share", try_divide("cost_micros", campaign_cost))
    )


@job
def uncatalogued_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List apps that served ads but are missing from the catalog, for the next store lookup."""
    sessions = read_table(spark, data_dir, "won_sessions").filter(
        is_served()
        & col("operating_system").isin(*OPERATING_SYSTEMS)
        & (col("app_bundle_id") != "")
    )
    return (
        deduplicate_sessions(sessions, *APP_KEY, "d", "win_price_micros")
        .groupBy(*APP_KEY)
        .agg(
            count("*").alias("impressions"),
            total("win_price_micros").alias("cost_micros"),
            F.min("d").alias("first_d"),
            F.max("d").alias("last_d"),
        )
        .join(read_table(spark, data_dir, "app_catalog"), APP_KEY, "left_anti")
    )


@job
def underperforming_apps(
    spark: SparkSession, data_dir: str, max_chance: float = 0.05
) -> DataFrame:
    """List apps with significantly fewer installs than their campaigns' install rates predict.

    The null hypothesis is that an app matches each campaign's overall install rate on that
    campaign's impressions. ``chance`` is the one-sided p-value under the normal approximation.
    """
    sessions = read_table(spark, data_dir, "won_sessions")
    sessions = deduplicate_sessions(
        sessions.filter(is_served() & col("campaign_id").isNotNull()),
        "campaign_id",
        "app_bundle_id",
        "win_price_micros",
        has_event(INSTALL).alias("installed"),
    )
    placement_stats = checkpoint(
        sessions.groupBy("campaign_id", "app_bundle_id").agg(
            count("*").alias("impressions"),
            total("win_price_micros").alias("cost_micros"),
            count_if("installed").alias("installs"),
        )
    )
    install_rate = col("rate")
    campaign_rates = placement_stats.groupBy("campaign_id").agg(
        (F.sum("installs") / F.sum("impressions")).alias("rate")
    )
    shortfall = col("expected_installs") - col("installs") - 0.5
    return (
        placement_stats.filter(col("app_bundle_id") != "")
        .join(broadcast_if_small(checkpoint(campaign_rates)), "campaign_id")
        .groupBy("app_bundle_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("impressions", "cost_micros", "installs")
            ),
            F.sum(col("impressions") * install_rate).alias("expected_installs"),
            sqrt(F.sum(col("impressions") * install_rate * (1 - install_rate))).alias(
                "deviation"
            ),
        )
        .withColumn("chance", normal_tail(try_divide(shortfall, "deviation")))
        .filter(col("chance") <= max_chance)
        .drop("deviation")
    )
