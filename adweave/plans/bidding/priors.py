"""Install rate priors (mean and variance) per campaign and feature value."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from adweave.functions.dates import to_date_key, days_before
from adweave.functions.sessions import in_partition_range, is_served
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.joins import overlay
from adweave.plans.auction_log import deduplicate_sessions
from adweave.plans.bidding.features import (
    HOUR,
    SCORED_FEATURES,
    WEEKDAY,
    Feature,
    feature_value_columns,
    label,
)
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.sinks import date_partition_path, write_table
from adweave.sources.tables import read_table

HISTORY, RECENT = "history", "recent"
PRIOR_KEYS = ["campaign_id", "feature", "feature_value"]

# Time features have so many observations that their prior variance is pinned near zero.
TIME_FEATURES = (WEEKDAY, HOUR)
PINNED_VARIANCE = 0.000001


def prior_set(priors: DataFrame, set_name: str, pinned: Sequence[Feature]) -> DataFrame:
    """Select one prior set, using ``PINNED_VARIANCE`` as the variance of ``pinned`` features."""
    is_pinned = col("feature").isin([feature.published for feature in pinned])
    variance = when(is_pinned, PINNED_VARIANCE).otherwise(col("prior_variance"))
    return priors.filter(col("prior_set") == set_name).select(
        *PRIOR_KEYS, "prior_mean", variance.alias("prior_variance")
    )


def merged_priors(priors: DataFrame, pinned: Sequence[Feature]) -> DataFrame:
    """Merge historical and recent priors. Recent rows take precedence, even with null values."""
    history, recent = (
        prior_set(priors, set_name, pinned) for set_name in (HISTORY, RECENT)
    )
    return overlay(history, recent, PRIOR_KEYS)


@job
def prior_overlay_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the historical priors and upsert the recent ones, pinning time feature variances."""
    priors = read_table(spark, data_dir, "model_priors")
    history = prior_set(priors, HISTORY, TIME_FEATURES).withColumn(
        "outcome", lit("kept")
    )
    existing_keys = history.select(*PRIOR_KEYS, lit("replaced").alias("outcome"))
    updates = prior_set(priors, RECENT, TIME_FEATURES).join(
        existing_keys, PRIOR_KEYS, "left"
    )

    path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/merged_priors", run_date
    )
    table = KeyedTable(spark, path, history.schema, PRIOR_KEYS)
    table.replace(history, label=HISTORY)
    table.upsert(updates.fillna({"outcome": "inserted"}))
    return table.read()


@job
def prior_estimation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    settle_days: int = 3,
    recent_days: int = 7,
) -> DataFrame:
    """Estimate historical and recent priors from the auction log, as Beta(1, 1) posteriors.

    Both sets end ``settle_days`` before the run date to allow for late-arriving installs.
    """
    last_day = days_before(run_date, settle_days)
    sessions = read_table(spark, data_dir, "won_sessions").filter(
        is_served()
        & col("campaign_id").isNotNull()
        & (col("d") <= to_date_key(last_day))
    )
    is_recent = in_partition_range(
        days_before(last_day, recent_days - 1), last_day
    ).alias("is_recent")
    value_columns = [
        col(feature.column).alias(feature.published) for feature in SCORED_FEATURES
    ]
    set_names = when(col("is_recent"), lit([HISTORY, RECENT])).otherwise(lit([HISTORY]))
    alpha = 1.0 + col("installs")
    beta = 1.0 + col("sessions") - col("installs")
    estimates = checkpoint(
        deduplicate_sessions(
            sessions, "campaign_id", is_recent, label(), *feature_value_columns()
        )
        .unpivot(
            ["campaign_id", "is_recent", "install"],
            value_columns,
            "feature",
            "feature_value",
        )
        .groupBy(*PRIOR_KEYS, "is_recent")
        .agg(count("*").alias("sessions"), F.sum("install").alias("installs"))
        .withColumn("prior_set", explode(set_names))
        .groupBy("campaign_id", "prior_set", "feature", "feature_value")
        .agg(F.sum("sessions").alias("sessions"), F.sum("installs").alias("installs"))
        .withColumn("prior_mean", alpha / (alpha + beta))
        .withColumn(
            "prior_variance", alpha * beta / ((alpha + beta) ** 2 * (alpha + beta + 1))
        )
    )
    path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/estimated_priors", run_date
    )
    write_table(estimates.drop("sessions", "installs"), path)
    return estimates
