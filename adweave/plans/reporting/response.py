"""Campaign response reports: frequency response, segment lift, install lag and new reach."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from adweave.functions.dates import seconds_between
from adweave.functions.numbers import total
from adweave.functions.sessions import (
    ENGAGEMENT,
    INSTALL,
    first_event_time,
    has_event,
    is_served,
)
from adweave.jobs import job
from adweave.operators.ranking import running_total, top_n_per_group
from adweave.plans.auction_log import deduplicate_sessions
from adweave.runtime import checkpoint
from adweave.sources.tables import read_table

TWO_DAYS_IN_SECONDS = 172_800


def _read_known_user_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    has_ids = col("campaign_id").isNotNull() & col("user_id").isNotNull()
    return read_table(spark, data_dir, "won_sessions").filter(is_served() & has_ids)


@job
def frequency_response(
    spark: SparkSession, data_dir: str, last_exposure: int = 10
) -> DataFrame:
    """Aggregate engagements and installs by campaign and per-user exposure number.

    The ``last_exposure`` bucket also includes all later exposures. Only earlier exposures are
    ranked, and the last bucket is computed by subtracting them from the campaign totals. This
    avoids sorting all impressions of a skewed key, such as the all-zero user id, in one task.
    """
    sessions = _read_known_user_impressions(spark, data_dir)
    exposures = deduplicate_sessions(
        sessions,
        "campaign_id",
        "user_id",
        "impression_time",
        has_event(ENGAGEMENT).cast("int").alias("engaged"),
        has_event(INSTALL).cast("int").alias("installed"),
    ).withColumn("impressions", lit(1))

    def make_delta(exposure_no: Column, sign: int) -> Column:
        return struct(exposure_no.alias("exposure_no"), lit(sign).alias("sign"))

    last_bucket = lit(last_exposure)
    ranked = top_n_per_group(
        exposures,
        ["campaign_id", "user_id"],
        ["impression_time", "session_id"],
        last_exposure - 1,
    )
    deltas = ranked.select(
        "*", inline(array(make_delta(col("rank"), 1), make_delta(last_bucket, -1)))
    )
    metric_cols = ("impressions", "engaged", "installed")
    return (
        exposures.withColumns({"exposure_no": last_bucket, "sign": lit(1)})
        .unionByName(deltas.drop("rank"))
        .groupBy("campaign_id", "exposure_no")
        .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in metric_cols))
        .filter(col("impressions") > 0)
        .withColumn("install_rate", try_divide("installed", "impressions"))
    )


@job
def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each targeting segment's install rate and its lift over the campaign-wide rate."""
    sessions = read_table(spark, data_dir, "won_sessions")
    sessions = deduplicate_sessions(
        sessions.filter(is_served() & col("campaign_id").isNotNull()),
        "campaign_id",
        "segment_ids",
        has_event(INSTALL).alias("installed"),
    )
    # An empty string is not a valid segment id, so it can key campaign totals in the same groupBy.
    rollup_key = ""
    segments = array_union(coalesce("segment_ids", array()), array(lit(rollup_key)))
    rates = checkpoint(
        sessions.withColumn("segment_id", explode(segments))
        .groupBy("campaign_id", "segment_id")
        .agg(F.count("*").alias("sessions"), count_if("installed").alias("installs"))
        .withColumn("install_rate", col("installs") / col("sessions"))
    )
    campaign_rates = rates.filter(col("segment_id") == rollup_key).select(
        "campaign_id", col("install_rate").alias("campaign_rate")
    )
    return (
        rates.filter(col("segment_id") != rollup_key)
        .join(campaign_rates, "campaign_id")
        .withColumn("lift", try_divide("install_rate", "campaign_rate"))
        .drop("campaign_rate")
    )


@job
def install_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure impression-to-install lag per campaign, to inform the training data cutoff.

    The median and 90th percentile are exact and exclude negative lags.
    """
    sessions = deduplicate_sessions(
        read_table(spark, data_dir, "won_sessions").filter(
            is_served() & has_event(INSTALL)
        ),
        "campaign_id",
        seconds_between(col("impression_time"), first_event_time(INSTALL)).alias("lag"),
    )
    lag, count = col("lag"), col("count")
    lag_counts = sessions.filter(lag.isNotNull()).groupBy("campaign_id", "lag").count()

    def percentile(percent: int) -> Column:
        reaches_percentile = (col("before") + count) * 100 >= col("total") * percent
        return F.min(when((lag >= 0) & reaches_percentile, lag)).cast("double")

    return (
        running_total(
            lag_counts, ["campaign_id"], ["lag"], when(lag >= 0, count).otherwise(0)
        )
        .groupBy("campaign_id")
        .agg(
            total(count).alias("installs"),
            total(when(lag < 0, count)).alias("negative_lags"),
            total(when(lag > TWO_DAYS_IN_SECONDS, count)).alias("over_two_days"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )


@job
def campaign_new_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, first-time and cumulative users reached per campaign and day.

    A falling ``new_share`` indicates that the campaign is saturating its audience.
    """
    sessions = _read_known_user_impressions(spark, data_dir)
    cumulative_window = Window.partitionBy("campaign_id").orderBy("d")
    return (
        sessions.groupBy("campaign_id", "user_id")
        .agg(sort_array(collect_set("d")).alias("days"))
        .select("campaign_id", posexplode("days").alias("earlier_days", "d"))
        .groupBy("campaign_id", "d")
        .agg(
            F.count("*").alias("users"),
            count_if(col("earlier_days") == 0).alias("new_users"),
        )
        .withColumn("new_share", col("new_users") / col("users"))
        .withColumn("users_to_date", F.sum("new_users").over(cumulative_window))
    )
