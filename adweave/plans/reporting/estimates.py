"""Approximate reach and price quantiles, computed with bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from adweave.functions.sessions import is_served
from adweave.jobs import job
from adweave.runtime import resolve_output_root
from adweave.sources.sinks import write_table
from adweave.sources.tables import read_table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Return impression counts and a mergeable HyperLogLog user sketch per campaign and day."""
    # Hash the ids first because HLL sketches ignore empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), REACH_SKETCH_BITS)
    has_ids = col("campaign_id").isNotNull() & col("user_id").isNotNull()
    return (
        sessions.filter(is_served() & has_ids)
        .groupBy("campaign_id", "d")
        .agg(count("*").alias("impressions"), user_sketch.alias("users"))
    )


@job
def approx_campaign_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per campaign, both daily and overall (rows where ``d`` is null).

    The daily sketches are written to storage and then merged to produce the overall estimate.
    """
    daily_sketches = write_table(
        daily_reach_sketches(read_table(spark, data_dir, "won_sessions")),
        f"{resolve_output_root(spark, out_dir)}/reach_sketches",
    )
    overall_sketches = daily_sketches.groupBy("campaign_id").agg(
        F.sum("impressions").alias("impressions"), hll_union_agg("users").alias("users")
    )
    return daily_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        "campaign_id", "d", "impressions", hll_sketch_estimate("users").alias("reach")
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of winning prices per app, to guide bid levels."""
    price = col("win_price_micros")
    quantiles = percentile_approx(
        price, list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "won_sessions")
        .filter(price.isNotNull())
        .groupBy("app_bundle_id")
        .agg(
            count("*").alias("auctions"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )
