"""Streaming job that monitors hourly delivery counters."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when

from adweave.functions.dates import floor_time
from adweave.functions.numbers import total
from adweave.jobs import job
from adweave.plans.reporting.delivery import IMPRESSION_COUNTER
from adweave.runtime import resolve_output_root
from adweave.sources.tables import read_stream
from adweave.streaming.runner import AVAILABLE_NOW, TriggerConfig, upsert_stream


@job
def stream_delivery_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = AVAILABLE_NOW,
    min_ratio: float = 0.3,
) -> DataFrame:
    """Maintain hourly impressions per line item and flag sharp day-over-day drops.

    Each counter contributes to its own hour and to the baseline for the hour 24 hours later. A
    late counter therefore updates both, and a line item that stops delivering still gets a row.
    Hours after the latest observed hour are stored but not returned.
    """
    keys = ["dst", "line_item_id", "hour_start"]
    event_hour = floor_time(col("timeframe_start"), 60)
    is_event_hour = col("is_own")
    threshold = col("previous_impressions") * lit(min_ratio).cast("decimal(12,9)")
    hourly_totals = (
        read_stream(spark, data_dir, "delivery_buckets", pacing.files_per_batch)
        .withColumnRenamed("external_line_item_id", "line_item_id")
        .filter(
            (col("event_type_id") == IMPRESSION_COUNTER)
            & col("line_item_id").isNotNull()
        )
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "hour_start",
            when(is_event_hour, event_hour).otherwise(event_hour + timedelta(hours=24)),
        )
        .groupBy(*keys)
        .agg(
            total(when(is_event_hour, col("num_events"))).alias("impressions"),
            total(when(~is_event_hour, col("num_events"))).alias(
                "previous_impressions"
            ),
            bool_or(is_event_hour).alias("observed"),
        )
        .withColumn("collapsed", col("impressions") < threshold)
    )
    stored_df = upsert_stream(
        hourly_totals,
        keys,
        f"{resolve_output_root(spark, out_dir)}/live_delivery",
        pacing,
    )
    latest_hour = stored_df.filter("observed").agg(F.max("hour_start")).scalar()
    return stored_df.filter(col("hour_start") <= latest_hour).drop("observed")
