"""Jobs that validate, partition and flatten the auction log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    datediff,
    exists,
    greatest,
    posexplode,
    to_date,
    when,
)

from adweave.functions.dates import to_date_key, day_key_to_date, days_before
from adweave.functions.numbers import total
from adweave.functions.sessions import in_partition_range, is_served
from adweave.functions.text import is_blank
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.plans.auction_log import deduplicate_sessions
from adweave.runtime import resolve_output_root
from adweave.sources import files
from adweave.sources.schemas import SCHEMAS
from adweave.sources.sinks import rebalance_for_write, write_table
from adweave.sources.tables import check_schema, read_table

REQUIRED_ID_COLUMNS = ("user_id", "campaign_id", "line_item_id", "app_bundle_id")
USABLE_STATUSES = ("ok", "late")


def session_status() -> Column:
    """Return the first validation rule a session fails, or ``late`` or ``ok`` if it is valid."""
    partition_date = day_key_to_date(col("d"))
    request_time = col("bid_request_time")
    has_valid_prices = (col("win_price_micros") >= 0) & (col("rpm_micros") >= 0)

    def is_invalid_event(event: Column) -> Column:
        event_time = event.ad_event_time
        return (
            event.ad_event_type.isNull()
            | event_time.isNull()
            | (event_time < request_time)
        )

    return (
        when(partition_date.isNull(), "bad_day")
        .when(
            greatest(*(is_blank(col(name)) for name in REQUIRED_ID_COLUMNS)),
            "missing_id",
        )
        .when(is_served() & ~has_valid_prices.eqNullSafe(True), "bad_price")
        .when(exists("ad_events", is_invalid_event), "bad_event")
        .when(partition_date > to_date(request_time), "late")
        .otherwise("ok")
    )


def write_sessions(sessions: DataFrame, path: str) -> None:
    """Write sessions partitioned by tenant and day, overwriting only partitions in the input."""
    writer = rebalance_for_write(sessions, ["dst", "d"]).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=["dst", "d"])


def scan_sessions(
    spark: SparkSession, path: str, tenant: str, first_day: date, last_day: date
) -> DataFrame:
    """Read one tenant's sessions for a date range. Partition pruning skips all other files."""
    sessions = spark.read.schema(SCHEMAS["won_sessions"]).parquet(files.literal(path))
    return sessions.filter(
        (col("dst") == tenant) & in_partition_range(first_day, last_day)
    )


@job
def session_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop duplicate rows, quarantine invalid sessions and count both per tenant and day.

    A single pass writes the ``verdict=clean`` and ``verdict=quarantine`` partitions of
    ``validated_sessions``. Each has one row per session, with its status and delivery count.
    """
    check_schema(spark, data_dir, "won_sessions")
    raw_sessions = read_table(spark, data_dir, "won_sessions")
    verdict = when(col("status").isin(*USABLE_STATUSES), "clean").otherwise(
        "quarantine"
    )
    validated_df = (
        raw_sessions.groupBy(*raw_sessions.columns)
        .agg(count("*").alias("deliveries"))
        .withColumn("status", session_status())
        .withColumn("verdict", verdict)
    )
    output_df = write_table(
        validated_df,
        f"{resolve_output_root(spark, out_dir)}/validated_sessions",
        ["verdict"],
    )
    return output_df.groupBy("dst", "d", "status").agg(
        count("*").alias("sessions"),
        F.sum(col("deliveries") - 1).alias("repeated_rows"),
    )


@job
def session_partition_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    tenant: str = "T1",
    first_day: date | None = None,
    last_day: date | None = None,
    reload_days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the auction log partitioned by tenant and day, then summarize one tenant's partitions.

    If ``reload_days`` is set, only those days are rewritten. The date range defaults to the bid
    model's training window, 13 to 3 days before the run date. Other jobs that read the log can use
    the ``session_store`` directory as their ``data_dir``.
    """
    sessions = read_table(spark, data_dir, "won_sessions")
    if reload_days is not None:
        sessions = sessions.filter(
            col("d").isin([to_date_key(day) for day in reload_days])
        )
    output_path = (
        f"{resolve_output_root(spark, out_dir)}/session_store/won_sessions.parquet"
    )
    write_sessions(sessions, output_path)
    date_range = first_day or days_before(run_date, 13), last_day or days_before(
        run_date, 3
    )
    return (
        scan_sessions(spark, output_path, tenant, *date_range)
        .groupBy("d", "operating_system", "device_type")
        .agg(
            count("*").alias("sessions"),
            count("impression_time").alias("served"),
            total(array_size("ad_events.ad_event_type")).alias("ad_event_count"),
            total("win_price_micros").alias("cost_micros"),
        )
    )


@job
def ad_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the auction log's nested events into one row per event, with session attributes."""
    session_columns = ["user_id", "dst", "campaign_id"]
    sessions = read_table(spark, data_dir, "won_sessions").filter(
        array_size("ad_events") > 0
    )
    events = (
        deduplicate_sessions(
            sessions, *session_columns, "d", is_served().alias("served"), "ad_events"
        )
        .select("*", posexplode("ad_events").alias("position", "event"))
        .select(
            "session_id",
            (col("position") + 1).alias("event_no"),
            *session_columns,
            "served",
            "event.*",
            datediff("event.ad_event_time", day_key_to_date(col("d"))).alias(
                "age_days"
            ),
        )
    )
    return write_table(events, f"{resolve_output_root(spark, out_dir)}/ad_events")
