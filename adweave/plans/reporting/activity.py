"""Daily campaign delivery, cost and revenue reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    try_divide,
    when,
)

from adweave.functions.dates import to_date_key, day_key_to_date, days_before
from adweave.functions.numbers import micros_to_currency, total
from adweave.functions.sessions import (
    CLICK,
    ENGAGEMENT,
    INSTALL,
    in_partition_range,
    has_event,
    is_served,
)
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.plans.auction_log import deduplicate_sessions
from adweave.runtime import checkpoint, resolve_output_root, get_task_count
from adweave.sources import files
from adweave.sources.sinks import (
    date_partition_path,
    report_reader,
    report_writer,
    write_report,
)
from adweave.sources.tables import read_table

REPORT_FOLDER = "campaign_activity"

# The earliest run date whose previous day has an eight-digit date key.
EARLIEST_RUN_DATE = date(1000, 1, 2)


def daily_activity(sessions: DataFrame, campaign_info: DataFrame) -> DataFrame:
    """Aggregate impressions, cost, gross and net revenue per day ``d``, advertiser and campaign.

    Sessions are pre-aggregated, so the join input has one row per line item and day. A line item
    that appears twice in ``campaign_info`` is counted twice.
    """
    line_item_totals = (
        sessions.filter(is_served())
        .groupBy("d", "dst", "line_item_id")
        .agg(
            count("*").alias("impressions"),
            F.sum("win_price_micros").alias("cost_micros"),
            F.sum("rpm_micros").alias("gross_micros"),
        )
    )
    return (
        line_item_totals.join(campaign_info, ["dst", "line_item_id"])
        .groupBy("d", "advertiser_name", "campaign_id", "campaign_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("impressions", "cost_micros", "gross_micros")
            )
        )
        .withColumn(
            "net_revenue", micros_to_currency(col("gross_micros") - col("cost_micros"))
        )
    )


def _report_sort_order() -> list[Column]:
    return [asc_nulls_last("advertiser_name"), desc("impressions"), asc("campaign_id")]


@job
def campaign_activity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write yesterday's impressions, cost, gross and net revenue per campaign to a dated CSV."""
    yesterday = days_before(run_date, 1)
    sessions = read_table(spark, data_dir, "won_sessions")
    activity = daily_activity(
        sessions.filter(in_partition_range(yesterday, yesterday)),
        read_table(spark, data_dir, "campaign_info"),
    )
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/{REPORT_FOLDER}", run_date
    )
    return write_report(activity.drop("d").orderBy(*_report_sort_order()), output_path)


@job
def campaign_activity_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    first_run_date: date = EARLIEST_RUN_DATE,
) -> DataFrame:
    """Backfill missing activity reports for a range of run dates and return all reports in range.

    All missing dates are computed in a single scan. Completed reports, including those written by
    the daily job, are skipped. A partial report has no completion marker and is overwritten.
    """
    base_path = f"{resolve_output_root(spark, out_dir)}/{REPORT_FOLDER}"
    completed_dates = [
        day
        for day in _list_completed_run_dates(spark, base_path)
        if first_run_date <= day <= run_date
    ]
    report_date = date_add(day_key_to_date(col("d")), 1)
    pending_sessions = read_table(spark, data_dir, "won_sessions").filter(
        in_partition_range(days_before(first_run_date, 1), days_before(run_date, 1))
        & report_date.isNotNull()
        & ~col("d").isin([to_date_key(days_before(day, 1)) for day in completed_dates])
    )
    reports = checkpoint(
        daily_activity(pending_sessions, read_table(spark, data_dir, "campaign_info"))
        .select(report_date.alias("run_date"), "*")
        .drop("d")
    )
    sort_keys = ["run_date", *_report_sort_order()]
    sorted_df = reports.repartitionByRange(
        get_task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    writer = report_writer(sorted_df).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("run_date").save(base_path)

    written_dates = reports.agg(collect_set("run_date")).collect()[0][0]
    for day in written_dates:
        files.mark_complete(spark, date_partition_path(base_path, day))
    paths = [
        files.literal(date_partition_path(base_path, day))
        for day in completed_dates + written_dates
    ]
    if not paths:
        return reports
    output_df = (
        report_reader(spark, reports.schema).option("basePath", base_path).load(paths)
    )
    return output_df.select(reports.columns)


def _list_completed_run_dates(spark: SparkSession, base_path: str) -> list[date]:
    return [
        date.fromisoformat(entry.name.removeprefix("run_date="))
        for entry in files.list_folder(spark, base_path)
        if entry.name.startswith("run_date=") and files.is_done(spark, entry.path)
    ]


@job
def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line item's daily funnel from won auctions to installs, with cost per install.

    The engaged, clicked and installed stages each count served sessions with the matching event,
    whether or not the session reached the previous stage.
    """
    group_keys = ["dst", "campaign_id", "line_item_id", "d"]
    stages = {
        "served": is_served(),
        "engaged": is_served() & has_event(ENGAGEMENT),
        "clicked": is_served() & has_event(CLICK),
        "installed": is_served() & has_event(INSTALL),
    }
    sessions = deduplicate_sessions(
        read_table(spark, data_dir, "won_sessions"),
        *group_keys,
        *(condition.alias(stage) for stage, condition in stages.items()),
        when(is_served(), col("win_price_micros")).alias("cost_micros"),
    )
    return (
        sessions.groupBy(*group_keys)
        .agg(
            count("*").alias("won"),
            *(count_if(stage).alias(stage) for stage in stages),
            micros_to_currency(total("cost_micros")).alias("cost"),
        )
        .withColumn("cost_per_install", try_divide("cost", "installed"))
    )
