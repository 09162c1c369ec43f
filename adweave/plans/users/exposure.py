"""User reach, frequency and retention metrics.

Each user's history is a single row, so per-user values are computed within that row. Daily series
are cumulative sums of per-visit deltas, so their cost does not grow with the reporting period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    col,
    count,
    date_add,
    datediff,
    explode,
    explode_outer,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from adweave.functions.arrays import sorted_runs
from adweave.functions.dates import day_key_to_date, days_before, week_start
from adweave.functions.numbers import total
from adweave.functions.text import parse_json_integers
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.runtime import checkpoint, resolve_output_root, repartition_for_parallelism
from adweave.sources.sinks import date_partition_path, write_report
from adweave.sources.tables import read_table

REPORT_DAYS = 335


def parse_visit_dates(dates: Column) -> Column:
    """Parse a JSON array of day keys, dropping invalid dates. Return null for malformed input."""
    return array_compact(transform(parse_json_integers(dates), day_key_to_date))


def daily_views(histories: DataFrame) -> DataFrame:
    """Return one row per user and visit date, with cumulative views and next/first/last dates."""
    first_date, last_date = (
        try_element_at("days", lit(index))["value"] for index in (1, -1)
    )
    # With a non-outer inline, Spark would parse the dates a second time just to test for emptiness.
    visits = inline_outer("days").alias(
        "visit_date", "day_views", "views_to_date", "next_date"
    )
    return (
        histories.select(
            "user_id", sorted_runs(parse_visit_dates(col("dates"))).alias("days")
        )
        .withColumns({"first_date": first_date, "last_date": last_date})
        .select("user_id", "first_date", "last_date", visits)
        .filter(col("visit_date").isNotNull())
        .withColumns(
            {name: col(name).cast("bigint") for name in ("day_views", "views_to_date")}
        )
    )


def cumulative_daily_totals(deltas: DataFrame, end_date: date, days: int) -> DataFrame:
    """For each ``report_date``, sum every delta column over rows with ``day`` on or before it.

    Deltas are pre-aggregated to one row per day. Those before the reporting period are assigned to
    its first day.
    """
    start = lit(days_before(end_date, days - 1))
    end = lit(end_date)
    sum_exprs = [total(name).alias(name) for name in deltas.columns if name != "day"]
    by_day = deltas.filter(col("day") <= end).groupBy(
        greatest("day", start).alias("day")
    )
    seed_row = deltas.sparkSession.range(1, numPartitions=1).select(start.alias("day"))
    return (
        by_day.agg(*sum_exprs)
        .unionByName(seed_row, allowMissingColumns=True)
        .withColumn("report_date", explode(sequence("day", end)))
        .groupBy("report_date")
        .agg(*sum_exprs)
    )


def exposure_series(
    views: DataFrame, end_date: date, days: int, recent_days: int
) -> DataFrame:
    """Compute the daily count, sum and standard deviation of per-user cumulative views.

    Statistics are returned for ``all`` users and for ``recent`` users. Each visit contributes a
    delta to the user count, the sum of views and the sum of squares. A user and all their views
    expire from the recent series once their final visit is more than ``recent_days`` days old.
    """
    curr_views = col("views_to_date")
    prev_views = curr_views - col("day_views")
    visit_delta = {
        "users": (prev_views == 0).cast("int"),
        "views": curr_views - prev_views,
    }
    visit_delta["squares"] = curr_views * curr_views - prev_views * prev_views
    expiry_delta = {
        "users": lit(-1),
        "views": -curr_views,
        "squares": -curr_views * curr_views,
    }

    def make_delta(
        day: Column, overall: dict[str, Column], recent: dict[str, Column]
    ) -> Column:
        return struct(
            day.alias("day"),
            *(overall.get(name, lit(0)).alias(f"all_{name}") for name in visit_delta),
            *(recent[name].alias(f"recent_{name}") for name in visit_delta),
        )

    on_visit = make_delta(col("visit_date"), visit_delta, visit_delta)
    on_expiry = make_delta(date_add("visit_date", recent_days + 1), {}, expiry_delta)
    deltas = array(on_visit, when(col("next_date").isNull(), on_expiry))

    def compute_stats(series: str) -> list[Column]:
        users, sum_views, sum_squares = (
            col(f"{series}_{name}") for name in visit_delta
        )
        dtype = "decimal(19,0)"
        numerator = users.cast(dtype) * sum_squares.cast(dtype) - sum_views.cast(
            dtype
        ) * sum_views.cast(dtype)
        variance = when(users > 1, numerator.cast("double") / users / (users - 1))
        return [users, sum_views, sqrt(variance).alias(f"{series}_stddev")]

    moments = cumulative_daily_totals(views.select(inline(deltas)), end_date, days)
    return moments.select(
        "report_date", *compute_stats("all"), *compute_stats("recent")
    )


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "user_histories"), "user_id"
    )


@job
def user_cumulative_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cumulative ad views on each of their visit dates."""
    return daily_views(_read_histories(spark, data_dir)).select(
        "user_id", "visit_date", "day_views", "views_to_date", "first_date", "last_date"
    )


@job
def user_newness_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = REPORT_DAYS,
    recent_days: int = 30,
) -> DataFrame:
    """Write daily reports of cumulative reach and view statistics for all and recent users."""
    views = daily_views(_read_histories(spark, data_dir))
    report = checkpoint(
        exposure_series(views, run_date, days, recent_days).orderBy("report_date")
    )
    output_root = resolve_output_root(spark, out_dir)
    for series in ("all", "recent"):
        stat_cols = (
            col(f"{series}_{name}").alias(name) for name in ("users", "views", "stddev")
        )
        output_path = date_partition_path(
            f"{output_root}/newness_{series}_users", run_date
        )
        write_report(report.select("report_date", *stat_cols), output_path)
    return report


@job
def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = REPORT_DAYS,
    windows: Sequence[int] = (7, 30),
) -> DataFrame:
    """Count distinct users in trailing windows ending on each day (7 and 30 days by default).

    A visit counts towards a window until it expires or is superseded by the user's next visit.
    Summing these entry and exit deltas is cheaper than merging sketches, and the result is exact.
    """
    visit_date = col("visit_date")
    gap = least(datediff("next_date", visit_date), lit(max(windows))).alias("gap")
    visits = (
        daily_views(_read_histories(spark, data_dir)).groupBy(visit_date, gap).count()
    )

    def make_delta(day: Column, delta: Column, target_windows: Sequence[int]) -> Column:
        counts = (
            (delta * int(size in target_windows)).alias(f"users_{size}d")
            for size in windows
        )
        return struct(day.alias("day"), *counts)

    entry = make_delta(visit_date, col("count"), windows)
    exits = (
        make_delta(date_add(visit_date, least("gap", lit(size))), -col("count"), [size])
        for size in windows
    )
    return cumulative_daily_totals(
        visits.select(inline(array(entry, *exits))), run_date, days
    )


@job
def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    weeks = array_distinct(transform(parse_visit_dates(col("dates")), week_start))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in week 0, so the maximum weekly active count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        _read_histories(spark, data_dir)
        .select(weeks.alias("weeks"))
        .select("weeks", array_min("weeks").alias("cohort_week"))
        .select("cohort_week", explode_outer("weeks").alias("week"))
        .filter(col("week").isNotNull())
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
