"""Build, update and sample the user history table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    forall,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    md5,
    sort_array,
    struct,
    transform,
    when,
)

from adweave.functions.arrays import sorted_runs
from adweave.functions.dates import days_before
from adweave.functions.sessions import INSTALL, in_partition_range, has_event, is_served
from adweave.functions.text import (
    empty_to_null,
    parse_bracket_list,
    parse_json_integers,
    format_bracket_list,
)
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.ranking import top_n_rows
from adweave.plans.auction_log import deduplicate_sessions
from adweave.runtime import resolve_output_root
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.sinks import write_table
from adweave.sources.tables import read_table

USER_TABLE_SCHEMA = """
    user_id string, app_list array<string>, daily_views map<int, bigint>, unparsed_dates string,
    impressions bigint, installs bigint, inserted_on date, updated_on date
"""


def build_user_histories(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions per user into a sorted distinct ``app_list``, ``daily_views`` and totals.

    Sessions are pre-aggregated by user and day to limit skew: even the most active user id
    contributes only one row per day to the final aggregation and one map entry per day to its result.
    """
    served_sessions = deduplicate_sessions(
        sessions.filter(is_served() & col("user_id").isNotNull()),
        "user_id",
        "d",
        empty_to_null(col("app_bundle_id")).alias("app"),
        has_event(INSTALL).alias("installed"),
    )
    daily_stats = served_sessions.groupBy("user_id", "d").agg(
        collect_set("app").alias("apps"),
        count("*").alias("views"),
        count_if("installed").alias("installs"),
    )
    view_entries = sort_array(collect_list(struct("d", "views")))
    return daily_stats.groupBy("user_id").agg(
        sort_array(array_distinct(flatten(collect_list("apps")))).alias("app_list"),
        map_from_entries(view_entries).alias("daily_views"),
        F.sum("views").alias("impressions"),
        F.sum("installs").alias("installs"),
    )


def parse_histories(histories: DataFrame) -> DataFrame:
    """Convert the warehouse export to the user table schema.

    If ``dates`` cannot be fully parsed, the raw string is preserved in ``unparsed_dates``.
    """
    day_keys = col("days")
    runs = sorted_runs(array_compact(day_keys))
    view_entries = transform(runs, lambda run: struct(run.value, run.copies))
    is_fully_parsed = coalesce(forall(day_keys, isnotnull), lit(False))
    return histories.withColumn("days", parse_json_integers(col("dates"))).select(
        "user_id",
        sort_array(array_distinct(parse_bracket_list(col("apps")))).alias("app_list"),
        map_from_entries(view_entries).alias("daily_views"),
        when(~is_fully_parsed, col("dates")).alias("unparsed_dates"),
        coalesce("impressions", lit(0)).alias("impressions"),
        coalesce("installs", lit(0)).alias("installs"),
        lit(None).alias("inserted_on"),
        lit(None).alias("updated_on"),
    )


def merge_daily_histories(
    existing: DataFrame, updates: DataFrame, day: date
) -> DataFrame:
    """Merge one day's histories with the existing rows, returning only the rows to upsert."""

    def get_old(column: str, default: Column) -> Column:
        return coalesce(f"old.{column}", default)

    def sum_views(_: Column, old_views: Column, new_views: Column) -> Column:
        return coalesce(old_views + new_views, old_views, new_views)

    merged_views = map_zip_with("old.daily_views", "new.daily_views", sum_views)
    is_new = col("old.impressions").isNull()
    return (
        updates.alias("new")
        .join(existing.alias("old"), "user_id", "left")
        .select(
            "user_id",
            sort_array(array_union(get_old("app_list", array()), "new.app_list")).alias(
                "app_list"
            ),
            coalesce(merged_views, "new.daily_views").alias("daily_views"),
            "unparsed_dates",
            (get_old("impressions", lit(0)) + col("new.impressions")).alias(
                "impressions"
            ),
            (get_old("installs", lit(0)) + col("new.installs")).alias("installs"),
            when(is_new, day).otherwise(col("inserted_on")).alias("inserted_on"),
            lit(day).alias("updated_on"),
        )
    )


@job
def user_history_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export per-user histories from the auction log for the graph and exposure jobs.

    The ``history_export`` output directory can be passed to those jobs as ``data_dir``.
    """
    view_entries = map_entries("daily_views")
    repeated_days = transform(
        view_entries, lambda entry: array_repeat(entry.key, entry.value.cast("int"))
    )
    histories = build_user_histories(
        read_table(spark, data_dir, "won_sessions")
    ).select(
        "user_id",
        format_bracket_list(col("app_list")).alias("apps"),
        format_bracket_list(flatten(repeated_days)).alias("dates"),
        "impressions",
        "installs",
    )
    output_path = (
        f"{resolve_output_root(spark, out_dir)}/history_export/user_histories.parquet"
    )
    return write_table(histories, output_path)


@job
def user_history_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the previous day's served sessions into the user table.

    The first run bootstraps the table from the warehouse export. Later runs write only the affected
    users. Reruns are idempotent: a day that has already been merged is not applied again.
    """
    day = days_before(run_date, 1)
    table_path = f"{resolve_output_root(spark, out_dir)}/users"
    user_table = KeyedTable(spark, table_path, USER_TABLE_SCHEMA, ["user_id"])
    if not user_table.exists():
        user_table.replace(
            parse_histories(read_table(spark, data_dir, "user_histories"))
        )
    sessions = read_table(spark, data_dir, "won_sessions").filter(
        in_partition_range(day, day)
    )
    user_table.upsert(
        merge_daily_histories(user_table.read(), build_user_histories(sessions), day),
        label=day.isoformat(),
    )
    outcome = (
        when(col("inserted_on") == day, "inserted")
        .when(col("updated_on") == day, "updated")
        .otherwise("kept")
    )
    return user_table.read().select(
        "user_id", "app_list", "impressions", "installs", outcome.alias("outcome")
    )


@job
def user_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample of exactly ``size`` users for the given ``seed``.

    Users are ordered by a seeded hash of their id, so a smaller sample is a prefix of a larger one.
    """
    seeded_hash = md5(concat(lit(f"{seed}:"), "user_id"))
    users = read_table(spark, data_dir, "user_histories").select("user_id", "dates")
    sampled = top_n_rows(
        users.withColumn("lottery", seeded_hash), ["lottery", "user_id"], size
    )
    return sampled.select("user_id", col("rank").cast("int").alias("draw_no"), "dates")
