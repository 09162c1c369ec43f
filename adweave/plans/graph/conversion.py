"""User conversion metrics, aggregated by the app groups that users visit.

The jobs in this module group apps by store genre; those in ``communities`` use detected communities.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    sort_array,
    try_divide,
)

from adweave.functions.numbers import total
from adweave.functions.text import format_bracket_list
from adweave.jobs import job
from adweave.operators.joins import broadcast_if_small
from adweave.plans.graph.covisits import read_app_histories
from adweave.sources.tables import read_table

# Sentinel IDs for a known app with no group (noise) and an unknown app or empty history (unknown).
NOISE_GROUP = -1
UNKNOWN_GROUP = -2


def filter_with_impressions(histories: DataFrame) -> DataFrame:
    return histories.filter(col("impressions") > 0)


def visited_groups_by_user(histories: DataFrame, app_groups: DataFrame) -> DataFrame:
    """Return each user's impressions, installs and sorted distinct ``groups``.

    ``app_groups`` is a materialized lookup table of ``(app, group)`` rows.
    """
    group = coalesce("group", lit(UNKNOWN_GROUP))
    return (
        histories.withColumn("app", explode_outer("app_list"))
        .join(broadcast_if_small(app_groups.toDF("app", "group")), "app", "left")
        .groupBy("user_id", "impressions", "installs")
        .agg(sort_array(collect_set(group)).alias("groups"))
    )


def _outcome_aggregates() -> list[Column]:
    return [
        count("*").alias("users"),
        total("impressions").alias("impressions"),
        total("installs").alias("installs"),
    ]


def conversion_by_signature(users: DataFrame) -> DataFrame:
    """Aggregate conversion metrics by ``signature``, a group combination such as ``[-2, 3, 10]``."""
    return (
        users.groupBy(format_bracket_list(col("groups")).alias("signature"))
        .agg(*_outcome_aggregates(), count_if(col("installs") > 0).alias("installers"))
        .withColumn("cvr", try_divide("installs", "impressions"))
    )


def conversion_by_group(users: DataFrame, group_column: str) -> DataFrame:
    """Aggregate conversion metrics by group. Users count in full toward every group they visit."""
    return (
        users.withColumn(group_column, explode("groups"))
        .groupBy(group_column)
        .agg(*_outcome_aggregates())
        .withColumn("installs_per_user", col("installs") / col("users"))
        .withColumn("cvr", try_divide("installs", "impressions"))
    )


def _read_user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    genres = read_table(spark, data_dir, "app_catalog").select(
        "app_bundle_id", coalesce("genre_code", lit(NOISE_GROUP))
    )
    return visited_groups_by_user(
        filter_with_impressions(read_app_histories(spark, data_dir)), genres
    )


@job
def genre_combo_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion per combination of store genres, as a baseline for detected communities."""
    return (
        conversion_by_signature(_read_user_genres(spark, data_dir))
        .withColumn("installer_share", col("installers") / col("users"))
        .drop("installers")
    )


@job
def genre_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report impressions, installs and conversion rate for the visitors of each store genre."""
    return conversion_by_group(_read_user_genres(spark, data_dir), "genre_code")
