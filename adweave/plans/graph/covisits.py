"""The app co-visit graph, with edges weighted by co-occurrence counts in user histories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    inline,
    size,
    sqrt,
    struct,
    when,
)

from adweave.functions.text import parse_bracket_list
from adweave.jobs import job
from adweave.operators.centrality import pagerank
from adweave.operators.cooccurrence import explode_baskets, count_pairs
from adweave.operators.joins import broadcast_if_small
from adweave.operators.ranking import running_total
from adweave.runtime import checkpoint, resolve_output_root, repartition_for_parallelism
from adweave.sources.sinks import write_report, write_table
from adweave.sources.tables import read_table

MIN_OVERLAPS = 15
STOPLIST_SIZE = 20


def read_app_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user histories and parse ``apps`` into the ``app_list`` array column."""
    histories = repartition_for_parallelism(
        read_table(spark, data_dir, "user_histories"), "user_id"
    )
    return histories.withColumn("app_list", parse_bracket_list(col("apps")))


def to_app_baskets(histories: DataFrame, count_repeats: bool) -> DataFrame:
    """Explode histories into basket-item rows, with users as baskets and apps as items."""
    return explode_baskets(histories, "user_id", "app_list", count_repeats)


def covisit_edges(
    histories: DataFrame, min_overlaps: int, count_repeats: bool = True
) -> DataFrame:
    """Return ``(app_a, app_b, overlap_count)`` edges in both directions.

    With ``count_repeats``, duplicate apps in a history multiply the overlap counts and can produce
    self-loops.
    """
    a, b = col("item_a"), col("item_b")

    def make_edge(source: Column, target: Column) -> Column:
        return struct(source.alias("app_a"), target.alias("app_b"))

    edges = when(a == b, array(make_edge(a, b))).otherwise(
        array(make_edge(a, b), make_edge(b, a))
    )
    pairs = checkpoint(
        count_pairs(to_app_baskets(histories, count_repeats), min_overlaps)
    )
    return pairs.select(inline(edges), col("count").alias("overlap_count"))


def with_unit_weights(edges: DataFrame) -> DataFrame:
    """Add ``unit_weight``, the overlap count L2-normalized over each app's outgoing edges."""
    norms = edges.groupBy("app_a").agg(
        sqrt(F.sum(col("overlap_count") ** 2)).alias("length")
    )
    return (
        edges.join(broadcast_if_small(checkpoint(norms)), "app_a")
        .withColumn("unit_weight", col("overlap_count") / col("length"))
        .drop("length")
    )


def popularity(edges: DataFrame) -> DataFrame:
    """Compute each app's degree (``edge_count``) and weighted degree (``popularity``)."""
    return edges.groupBy(col("app_a").alias("app_bundle_id")).agg(
        F.count("*").alias("edge_count"), F.sum("overlap_count").alias("popularity")
    )


def most_popular_apps(histories: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` apps by number of users, breaking ties by ascending bundle ID."""
    return (
        histories.select(explode(array_distinct("app_list")).alias("app_bundle_id"))
        .groupBy("app_bundle_id")
        .agg(F.count("*").alias("users"))
        .orderBy(desc("users"), "app_bundle_id")
        .limit(count)
    )


def remove_stoplist_apps(histories: DataFrame, stoplist: DataFrame) -> DataFrame:
    """Remove stoplisted apps and drop histories with fewer than two entries left.

    Order and duplicates are preserved. The stoplist is collected to the driver, so it must be small.
    """
    stoplist_ids = [row.app_bundle_id for row in stoplist.collect()]
    remaining_apps = F.filter("app_list", lambda app: ~app.isin(stoplist_ids))
    return (
        histories.withColumn("kept", remaining_apps)
        .filter(size("kept") >= 2)
        .select(
            "user_id",
            col("kept").alias("app_list"),
            (size("app_list") - size("kept")).alias("removed_count"),
        )
    )


@job
def history_stoplist_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stoplist_size: int = STOPLIST_SIZE,
) -> DataFrame:
    """Remove the most popular apps from all histories, since they co-occur with almost every app."""
    histories = read_app_histories(spark, data_dir)
    stoplist_path = f"{resolve_output_root(spark, out_dir)}/stoplist"
    stoplist = write_report(most_popular_apps(histories, stoplist_size), stoplist_path)
    return remove_stoplist_apps(histories, stoplist).withColumnRenamed(
        "app_list", "kept_apps"
    )


@job
def app_covisit_edges(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_overlaps: int = MIN_OVERLAPS,
    count_repeats: bool = True,
) -> DataFrame:
    """Count co-occurrences of each app pair in user histories, and write the weighted edges."""
    edges = covisit_edges(
        read_app_histories(spark, data_dir), min_overlaps, count_repeats
    )
    return write_table(
        with_unit_weights(edges), f"{resolve_output_root(spark, out_dir)}/covisit_edges"
    )


@job
def app_popularity_index(
    spark: SparkSession, data_dir: str, min_overlaps: int = MIN_OVERLAPS
) -> DataFrame:
    """Assign each app in the co-visit graph a zero-based index by descending weighted degree."""
    apps = popularity(covisit_edges(read_app_histories(spark, data_dir), min_overlaps))
    ranked = running_total(apps, [], [desc("popularity"), "app_bundle_id"])
    return ranked.select(*apps.columns, col("before").alias("app_index"))


@job
def app_centrality(
    spark: SparkSession,
    data_dir: str,
    min_overlaps: int = MIN_OVERLAPS,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank on the co-visit graph to identify hub apps with broad audience reach."""
    edges = covisit_edges(read_app_histories(spark, data_dir), min_overlaps)
    return pagerank(edges, damping).toDF("app_bundle_id", "centrality")
