"""App pairs and connected components based on audience overlap. Users are deduplicated per app."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, pmod, when, xxhash64

from adweave.jobs import job
from adweave.operators.components import connected_components
from adweave.operators.cooccurrence import compute_item_support, count_pairs
from adweave.operators.joins import broadcast_if_small
from adweave.plans.graph.covisits import to_app_baskets, read_app_histories
from adweave.runtime import checkpoint


def _read_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_app_baskets(read_app_histories(spark, data_dir), count_repeats=False)


def _join_app_stats(pairs: DataFrame, app_stats: DataFrame) -> DataFrame:
    """Join materialized per-app statistics to both sides of each pair, suffixed ``_a`` and ``_b``."""
    app_stats = broadcast_if_small(app_stats)
    for side in "ab":
        pairs = pairs.join(
            app_stats.toDF(*(f"{name}_{side}" for name in app_stats.columns)),
            f"item_{side}",
        )
    return pairs


@job
def app_graph_components(
    spark: SparkSession, data_dir: str, min_users: int = 15, min_share: float = 0.1
) -> DataFrame:
    """Find the connected components of the audience overlap graph.

    Two apps are linked if they share at least ``min_users`` users and their Jaccard similarity is
    at least ``min_share``. Each component (``family``) is labelled with its smallest bundle ID.
    """
    visits = _read_audiences(spark, data_dir)
    support = checkpoint(
        compute_item_support(visits).filter(col("baskets") >= min_users)
    )
    pairs = _join_app_stats(count_pairs(visits, min_users, support), support)
    union_size = col("baskets_a") + col("baskets_b") - col("count")
    edges = pairs.filter(col("count") / union_size >= min_share).select(
        "item_a", "item_b"
    )
    return connected_components(edges).toDF("app_bundle_id", "family", "family_size")


@job
def approx_frequent_app_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find app pairs that co-occur for at least ``min_share`` of all users.

    Both apps of a frequent pair must be frequent themselves (the Apriori property), and the number
    of such apps is at most the mean history length divided by ``min_share``. Only their pairs need
    counting, so the result is exact.
    """
    histories = read_app_histories(spark, data_dir)
    min_users = max(math.ceil(histories.count() * Fraction(str(min_share))), 1)
    pairs = count_pairs(to_app_baskets(histories, count_repeats=False), min_users)
    return pairs.toDF("app_a", "app_b", "users_estimate")


@job
def approx_shared_audience_apps(
    spark: SparkSession,
    data_dir: str,
    min_users: int = 15,
    min_similarity: float = 0.25,
    sketch_users: int = 2_048,
) -> DataFrame:
    """Find app pairs of any audience size with a high estimated Jaccard similarity.

    Each user is hashed to a value in [0, 1), and an app's sketch samples roughly ``sketch_users``
    of its users with the lowest hashes. Any shared user in the larger app's sketch is also in the
    smaller app's sketch, so the sketch intersection estimates the audience intersection. This
    bounds the work per app, compares only apps that share a sampled user, and is exact for small apps.
    """
    visits = _read_audiences(spark, data_dir)
    support = checkpoint(
        compute_item_support(visits).filter(col("baskets") >= min_users)
    )
    user_hash = pmod(xxhash64("basket"), lit(2**52)) / 2.0**52
    sketches = checkpoint(
        visits.join(
            broadcast_if_small(support.select("item", "baskets")), "item"
        ).filter(user_hash * col("baskets") < sketch_users)
    )
    app_stats = checkpoint(
        sketches.groupBy("item", "baskets").agg(count("*").alias("sketched"))
    )
    min_sketch_overlap = max(
        math.floor(min_similarity * min(min_users, sketch_users / 2)), 1
    )
    pairs = _join_app_stats(
        count_pairs(sketches, min_sketch_overlap, support), app_stats
    )

    size_a = col("baskets_a")
    size_b = col("baskets_b")
    scale_factor = when(size_a >= size_b, size_a / col("sketched_a")).otherwise(
        size_b / col("sketched_b")
    )
    intersection_size = least(col("count") * scale_factor, size_a, size_b)
    return (
        pairs.select(
            "item_a",
            "item_b",
            intersection_size / (size_a + size_b - intersection_size),
        )
        .toDF("app_a", "app_b", "similarity_estimate")
        .filter(col("similarity_estimate") >= min_similarity)
    )
