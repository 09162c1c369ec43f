"""App community detection from co-visits, with conversion reports and audience exports.

The pipeline builds co-visit edges from user histories, embeds the apps, and clusters the embeddings
by density. The 2D layout is for visualization only and does not affect clustering.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    sort_array,
    try_divide,
)

from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.density import find_hierarchical_clusters
from adweave.operators.joins import broadcast_if_small
from adweave.operators.layout import NUM_NEIGHBOURS, compute_layout
from adweave.operators.neighbour_graph import NeighbourGraph, neighbour_graph
from adweave.plans.graph.conversion import (
    conversion_by_group,
    conversion_by_signature,
    visited_groups_by_user,
    filter_with_impressions,
)
from adweave.plans.graph.covisits import (
    MIN_OVERLAPS,
    STOPLIST_SIZE,
    covisit_edges,
    most_popular_apps,
    popularity,
    read_app_histories,
    with_unit_weights,
    remove_stoplist_apps,
)
from adweave.plans.graph.similarity import embed_apps
from adweave.runtime import checkpoint, resolve_output_root, run_concurrently
from adweave.sources import files
from adweave.sources.sinks import (
    MAX_UPLOAD_LINES,
    date_partition_path,
    find_previous_table_path,
    write_report,
    write_table,
    write_upload_files,
)
from adweave.sources.tables import table_path


@dataclass(frozen=True)
class CommunitySettings:
    """Minimum edge weight, embedding dimensions, and minimum community density and size."""

    min_overlaps: int = MIN_OVERLAPS
    dimensions: int = 500
    min_neighbours: int = 40
    min_apps: int = 40


BROAD = CommunitySettings()
NICHE = CommunitySettings(min_overlaps=16, dimensions=200, min_neighbours=10)


def load_or_build_edges(
    spark: SparkSession, data_dir: str, folder: str, min_overlaps: int, resume: bool
) -> DataFrame:
    """Build and write the weighted edges, or load those from a completed run if ``resume`` is set.

    This is the most expensive step. Stored edges are reused only if the ``user_histories`` files
    have not changed since the edges were written.
    """
    path = f"{folder}/edges/min_overlaps={min_overlaps}"
    marker = f"_FROM_{files.version(spark, table_path(data_dir, 'user_histories'))}"
    if resume and files.is_done(spark, path, marker):
        return spark.read.parquet(files.literal(path))
    edges = covisit_edges(read_app_histories(spark, data_dir), min_overlaps)
    edges = write_table(with_unit_weights(edges), path)
    files.mark_complete(spark, path, marker)
    return edges


def build_app_graph(
    edges: DataFrame, settings: CommunitySettings, folder: str
) -> NeighbourGraph:
    """Embed apps from materialized edges and build a k-NN graph for both clustering and layout.

    Embeddings are written to the run's date partition. They are warm-started from the latest
    earlier partition, if any, and never from the current one, so reruns are idempotent.
    """
    previous_path = find_previous_table_path(edges.sparkSession, folder, "embeddings")
    embeddings = write_table(
        embed_apps(edges, settings.dimensions, previous_path), f"{folder}/embeddings"
    )
    return neighbour_graph(
        embeddings.drop("captured"), max(settings.min_neighbours - 1, NUM_NEIGHBOURS)
    )


def find_communities(graph: NeighbourGraph, settings: CommunitySettings) -> DataFrame:
    """Assign each app a zero-based ``community`` ID, or -1 for noise."""
    clusters = find_hierarchical_clusters(
        graph, settings.min_neighbours, settings.min_apps
    )
    return clusters.toDF("app_bundle_id", "community")


def build_community_map(
    edges: DataFrame, settings: CommunitySettings, folder: str
) -> DataFrame:
    """Compute ``popularity``, ``x``, ``y`` and ``community`` per app from materialized edges."""
    graph = build_app_graph(edges, settings, folder)
    coordinates, communities = run_concurrently(
        edges.sparkSession,
        [
            lambda: compute_layout(graph).toDF("app_bundle_id", "x", "y"),
            lambda: find_communities(graph, settings),
        ],
    )
    apps = popularity(edges).drop("edge_count")
    return apps.join(coordinates, "app_bundle_id").join(communities, "app_bundle_id")


def _build_and_write_communities(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: CommunitySettings,
    resume: bool,
) -> DataFrame:
    edges = load_or_build_edges(spark, data_dir, folder, settings.min_overlaps, resume)
    communities = find_communities(build_app_graph(edges, settings, folder), settings)
    return write_table(communities, f"{folder}/map")


@job
def app_community_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    settings: CommunitySettings = BROAD,
    resume: bool = True,
) -> DataFrame:
    """Detect communities of apps that share users, and write them with each app's 2D coordinates."""
    folder = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/community_map", run_date
    )
    edges = load_or_build_edges(spark, data_dir, folder, settings.min_overlaps, resume)
    return write_table(build_community_map(edges, settings, folder), f"{folder}/map")


@job
def community_combo_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    settings: CommunitySettings = BROAD,
    resume: bool = True,
) -> DataFrame:
    """Report impressions, installs and conversion rate per combination of communities visited."""
    folder = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/community_combos", run_date
    )
    histories = read_app_histories(spark, data_dir)
    communities = _build_and_write_communities(
        spark, data_dir, folder, settings, resume
    )
    report = conversion_by_signature(
        visited_groups_by_user(filter_with_impressions(histories), communities)
    )
    return write_report(report.drop("installers"), f"{folder}/report")


@job
def community_value_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    settings: CommunitySettings = BROAD,
    resume: bool = True,
) -> DataFrame:
    """Report impressions, installs and conversion rate for the visitors of each community."""
    folder = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/community_values", run_date
    )
    histories = read_app_histories(spark, data_dir)
    communities = _build_and_write_communities(
        spark, data_dir, folder, settings, resume
    )
    visitors = visited_groups_by_user(filter_with_impressions(histories), communities)
    report = write_report(
        conversion_by_group(visitors, "community"), f"{folder}/report"
    )
    members = communities.groupBy("community").agg(
        collect_list("app_bundle_id").alias("apps")
    )
    member_apps = sort_array(coalesce("apps", array())).alias("member_apps")
    return report.join(members, "community", "left").select(
        "community", member_apps, *report.drop("community").columns
    )


@job
def niche_community_conversion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    stoplist_size: int = STOPLIST_SIZE,
    settings: CommunitySettings = NICHE,
    report_above_users: int = 1_000,
) -> DataFrame:
    """Cluster all but the most popular apps, and report conversion for common community combinations.

    Signatures are computed from the unfiltered histories, where stoplisted apps count as unknown.
    """
    folder = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/niche_communities", run_date
    )
    histories = read_app_histories(spark, data_dir)
    cleaned_histories = write_table(
        remove_stoplist_apps(histories, most_popular_apps(histories, stoplist_size)),
        f"{folder}/cleaned_histories",
    )
    edges = with_unit_weights(covisit_edges(cleaned_histories, settings.min_overlaps))
    edges = write_table(edges, f"{folder}/edges/min_overlaps={settings.min_overlaps}")
    apps = write_table(build_community_map(edges, settings, folder), f"{folder}/map")
    communities = apps.select("app_bundle_id", "community")
    visitors = visited_groups_by_user(
        histories.filter(col("apps").isNotNull()), communities
    )
    signatures = checkpoint(
        conversion_by_signature(visitors).select(
            "signature",
            "users",
            "installers",
            (col("installers") / col("users")).alias("conversion"),
            (col("users") > report_above_users).alias("reported"),
        )
    )
    report = (
        signatures.filter("reported")
        .drop("reported")
        .orderBy(desc("users"), "signature")
    )
    write_report(report, f"{folder}/report")
    return signatures


@job
def community_audience_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    settings: CommunitySettings = BROAD,
    resume: bool = True,
    min_lift: float = 1.1,
    max_lines: int = MAX_UPLOAD_LINES,
) -> DataFrame:
    """Export the visitors with no installs for each community whose lift is at least ``min_lift``.

    ``lift`` is the community's conversion rate (installs per impression) divided by the overall rate.
    """
    folder = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/community_audiences", run_date
    )
    histories = read_app_histories(spark, data_dir)
    communities = _build_and_write_communities(
        spark, data_dir, folder, settings, resume
    )
    visitors = checkpoint(visited_groups_by_user(histories, communities).fillna(0))
    exposed_users = filter_with_impressions(visitors)
    overall_cvr = exposed_users.agg(F.sum("installs") / F.sum("impressions")).scalar()
    high_lift_communities = checkpoint(
        conversion_by_group(exposed_users, "community")
        .select("community", try_divide("cvr", overall_cvr).alias("lift"))
        .filter((col("community") >= 0) & (col("lift") >= min_lift))
    )
    prospects = (
        visitors.filter(col("installs") <= 0)
        .select(explode("groups").alias("community"), "user_id")
        .join(broadcast_if_small(high_lift_communities), "community")
    )
    write_upload_files(
        prospects, col("user_id"), f"{folder}/uploads", ["community"], max_lines
    )
    return prospects
