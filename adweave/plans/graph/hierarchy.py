"""Hierarchical density-based clustering of apps into nested communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
)

from adweave.jobs import job
from adweave.operators.density import build_exact_cluster_tree, assign_cluster_ids
from adweave.operators.neighbours import SparseIndex
from adweave.plans.graph.covisits import MIN_OVERLAPS
from adweave.plans.graph.similarity import build_covisit_vectors
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources.sinks import write_table


def _compute_lineages(clusters: DataFrame) -> DataFrame:
    """Return the ``lineage`` of each ``cluster``: the cluster itself followed by its ancestors.

    Uses pointer jumping, so each self-join doubles the path length covered.
    """
    paths = clusters.select("cluster", array("cluster").alias("lineage"), "parent")
    for _ in range(clusters.agg(F.max("depth")).first()[0].bit_length()):
        extended_lineage = concat("lineage", coalesce("upper", array())).alias(
            "lineage"
        )
        joined = paths.join(paths.toDF("parent", "upper", "further"), "parent", "left")
        paths = checkpoint(
            joined.select("cluster", extended_lineage, col("further").alias("parent"))
        )
    return paths.drop("parent")


@job
def app_community_hierarchy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_overlaps: int = MIN_OVERLAPS,
    neighbours: int = 40,
    min_apps: int = 40,
) -> DataFrame:
    """Build the app community tree across all density levels and select the most stable communities.

    Apps are compared by the exact cosine similarity of their co-visit vectors. Each community is
    keyed by its depth and first app. Its stability is the sum of its members' persistence beyond
    its birth level, and it is selected unless its descendants have a higher combined stability.
    Each app's selected community (-1 for noise) is written alongside the tree. The tree is empty
    unless the number of apps exceeds ``neighbours``.
    """
    folder = f"{resolve_output_root(spark, out_dir)}/community_hierarchy"
    index = SparseIndex(build_covisit_vectors(spark, data_dir, min_overlaps))
    clusters, apps = build_exact_cluster_tree(index, neighbours, min_apps)
    apps = checkpoint(apps)
    communities = assign_cluster_ids(
        apps.select("id"), apps.select("id", "chosen").dropna()
    )
    write_table(communities.toDF("app_bundle_id", "community"), f"{folder}/communities")

    members = checkpoint(
        apps.join(_compute_lineages(clusters), "cluster")
        .select("id", explode("lineage").alias("cluster"))
        .groupBy("cluster")
        .agg(sort_array(collect_list("id")).alias("member_apps"))
        .withColumn("first_app", col("member_apps")[0])
    )
    parents = members.select("cluster", "first_app").toDF("parent", "parent_app")
    tree = (
        clusters.filter(lit(apps.count() > neighbours))
        .join(members, "cluster")
        .join(parents, "parent", "left")
        .withColumnRenamed("birth", "birth_level")
    )
    node_columns = ["depth", "first_app", "parent_app", "member_apps", "birth_level"]
    return write_table(
        tree.select(*node_columns, "stability", "selected"), f"{folder}/tree"
    )
