"""App neighbours, clusters and embeddings based on the cosine similarity of co-visit vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, least, lit, sqrt, transform, when

from adweave.jobs import job
from adweave.operators.density import find_flat_clusters
from adweave.operators.layout import NUM_NEIGHBOURS, compute_layout
from adweave.operators.neighbour_graph import neighbour_graph
from adweave.operators.neighbours import SparseIndex, nearest_neighbours
from adweave.operators.svd import project_rows
from adweave.plans.graph.covisits import (
    MIN_OVERLAPS,
    covisit_edges,
    read_app_histories,
    with_unit_weights,
)
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources import files
from adweave.sources.sinks import write_table

EMBEDDING_DIMENSIONS = 200

# Projections with a squared norm below this are too small to normalize and become zero vectors.
MIN_CAPTURED_ENERGY = 1e-12


def embed_apps(
    weighted_edges: DataFrame, dimensions: int, start_from: str | None = None
) -> DataFrame:
    """Compute each app's L2-normalized ``embedding`` and the fraction of energy ``captured`` by it.

    ``start_from`` is an optional path to a previous run's embeddings, used to warm-start the SVD.
    """
    entries = weighted_edges.select("app_a", "app_b", "unit_weight")
    warm_start = None
    if start_from is not None:
        previous_embeddings = entries.sparkSession.read.parquet(
            files.literal(start_from)
        )
        projection = transform("embedding", lambda x: x * sqrt("captured"))
        warm_start = previous_embeddings.select("app_bundle_id", projection)
    projected = project_rows(entries, dimensions, start=warm_start)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    scale = when(col("squares") >= MIN_CAPTURED_ENERGY, 1 / sqrt("squares")).otherwise(
        0.0
    )
    return projected.withColumn("squares", squared_norm).select(
        col("id").alias("app_bundle_id"),
        transform("vector", lambda x: x * scale).alias("embedding"),
        least("squares", lit(1.0)).alias("captured"),
    )


def build_covisit_vectors(
    spark: SparkSession, data_dir: str, min_overlaps: int
) -> DataFrame:
    """Build and checkpoint each app's L2-normalized co-visit vector in sparse (COO) format."""
    edges = covisit_edges(read_app_histories(spark, data_dir), min_overlaps)
    return checkpoint(with_unit_weights(edges).select("app_a", "app_b", "unit_weight"))


@job
def similar_apps(
    spark: SparkSession,
    data_dir: str,
    min_overlaps: int = MIN_OVERLAPS,
    count: int = 10,
) -> DataFrame:
    """Find each app's ``count`` nearest neighbours by cosine similarity of co-visit vectors."""
    index = SparseIndex(build_covisit_vectors(spark, data_dir, min_overlaps))
    return (
        nearest_neighbours(index, count)
        .select("id", "rank", "neighbour", "similarity")
        .toDF("app_bundle_id", "similarity_rank", "similar_app", "similarity")
    )


@job
def app_density_clusters(
    spark: SparkSession,
    data_dir: str,
    min_overlaps: int = MIN_OVERLAPS,
    min_similarity: float = 0.7,
    min_neighbours: int = 40,
    min_apps: int = 40,
) -> DataFrame:
    """Cluster apps at a fixed similarity threshold, labelling low-density apps as noise (-1)."""
    index = SparseIndex(build_covisit_vectors(spark, data_dir, min_overlaps))
    clusters = find_flat_clusters(index, min_similarity, min_neighbours, min_apps)
    return clusters.withColumnsRenamed({"id": "app_bundle_id", "cluster": "community"})


@job
def app_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_overlaps: int = MIN_OVERLAPS,
    dimensions: int = EMBEDDING_DIMENSIONS,
    start_from: str | None = None,
) -> DataFrame:
    """Write a dense embedding per app, computed by truncated SVD of the co-visit matrix.

    Set ``start_from`` to a previous run's table to warm-start and converge in fewer iterations.
    """
    embeddings = embed_apps(
        build_covisit_vectors(spark, data_dir, min_overlaps), dimensions, start_from
    )
    return write_table(
        embeddings, f"{resolve_output_root(spark, out_dir)}/app_embeddings"
    )


@job
def app_map_layout(
    spark: SparkSession,
    data_dir: str,
    min_overlaps: int = MIN_OVERLAPS,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Compute a 2D layout that places apps with similar audiences close together."""
    embeddings = embed_apps(
        build_covisit_vectors(spark, data_dir, min_overlaps), dimensions
    )
    graph = neighbour_graph(checkpoint(embeddings.drop("captured")), NUM_NEIGHBOURS)
    return compute_layout(graph).toDF("app_bundle_id", "x", "y")
