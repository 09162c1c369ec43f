"""Density-based clustering of unit vectors, either flat (DBSCAN*) or hierarchical (HDBSCAN*)."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    median,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from adweave.operators.cluster_tree import (
    ClusterTree,
    build_cluster_tree,
    strongest_forest,
)
from adweave.operators.components import connected_components, find_local_roots
from adweave.operators.descent import home_tile
from adweave.operators.neighbour_graph import NeighbourGraph, compare_in_tiles
from adweave.operators.neighbours import (
    SparseIndex,
    compare_routed_vectors,
    nearest_neighbours,
)
from adweave.operators.ranking import running_total
from adweave.runtime import apply_by_key, checkpoint, scratch_table

NOISE = -1

# Lower bound on distance, which keeps the density level of identical vectors finite.
MIN_DISTANCE = 1e-5
# Core similarity is the k-th neighbour's similarity s, with its odds s / (1 - s) scaled by this.
DENSITY_ODDS = 2.0
# A member's similarity to its cluster must be at least this fraction of the cluster's median.
MIN_MEMBER_FRACTION = 0.5

_LINKS_SCHEMA = "number bigint, other bigint, reach double"
_ZERO_SIMILARITY_LEVEL = 1 / math.sqrt(2)


def assign_cluster_ids(points: DataFrame, members: DataFrame) -> DataFrame:
    """Add a ``cluster`` id, numbering groups by smallest member. Other points get ``NOISE``."""
    members = checkpoint(members.toDF("id", "group"))
    groups = members.groupBy("group").agg(F.min("id").alias("smallest"))
    cluster_ids = running_total(groups, [], ["smallest"]).select("group", "before")
    return (
        points.join(members.join(cluster_ids, "group"), "id", "left")
        .withColumn("cluster", coalesce(col("before").cast("int"), lit(NOISE)))
        .drop("group", "before")
    )


def find_flat_clusters(
    index: SparseIndex, min_similarity: float, min_neighbours: int, min_size: int
) -> DataFrame:
    """Run DBSCAN* and return ``id``, ``neighbours``, ``is_core`` and ``cluster``.

    A core point has at least ``min_neighbours`` vectors at or above ``min_similarity``, including
    itself. Connected core points form a cluster if there are at least ``min_size`` of them.
    Neighbour pairs are never materialized: each tile emits counts in the first pass and one link
    per vector in the second.
    """

    def count_neighbours(
        ours: pa.RecordBatch, _: pa.RecordBatch, similarities: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "id": ours["id"],
                "neighbours": (similarities >= min_similarity).sum(axis=1),
            }
        )

    def link_to_roots(
        ours: pa.RecordBatch, theirs: pa.RecordBatch, similarities: np.ndarray
    ) -> pa.Table:
        rows, columns = np.nonzero(similarities >= min_similarity)
        nodes = pa.concat_arrays([ours["id"], theirs["id"]])
        roots = find_local_roots(rows, columns + len(ours), len(nodes))
        return pa.table({"id": nodes, "root": nodes.take(roots)})

    routes = checkpoint(
        index.routes(index.vectors.select("id", lit(min_similarity).alias("floor")))
    )
    points = checkpoint(
        compare_routed_vectors(
            routes, index.pieces, count_neighbours, "id string, neighbours bigint"
        )
        .groupBy("id")
        .agg(F.sum("neighbours").alias("neighbours"))
        .withColumn("is_core", col("neighbours") >= min_neighbours)
    )
    core_inputs = (
        df.join(points.filter("is_core"), "id", "semi") for df in (routes, index.pieces)
    )
    components = connected_components(
        compare_routed_vectors(*core_inputs, link_to_roots, "id string, root string")
    )
    return assign_cluster_ids(
        points, components.filter(col("size") >= min_size).drop("size")
    )


def _density_level(similarity: Column) -> Column:
    """Convert the cosine similarity of unit vectors to a density level (1 / Euclidean distance)."""
    return 1 / greatest(sqrt(2 - 2 * least(similarity, lit(1.0))), lit(MIN_DISTANCE))


def _build_tree_from_links(
    points: DataFrame, links: DataFrame, min_size: int, lone_root: bool
) -> ClusterTree:
    density_links = links.select("number", "other", _density_level(col("reach")))
    return build_cluster_tree(
        points, density_links, min_size, _ZERO_SIMILARITY_LEVEL, lone_root
    )


def _mutual_reachability_links(links: DataFrame, core_points: DataFrame) -> DataFrame:
    """Return links between core points, with ``reach`` capped by both endpoints' ``core``."""
    cores = core_points.select("number", "core")
    joined = links.join(cores.toDF("other", "other_core"), "other").join(
        cores, "number"
    )
    reach = least("similarity", "core", "other_core").alias("reach")
    return joined.select("number", "other", reach)


def _select_best_outgoing_links(
    ours: pa.RecordBatch, theirs: pa.RecordBatch, similarities: np.ndarray
) -> pa.Table:
    """Return each query vector's strongest link to an indexed vector in another component."""
    reach = np.minimum(similarities, np.minimum.outer(ours["core"], theirs["core"]))
    reach[np.equal.outer(ours["piece"], theirs["piece"])] = 0
    best_reach = reach.max(axis=1)
    targets = theirs["number"].take(reach.argmax(axis=1))
    return pa.table(
        {"number": ours["number"], "other": targets, "reach": best_reach}
    ).filter(best_reach > 0)


def _search_outgoing_links(
    index: SparseIndex, points: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Find at most one outgoing link per point.

    The link is only guaranteed to be the point's strongest if that exceeds the ``floor`` of its
    component (``piece``).
    """
    queries = points.join(thresholds, "piece").filter(col("bound") > col("floor"))
    sole_component = when(F.min("piece") == F.max("piece"), F.min("piece")).alias(
        "piece"
    )
    cell_components = (
        index.vectors.join(points, "id").groupBy("cell").agg(sole_component)
    )
    routes = (
        index.routes(queries.select("id", "floor"))
        .join(points, "id")
        .join(cell_components, ["cell", "piece"], "left_anti")
    )
    candidates = compare_routed_vectors(
        checkpoint(routes),
        index.pieces.join(points, "id"),
        _select_best_outgoing_links,
        _LINKS_SCHEMA,
    )
    best_links = candidates.groupBy("number").agg(
        F.max(struct("reach", "other")).alias("link")
    )
    return scratch_table(best_links.select("number", "link.other", "link.reach"))


def _find_exact_spanning_links(
    index: SparseIndex, core_points: DataFrame, known_links: DataFrame
) -> DataFrame:
    """Return links that contain a maximum spanning forest of all pairs, by Boruvka's algorithm.

    In each round, every component (``piece``) except the largest adds its strongest outgoing link.
    Its best link in ``known_links`` sets the search threshold (``floor``), which prunes most
    vectors and cells. Components only grow, so a vector's search result gives an upper ``bound``
    on all its later outgoing links. It is queried again only when the threshold drops below that.
    """
    points, forest_links = (
        core_points.withColumns({"piece": col("number"), "bound": col("core")}),
        [],
    )

    def filter_outgoing(links: DataFrame) -> DataFrame:
        components = points.select("number", "piece")
        joined = links.join(components, "number").join(
            components.toDF("other", "other_piece"), "other"
        )
        return joined.filter(col("piece") != col("other_piece"))

    while True:
        sizes = points.groupBy("piece").count()
        num_components, largest = sizes.agg(
            count("*"), max_by("piece", "count")
        ).first()
        if num_components <= 1:
            break
        known_links = scratch_table(
            filter_outgoing(known_links.select("number", "other", "reach"))
        )
        thresholds = known_links.groupBy("piece").agg(F.max("reach").alias("floor"))
        thresholds = (
            sizes.filter(col("piece") != largest)
            .join(thresholds, "piece", "left")
            .fillna(0.0)
        )
        strongest = F.max(struct("reach", "number", "other", "other_piece")).alias(
            "link"
        )
        new_links = _search_outgoing_links(index, points, thresholds)
        known_links = known_links.unionByName(filter_outgoing(new_links))
        best_links = scratch_table(
            known_links.filter(col("piece") != largest)
            .groupBy("piece")
            .agg(strongest)
            .select("piece", "link.*")
        )
        if best_links.isEmpty():
            break
        forest_links.append(best_links)
        merged = connected_components(best_links.select("piece", "other_piece"))
        points = scratch_table(
            points.join(thresholds, "piece", "left")
            .join(new_links, "number", "left")
            .withColumn("bound", least("bound", greatest("floor", "reach")))
            .join(merged, col("piece") == col("node"), "left")
            .withColumn("piece", coalesce("component", "piece"))
            .select(points.columns)
        )
    links = (
        df.select("number", "other", "reach")
        for df in [known_links.limit(0), *forest_links]
    )
    return reduce(DataFrame.union, links)


def build_exact_cluster_tree(
    index: SparseIndex, num_neighbours: int, min_size: int
) -> ClusterTree:
    """Run exact HDBSCAN* on sparse vectors. The tree's points include ``id`` as well as ``number``.

    A vector's core distance is the distance to its ``num_neighbours``-th nearest neighbour,
    excluding itself. The mutual reachability distance of two vectors is the maximum of their
    distance and their core distances.
    """
    knn = checkpoint(nearest_neighbours(index, num_neighbours))
    cores = knn.filter(col("rank") == num_neighbours).select("id", "similarity")
    points = index.vectors.select("id").join(cores.toDF("id", "core"), "id", "left")
    points = scratch_table(points.withColumn("number", monotonically_increasing_id()))
    id_lookup = points.select("id", "number")
    core_points = points.dropna()
    knn_links = knn.join(id_lookup, "id").join(
        id_lookup.toDF("neighbour", "other"), "neighbour"
    )
    links = _find_exact_spanning_links(
        index, core_points, _mutual_reachability_links(knn_links, core_points)
    )
    tree = _build_tree_from_links(points, links, min_size, lone_root=False)
    return tree._replace(points=tree.points.join(id_lookup, "number"))


def _assign_border_points(
    members: DataFrame, knn: DataFrame, num_neighbours: int
) -> DataFrame:
    """Assign unclustered points to the most common cluster among their neighbours.

    More than half of a point's neighbours must be members whose similarity to it is at least their
    cluster's ``floor``.
    """
    return (
        knn.join(members, "number", "left_anti")
        .join(members.withColumnRenamed("number", "other"), "other")
        .filter(col("similarity") >= col("floor"))
        .groupBy("number", "chosen")
        .agg(count("*").alias("votes"), (-F.min("rank")).alias("closeness"))
        .groupBy("number")
        .agg(
            max_by("chosen", struct("votes", "closeness")),
            F.sum("votes").alias("votes"),
        )
        .filter(col("votes") > num_neighbours / 2)
        .drop("votes")
    )


def _build_tile_spanning_tree(
    tile: pa.RecordBatch, similarities: np.ndarray
) -> pa.Table:
    """Build a tile's maximum spanning tree on mutual reachability, using Prim's algorithm.

    The tree has the same connected components as the tile's complete graph at every level.
    """
    core = tile["core"].to_numpy()
    numbers = tile["number"].to_numpy()
    reach = np.minimum(similarities, np.minimum.outer(core, core))
    parent = np.zeros(len(core), int)
    unvisited = np.ones(len(core), bool)
    best_reach, node = np.full(len(core), -np.inf), 0
    for _ in range(len(core) - 1):
        unvisited[node], best_reach[node] = False, -np.inf
        is_closer = unvisited & (reach[node] > best_reach)
        best_reach[is_closer], parent[is_closer] = reach[node, is_closer], node
        node = best_reach.argmax()
    endpoints = np.sort([numbers[1:], numbers[parent[1:]]], axis=0)
    weights = reach[np.arange(1, len(core)), parent[1:]]
    return pa.table(
        {"number": endpoints[0], "other": endpoints[1], "reach": weights}
    ).filter(weights > 0)


def find_hierarchical_clusters(
    graph: NeighbourGraph, min_neighbours: int, min_size: int
) -> DataFrame:
    """Find clusters of varying density without a radius parameter, as ``id`` and ``cluster``.

    This runs HDBSCAN* on the graph's links and the spanning trees of its tiles, and selects the
    most stable clusters. Density is estimated from a vector's ``min_neighbours``-th neighbour,
    counting itself; the graph must contain that many. The core distance is relaxed by
    ``DENSITY_ODDS``, so that neighbour may be somewhat further away than a link's reachability
    distance. Otherwise a group barely reaching ``min_size`` would appear only at the level of its
    two most distant members, where a single spurious link could merge or hide it.

    Outliers are removed from each cluster, and an unclustered vector is assigned to one if most of
    its neighbours are clustered. If the tree never splits, a single dense group counts as a cluster.
    """
    k = max(min_neighbours - 1, 1)
    kth_similarity = col("similarity")
    knn = graph.links.filter(col("rank") <= k)
    core = (
        DENSITY_ODDS * kth_similarity / (1 + (DENSITY_ODDS - 1) * kth_similarity)
    ).alias("core")
    core_points = checkpoint(knn.filter(col("rank") == k).select("number", core))
    core_vectors = graph.vectors.join(graph.numbers.join(core_points, "number"), "id")
    knn_links = _mutual_reachability_links(knn, core_points).select(
        "*", home_tile("number")
    )
    knn_links = apply_by_key(
        knn_links, ["tile"], strongest_forest, f"{_LINKS_SCHEMA}, tile bigint", "reach"
    )
    links = compare_in_tiles(
        core_vectors, graph.tiles, _build_tile_spanning_tree, _LINKS_SCHEMA
    ).union(knn_links.drop("tile"))

    level = col("level")
    points = _build_tree_from_links(core_points, links, min_size, lone_root=True).points
    clustered = points.filter(
        col("chosen").isNotNull() & (level > _ZERO_SIMILARITY_LEVEL)
    )
    clustered = checkpoint(clustered.withColumn("reach", 1 - 1 / (2 * level * level)))
    thresholds = clustered.groupBy("chosen").agg(
        (median("reach") * MIN_MEMBER_FRACTION).alias("floor")
    )
    members = clustered.join(thresholds, "chosen").filter(col("reach") >= col("floor"))
    members = checkpoint(members.select("number", "chosen", "floor"))
    all_members = members.drop("floor").union(_assign_border_points(members, knn, k))
    assignments = all_members.join(graph.numbers, "number").select("id", "chosen")
    return assign_cluster_ids(graph.numbers.select("id"), assignments)
