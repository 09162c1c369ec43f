"""Force-directed 2D layouts that place each vector close to its nearest neighbours.

The forces follow t-SNE (van der Maaten and Hinton, 2008): neighbours attract, and all points repel.
The layout is partitioned into tiles of nearby points, each optimised in its own task with all other
points fixed. Repulsion is exact within a tile, and approximated by progressively coarser cells for
points outside it. Each round repartitions the points along a different direction.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    conv,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
)

from adweave.operators.far_field import far_field_masses, build_far_field_cells
from adweave.operators.matrices import to_matrix
from adweave.operators.neighbour_graph import NeighbourGraph
from adweave.operators.ranking import assign_balanced_tiles
from adweave.runtime import apply_by_key, checkpoint

NUM_NEIGHBOURS = 15
MAX_TILE_POINTS = 768
NUM_ROUNDS = 3
STEPS_PER_ROUND = 90

_POSITION_SCHEMA = "number bigint, x double, y double"
_SMOOTHING_STEPS = 2
_REPULSION_STRENGTH = 0.04
_MOMENTUM = 0.7
# Grid cell size and number of bits per axis for the Z-order sort key.
_SQUARE, _BITS = 1 / 16, 30


def _attraction_weight() -> Column:
    return (1 / (col("rank") + 1)).alias("pull")


def _initial_positions(graph: NeighbourGraph, edges: DataFrame, seed: int) -> DataFrame:
    """Return a random projection scaled to fit all points, neighbour-averaged to form clusters."""
    scale = math.sqrt(graph.vectors.count()) / 2

    @arrow_udf("x double, y double")
    def project(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        axes = np.random.default_rng(seed).normal(
            scale=scale, size=(2, matrix.shape[1])
        )
        return pa.StructArray.from_arrays(list(axes @ matrix.T), ["x", "y"])

    positions = graph.vectors.select("id", project("vector").alias("place")).select(
        "id", "place.*"
    )
    positions = checkpoint(positions.join(graph.numbers, "id").drop("id"))
    edges_with_self_loops = edges.union(positions.select("number", "number", lit(0.25)))
    for _ in range(_SMOOTHING_STEPS):
        # Decimal sums are order-independent, which keeps results deterministic.
        x, y, weight = (
            F.sum((col("pull") * value).cast("decimal(24,9)")).cast("double")
            for value in (col("x"), col("y"), 1)
        )
        neighbour_positions = edges_with_self_loops.join(
            positions.withColumnRenamed("number", "other"), "other"
        )
        positions = neighbour_positions.groupBy("number").agg(
            (x / weight).alias("x"), (y / weight).alias("y")
        )
    return positions


def _z_order_key(angle: float) -> Column:
    """Return a point's Z-order (Morton) key after rotating the layout by ``angle``."""
    cos = math.cos(angle)
    sin = math.sin(angle)
    x = col("x")
    y = col("y")

    def spread_bits(value: Column) -> Column:
        cell_idx = pmod(floor(value / _SQUARE) + (1 << _BITS - 1), lit(1 << _BITS))
        return conv(F.bin(cell_idx), 4, 10).cast("bigint")

    return 2 * spread_bits(x * cos - y * sin) + spread_bits(x * sin + y * cos)


def compute_repulsion(
    points: np.ndarray, sources: np.ndarray, masses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total repulsive force on each point, as a complex number, and its stiffness."""
    points, sources = points - points.mean(), sources - points.mean()
    x = sources.real
    y = sources.imag
    ones = np.ones(len(sources))
    point_terms = np.c_[
        points.real, points.imag, abs(points) ** 2 + 1, np.ones(len(points))
    ]
    kernel = (point_terms @ np.array([-2 * x, -2 * y, ones, abs(sources) ** 2])).astype(
        np.float32
    )
    np.reciprocal(np.square(kernel, out=kernel), out=kernel)
    weighted_sources = (masses * np.array([x, y, ones])).T.astype(np.float32)
    weighted_x, weighted_y, stiffness = (kernel @ weighted_sources).T
    return points * stiffness - (weighted_x + 1j * weighted_y), stiffness


def _optimise_tile_layout(tile: pa.Table) -> pa.Table:
    members, cells = (tile.filter(tile[name].is_valid()) for name in ("number", "mass"))
    (rows,) = members.sort_by("number").combine_chunks().to_batches()
    points = rows["x"].to_numpy() + 1j * rows["y"].to_numpy()
    centroids, masses = far_field_masses(cells, points)
    masses = np.append(np.ones(len(points)), masses)
    # Add jitter, since coincident points would otherwise never separate.
    points += 1e-3 * np.exp(1j * np.arange(len(points)))
    neighbours, weights, x, y = rows["links"].flatten().flatten()
    src_idx = pc.list_parent_indices(rows["links"]).to_numpy()
    dst_points = x.to_numpy() + 1j * y.to_numpy()
    weights = weights.to_numpy() / np.bincount(src_idx, weights.to_numpy())[src_idx]
    dst_idx = pc.index_in(neighbours, rows["number"]).fill_null(-1).to_numpy()
    local_edges = np.flatnonzero(dst_idx >= 0)
    endpoint_idx = np.concatenate([src_idx, dst_idx[local_edges]])
    velocity = 0

    for step in range(STEPS_PER_ROUND):
        dst_points[local_edges] = points[dst_idx[local_edges]]
        delta = dst_points - points[src_idx]
        # In early steps attraction does not decay with distance, so outliers reach their cluster.
        attraction = weights / (
            1 + (abs(delta) / 4 if step < STEPS_PER_ROUND // 3 else abs(delta) ** 2)
        )
        repulsion = compute_repulsion(points, np.append(points, centroids), masses)
        force, stiffness = (
            _REPULSION_STRENGTH * term.astype(complex) for term in repulsion
        )
        np.add.at(
            force,
            endpoint_idx,
            np.concatenate([attraction * delta, -(attraction * delta)[local_edges]]),
        )
        stiffness += np.bincount(
            endpoint_idx,
            np.concatenate([attraction, attraction[local_edges]]),
            len(points),
        )
        velocity = _MOMENTUM * velocity + 0.8 * force / stiffness
        points += velocity
    return pa.table({"number": rows["number"], "x": points.real, "y": points.imag})


def compute_layout(graph: NeighbourGraph, seed: int = 1) -> DataFrame:
    """Compute ``(id, x, y)`` coordinates for every vector in the graph."""
    edges = graph.links.filter(col("rank") <= NUM_NEIGHBOURS).select(
        "number", "other", _attraction_weight()
    )
    positions = checkpoint(_initial_positions(graph, edges, seed))
    for round_idx in range(NUM_ROUNDS):
        neighbour_positions = (
            edges.join(positions.withColumnRenamed("number", "other"), "other")
            .groupBy("number")
            .agg(
                sort_array(collect_list(struct("other", "pull", "x", "y"))).alias(
                    "links"
                )
            )
        )
        keyed = positions.withColumn("z", _z_order_key(angle=round_idx))
        tiled = checkpoint(
            assign_balanced_tiles(keyed, [], ["z", "number"], MAX_TILE_POINTS)
        )
        rows = tiled.join(neighbour_positions, "number", "left")
        rows = rows.unionByName(build_far_field_cells(tiled), allowMissingColumns=True)
        positions = checkpoint(
            apply_by_key(rows, ["tile"], _optimise_tile_layout, _POSITION_SCHEMA)
        )
    return graph.numbers.join(positions, "number").select("id", "x", "y")
