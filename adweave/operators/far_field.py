"""Far-field approximation of the points outside a tile, using cells that grow with distance.

As in Barnes and Hut (1986), a cell summarises its points by their count and centroid. Each cell has
four by four children. A tile opens the cells that contain one of its points and the cells adjacent
to those, so the number of cells it receives grows only logarithmically with the layout's size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

MIN_CELL_SIZE = 2.0

_NESTING_BITS = 2
# The cells opened at the coarsest level span a layout of a trillion points.
_NUM_LEVELS = 11
# Coordinates are summed as integer multiples of this unit to keep results deterministic.
_FIXED_POINT_UNIT = 2.0**-16


def _parent_cell_indices(shift_bits: int | Column) -> list[Column]:
    return [
        call_function("shiftright", name, lit(shift_bits)).alias(name)
        for name in ("i", "j")
    ]


def build_far_field_cells(points: DataFrame) -> DataFrame:
    """Return the children of all cells opened by each ``tile`` of materialised ``x``, ``y`` points.

    Each cell has a ``level``, grid indices ``i`` and ``j``, a ``mass`` and coordinate sums.
    """
    cell_indices = (
        floor(col(axis) / MIN_CELL_SIZE).alias(name) for axis, name in zip("xy", "ij")
    )
    sums = (
        F.sum(floor(col(axis) / _FIXED_POINT_UNIT)).alias(f"sum_{axis}")
        for axis in "xy"
    )
    level = col("level")
    stat_cols = ["mass", "sum_x", "sum_y"]
    tile_cells = (
        points.repartition("tile")
        .groupBy("tile", *cell_indices)
        .agg(count("*").alias("mass"), *sums)
        .withColumn("level", explode(lit(list(range(_NUM_LEVELS)))))
        .select(
            "tile", "level", *_parent_cell_indices(level * _NESTING_BITS), *stat_cols
        )
    )
    cells = tile_cells.groupBy("level", "i", "j").agg(
        *(F.sum(name).alias(name) for name in stat_cols)
    )
    opened = tile_cells.select(
        "tile", "level", *_parent_cell_indices(_NESTING_BITS)
    ).distinct()
    for name in ("i", "j"):
        opened = opened.withColumn(
            name, explode(sequence(col(name) - 1, col(name) + 1))
        )
    children = cells.select(
        "level", *_parent_cell_indices(_NESTING_BITS), struct("*").alias("square")
    )
    return (
        opened.distinct().join(children, ["level", "i", "j"]).select("tile", "square.*")
    )


def _encode_cell_keys(
    level: np.ndarray | int, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    return (i * 2**29 + j) * 32 + level


def far_field_masses(
    cells: pa.Table, tile_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return complex centroids and masses that count each point not in ``tile_points`` once."""
    level, i, j, *stats = (
        cells[name].to_numpy() for name in ("level", "i", "j", "mass", "sum_x", "sum_y")
    )
    order = np.argsort(keys := _encode_cell_keys(level, i, j))
    keys = keys[order]
    stats = np.column_stack(stats)[order]
    stats[
        np.isin(
            keys, _encode_cell_keys(level + 1, i >> _NESTING_BITS, j >> _NESTING_BITS)
        )
    ] = 0

    cell_indices, fixed_coords = (
        np.floor(np.array([tile_points.real, tile_points.imag]) / unit).astype(int)
        for unit in (MIN_CELL_SIZE, _FIXED_POINT_UNIT)
    )
    np.subtract.at(
        stats,
        keys.searchsorted(_encode_cell_keys(0, *cell_indices)),
        np.insert(fixed_coords, 0, 1, axis=0).T,
    )
    mass, sum_x, sum_y = stats[stats[:, 0] > 0].T
    return (sum_x + 1j * sum_y) * _FIXED_POINT_UNIT / mass, mass
