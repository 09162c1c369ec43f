"""The approximate nearest neighbours of dense unit vectors, refined until they settle.

In each round the vectors are put in an order that keeps similar ones together. That order is cut
into tiles of even size, and all vectors of a tile are compared exactly. The first rounds sort by
cross-polytope hashes (Andoni and others, 2015). The later ones sort by the neighbours found so far,
since a neighbour's neighbour is likely to be one too (Dong, Charikar and Li, 2011).

The rounds only give a start. The tiles of the last one become the vectors' homes, and from there
neighbour descent scores single pairs, wherever they lie, until no list changes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from adweave.operators.descent import (
    DECIMALS,
    TILE_VECTORS,
    StepMetrics,
    run_nn_descent,
)
from adweave.operators.matrices import to_matrix
from adweave.operators.neighbours import (
    NEIGHBOURS_SCHEMA,
    best_in_tile,
    top_k_neighbours,
)
from adweave.operators.ranking import assign_balanced_tiles
from adweave.runtime import apply_by_key, checkpoint, scratch_table

HASH_ROUNDS = 4
DESCENT_ROUNDS = 2

# A hash has _DIGITS digits, each the nearest of _AXES random axes together with its side.
_DIGITS, _AXES = 6, 32
# Descent follows this many neighbours for this many hops.
_FOLLOWED, _HOPS = 6, 2


class NeighbourGraph(NamedTuple):
    vectors: DataFrame
    """``id`` and ``vector``."""
    numbers: DataFrame
    """The ``number`` of each ``id``."""
    tiles: DataFrame
    """The ``tile`` of each ``id`` in each ``round``."""
    links: DataFrame
    """``number``, ``other``, ``similarity`` above 0 and ``rank`` from 1."""
    settling: list[StepMetrics]
    """What each step of the descent cost."""

    @property
    def nearest(self) -> DataFrame:
        """The links between ids: ``id``, ``neighbour``, ``similarity`` and ``rank``."""
        others = self.numbers.toDF("neighbour", "other")
        named = self.links.join(self.numbers, "number").join(others, "other")
        return named.select("id", "neighbour", "similarity", "rank")


def compare_in_tiles(
    vectors: DataFrame,
    tiles: DataFrame,
    reduce: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Turn each tile's rows of ``vectors``, in order of id, and their similarities into rows."""

    def compare(tile: pa.Table) -> pa.Table:
        (members,) = tile.sort_by("id").combine_chunks().to_batches()
        matrix = to_matrix(members["vector"]).astype(float)
        return reduce(members, (matrix @ matrix.T).round(DECIMALS))

    places = tiles.groupBy("id").agg(
        collect_list(struct("round", "tile")).alias("places")
    )
    copies = vectors.join(places, "id").select(*vectors.columns, inline("places"))
    return apply_by_key(copies, ["round", "tile"], compare, schema)


def _lsh_keys(vectors: DataFrame, seed: int) -> DataFrame:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            random = np.random.default_rng(seed)
            for number in range(HASH_ROUNDS):
                along = matrix @ random.normal(size=(_DIGITS, matrix.shape[1], _AXES))
                digits = np.concatenate([along, -along], axis=2).argmax(axis=2)
                key = np.ravel_multi_index(digits, [2 * _AXES] * _DIGITS)
                yield pa.record_batch(
                    {"id": batch["id"], "round": [number] * len(key), "key": key}
                )

    return checkpoint(vectors.mapInArrow(hashes, "id string, round bigint, key bigint"))


def _neighbourhood_minhash_keys(
    vectors: DataFrame, nearest: DataFrame, seed: int
) -> DataFrame:
    """The least lot within two hops of a vector, then within one, then its own."""
    steps = nearest.filter(col("rank") <= _FOLLOWED).select("id", "neighbour")
    steps = steps.union(vectors.select("id", "id"))
    rounds = lit(list(range(HASH_ROUNDS, HASH_ROUNDS + DESCENT_ROUNDS))).cast(
        "array<bigint>"
    )
    keys = vectors.select("id", explode(rounds).alias("round"))
    keys = keys.withColumn("key", array(xxhash64(lit(seed), "id", "round")))
    for _ in range(_HOPS):
        own = F.max(when(col("id") == col("neighbour"), col("key")))
        keys = (
            steps.join(keys.withColumnRenamed("id", "neighbour"), "neighbour")
            .groupBy("id", "round")
            .agg(array_prepend(own, F.min(col("key")[0])).alias("key"))
        )
    return keys


def _assign_vector_numbers(tiles: DataFrame) -> DataFrame:
    slot = row_number().over(Window.partitionBy("tile").orderBy("id")) - 1
    homes = tiles.filter(col("round") == HASH_ROUNDS + DESCENT_ROUNDS - 1)
    return checkpoint(
        homes.select("id", (col("tile") * TILE_VECTORS + slot).alias("number"))
    )


def neighbour_graph(vectors: DataFrame, count: int, seed: int = 1) -> NeighbourGraph:
    """Find up to ``count`` neighbours for each of the ``(id, vector)`` rows."""
    vectors = vectors.toDF("id", "vector").select(
        "id", col("vector").cast("array<float>")
    )
    vectors = scratch_table(vectors)
    best = partial(best_in_tile, count=count, above=0.0)

    def search(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        tiles = checkpoint(
            assign_balanced_tiles(keys, ["round"], ["key", "id"], TILE_VECTORS).drop(
                "key"
            )
        )
        return tiles, compare_in_tiles(
            vectors, tiles, lambda own, found: best(own, own, found), NEIGHBOURS_SCHEMA
        )

    hashed, found = search(_lsh_keys(vectors, seed))
    rough = checkpoint(top_k_neighbours(found.distinct(), count))
    descended, found = search(_neighbourhood_minhash_keys(vectors, rough, seed))
    numbers = _assign_vector_numbers(descended)
    pairs = (
        found.union(rough.drop("rank"))
        .join(numbers.toDF("neighbour", "other"), "neighbour")
        .join(numbers, "id")
        .repartition("number")
        .groupBy("number", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    settled = run_nn_descent(vectors.join(numbers, "id").drop("id"), pairs, count)
    return NeighbourGraph(vectors, numbers, hashed.union(descended), *settled)
