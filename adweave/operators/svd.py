"""Truncated singular value decomposition of a large sparse matrix.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Unlike MLlib's
``computeSVD``, it keeps both the left and right singular vectors distributed; only square matrices
on the order of the target rank are collected. Tasks sort before summing, so results are
deterministic.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    get,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from adweave.functions.arrays import indices
from adweave.operators.joins import broadcast_if_small
from adweave.operators.matrices import from_matrix, to_matrix
from adweave.runtime import cached, checkpoint, run_concurrently

# The matrix is partitioned into a square grid of tiles, one per task, within these size limits.
TILE_IDS = 16_384
TILE_ENTRIES = 1_000_000
IDS_PER_TASK = 1_000

# Convergence tolerance: stop once a multiplication's relative gain in captured energy is below it.
SETTLED_GAIN = 0.003
MAX_PASSES = 20

_NEGLIGIBLE_EIGENVALUE = 1e-13
# Relative noise added to a warm start so that it spans as many dimensions as a random block.
_START_NOISE = 1e-3
_ROWS_PER_PRODUCT = 128
_GRAMS_PER_SUM = 8


def _grid_size(ids: int, entries: int) -> int:
    num_tasks = max(ids / IDS_PER_TASK, entries / TILE_ENTRIES, 4)
    return math.ceil(max(math.sqrt(num_tasks), ids / TILE_IDS))


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets)).cast("int")


def _tile_id(grid: int) -> Column:
    return _hash_bucket("source", grid) * grid + _hash_bucket("target", grid)


def _tile_product(
    entries: pa.Table, vectors: pa.Table, transform: np.ndarray
) -> pa.Table:
    """Compute the weighted sum of transformed source vectors for each target in one tile."""
    entries = entries.sort_by("target")
    sort_order = pc.sort_indices(vectors["id"]).to_numpy()
    source_matrix = to_matrix(vectors["vector"])[sort_order] @ transform
    targets = entries["target"].combine_chunks().dictionary_encode()
    rows = targets.indices.to_numpy()
    values = entries["value"].to_numpy()
    columns = pc.index_in(entries["source"], vectors["id"].take(sort_order)).to_numpy()
    block_offsets = np.searchsorted(
        rows, np.arange(0, rows[-1] + 1 + _ROWS_PER_PRODUCT, _ROWS_PER_PRODUCT)
    )
    products = np.empty((len(targets.dictionary), source_matrix.shape[1]))
    for start, end in zip(block_offsets, block_offsets[1:]):
        used_columns, local_columns = np.unique(columns[start:end], return_inverse=True)
        block = np.zeros((rows[end - 1] - rows[start] + 1, len(used_columns)))
        block[rows[start:end] - rows[start], local_columns] = values[start:end]
        products[rows[start] : rows[end - 1] + 1] = block @ source_matrix[used_columns]
    return pa.table(
        {
            "id": targets.dictionary,
            "task": pa.repeat(entries["task"][0], len(targets.dictionary)),
            "vector": from_matrix(products),
        }
    )


def _sum_partial_vectors(partial: pa.Table) -> pa.Table:
    partial = partial.sort_by([("id", "ascending"), ("tile", "ascending")])
    ids = partial["id"].combine_chunks().dictionary_encode()
    _, group_starts = np.unique(ids.indices.to_numpy(), return_index=True)
    sums = np.add.reduceat(to_matrix(partial["vector"]), group_starts)
    return pa.table({"id": ids.dictionary, "vector": from_matrix(sums)})


def tiles_by_source(entries: DataFrame, grid: int) -> DataFrame:
    """Map each source ``id`` in ``(source, target, value)`` entries to the ``tiles`` it occurs in.

    A vector is sent only to those tiles, so it is replicated at most once per entry, regardless of
    grid size.
    """
    by_source = entries.toDF("source", "target", "value").groupBy(
        col("source").alias("id")
    )
    return by_source.agg(collect_set(_tile_id(grid)).alias("tiles"))


def _repartition_by_task(df: DataFrame, task: Column, grid: int) -> DataFrame:
    return df.withColumn("task", task).repartitionById(grid * grid, "task")


def _partition_by_tile(entries: DataFrame, grid: int) -> DataFrame:
    """Partition ``(source, target, value)`` entries by tile, adding the tile ID as ``task``."""
    tiles = _repartition_by_task(
        entries.toDF("source", "target", "value"), _tile_id(grid), grid
    )
    return tiles.sortWithinPartitions("task", "target")


def _multiply(
    tiles: DataFrame,
    routes: DataFrame,
    vectors: DataFrame,
    transform: np.ndarray,
    grid: int,
) -> DataFrame:
    """Multiply the tiled matrix by ``vectors @ transform`` without shuffling the matrix entries."""

    def multiply_tile(tile_entries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        if not len(tile_entries):
            return tile_vectors.select(["id", "task", "vector"]).slice(0, 0)
        return _tile_product(tile_entries, tile_vectors, transform)

    replicated = vectors.join(routes, "id").select(
        "id", "vector", explode("tiles").alias("tile")
    )
    partial = tiles.groupBy("task").cogroup(
        _repartition_by_task(replicated, col("tile"), grid).groupBy("task")
    )
    partial = partial.applyInArrow(
        multiply_tile, "id string, task int, vector array<double>"
    )
    partial_by_id = _repartition_by_task(
        partial.withColumnRenamed("task", "tile"), _hash_bucket("id", grid * grid), grid
    )
    return checkpoint(
        partial_by_id.groupBy("task").applyInArrow(
            _sum_partial_vectors, "id string, vector array<double>"
        )
    )


def _gram_eigendecomposition(
    vectors: DataFrame, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's non-negligible eigenvalues, descending, and their eigenvectors."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            block.T @ block
            for block in (to_matrix(batch["vector"]) for batch in batches)
        )
        yield pa.record_batch({"gram": [np.asarray(total, dtype=float).tobytes()]})

    def sum_partial_grams(parts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer()) for part in parts.sort_by("part")["gram"]
        )
        return pa.table({"gram": [total.tobytes()], "part": parts["merged"][:1]})

    sorted_vectors = vectors.repartition(num_partitions, "id").sortWithinPartitions(
        "id"
    )
    grams = sorted_vectors.mapInArrow(compute_partial_gram, "gram binary").withColumn(
        "part", spark_partition_id()
    )
    while num_partitions > _GRAMS_PER_SUM:
        bucketed_grams = grams.withColumn("merged", floor(col("part") / _GRAMS_PER_SUM))
        grams = bucketed_grams.groupBy("merged").applyInArrow(
            sum_partial_grams, "gram binary, part bigint"
        )
        num_partitions = math.ceil(num_partitions / _GRAMS_PER_SUM)
    flat_gram = sum(
        np.frombuffer(row.gram)
        for row in sorted(grams.collect(), key=lambda row: row.part)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        flat_gram.reshape(math.isqrt(len(flat_gram)), -1)
    )
    is_significant = eigenvalues > eigenvalues[-1] * _NEGLIGIBLE_EIGENVALUE
    return eigenvalues[is_significant][::-1], eigenvectors[:, is_significant][:, ::-1]


def _initial_vectors(
    ids: DataFrame, start: DataFrame | None, width: int, seed: int
) -> DataFrame:
    """Initialise one vector per ID from ``start``, using random values for missing coordinates."""

    def generate_noise(index: Column) -> Column:
        return xxhash64(lit(seed), "id", index) / 2.0**63

    if start is None:
        return ids.withColumn(
            "vector", F.transform(indices(lit(width)), generate_noise)
        )
    start = start.toDF("id", "known")
    mean_square = (
        start.select(explode("known").alias("x")).agg(avg(col("x") ** 2)).first()[0]
    )

    def init_coordinate(index: Column) -> Column:
        normalised = get("known", index) / math.sqrt(mean_square or 1.0)
        return coalesce(
            normalised + _START_NOISE * generate_noise(index), generate_noise(index)
        )

    vector = F.transform(indices(lit(width)), init_coordinate).alias("vector")
    return checkpoint(ids.join(start, "id", "left").select("id", vector))


def project_rows(
    entries: DataFrame, rank: int, seed: int = 1, start: DataFrame | None = None
) -> DataFrame:
    """Project a materialised matrix's rows onto its leading right singular vectors, uncentred.

    ``entries`` is ``(row, column, value)`` with string IDs and no zero values. The result is
    ``(id, vector)`` with ``rank`` coordinates, capped at the number of matrix columns.

    ``start`` is an optional warm start: the result for an earlier version of the matrix, of any
    rank and with any IDs. Smaller changes need fewer iterations; the convergence criterion is the
    same either way.
    """
    entries = entries.toDF("row", "column", "value")
    num_entries, total_energy, num_rows, num_columns = entries.agg(
        count("*"), F.sum(col("value") ** 2), *map(count_distinct, ("row", "column"))
    ).collect()[0]
    if num_entries == 0:
        return entries.select(col("row").alias("id"), array("value").alias("vector"))
    rank = min(rank, num_columns)
    subspace_dim = min(rank + min(rank // 2, 100), num_columns) + 10
    grid = _grid_size(max(num_rows, num_columns), num_entries)

    ids = (
        entries.select(col("row").alias("id")).distinct().repartition(grid * grid, "id")
    )
    left = _initial_vectors(ids, start, subspace_dim, seed)
    orthonormaliser = np.eye(subspace_dim)
    if start is not None:
        eigenvalues, eigenvectors = _gram_eigendecomposition(left, grid)
        orthonormaliser = eigenvectors / np.sqrt(eigenvalues)
    transposed = entries.select("column", "row", "value")

    def build_routes(matrix: DataFrame) -> DataFrame:
        return broadcast_if_small(checkpoint(tiles_by_source(matrix, grid)))

    route_builders = [lambda: build_routes(entries), lambda: build_routes(transposed)]
    row_routes, column_routes = run_concurrently(entries.sparkSession, route_builders)
    with cached(_partition_by_tile(entries, grid)) as by_row, cached(
        _partition_by_tile(transposed, grid)
    ) as by_column:
        for iteration in range(MAX_PASSES):
            right = _multiply(by_row, row_routes, left, orthonormaliser, grid)
            eigenvalues, eigenvectors = _gram_eigendecomposition(right, grid)
            previous_energy = (
                eigenvalues[:rank].sum() if iteration or start is not None else 0.0
            )
            left = _multiply(
                by_column,
                column_routes,
                right,
                eigenvectors / np.sqrt(eigenvalues),
                grid,
            )
            eigenvalues, eigenvectors = _gram_eigendecomposition(left, grid)
            orthonormaliser = eigenvectors / np.sqrt(eigenvalues)
            captured_energy = eigenvalues[:rank].sum()
            if (
                min(captured_energy - previous_energy, total_energy - captured_energy)
                <= SETTLED_GAIN * captured_energy
            ):
                break
        else:
            raise RuntimeError(
                f"The decomposition did not settle in {MAX_PASSES} passes."
            )

    rotation = np.pad(
        eigenvectors[:, :rank], [(0, 0), (0, max(rank - len(eigenvalues), 0))]
    )

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = to_matrix(batch["vector"]) @ rotation
            yield pa.record_batch({"id": batch["id"], "vector": from_matrix(rotated)})

    return left.mapInArrow(rotate, "id string, vector array<double>")
