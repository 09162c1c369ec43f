"""Exact cosine similarity search over sparse unit vectors, without enumerating all pairs.

An index groups similar vectors into cells. Given a query vector and a similarity threshold, it
prunes the cells that provably contain no match and routes the query to the rest. Queries (visitors)
are compared with a cell's target vectors (residents) by matrix products in tiles of bounded size,
so a large cell is split across many tasks. Each tile is reduced within its task to what the caller
needs. Small cells are packed into a *block*, to which a query is sent once, however many of those
cells it is routed to.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweave.functions.arrays import indices
from adweave.operators.joins import broadcast_if_small
from adweave.operators.matrices import sparse_dot_products
from adweave.operators.ranking import running_total, top_n_per_group
from adweave.runtime import checkpoint, get_task_count

# Similarities are rounded to this many decimals so that floating-point error does not break ties.
DECIMALS = 9

NEIGHBOURS_SCHEMA = "id string, neighbour string, similarity double"

CELL_VECTORS = 192
MAX_CELLS = 65_536

# Approximate limits on the number of vectors and non-zero values on each side of a tile.
TILE_VECTORS = 2_048
TILE_NUMBERS = 4_000_000
# Longer vectors, such as hubs, are built, stored and shuffled in chunks of about this many values.
PIECE_NUMBERS = 16_384

_VISITORS_PER_PRODUCT = 512
_BOUND_SLACK = 1e-6
# A cell that fills more than this fraction of a tile gets its own block.
_CROWDED = 0.5

# Reduces a tile (query vectors, target vectors sorted by id, similarity matrix) to output rows.
TileReducer = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], pa.Table]


def _cell_count(num_vectors: int) -> int:
    return min(math.ceil(max(num_vectors / CELL_VECTORS, 1)), MAX_CELLS)


def _load(num_values: Column) -> Column:
    return greatest(num_values / TILE_NUMBERS, lit(1 / TILE_VECTORS)).alias("load")


class SparseIndex:
    """An index of unit vectors, built from materialised, non-zero ``(id, feature, weight)`` rows.

    Cells are assigned by a weighted MinHash that favours high-weight and rare features. Routing
    uses L2-norm prefix filtering (Anastasiu and Karypis, 2014): if two vectors are truncated after
    their rarest shared feature, their cosine is at most the product of the prefix norms. A query is
    routed to a cell only if that bound reaches its threshold for some vector in the cell, so hubs
    rarely add a route.

    ``vectors`` holds each ``id`` with its ``cell`` and ``load``, the fraction of a tile it fills.
    ``pieces`` adds ``features`` and ``weights``, with long vectors chunked across several rows.
    """

    def __init__(self, entries: DataFrame):
        entries = entries.toDF("id", "name", "weight")
        features = entries.groupBy("name").agg(F.count("*").alias("frequency"))
        features = checkpoint(
            features.withColumn("feature", monotonically_increasing_id())
        )
        num_cells = _cell_count(
            entries.agg(approx_count_distinct("id")).collect()[0][0]
        )
        entries = entries.join(broadcast_if_small(features), "name")
        squared_weight = col("weight") ** 2

        uniform = (pmod(xxhash64("name"), lit(2**40)) + 1) / 2.0**40
        minhash = min_by(
            F.hash("name"), -log(uniform) / (squared_weight / col("frequency"))
        )
        vectors = checkpoint(
            entries.groupBy("id").agg(
                pmod(minhash, lit(num_cells)).alias("cell"),
                _load(F.count("*")),
                ceil(F.count("*") / PIECE_NUMBERS).alias("pieces"),
            )
        )
        prefix_norm = sqrt(col("before") + squared_weight).alias("length")
        self._indexed = checkpoint(
            running_total(entries, ["id"], [desc("frequency"), "name"], squared_weight)
            .join(broadcast_if_small(vectors), "id")
            .groupBy(*vectors.columns, pmod(F.hash("feature"), "pieces").alias("piece"))
            .agg(
                collect_list(struct("feature", "weight", prefix_norm)).alias("entries")
            )
        )
        self.vectors = vectors.drop("pieces")
        self.pieces = self._indexed.select(
            "id",
            "cell",
            col("load") / col("pieces"),
            "entries.feature",
            "entries.weight",
        ).toDF("id", "cell", "load", "features", "weights")

    def routes(self, floors: DataFrame) -> DataFrame:
        """Return ``(id, cell, load)`` for each cell that may hold a match for ``(id, floor)``."""
        entries = self._indexed.select("id", "cell", "load", inline("entries"))
        cells_by_feature = checkpoint(
            entries.groupBy("feature", "cell")
            .agg(F.max("length").alias("longest"))
            .groupBy("feature")
            .agg(collect_list(struct("cell", "longest")).alias("cells"))
        )
        prefix_norm = col("length")
        threshold = col("floor") - _BOUND_SLACK
        candidate_cells = F.filter(
            "cells", lambda cell: prefix_norm * cell.longest >= threshold
        )
        return (
            entries.join(floors, "id")
            .where(prefix_norm >= threshold)
            .join(cells_by_feature, "feature")
            .select("id", explode(candidate_cells["cell"]).alias("cell"), "load")
            .distinct()
        )


def _assemble_vectors(chunks: pa.Table) -> pa.Table:
    """Concatenate a tile's vector chunks into one row per vector, sorted by id."""
    (chunks,) = chunks.sort_by("id").combine_chunks().to_batches()
    id_runs = pc.run_end_encode(chunks["id"])
    bounds = np.append(0, id_runs.run_ends)
    offsets = chunks["features"].offsets.take(bounds)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, chunks[name].values)
        for name in ("features", "weights")
    }
    first_rows = chunks.drop_columns(list(list_columns)).take(bounds[:-1])
    return pa.table(
        dict(zip(first_rows.column_names, first_rows.columns)) | list_columns
    )


def _assign_cell_blocks(chunks: DataFrame) -> DataFrame:
    """Return each ``cell`` with its ``block`` and the partition count, ``resident_parts``."""
    cells = chunks.groupBy("cell").agg(F.sum("load").alias("load"))
    is_large = col("load") > _CROWDED
    cumulative_load = F.sum("load").over(Window.partitionBy(is_large).orderBy("cell"))
    block = (
        when(is_large, -1 - col("cell"))
        .otherwise(floor(cumulative_load))
        .alias("block")
    )
    return cells.select("cell", block, ceil("load").cast("int").alias("resident_parts"))


def _routed_similarities(
    queries: pa.RecordBatch, targets: pa.RecordBatch
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the targets that any query is routed to, and similarities (-inf if not routed)."""
    routed_cells = queries["cells"].flatten().dictionary_encode()
    targets = targets.filter(pc.is_in(targets["cell"], routed_cells.dictionary))
    is_unrouted = np.ones((len(queries), len(routed_cells.dictionary)), bool)
    query_idx = np.repeat(np.arange(len(queries)), queries["cells"].value_lengths())
    is_unrouted[query_idx, routed_cells.indices] = False
    target_cell_idx = pc.index_in(targets["cell"], routed_cells.dictionary).to_numpy()
    products = sparse_dot_products(queries, targets)
    np.putmask(products, is_unrouted.take(target_cell_idx, axis=1), -np.inf)
    return targets, products.round(DECIMALS, out=products)


def compare_routed_vectors(
    routes: DataFrame, chunks: DataFrame, reducer: TileReducer, schema: str
) -> DataFrame:
    """Compare each vector with those in the cells it is routed to, and reduce each tile.

    All other pairs in a tile get a similarity of -inf. Extra columns that the caller adds to
    ``chunks`` are passed through to ``reducer``.
    """
    payload_cols = chunks.drop("cell", "load").columns
    num_tasks = get_task_count(chunks.sparkSession)
    # Blocks and grid have at most MAX_CELLS rows. Checkpoint them, since both sides must agree.
    blocks = broadcast(checkpoint(_assign_cell_blocks(chunks)))
    # These rows are narrow, but each is joined to a full vector, so spread them across all tasks.
    block_routes = (
        routes.select("id", "cell", "load")
        .join(blocks, "cell")
        .repartition(num_tasks, "id")
        .groupBy("id", "block", "resident_parts")
        .agg(
            sort_array(collect_list("cell")).alias("cells"), F.max("load").alias("load")
        )
    )
    num_query_parts = ceil(F.sum("load")).cast("int").alias("visitor_parts")
    grid = broadcast(
        checkpoint(block_routes.groupBy("block", "resident_parts").agg(num_query_parts))
    )
    tile_keys = ["block", "visitor_part", "resident_part"]

    def group_by_tile(df: DataFrame, cell_col: str, side: str, other_side: str):
        return (
            df.drop("resident_parts")
            .join(grid, "block")
            .withColumn(f"{side}_part", pmod(F.hash("id"), col(f"{side}_parts")))
            .withColumn(
                f"{other_side}_part", explode(indices(col(f"{other_side}_parts")))
            )
            # Both sides derive from one DataFrame; re-alias to avoid ambiguous column references.
            .select(
                *(
                    col(name).alias(name)
                    for name in [*tile_keys, cell_col, *payload_cols]
                )
            )
            .repartition(num_tasks, *tile_keys)
            .groupBy(*tile_keys)
        )

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def compare_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(queries) or not len(targets):
            return empty_result
        (target_batch,), queries = _assemble_vectors(
            targets
        ).to_batches(), _assemble_vectors(queries)
        sorted_queries = queries.take(
            pc.sort_indices(pc.list_element(queries["cells"], 0))
        )
        query_batches = sorted_queries.to_batches(_VISITORS_PER_PRODUCT)
        return pa.concat_tables(
            reducer(batch, *_routed_similarities(batch, target_batch))
            for batch in query_batches
        )

    return (
        group_by_tile(
            block_routes.drop("load").join(chunks, "id"), "cells", "visitor", "resident"
        )
        .cogroup(
            group_by_tile(chunks.join(blocks, "cell"), "cell", "resident", "visitor")
        )
        .applyInArrow(compare_tile, schema)
    )


def best_in_tile(
    ours: pa.RecordBatch,
    theirs: pa.RecordBatch,
    similarities: np.ndarray,
    count: int,
    above: float,
) -> pa.Table:
    """Return the top ``count`` matches in ``theirs`` (must be sorted by id) per row of ``ours``."""
    query_ids, target_ids = ours["id"], theirs["id"]
    self_idx = pc.index_in(query_ids, target_ids).fill_null(-1).to_numpy()
    similarities[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    kth_similarity = np.partition(similarities, kth := -min(count, len(target_ids)))[
        :, [kth]
    ]
    rows, columns = np.nonzero(
        (similarities >= kth_similarity) & (similarities > above)
    )
    # Rows are ascending and the sort is stable, so ties are broken by the smaller id.
    columns = columns[np.lexsort([-similarities[rows, columns], rows])]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    rows, columns = rows[is_top_k], columns[is_top_k]
    return pa.table(
        [query_ids.take(rows), target_ids.take(columns), similarities[rows, columns]],
        names=["id", "neighbour", "similarity"],
    )


def top_k_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(candidates, ["id"], [desc("similarity"), "neighbour"], count)


def nearest_neighbours(index: SparseIndex, count: int, above: float = 0.0) -> DataFrame:
    """Return up to ``count`` matches per ``id`` as ``neighbour``, ``similarity`` and ``rank``.

    Similarities must be strictly greater than ``above``, and ties go to the smaller id. A vector's
    own cell is searched first; its k-th best similarity there is the threshold for all other cells.
    """

    def select_top_k(
        ours: pa.RecordBatch, theirs: pa.RecordBatch, similarities: np.ndarray
    ) -> pa.Table:
        np.putmask(similarities, similarities < np.c_[ours["floor"]], -np.inf)
        return best_in_tile(ours, theirs, similarities, count, above)

    home_routes = index.vectors
    initial_chunks = index.pieces.withColumn("floor", lit(above))
    home_matches = checkpoint(
        top_k_neighbours(
            compare_routed_vectors(
                home_routes, initial_chunks, select_top_k, NEIGHBOURS_SCHEMA
            ),
            count,
        )
    )
    floors = home_routes.join(
        home_matches.where(col("rank") == count), "id", "left"
    ).select("id", coalesce("similarity", lit(above)).alias("floor"))
    cross_cell_routes = checkpoint(
        index.routes(floors).join(home_routes, ["id", "cell"], "left_anti")
    )
    cross_cell_matches = compare_routed_vectors(
        cross_cell_routes,
        index.pieces.join(floors, "id"),
        select_top_k,
        NEIGHBOURS_SCHEMA,
    )
    return top_k_neighbours(home_matches.drop("rank").union(cross_cell_matches), count)
