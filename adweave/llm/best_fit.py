"""Best-fit packing of documents into sequences, using an island-model genetic algorithm.

The search only shuffles piece lengths. Pieces are hash-partitioned into cells of bounded size, so
each cell approximates the length distribution of the whole corpus. Several islands evolve packings
of a cell in separate tasks, and between epochs each island's best packing migrates to the next in a
ring. The search concentrates a cell's unused capacity in one bin, and those bins are then repacked.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adweave.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
)
from adweave.llm.bpe import LIST_ID_FORMAT, ENCODE_BYTES, IdFormat
from adweave.llm.documents import sanitized_text
from adweave.llm.encoders import Encoder
from adweave.llm.grouping_genetics import Island
from adweave.runtime import Materialiser, apply_by_key, scratch_table, temporary_tables

# Each island row holds either one packing (``bin_of``) or its cell's piece ``lengths``.
_ISLAND_ROWS = "cell bigint, island int, lengths array<bigint>, bin_of array<int>"
_DISORDER_STEP = 0.02


@dataclass(frozen=True)
class SearchSettings:
    """Search budget per cell. Each island generates ``children`` new packings per epoch."""

    cell_pieces: int = 8_192
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 1


def chunk_documents(
    docs_df: DataFrame,
    encoder: Encoder,
    window: int,
    end_id: int,
    id_format: IdFormat = LIST_ID_FORMAT,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split it only if it exceeds ``window``.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` token offset in the document,
    ``length`` and ``ids``. Every piece except a document's last fills a window. A null or blank text
    yields only ``end_id``. Rows with a null or duplicate id are also processed, and empty input
    gives an empty result. Each text must fit in one task, and runtime is linear in its length.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, budget=ENCODE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets).astype(np.int64) + 1
            piece_offsets = lengths_to_offsets(-(-token_counts // window))
            doc_idx = offsets_to_run_ids(piece_offsets)
            piece_idx = positions_in_runs(piece_offsets)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * window, window)
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * window,
                    "length": lengths,
                    "ids": id_format.column(
                        terminated_ids, lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = f"doc_id bigint, piece int, start bigint, length bigint, ids {id_format.sql_type}"
    return docs_df.select(
        docs_df["doc_id"].cast("bigint"), sanitized_text()
    ).mapInArrow(chunk_batches, schema)


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [scalar.values.to_numpy() for scalar in column.drop_null()]


def _run_island_epoch(
    rows: pa.Table, window: int, search: SearchSettings, epoch: int
) -> pa.Table:
    """Evolve an island for one epoch and copy its best packing to the next island."""
    cell_id = rows["cell"][0].as_py()
    island_id = rows["island"][0].as_py()
    (lengths,) = _to_numpy_arrays(rows["lengths"])
    island = Island(lengths, window, [search.seed, cell_id, island_id, epoch])
    initial_population = (
        island.founder(n * _DISORDER_STEP) for n in range(search.population)
    )
    parents = (
        map(island.packing, _to_numpy_arrays(rows["bin_of"]))
        if epoch
        else initial_population
    )
    evolved = [
        packing.bin_of
        for packing in island.evolve(parents, search.population, search.children)
    ]
    target_islands = [island_id] * (1 + len(evolved)) + [
        (island_id + 1) % search.islands
    ]
    return pa.table(
        {
            "cell": [cell_id] * len(target_islands),
            "island": pa.array(target_islands, pa.int32()),
            "lengths": [lengths] + [None] * (len(evolved) + 1),
            "bin_of": [
                None,
                *(bin_of.astype(np.int32) for bin_of in [*evolved, evolved[0]]),
            ],
        }
    )


def _assign_placements(rows: pa.Table, window: int) -> pa.Table:
    """Assign a cell's pieces to sequences using its best packing.

    Each ``sequence_id`` is the ``number`` of the sequence's first piece.
    """
    (piece_ids,), (lengths,) = _to_numpy_arrays(rows["numbers"]), _to_numpy_arrays(
        rows["lengths"]
    )
    best = min(
        map(
            Island(lengths, window, []).packing,
            _to_numpy_arrays(rows.sort_by("island")["bin_of"]),
        )
    )
    order = np.lexsort([-lengths, best.bin_of])
    piece_ids = piece_ids[order]
    lengths = lengths[order]
    bin_of = best.bin_of[order]
    first_in_bin = bin_of.searchsorted(bin_of)
    offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "number": piece_ids,
            "length": lengths,
            "sequence_id": piece_ids[first_in_bin],
            "offset": offsets - offsets[first_in_bin],
            "in_emptiest": bin_of == best.fills.argmin(),
        }
    )


def evolve_islands(cells: DataFrame, window: int, search: SearchSettings) -> DataFrame:
    """Run all epochs on rows of ``cell`` and ``lengths``, and return the final island rows."""
    island_id = explode(lit(list(range(search.islands)))).alias("island")
    islands_df = cells.select(
        "cell", island_id, "lengths", lit(None).cast("array<int>").alias("bin_of")
    )
    for epoch in range(search.epochs):
        islands_df = apply_by_key(
            islands_df,
            ["cell", "island"],
            _run_island_epoch,
            _ISLAND_ROWS,
            window,
            search,
            epoch,
        )
    return islands_df


def _place(
    items: DataFrame, window: int, search: SearchSettings, materialize: Materialiser
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to materialized items with ``number`` and ``length``."""
    # Size cells to fill several bins even with the shortest pieces, so that few need repacking.
    num_cells = math.ceil(items.count() / max(search.cell_pieces, 4 * window))
    sorted_items = sort_array(collect_list(struct("length", "number")))
    cells_df = materialize(
        items.groupBy(
            pmod(xxhash64("number", lit(num_cells)), max(num_cells, 1)).alias("cell")
        ).agg(
            sorted_items["length"].alias("lengths"),
            sorted_items["number"].alias("numbers"),
        )
    )
    schema = "number bigint, length bigint, sequence_id bigint, offset bigint, in_emptiest boolean"
    evolved_df = evolve_islands(cells_df, window, search).drop("lengths")
    candidates_df = evolved_df.unionByName(cells_df, allowMissingColumns=True)
    placed_df = materialize(
        apply_by_key(candidates_df, ["cell"], _assign_placements, schema, window)
    )
    if num_cells <= 1:
        return placed_df
    underfilled_df = placed_df.filter("in_emptiest")
    repacked_df = _place(underfilled_df, window, search, materialize)
    bins_before, bins_after = (
        df.filter(col("offset") == 0).count() for df in (underfilled_df, repacked_df)
    )
    return (
        placed_df.filter("NOT in_emptiest").union(repacked_df)
        if bins_after < bins_before
        else placed_df
    )


def pack_pieces(
    pieces_df: DataFrame, window: int, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and a contiguous ``offset``.

    No sequence exceeds ``window``. Existing columns with those two names are replaced, and all others
    pass through. Duplicate rows are placed independently. A row whose length is null, below 1 or
    above ``window`` cannot be packed and gets nulls. Empty input gives an empty result.
    """
    if min(search.islands, search.population, search.epochs) < 1:
        raise ValueError("A search needs at least one island, packing and epoch.")
    length = col("length")
    pieces_df = pieces_df.drop("sequence_id", "offset")
    indexed_df = pieces_df.select(
        monotonically_increasing_id().alias("number"),
        length.cast("bigint"),
        struct("*").alias("row"),
    )
    with temporary_tables(pieces_df.sparkSession) as materialize:
        indexed_df = materialize(indexed_df)
        placements_df = _place(
            indexed_df.filter(length.between(1, window - 1)),
            window,
            search,
            materialize,
        )
        full_window_defaults = {"sequence_id": col("number"), "offset": lit(0)}
        placement_cols = (
            coalesce(name, when(length == window, default)).alias(name)
            for name, default in full_window_defaults.items()
        )
        joined_df = indexed_df.join(placements_df.drop("length"), "number", "left")
        return scratch_table(joined_df.select("row.*", *placement_cols))
