"""Hard-negative mining: rows of another label that score almost as high as an anchor's positives.

Vectors are quantised to integers and materialised once, with per-segment means and deviations.
Anchors and candidate rows are hash-partitioned into blocks regardless of label, and each pair of
blocks (a tile) is searched by one task, which returns only its top k. This avoids skew from large
labels or duplicate vectors and needs no broadcast. A first search finds the positives, and a second
finds the negatives in the score band below each positive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    transform,
)

from adweave.functions.arrays import indices
from adweave.functions.numbers import integer_divide
from adweave.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
)
from adweave.llm.segment_bounds import (
    HIGHEST,
    LOWEST,
    BandSearch,
    Block,
    summarise_segments,
)
from adweave.operators.matrices import from_matrix
from adweave.operators.ranking import top_n_per_group
from adweave.runtime import (
    apply_by_key,
    scratch_table,
    get_task_count,
    temporary_tables,
)

# Approximate maximum number of vector components in a block of candidates or anchors.
BLOCK_COMPONENTS = 1 << 20

# Minimum rows per block when splitting only for parallelism, since every block emits its own top k.
_WORTHWHILE_ROWS = 4_096


@dataclass(frozen=True)
class MiningSettings:
    """Settings for the number of positives and negatives, and for vector quantisation.

    A negative scores from ``min_percent`` to 100 percent of its positive. A component ``x`` is
    quantised to ``floor(scale * x)``. ``segment_lengths``, coarsest first, only affect performance.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    scale: float = 256.0
    segment_lengths: tuple[int, ...] = (32, 8, 2)


def _to_padded_matrix(lists: pa.Array, width: int, fill_value: int = 0) -> np.ndarray:
    offsets = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lists), width), fill_value, values.dtype)
    matrix[offsets_to_run_ids(offsets), positions_in_runs(offsets)] = values
    return matrix


def _max_list_length(lists: pa.Array) -> int:
    return pc.max(pc.list_value_length(lists)).as_py()


def summarise_vectors(
    df: DataFrame, is_anchor: Column, settings: MiningSettings
) -> DataFrame:
    """Drop invalid rows, quantise the vectors and compute their segment summaries.

    Returns ``id``, ``label``, ``is_anchor``, ``vector`` and ``summaries``.
    """
    lengths = settings.segment_lengths

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for width in np.unique(widths).tolist():
                group = batch.filter(widths == width)
                values = group["vector"].flatten().to_numpy(zero_copy_only=False)
                with np.errstate(over="ignore"):
                    matrix = np.floor(settings.scale * values).reshape(
                        len(group), width
                    )
                    is_valid = np.square(matrix).sum(axis=1) < HIGHEST / 2
                matrix = matrix[is_valid].astype(np.int32)
                levels = [
                    from_matrix(summarise_segments(matrix, length))
                    for length in lengths
                ]
                summaries = pa.StructArray.from_arrays(
                    levels, [f"of_{n}" for n in lengths]
                )
                output = group.drop_columns("vector").filter(is_valid)
                output = output.append_column("vector", from_matrix(matrix))
                yield output.append_column("summaries", summaries)

    input_df = df.select(
        df["vec_id"].cast("bigint").alias("id"),
        df["label"].cast("string"),
        is_anchor.alias("is_anchor"),
        df["embedding"].cast("array<double>").alias("vector"),
    ).dropna(subset=["id", "label", "vector"])
    summary_fields = ", ".join(f"of_{length}: array<float>" for length in lengths)
    schema = "id bigint, label string, is_anchor boolean, vector array<int>"
    return input_df.mapInArrow(
        summarise_batches, f"{schema}, summaries struct<{summary_fields}>"
    )


def _search_tile(
    tile: pa.Table, lengths: tuple[int, ...], count: int, same_label: bool
) -> pa.Table:
    (tile,) = tile.sort_by("id").combine_chunks().to_batches()
    labels = tile["label"].dictionary_encode().indices.to_numpy()
    is_anchor = tile["floors"].is_valid().to_numpy(zero_copy_only=False)
    width = _max_list_length(tile["vector"])

    def build_block(mask: np.ndarray) -> tuple[pa.RecordBatch, Block]:
        batch = tile.filter(mask)
        levels = zip(batch["summaries"].flatten(), lengths)
        summaries = [
            _to_padded_matrix(level, 2 * math.ceil(width / length))
            for level, length in levels
        ]
        vectors = _to_padded_matrix(batch["vector"], width).astype(np.int64)
        return batch, Block.of(labels[mask], vectors, summaries)

    (anchors, anchor_block), (rows, row_block) = build_block(is_anchor), build_block(
        ~is_anchor
    )
    anchor_ids = anchors["id"].to_numpy()
    ids = rows["id"].to_numpy()
    num_bands = _max_list_length(anchors["floors"]) or 1
    floors = _to_padded_matrix(anchors["floors"], num_bands, HIGHEST)
    ceilings = _to_padded_matrix(anchors["ceilings"], num_bands, LOWEST)
    self_match_ranges = np.c_[
        ids.searchsorted(anchor_ids), ids.searchsorted(anchor_ids, "right")
    ]
    search = BandSearch(anchor_block, row_block, lengths, count)
    anchor, band, row, score = search.run(
        floors, ceilings, same_label, self_match_ranges
    )
    return pa.table(
        {"anchor_id": anchor_ids[anchor], "band": band, "id": ids[row], "score": score}
    )


def _top_k_per_band(
    anchors: DataFrame,
    index: DataFrame,
    lengths: tuple[int, ...],
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the top rows' ``id``, ``score`` and ``rank`` per ``anchor_id`` and 0-based ``band``.

    Both inputs must be materialised, and ``anchors`` must have its bands' ``floors`` and
    ``ceilings``.
    """

    def get_block_count(df: DataFrame, target_blocks: int) -> int:
        num_rows, width = df.agg(F.count("*"), F.max(size("vector"))).first()
        required = min(
            math.ceil(num_rows * max(width or 0, *lengths) / BLOCK_COMPONENTS), num_rows
        )
        return max(required, min(target_blocks, num_rows // _WORTHWHILE_ROWS), 1)

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        df = df.withColumn(hash_col, pmod(F.hash("id", lit(hash_col)), grid[hash_col]))
        return df.withColumn(explode_col, explode(indices(lit(grid[explode_col]))))

    grid = {"anchor_block": get_block_count(anchors, 1)}
    grid["row_block"] = get_block_count(
        index, get_task_count(index.sparkSession) // grid["anchor_block"]
    )
    tiles = assign_tiles(anchors, "anchor_block", "row_block").unionByName(
        assign_tiles(index, "row_block", "anchor_block"), allowMissingColumns=True
    )
    schema = "anchor_id bigint, band bigint, id bigint, score bigint"
    matches = apply_by_key(
        tiles, list(grid), _search_tile, schema, lengths, count, same_label
    )
    return top_n_per_group(matches, ["anchor_id", "band"], [desc("score"), "id"], count)


def _ceil_percent(score: Column, percent: int) -> Column:
    """Compute ``ceil(score * percent / 100)`` without overflow."""
    return integer_divide(score, lit(100)) * percent + ceil(score % 100 * percent / 100)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine exact training triplets from rows with a ``vec_id``, an ``embedding`` and a ``label``.

    A row's score is its integer inner product with the anchor. An anchor's positives are the
    highest-scoring other rows with the same label. Each positive's negatives are the
    highest-scoring rows with a different label within its score band. Ties are broken by the
    smaller id. Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its scores would overflow 64 bits. Shorter or empty vectors are zero-padded. Rows
    with a duplicate id are all candidates, but never for an anchor with that id. Anchors are
    deduplicated by id, keeping the first by label and vector. A positive that scores below 0 has
    an empty band and produces no rows. Empty input gives an empty result. Other columns are ignored.
    """
    if min(settings.positives, settings.negatives, *settings.segment_lengths) < 1:
        raise ValueError("Counts and segment lengths must be at least 1.")
    if not settings.segment_lengths or not 0 <= settings.min_percent < 100:
        raise ValueError(
            "Give at least one segment length, and a min_percent from 0 to 99."
        )
    lengths = settings.segment_lengths
    with temporary_tables(df.sparkSession) as materialise:
        index = materialise(summarise_vectors(df, is_anchor, settings))
        anchors = top_n_per_group(
            index.filter("is_anchor"), ["id"], ["label", "vector"]
        )
        anchors, index = materialise(anchors.drop("is_anchor", "rank")), index.drop(
            "is_anchor"
        )

        full_range = {"floors": lit([LOWEST]), "ceilings": lit([HIGHEST])}
        unbounded = anchors.withColumns(full_range)
        positives = materialise(
            _top_k_per_band(unbounded, index, lengths, settings.positives, True)
        )

        ceilings = sort_array(collect_list("score"), asc=False)
        floors = transform(
            ceilings, lambda score: _ceil_percent(score, settings.min_percent)
        )
        bands = positives.groupBy(col("anchor_id").alias("id")).agg(
            floors.alias("floors"), ceilings.alias("ceilings")
        )
        banded_anchors = materialise(anchors.join(bands, "id"))
        negatives = _top_k_per_band(
            banded_anchors, index, lengths, settings.negatives, False
        )
        positives_by_band = positives.select(
            "anchor_id", col("rank") - 1, "id", "score"
        )
        return scratch_table(
            negatives.toDF("anchor_id", "band", "negative_id", "negative_score", "rank")
            .join(
                positives_by_band.toDF(
                    "anchor_id", "band", "positive_id", "positive_score"
                ),
                ["anchor_id", "band"],
            )
            .select(
                "anchor_id",
                "positive_id",
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )
