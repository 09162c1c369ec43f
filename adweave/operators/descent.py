"""NN-descent (Dong, Charikar and Li, 2011), which scores only the candidate pairs it generates.

Each vector is compared with all vectors within two hops, provided that one of the hops is new. The
first hop follows any forward or reverse edge. The second goes to that vector's neighbours and its
closest reverse neighbours. Iteration stops when no neighbour list changes. The work per vector
therefore depends on the list length, not on the total number of vectors.

A vector's ``number`` encodes its home tile and its slot in that tile. A tile requests a candidate
with a bitset of the members that need it. Adjacent tiles form a *block*, to which each candidate
vector is sent once. A block with many candidates, such as a hub's, is split into partitions.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from adweave.functions.arrays import indices
from adweave.operators.matrices import from_matrix, to_matrix
from adweave.operators.ranking import top_n_per_group
from adweave.runtime import (
    apply_by_key,
    checkpoint,
    scratch_table,
    small_frame,
    get_task_count,
)

SLOT_BITS = 10
TILE_VECTORS = 1 << SLOT_BITS
# A task holds at most one block of this many vectors, plus about as many candidates.
BLOCK_VECTORS = 16 * TILE_VECTORS
ADMIRERS = 4

# Vectors are shuffled in single precision, so similarities are rounded to this many decimals.
DECIMALS = 6

PAIRS_SCHEMA = "number bigint, other bigint, similarity double"


class StepMetrics(NamedTuple):
    """Cost metrics for one NN-descent iteration."""

    vectors_sent: int
    pairs: int


def home_tile(number: str) -> Column:
    return shiftright(number, SLOT_BITS).alias("tile")


def _build_neighbour_lists(pairs: DataFrame, count: int) -> DataFrame:
    """Collect the top pairs per ``number`` into ``entries``, best first and all marked as new."""
    entry = struct(
        (-col("similarity")).alias("negated"), "other", lit(True).alias("fresh")
    )
    top_pairs = top_n_per_group(pairs, ["number"], [desc("similarity"), "other"], count)
    return top_pairs.groupBy("number").agg(
        sort_array(collect_list(entry)).alias("entries")
    )


def _merge_candidate_bitsets(
    candidates: np.ndarray, bitsets: np.ndarray, rows: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate candidates and OR their bitsets, using ``rows`` as indices into ``bitsets``.

    Many candidates share a row, so the bitsets are expanded only one word at a time.
    """
    order = np.argsort(candidates)
    sorted_candidates, rows = candidates[order], order if rows is None else rows[order]
    starts = np.flatnonzero(np.diff(sorted_candidates, prepend=-1))
    words = [np.bitwise_or.reduceat(word.take(rows), starts) for word in bitsets.T]
    return sorted_candidates[starts], np.column_stack(words)


def _generate_tile_candidates(hops: pa.RecordBatch) -> pa.RecordBatch:
    """Generate one tile's candidates from its members' first- and second-hop neighbours."""
    slots = hops["slots"].flatten().to_numpy()
    hop_idx = pc.list_parent_indices(hops["slots"])
    # Slots are encoded as 2 * slot, plus 1 for a new hop. Row 0 holds new hops, row 1 all hops.
    request_bits = np.zeros((2, len(hops), TILE_VECTORS // 8), np.uint8)
    byte_idx, bit_idx = np.divmod(slots >> 1, 8)
    for row in (1, 1 - (slots & 1)):
        np.bitwise_or.at(
            request_bits, (row, hop_idx, byte_idx), (128 >> bit_idx).astype(np.uint8)
        )
    request_bits = request_bits.view(np.int64).reshape(2 * len(hops), -1)

    neighbours, is_new = (
        np.asarray(hops[name].flatten()) for name in ("other", "fresh")
    )
    second_hop_rows = (
        is_new * len(hops) + pc.list_parent_indices(hops["other"]).to_numpy()
    )
    rows = np.r_[np.arange(len(hops)), second_hop_rows]
    candidates, bitsets = _merge_candidate_bitsets(
        np.r_[hops["via"], neighbours], request_bits, rows
    )
    tile = hops["tile"][0].as_py()
    pair_counts = np.bitwise_count(bitsets.view(np.uint64)).sum(1, np.int64)
    columns = [
        np.full(len(bitsets), tile),
        candidates,
        from_matrix(bitsets),
        pair_counts,
    ]
    requests = pa.record_batch(columns, ["tile", "number", "bits", "pairs"])
    return requests.filter((pair_counts > 0) & (candidates >> SLOT_BITS != tile))


def _second_hop_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    """Return the forward and closest reverse neighbours per ``via`` as ``other`` and ``fresh``.

    A reverse neighbour lists a vector without being listed by it. These hops let a vector find its
    cluster if it has not yet. They are capped, as a hub's would otherwise be compared in all pairs.
    """
    forward = neighbour_lists.select(
        col("number").alias("via"), "entries.other", "entries.fresh"
    )
    thresholds = neighbour_lists.select("number", array_max("entries.negated")).toDF(
        "via", "last"
    )
    edges = neighbour_lists.select("number", inline("entries")).withColumnRenamed(
        "other", "via"
    )
    reverse = edges.join(thresholds, "via").filter(col("negated") > col("last"))
    top_reverse = (
        top_n_per_group(reverse, ["via"], ["negated", "number"], ADMIRERS)
        .groupBy("via")
        .agg(collect_list(struct(col("number").alias("other"), "fresh")).alias("more"))
    )
    merged_cols = (
        concat(n, coalesce(col("more")[n], array())).alias(n)
        for n in forward.columns[1:]
    )
    return forward.join(top_reverse, "via", "left").select("via", *merged_cols)


def _generate_candidates(neighbour_lists: DataFrame) -> DataFrame:
    """Return each ``tile``'s candidates by ``number``, with the requesting members as ``bits``.

    Pairs within a tile are skipped because they have already been compared.
    """

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch["tile"]).run_ends.to_pylist()
            yield from (
                _generate_tile_candidates(batch[start:end])
                for start, end in pairwise([0, *ends])
            )

    edges = neighbour_lists.select("number", inline("entries")).select(
        "number", "other", "fresh"
    )
    encoded_slot = (col("number") % TILE_VECTORS * 2 + col("fresh").cast("int")).cast(
        "smallint"
    )
    return (
        edges.union(edges.select("other", "number", "fresh"))
        .groupBy(home_tile("number"), col("other").alias("via"))
        .agg(
            collect_list(encoded_slot).alias("slots"),
            bool_or("fresh").alias("any_fresh"),
        )
        .join(_second_hop_neighbours(neighbour_lists), "via")
        .filter(col("any_fresh") | array_contains("fresh", True))
        .hint("rebalance", "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            generate_requests,
            "tile bigint, number bigint, bits array<bigint>, pairs bigint",
        )
    )


def _iter_improving_pairs(
    members: pa.Table,
    requests: pa.Table,
    candidate_ids: np.ndarray,
    candidate_vectors: np.ndarray,
    count: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Score each tile member against only its requested candidates and yield the improvements."""
    requested_ids, bitsets = _merge_candidate_bitsets(
        requests["number"].to_numpy(), to_matrix(requests["bits"])
    )
    bitset_bytes = bitsets.view(np.uint8).T.copy()
    member_ids = members["number"].to_numpy()
    slots = member_ids % TILE_VECTORS
    rows = candidate_ids.searchsorted(requested_ids)
    is_requested = (
        bitset_bytes[slots // 8] & (128 >> slots % 8).astype(np.uint8)[:, None] > 0
    )

    negated, neighbours, _ = pc.list_flatten(members["entries"]).flatten()
    lengths = pc.list_value_length(members["entries"]).to_numpy()
    known_idx = (
        pc.index_in(neighbours, pa.array(requested_ids)).fill_null(-1).to_numpy()
    )
    is_requested[
        np.arange(len(member_ids)).repeat(lengths)[known_idx >= 0],
        known_idx[known_idx >= 0],
    ] = False
    thresholds = np.zeros(len(members))
    thresholds[lengths == count] = -negated.to_numpy()[
        np.cumsum(lengths)[lengths == count] - 1
    ]

    member_vectors = to_matrix(members["vector"]).astype(float)
    for number, vector, threshold, request_idx in zip(
        member_ids, member_vectors, thresholds, map(np.flatnonzero, is_requested)
    ):
        similarities = (candidate_vectors[rows[request_idx]] @ vector).round(DECIMALS)
        top_idx = np.flatnonzero(similarities > threshold)
        top_idx = top_idx[np.argsort(-similarities[top_idx], kind="stable")[:count]]
        yield np.full(len(top_idx), number), requested_ids[
            request_idx[top_idx]
        ], similarities[top_idx]


def _score_block(part: pa.Table, count: int) -> pa.Table:
    """Return the pairs that improve a block's lists, given its members, requests and candidates."""
    members, requests = (
        part.filter(part[name].is_valid()) for name in ("entries", "bits")
    )
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(requests):
        candidates = part.filter(part["tile"].is_null()).sort_by("number")
        candidate_arrays = candidates["number"].to_numpy(), to_matrix(
            candidates["vector"]
        )
        for tile in requests["tile"].unique():
            tile_tables = (
                table.filter(pc.equal(table["tile"], tile))
                for table in (members, requests)
            )
            results += _iter_improving_pairs(*tile_tables, *candidate_arrays, count)
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["number", "other", "similarity"]
    )


def _find_improving_pairs(
    vectors: DataFrame,
    members: DataFrame,
    requests: DataFrame,
    partition_counts: DataFrame,
    count: int,
) -> DataFrame:
    """Group requests with member and candidate vectors by block partition, and score them."""
    candidates = requests.select("block", "number").distinct()
    hash_partition = array(pmod(xxhash64("number"), col("parts")))
    target_partitions = when(isnull("entries"), hash_partition).otherwise(
        indices(col("parts"))
    )
    rows = (
        members.unionByName(candidates, allowMissingColumns=True)
        .join(vectors, "number")
        .unionByName(requests.drop("pairs"), allowMissingColumns=True)
        .join(partition_counts, "block")
        .withColumn("part", explode(target_partitions))
    )
    return apply_by_key(rows, ["block", "part"], _score_block, PAIRS_SCHEMA, count)


def _merge_neighbour_lists(
    neighbour_lists: DataFrame, new_pairs: DataFrame, count: int
) -> DataFrame:
    """Merge new pairs into the neighbour lists, leaving only the new entries marked ``fresh``."""
    old_entries = transform(
        "entries", lambda entry: entry.withField("fresh", lit(False))
    )
    top_entries = F.slice(
        sort_array(concat(old_entries, coalesce("new", array()))), 1, count
    )
    joined = neighbour_lists.join(
        _build_neighbour_lists(new_pairs, count).toDF("number", "new"), "number", "left"
    )
    return scratch_table(joined.select("number", top_entries.alias("entries")))


def run_nn_descent(
    vectors: DataFrame, pairs: DataFrame, count: int
) -> tuple[DataFrame, list[StepMetrics]]:
    """Refine the distinct scored ``pairs`` of ``(number, vector)`` rows until convergence.

    Returns each vector's top ``count`` pairs with a 1-based ``rank``, and per-iteration metrics.
    Termination is guaranteed because a neighbour list can only improve.
    """
    vectors = scratch_table(vectors)
    empty_entries = array().cast(
        "array<struct<negated: double, other: bigint, fresh: boolean>>"
    )
    neighbour_lists = _merge_neighbour_lists(
        vectors.select("number", empty_entries.alias("entries")), pairs, count
    )
    metrics = []
    # Use the largest blocks for which blocks times partitions still keeps all tasks busy.
    target_blocks = math.ceil(math.sqrt(get_task_count(vectors.sparkSession)))
    tiles_per_block = (
        math.ceil(min(vectors.count() / target_blocks, BLOCK_VECTORS) / TILE_VECTORS)
        or 1
    )
    block = floor(col("tile") / tiles_per_block).alias("block")
    while True:
        requests = checkpoint(_generate_candidates(neighbour_lists).select("*", block))
        # Safe to collect: one row per BLOCK_VECTORS vectors, or fewer rows than there are tasks.
        block_stats = (
            requests.groupBy("block")
            .agg(count_distinct("number"), F.sum("pairs"))
            .collect()
        )
        if not block_stats:
            break
        metrics.append(
            StepMetrics(
                *(sum(row[col_idx] for row in block_stats) for col_idx in (1, 2))
            )
        )
        count_rows = (
            (block_id, math.ceil(num_sent / tiles_per_block / TILE_VECTORS))
            for block_id, num_sent, _ in block_stats
        )
        partition_counts = broadcast(
            small_frame(requests.sparkSession, count_rows, "block bigint, parts bigint")
        )
        members = neighbour_lists.select("*", home_tile("number")).select("*", block)
        neighbour_lists = _merge_neighbour_lists(
            neighbour_lists,
            _find_improving_pairs(vectors, members, requests, partition_counts, count),
            count,
        )
    entries = neighbour_lists.select(
        "number", posexplode("entries").alias("place", "entry")
    )
    edges = entries.select(
        "number", "entry.other", -col("entry.negated"), col("place") + 1
    )
    return edges.toDF("number", "other", "similarity", "rank"), metrics
