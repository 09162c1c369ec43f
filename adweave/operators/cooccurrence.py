"""Exact item co-occurrence counts, without materializing a row for every pair in every basket.

Long-tail items that cannot reach the minimum count are pruned first. Repeated items and identical
baskets are collapsed into weights. Large baskets are split into blocks, and the block pairs are
distributed across tasks. Each task pre-aggregates its pairs in NumPy and packs them into one row
per item and range of partner ids for the shuffle. This takes a fraction of the time and memory of
hash-aggregating individual pairs, and spreads even an item found in every basket over many tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from adweave.functions.arrays import indices, sorted_runs
from adweave.operators.joins import broadcast_if_small
from adweave.operators.matrices import expand_ranges
from adweave.runtime import checkpoint, get_task_count

BLOCK_ITEMS = 256
PAIRS_AT_ONCE = 1_000_000
# A range holds the partners whose ids differ only in this many low bits.
RANGE_BITS = 10

# Item ids are assigned independently in this many hash buckets, which keeps them within 32 bits.
_ID_SERIES = 1_024
_ID_BITS = 32
_COUNTS_AT_ONCE = 1 << 17


def explode_baskets(
    df: DataFrame, basket: str, items: str, count_repeats: bool = True
) -> DataFrame:
    """Explode baskets into one row per ``basket`` and distinct ``item``, without a shuffle.

    ``copies`` is the item's count in its basket, or 1 if ``count_repeats`` is false.
    ``most_copies`` is the basket's largest count, and ``basket_size`` its number of distinct items.
    """
    basket_size = size("distinct")
    ones = array_repeat(lit(1), basket_size)
    if count_repeats:
        # Sort to match the order of the runs. Most baskets have no repeats and skip the counting.
        distinct_items = sort_array(array_distinct(items))
        copies = when(
            basket_size < size(items), sorted_runs(col(items))["copies"]
        ).otherwise(ones)
    else:
        distinct_items = array_distinct(items)
        copies = ones
    entries = arrays_zip(col("distinct").alias("item"), "copies")
    return (
        df.withColumn("distinct", distinct_items)
        .select(col(basket).alias("basket"), "distinct", copies.alias("copies"))
        .withColumns({"basket_size": basket_size, "most_copies": array_max("copies")})
        .select("basket", "basket_size", "most_copies", inline(entries))
    )


def compute_item_support(entries: DataFrame) -> DataFrame:
    """Return each item's number of ``baskets`` and an upper bound (``ceiling``) on its pair counts."""
    return entries.groupBy("item").agg(
        count("*").alias("baskets"),
        F.sum(col("copies").cast("bigint") * col("most_copies")).alias("ceiling"),
    )


def _build_tiles(entries: DataFrame, block_items: int) -> DataFrame:
    """Split baskets into tiles, each holding the ``members`` of one block or a pair of blocks.

    Identical tiles are deduplicated, with their count in ``baskets``.
    """
    num_blocks = ceil(col("basket_size") / block_items).cast("int")
    return (
        entries.filter((col("basket_size") > 1) | (col("copies") > 1))
        .withColumn("block", pmod(F.hash("id"), num_blocks))
        .withColumn("other", explode(indices(num_blocks)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("basket", "low", "high")
        .agg(sort_array(collect_list(struct("id", "copies", "block"))).alias("members"))
        .groupBy("members", (col("low") == col("high")).alias("is_one_block"))
        .agg(count("*").alias("baskets"))
        .repartition(get_task_count(entries.sparkSession), "members")
    )


def _sum_by_pair(
    pair_keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys (two ids packed into one integer) and their total counts."""
    order = np.argsort(pair_keys)
    pair_keys = pair_keys[order]
    starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
    return pair_keys[starts], np.add.reduceat(counts[order], starts)


def _count_pairs_in_tiles(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids, copies, blocks = (
        field.to_numpy() for field in tiles["members"].flatten().flatten()
    )
    sizes = tiles["members"].value_lengths().to_numpy()
    tile_indices = np.repeat(np.arange(len(tiles)), sizes)
    a, b = expand_ranges(np.arange(len(ids)), np.cumsum(sizes)[tile_indices])
    counts = (tiles["baskets"].to_numpy()[tile_indices] * copies)[a] * (
        copies[b] - (a == b)
    )
    is_one_block = tiles["is_one_block"].to_numpy(zero_copy_only=False)[tile_indices]
    is_valid = (counts > 0) & (is_one_block[a] | (blocks[a] != blocks[b]))
    return _sum_by_pair(
        ((ids.astype(np.int64) << _ID_BITS)[a] | ids[b])[is_valid], counts[is_valid]
    )


def _split_batch(
    batch: pa.RecordBatch, pairs_per_row: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``limit`` pairs each."""
    _, offsets, lengths = np.unique(
        np.cumsum(pairs_per_row) // limit, return_index=True, return_counts=True
    )
    return map(batch.slice, offsets, lengths)


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Count about ``limit`` pairs at a time, emitting one row per ``range`` of pair keys."""
    for batch in batches:
        for tiles in _split_batch(
            batch, batch["members"].value_lengths().to_numpy() ** 2 // 2, limit
        ):
            pair_keys, counts = _count_pairs_in_tiles(tiles)
            range_keys = pair_keys >> RANGE_BITS << RANGE_BITS
            starts = np.flatnonzero(np.diff(range_keys, prepend=-1))
            offsets = np.append(starts, len(pair_keys)).astype(np.int32)
            yield pa.record_batch(
                {
                    "range": range_keys[starts],
                    "partners": pa.ListArray.from_arrays(
                        offsets, np.int16(pair_keys - range_keys)
                    ),
                    "counts": pa.ListArray.from_arrays(offsets, counts),
                }
            )


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Sum partial counts sorted by ``range``, buffering the last range until it is complete."""

    def filter_frequent(pair_keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        pair_keys = pair_keys[counts >= min_count]
        counts = counts[counts >= min_count]
        ids_a = (pair_keys >> _ID_BITS).astype(np.int32)
        ids_b = pair_keys.astype(np.int32)
        return pa.record_batch({"id_a": ids_a, "id_b": ids_b, "count": counts})

    # Rows for a hot item are large and arrive together, so one batch can hold millions of counts.
    def split_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return _split_batch(
            batch, batch["partners"].value_lengths().to_numpy(), _COUNTS_AT_ONCE
        )

    pair_keys = counts = np.empty(0, np.int64)
    for batch in chain.from_iterable(map(split_by_size, batches)):
        range_keys = batch["range"].to_numpy()
        partners, new_counts = (
            batch[name].flatten().to_numpy() for name in ("partners", "counts")
        )
        new_keys = np.repeat(range_keys, batch["partners"].value_lengths()) | partners
        pair_keys, counts = _sum_by_pair(
            np.append(pair_keys, new_keys), np.append(counts, new_counts)
        )
        num_complete = np.searchsorted(pair_keys, range_keys[-1])
        yield filter_frequent(pair_keys[:num_complete], counts[:num_complete])
        pair_keys, counts = pair_keys[num_complete:], counts[num_complete:]
    yield filter_frequent(pair_keys, counts)


def count_pairs(
    entries: DataFrame,
    min_count: int,
    support: DataFrame | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return the pairs ``item_a <= item_b`` whose total ``count`` is at least ``min_count``.

    Each basket contributes the number of ordered pairs of distinct positions holding the two items:
    the product of their copies, or ``n * (n - 1)`` for an item paired with itself. Pass ``support``
    if it is already computed; items missing from it are excluded.
    """
    support = compute_item_support(entries) if support is None else support
    candidates = support.filter(col("ceiling") >= min_count)
    bucket = pmod(F.hash("item"), lit(_ID_SERIES))
    item_id = (
        row_number().over(Window.partitionBy(bucket).orderBy("item")) * _ID_SERIES
        + bucket
    )
    id_lookup = broadcast_if_small(
        checkpoint(candidates.select("item", item_id.alias("id")))
    )

    count_partition = partial(_compute_partial_counts, limit=PAIRS_AT_ONCE)
    counts = (
        _build_tiles(entries.join(id_lookup, "item"), block_items)
        .mapInArrow(
            count_partition,
            "range bigint, partners array<smallint>, counts array<bigint>",
        )
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(
            partial(_merge_partial_counts, min_count=min_count),
            "id_a int, id_b int, count bigint",
        )
    )
    item_pairs = counts.join(id_lookup.toDF("a", "id_a"), "id_a").join(
        id_lookup.toDF("b", "id_b"), "id_b"
    )
    return item_pairs.select(
        least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b"), "count"
    )
