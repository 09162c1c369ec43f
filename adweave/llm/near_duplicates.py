"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node is indexed by its *tokens*, the (coordinate, value) pairs of its signature. Signatures
   with enough matches must share one of their rarest tokens, so only that prefix is indexed.
3. A node that matches the representative of its posting lists joins that node's partition
   (``home``). Each home partition is split into *cells* of bounded size.
4. Posting lists are self-joined in tiles. Nodes in a list's largest partition do not probe it: only
   the others count collisions, by comparing signatures instead of scanning long lists. A node that
   reaches the match threshold with a node in another partition is a *candidate* for its cell.
5. Each cell verifies its members and candidates on their full shingle sets and emits only enough
   links to connect them. A member left unlinked from its representative is *unmatched*. It is
   retried in the partition's other cells that contain one of its rarest shingles, since no other
   cell can contain a match.

No pair above the threshold is dropped, yet the work stays linear for arbitrarily large groups of
near-duplicates and for pages that only share a template.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    ln,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from adweave.llm.batches import (
    limit_batch_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
    sum_runs,
    split_by_weight,
    rebatch_by_key,
)
from adweave.llm.documents import fingerprint, join_documents, sanitized_text
from adweave.llm.minhash import MinHashSettings
from adweave.operators.components import connected_components
from adweave.operators.joins import broadcast_if_small
from adweave.runtime import Materialiser, scratch_table, temporary_tables

# Approximate number of nodes on each side of a tile or cell comparison. A node's weight grows by
# one for every SHINGLES_PER_PLACE shingles, which also bounds memory usage per cell.
BLOCK_NODES = 512
SHINGLES_PER_PLACE = 512
_PAIRS_AT_ONCE = 1 << 15
_VISIT = ["node", "home", "cell", "n_shingles"]
_ROLES = ["probes", "listed", "skipped"]


def _compute_batch_signatures(
    batches: Iterator[pa.RecordBatch], similarity: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches):
        hashes, offsets = similarity.shingle_sets(batch["text"])
        tokens = similarity.signatures(hashes, offsets).ravel()
        sizes = np.diff(offsets)
        token_offsets = lengths_to_offsets((sizes > 0) * similarity.coordinates)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(sizes))
            .append_column("digest", pa.array(digests, pa.binary(), mask=sizes == 0))
            .append_column("tokens", list_array(tokens, token_offsets))
            .append_column("sketch", list_array(tokens.astype(np.int8), token_offsets))
        )


def _compute_signatures(docs: DataFrame, similarity: MinHashSettings) -> DataFrame:
    """Compute the shingle count, ``digest``, MinHash ``tokens`` and ``sketch`` of each ``row``.

    A sketch stores one byte per token. It can only overestimate the matches between two
    signatures, so filtering on sketches causes no false negatives.
    """
    texts = docs.select("doc_id", fingerprint(), sanitized_text())
    signature_fields = (
        "n_shingles bigint, digest binary, tokens array<bigint>, sketch array<tinyint>"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {signature_fields}"
    signatures = texts.mapInArrow(
        partial(_compute_batch_signatures, similarity=similarity), schema
    )
    return signatures.withColumn("row", monotonically_increasing_id())


def _assign_nodes(signatures: DataFrame, store: Materialiser) -> DataFrame:
    """Add ``node``, the lowest row id with the same shingle set. Empty sets are not merged."""
    duplicates = (
        signatures.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined = signatures.join(broadcast_if_small(store(duplicates)), "digest", "left")
    return joined.withColumn("node", coalesce("node", "row"))


def _build_prefix_postings(
    nodes: DataFrame, similarity: MinHashSettings, store: Materialiser
) -> DataFrame:
    """Index each node by all but its ``min_matches - 1`` most frequent tokens.

    Tokens unique to one node are dropped. ``typical`` is high for nodes with widely shared tokens.
    """
    postings = nodes.select("node", explode("tokens").alias("token"))
    shared_tokens = store(postings.groupBy("token").count().filter(col("count") > 1))
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), desc("token"))
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        postings.join(shared_tokens, "token")
        .select(
            "node",
            "token",
            row_number().over(frequency_window).alias("place"),
            F.sum(floor(10 * ln("count"))).over(full_window).alias("typical"),
        )
        .filter(col("place") >= similarity.min_matches)
        .drop("place")
    )


def _block_count(block_nodes: int) -> Column:
    """Return an aggregate for the number of blocks needed, weighting nodes by shingle count."""
    total_weight = F.sum(col("n_shingles") + SHINGLES_PER_PLACE) / SHINGLES_PER_PLACE
    return ceil(total_weight / block_nodes)


def _node_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(block_count_col) - 1)


def _assign_home_partitions(
    nodes: DataFrame,
    postings: DataFrame,
    similarity: MinHashSettings,
    block_nodes: int,
    store: Materialiser,
) -> DataFrame:
    """Assign a ``home`` partition to each node that shares a posting list with another node.

    ``tokens`` identifies the shared lists, ``cells`` is the partition's cell count, and ``cell``
    is the node's cell id.
    """
    leader = max_by("node", struct("typical", "node")).alias("leader")
    list_stats = postings.groupBy("token").agg(leader, count("*").alias("length"))
    leaders = store(list_stats.filter(col("length") > 1).drop("length"))
    node_leaders = (
        postings.join(leaders, "token")
        .groupBy("node")
        .agg(mode("leader", deterministic=True), collect_list("token"))
        .toDF("node", "leader", "tokens")
    )
    sketches = nodes.select("node", "n_shingles", "sketch")
    coordinate_matches = zip_with(
        "sketch", "leader_sketch", lambda left, right: left == right
    )
    matches_leader = (
        F.size(array_remove(coordinate_matches, False)) >= similarity.min_matches
    )
    assignments = store(
        node_leaders.join(sketches, "node")
        .join(sketches.toDF("leader", "leader_shingles", "leader_sketch"), "leader")
        .withColumn("home", when(matches_leader, col("leader")).otherwise(col("node")))
        .select(*sketches.columns, "tokens", "home")
    )
    cell_counts = assignments.groupBy("home").agg(
        _block_count(block_nodes).alias("cells")
    )
    return (
        assignments.join(
            broadcast_if_small(store(cell_counts.filter(col("cells") > 1))),
            "home",
            "left",
        )
        .fillna({"cells": 1})
        .withColumn("cell", _node_block_id("cells"))
    )


def _count_collisions(
    batches: Iterator[pa.RecordBatch], similarity: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probe side with its build side (``listed``), which must sort last."""
    min_matches = similarity.min_matches
    for tiles, offsets in rebatch_by_key(batches, "tile"):
        node, home, cell, size = (np.asarray(tiles[name]) for name in _VISIT)
        is_probe, is_build, is_skipped = (np.asarray(tiles[role]) for role in _ROLES)
        sketch = tiles["sketch"].flatten().to_numpy().reshape(len(tiles), -1)
        probe_rows = np.flatnonzero(is_probe)
        tile_ids = offsets_to_run_ids(offsets)[probe_rows]
        build_counts = sum_runs(is_build, offsets)[tile_ids]
        build_starts = offsets[tile_ids + 1] - build_counts
        for start, end in split_by_weight(build_counts, _PAIRS_AT_ONCE):
            pair_offsets = lengths_to_offsets(build_counts[start:end])
            probe_idx = start + offsets_to_run_ids(pair_offsets)
            a = probe_rows[probe_idx]
            b = build_starts[probe_idx] + positions_in_runs(pair_offsets)
            smaller = np.minimum(size[a], size[b])
            larger = np.maximum(size[a], size[b])
            eligible = 100 * smaller >= similarity.percent * larger
            eligible &= is_skipped[b] | (home[a] < home[b])
            a, b = a[eligible], b[eligible]
            matched = (sketch[a] == sketch[b]).sum(axis=1) >= min_matches
            a, b = a[matched], b[matched]
            candidates = pa.table([node[a], home[b], cell[b], size[a]], _VISIT)
            yield from candidates.group_by(_VISIT, use_threads=False).aggregate(
                []
            ).to_batches()


def _build_tiles(housed: DataFrame, block_nodes: int, store: Materialiser) -> DataFrame:
    """Split each posting list that spans several partitions into a grid of join tiles.

    Nodes outside the list's largest partition are on the probe side of one grid row. Every node
    is on the build side (``listed``) of one grid column.
    """
    postings = housed.select("node", "home", explode("tokens").alias("token"))
    build_count = F.sum("count")
    probe_count = F.sum("count") - F.max("count")
    grids = (
        postings.groupBy("token", "home")
        .count()
        .groupBy("token")
        .agg(
            max_by("home", struct("count", "home")).alias("largest_home"),
            ceil(probe_count / block_nodes).alias("rows"),
            ceil(build_count / block_nodes).alias("columns"),
        )
    )
    row = _node_block_id("rows")
    column = _node_block_id("columns")
    skipped = col("skipped")

    def assign_tile(tile_row: Column, tile_column: Column) -> Column:
        return struct(
            xxhash64("token", tile_row, tile_column).alias("tile"),
            (~skipped & (tile_row == row)).alias("probes"),
            (tile_column == column).alias("listed"),
        )

    column_tiles = transform(_all_block_ids("rows"), lambda r: assign_tile(r, column))
    row_tiles = transform(
        array_remove(_all_block_ids("columns"), column), lambda c: assign_tile(row, c)
    )
    tiles = when(skipped, column_tiles).otherwise(concat(column_tiles, row_tiles))
    return (
        postings.join(store(grids.filter(col("rows") > 0)), "token")
        .withColumn("skipped", col("home") == col("largest_home"))
        .select("node", "skipped", inline(tiles))
    )


def _find_cross_partition_candidates(
    housed: DataFrame,
    similarity: MinHashSettings,
    block_nodes: int,
    store: Materialiser,
) -> DataFrame:
    """Self-join the posting lists to find each ``home`` and ``cell`` where a ``node`` matches."""
    return (
        _build_tiles(housed, block_nodes, store)
        .join(housed.select(*_VISIT, "sketch"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "listed")
        .mapInArrow(
            partial(_count_collisions, similarity=similarity),
            housed.select(_VISIT).schema,
        )
    )


def _meetings(
    visits: DataFrame, housed: DataFrame, block_nodes: int, store: Materialiser
) -> DataFrame:
    """Assign candidates and cell members to verification groups, keyed by ``meeting``.

    A cell with many candidates is salted into several groups, with its members replicated to each.
    """
    cell_keys = ["home", "cell"]
    salt_counts = store(
        visits.groupBy(cell_keys).agg(_block_count(block_nodes).alias("shifts"))
    )
    candidates = visits.select("node", *cell_keys, lit(False).alias("resides"))
    members = housed.select("node", *cell_keys, lit(True))
    candidate_salt = array(_node_block_id("shifts"))
    salts = when(col("resides"), _all_block_ids("shifts")).otherwise(candidate_salt)
    return (
        candidates.union(members)
        .join(salt_counts, cell_keys)
        .withColumn("shift", explode(salts))
        .withColumn("meeting", xxhash64(*cell_keys, "shift"))
        .select(
            "node", "meeting", "resides", (col("node") == col("home")).alias("is_home")
        )
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for groups, offsets in rebatch_by_key(limit_batch_bytes(batches), "meeting"):
        hashes, set_offsets = similarity.shingle_sets(groups["text"])
        member_counts = sum_runs(np.asarray(groups["resides"]), offsets)
        root = np.empty(len(groups), np.int64)
        for (start, end), n_members in zip(
            pairwise(offsets.tolist()), member_counts.tolist()
        ):
            group_sets = (
                hashes[set_offsets[start] : set_offsets[end]],
                set_offsets[start : end + 1] - set_offsets[start],
            )
            root[start:end] = start + similarity.linked_roots(*group_sets, n_members)
        node = groups["node"].to_numpy()
        yield pa.record_batch({"node": node, "root": node[root]}).filter(
            node != node[root]
        )


def _confirmed_links(
    meetings: DataFrame, texts: DataFrame, similarity: MinHashSettings
) -> DataFrame:
    """Return verified links from ``node`` to ``root`` that connect the similar nodes in each group.

    When the partition's representative is a candidate, it sorts first and becomes the root.
    """
    return (
        meetings.join(texts.dropDuplicates(["node"]), "node")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "resides", desc("is_home"), "node")
        .mapInArrow(
            partial(_verify_candidates, similarity=similarity),
            "node bigint, root bigint",
        )
    )


def _extract_shingles(texts: DataFrame, similarity: MinHashSettings) -> DataFrame:
    """Replace the ``text`` column with its hashed ``shingles``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            hashes, offsets = similarity.shingle_sets(batch["text"])
            shingles = list_array(hashes.view(np.int64), offsets)
            yield batch.drop_columns("text").append_column("shingles", shingles)

    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, shingles array<bigint>"
    )


def _find_candidate_cells(
    strays: DataFrame, members: DataFrame, similarity: MinHashSettings
) -> DataFrame:
    """Find the other cells in an unmatched node's partition that may contain a match.

    Applies prefix filtering to the ``shingles`` of all partition members: if a match can lack at
    most k of the node's shingles, it must contain at least one of the k + 1 rarest.
    """
    postings = members.select(
        "node", "home", "cell", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("home", "shingle")
        .agg(count("*").alias("holders"), collect_set("cell").alias("found_in"))
        .filter(col("holders") > 1)
    )
    min_sizes = members.groupBy("home").agg(F.min("n_shingles").alias("smallest"))
    size = col("n_shingles")
    percent = similarity.percent
    combined_size = size + col("smallest")
    min_overlap = greatest(
        size * percent / 100, combined_size * percent / (100 + percent)
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return (
        strays.join(min_sizes, "home")
        .join(postings.select("node", "shingle"), "node")
        .join(shared_shingles.drop("found_in"), ["home", "shingle"])
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= min_overlap)
        .join(shared_shingles.drop("holders"), ["home", "shingle"])
        .withColumn("cell", explode(array_remove("found_in", col("cell"))))
        .select(_VISIT)
        .distinct()
    )


def _find_duplicate_links(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: MinHashSettings,
    block_nodes: int,
    store: Materialiser,
) -> DataFrame:
    """Return enough verified links to connect all similar nodes."""
    postings = store(_build_prefix_postings(nodes, similarity, store))
    assignments = _assign_home_partitions(
        nodes, postings, similarity, block_nodes, store
    )
    followers = assignments.filter(col("node") != col("home"))
    candidates = store(
        _find_cross_partition_candidates(assignments, similarity, block_nodes, store)
        .union(followers.withColumn("node", col("home")).select(_VISIT))
        .groupBy("node", "home", "cell")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    groups = store(_meetings(candidates, assignments, block_nodes, store))
    nodes_to_verify = assignments.select("node", "cells").join(groups, "node", "semi")
    doc_keys = store(
        nodes_to_verify.join(nodes.select("node", "doc_id", "fingerprint"), "node")
    )
    texts = join_documents(docs.select("doc_id", sanitized_text()), doc_keys, "inner")
    texts = store(texts.select("node", "cells", "text"))
    links = store(_confirmed_links(groups, texts, similarity))

    is_multi_cell = col("cells") > 1
    home_links = links.toDF("node", "home")
    unmatched = store(
        followers.filter(is_multi_cell).join(home_links, home_links.columns, "anti")
    )
    if unmatched.isEmpty():
        return links
    members = assignments.join(
        unmatched.select("home").distinct(), "home", "semi"
    ).select(_VISIT)
    member_texts = (
        texts.filter(is_multi_cell).dropDuplicates(["node"]).join(members, "node")
    )
    retry_candidates = store(
        _find_candidate_cells(
            unmatched, store(_extract_shingles(member_texts, similarity)), similarity
        )
    )
    if retry_candidates.isEmpty():
        return links
    groups = _meetings(retry_candidates, assignments, block_nodes, store)
    return links.union(
        _confirmed_links(groups, texts.filter(is_multi_cell), similarity)
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSettings = MinHashSettings(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Group documents that are near-duplicates, either directly or transitively.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. Returns one row
    per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group),
    ``kept`` (true for the row with that id) and ``fingerprint``. ``block_nodes`` controls the size
    of each unit of work and does not affect the result.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no
    words never match. Duplicate rows each get a result, but only one row per group is kept, and
    null ids sort last. Empty input returns no rows. Each text must fit in one task's memory.
    """
    with temporary_tables(docs.sparkSession) as store:
        rows = _assign_nodes(store(_compute_signatures(docs, similarity)), store)
        nodes = rows.filter((col("node") == col("row")) & (col("n_shingles") > 0))
        components = connected_components(
            _find_duplicate_links(docs, nodes, similarity, block_nodes, store)
        )
        sort_key = struct(
            isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint", "row"
        )
        group = coalesce("component", "node").alias("group")
        labelled = rows.join(store(components), "node", "left")
        grouped = store(labelled.select(group, "n_shingles", sort_key.alias("own")))
        canonical_rows = store(
            grouped.groupBy("group").agg(F.min("own").alias("first"))
        )
        return scratch_table(
            grouped.join(canonical_rows, "group").select(
                "own.doc_id",
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                (col("own.row") == col("first.row")).alias("kept"),
                "own.fingerprint",
            )
        )
