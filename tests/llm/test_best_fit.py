import math
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adweave.llm import best_fit, queries
from adweave.llm.best_fit import SearchSettings
from adweave.llm.grouping_genetics import Island
from adweave.runtime import small_frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows, run_sql


def validate_and_count_sequences(packed_df, window: int) -> int:
    """Assert that every sequence is contiguous and fits the window; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= window - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def best_fit_decreasing(lengths, window: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        if candidates := [space for space in free_space if space >= length]:
            free_space[free_space.index(min(candidates))] -= length
        else:
            free_space.append(window - length)
    return len(free_space)


def optimal_bin_count(
    lengths: list[int], window: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = (
        (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        for n, load in enumerate((*bin_loads, 0))
    )
    return min(
        optimal_bin_count(rest, window, loads)
        for loads in candidates
        if max(loads) <= window
    )


def reference_chunks(docs, tokenizer, window: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        slices = (
            (start, ids[start : start + window]) for start in range(0, len(ids), window)
        )
        chunks += [
            (doc_id, start // window, start, len(chunk_ids), chunk_ids)
            for start, chunk_ids in slices
        ]
    return chunks


def make_adversarial_lengths(count: int) -> list[int]:
    """Return lengths from 20% to 50% of a 200-token window, where best-fit decreasing does worst."""
    return np.random.default_rng(0).integers(40, 100, count).tolist()


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_small_inputs_reach_brute_force_optimum(lengths):
    island = Island(lengths, 20, [0])
    best, *_ = island.evolve([island.founder(n / 4) for n in range(8)], 8, 60)
    assert best.bins == optimal_bin_count(lengths, 20) and best.fills.max() <= 20


def test_crossover_packs_each_item_once_and_inherits_a_donor_bin():
    island = Island([3, 7] * 30, 10, [0])
    host = island.packing(np.arange(60))
    donor = island.packing(np.arange(60) // 2)
    for _ in range(20):
        child = island.child(host, donor)
        assert (
            child.fills.sum() == 300
            and child.fills.max() == 10
            and child.bins < host.bins
        )
        assert (child.bin_of[::2] == child.bin_of[1::2]).any()


def test_best_packing_migrates_to_next_island(spark):
    lengths = make_adversarial_lengths(200)
    cell_df = small_frame(spark, [(0, lengths)], "cell bigint, lengths array<bigint>")
    evolved_df = best_fit.evolve_islands(
        cell_df, 200, SearchSettings(islands=3, population=1, epochs=1)
    )
    populations = [set(), set(), set()]
    for island, bin_assignments in rows(
        evolved_df.dropna(subset="bin_of"), "island", "bin_of"
    ):
        populations[island].add(tuple(bin_assignments))
    assert [len(populations[n] & populations[n - 1]) for n in range(3)] == [1, 1, 1]
    assert len(set.union(*populations)) == 3


def test_genetic_search_beats_best_fit_decreasing(spark):
    lengths = make_adversarial_lengths(600)
    packed_df = best_fit.pack_pieces(
        small_frame(spark, zip(lengths), "length int"), 200
    )
    assert validate_and_count_sequences(packed_df, 200) <= 0.97 * best_fit_decreasing(
        lengths, 200
    )


def test_partitioning_into_cells_keeps_packing_near_optimal(spark, many_partitions):
    lengths = np.random.default_rng(0).integers(1, 17, 8_000).tolist() + [5] * 4_000
    chunks_df = small_frame(spark, zip(lengths), "length int").repartition(5)
    packed_df = best_fit.pack_pieces(
        chunks_df, 32, SearchSettings(cell_pieces=128, islands=2, epochs=2)
    )
    assert rows(packed_df, "length") == sorted(zip(lengths))
    assert (
        validate_and_count_sequences(packed_df, 32) <= math.ceil(sum(lengths) / 32) + 3
    )


def test_chunks_and_packs_edge_case_rows_without_loss(
    spark, word_encoder, word_tokenizer, monkeypatch
):
    # Lower the byte limit so that each of the longest edge-case texts spans many batches.
    monkeypatch.setattr(best_fit, "ENCODE_BYTES", 2_000)
    rng = random.Random(0)
    docs = [
        (n, generate_text(rng, rng.randrange(150), "de")) for n in range(80)
    ] + make_edge_case_rows()
    docs += [(90, "a " * 255), (91, "a " * 256)]
    chunks_df = best_fit.chunk_documents(documents(spark, docs), word_encoder, 256, 0)
    packed_df = best_fit.pack_pieces(chunks_df, 256)
    expected = reference_chunks(docs, word_tokenizer, 256)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(packed_df, 256) <= best_fit_decreasing(
        [row[3] for row in expected], 256
    )


def test_invalid_lengths_get_null_offsets_and_extra_columns_pass_through(spark):
    lengths_df = small_frame(spark, zip([None, 0, 4, 9, 10]), "given int")
    chunks_df = with_conflicting_columns(lengths_df).withColumn(
        "length", lengths_df["given"]
    )
    packed_df = best_fit.pack_pieces(
        chunks_df.withColumn("number", lengths_df["given"]), 9
    )
    assert rows(packed_df, "number", "offset", "row") == [
        (length, 0 if length in (4, 9) else None, "extra")
        for length in (None, 0, 4, 9, 10)
    ]


def test_empty_input_produces_no_chunks(spark, word_encoder):
    chunks_df = best_fit.chunk_documents(documents(spark, []), word_encoder, 8, 0)
    assert best_fit.pack_pieces(chunks_df, 8).isEmpty()


def test_job_packs_sample_data_into_fewest_sequences(spark, samples, word_tokenizer):
    data_dir = str(samples / "sf0.01")
    _, docs = run_sql(data_dir, "SELECT doc_id, text FROM documents")
    chunks = reference_chunks(docs, word_tokenizer, 2048)
    plan_df = queries.best_fit_plan(spark, data_dir)
    expected = [(*chunk, zlib.crc32(np.array(ids, "<u4"))) for *chunk, ids in chunks]
    assert_rows(plan_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(plan_df, 2048) == math.ceil(
        sum(chunk[3] for chunk in chunks) / 2048
    )
