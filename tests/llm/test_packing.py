import random
from collections import Counter, defaultdict

import pytest

from adweave.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import rows


def test_every_placement_minimises_the_sum_of_squares():
    rng, packer, bin_loads = random.Random(0), SumOfSquaresPacker(12), []

    def compute_placement_cost(bin_id: int, length: int) -> int:
        new_loads = [
            load + length * (i == bin_id) for i, load in enumerate([*bin_loads, 0])
        ]
        return sum(
            count**2 for load, count in Counter(new_loads).items() if 0 < load < 12
        )

    for length in rng.choices(range(1, 13), k=300):
        feasible_bins = [
            i for i, load in enumerate([*bin_loads, 0]) if load + length <= 12
        ]
        bin_id, offset = packer.place(length)
        assert compute_placement_cost(bin_id, length) == min(
            compute_placement_cost(i, length) for i in feasible_bins
        )
        bin_loads += [0] * (bin_id == len(bin_loads))
        assert bin_id in feasible_bins and offset == bin_loads[bin_id]
        bin_loads[bin_id] += length


def test_packs_every_token_once_with_low_padding(spark, codec, tokenizer):
    rng = random.Random(0)
    input_rows = [
        (n, generate_text(rng, rng.randrange(1, 90))) for n in range(1_500)
    ] + make_edge_case_rows()
    chunks = rows(
        pack_documents(documents(spark, input_rows), codec, window=128, end_id=0)
    )

    expected, sequences = Counter(), defaultdict(list)
    for doc_id, text, *_ in input_rows:
        ids = (*tokenizer.encode(text or "").ids, 0)
        for start in range(0, len(ids), 128):
            expected[doc_id, start, ids[start : start + 128], len(ids)] += 1
    assert Counter((c[0], c[1], tuple(c[3]), c[4]) for c in chunks) == expected
    for _, _, length, ids, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-1]
    ):
        assert (
            offset == len(sequences[sequence_id]) and length == len(ids) <= 128 - offset
        )
        sequences[sequence_id] += ids
    assert sum(map(len, sequences.values())) > 0.98 * 128 * len(sequences)


def test_packing_is_independent_of_row_order(spark, codec):
    input_rows = [(n, "word " * (n % 5)) for n in range(40)]
    forward_df, reversed_df = (
        documents(spark, input_rows[::step], partitions=1) for step in (1, -1)
    )
    assert rows(pack_documents(forward_df, codec, 8, 0)) == rows(
        pack_documents(reversed_df, codec, 8, 0)
    )


@pytest.mark.parametrize("words, padding", [(2, 5), (3, 0), (5, 2), (7, 0)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, codec, tokenizer, words, padding
):
    chunks_df = pack_documents(
        documents(spark, [(1, " the" * words)]), codec, window=8, end_id=0
    )
    expected_ids = tokenizer.encode(" the").ids * words + [0] + [9] * padding
    assert rows(
        build_padded_sequences(chunks_df, window=8, pad_id=9), "ids", "offsets"
    ) == [(expected_ids, [0])]


def test_handles_empty_input(spark, codec):
    assert rows(pack_documents(documents(spark, []), codec, 8, 0)) == []
