import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adweave.llm import alignment, bpe, queries, shared_cuts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, run_sql


@pytest.fixture(scope="module")
def aligner(piece_encoder) -> alignment.Aligner:
    return alignment.Aligner(bpe.load_codec(special_tokens=False), piece_encoder)


@pytest.fixture(scope="module")
def plain_groups(tokenizer, piece_model):
    """Return a reference aligner that produces (start, end, A ids, B ids) groups.

    It encodes with the tokenizer libraries and intersects their sets of token boundaries.
    """
    tokenizer = Tokenizer.from_str(tokenizer.to_str())
    tokenizer.encode_special_tokens = True

    def token_to_bytes(token: int) -> bytes:
        piece = piece_model.id_to_piece(token)
        is_byte = piece_model.is_byte(token)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align_text(text: str | None) -> list[tuple]:
        b = piece_model.encode(text or "")
        if not text or b"".join(map(token_to_bytes, b)) != f" {text}".encode():
            return []
        a = tokenizer.encode(f" {text}", add_special_tokens=False)
        a_index = {
            end: n for n, end in enumerate(accumulate(map(len, a.tokens), initial=0))
        }
        b_index = {
            end: n
            for n, end in enumerate(
                accumulate(map(len, map(token_to_bytes, b)), initial=0)
            )
        }
        spans, a = pairwise(sorted(a_index.keys() & b_index.keys())), a.ids
        return [
            (i, j, a[a_index[i] : a_index[j]], b[b_index[i] : b_index[j]])
            for i, j in spans
        ]

    return align_text


def reference_scores(docs: list[tuple], align_text) -> list[tuple]:
    groups_by_doc = [align_text(text) for _, text, *_ in docs]
    links_by_doc = []
    for groups in groups_by_doc:
        links_by_doc.append(Counter())
        for *_, a_ids, b_ids in groups:
            b_counts = Counter(b_ids)
            for a, a_count in Counter(a_ids).items():
                links_by_doc[-1].update(
                    {(a, b): a_count * b_counts[b] for b in b_counts}
                )
    doc_freq = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freq = Counter()
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    return [
        (
            doc[0],
            *(sum(len(group[side]) for group in groups) for side in (2, 3)),
            len(groups),
            links.total(),
            sum(
                count
                for pair, count in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(count * doc_freq[pair] for pair, count in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group[2:])
                for group in groups
            ),
        )
        for doc, groups, links in zip(docs, groups_by_doc, links_by_doc)
    ]


@settings(deadline=None)
@given(
    st.sets(st.integers(1, 300)),
    st.sets(st.integers(1, 300)),
    st.lists(st.integers(0, 300)),
    st.sampled_from([1, 5, 2048]),
)
def test_find_shared_cuts_matches_set_intersection(a, b, text_ends, probe_batch_size):
    text_offsets = sorted([0, *text_ends, 301])
    a, b = (np.array(sorted({*token_ends, *text_offsets})) for token_ends in (a, b))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shared_cuts, "_PROBES_AT_ONCE", probe_batch_size)
        cuts = shared_cuts.find_shared_cuts(
            a, b, a.searchsorted(text_offsets), b.searchsorted(text_offsets)
        )
    assert a[cuts[0]].tolist() == b[cuts[1]].tolist() == np.intersect1d(a, b).tolist()


def test_counts_billions_of_links_without_materializing_them():
    a_ends = np.r_[0:400_001:2]
    b_ends = np.r_[0, 1:400_000:2, 400_000]
    cuts = shared_cuts.find_shared_cuts(
        a_ends, b_ends, np.r_[0, 200_000], np.r_[0, 200_001]
    )
    a_ids = np.arange(200_000) % 2
    b_ids = np.full(200_001, 7)
    result = shared_cuts.Alignment(a_ids, b_ids, *cuts, a_ends[cuts[0]], np.r_[0, 1])
    pairs, link_counts, _ = result.links()
    assert pairs.tolist() == [7, (1 << shared_cuts.ID_BITS) + 7]
    assert link_counts.tolist() == [100_000 * 200_001] * 2


@pytest.mark.parametrize("carried_pairs", [0, 300, alignment.CARRIED_PAIRS])
def test_scores_match_reference(
    spark, aligner, plain_groups, monkeypatch, carried_pairs
):
    # Lower the byte limit so that each of the longest edge-case texts spans many batches.
    monkeypatch.setattr(alignment, "ENCODE_BYTES", 2_000)
    rng = random.Random(0)
    texts = [generate_text(rng, 60, lang) for lang in ("en", "de", "fi") * 8]
    texts += [
        "a <|endoftext|> <s> b",
        "lost ▁ mark",
        "  two  blanks ",
        "=" * 3_001,
        "ab" * 900,
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = documents(spark, input_rows)
    pair_counts = alignment.count_linked_pairs(docs_df, aligner)
    result_df = alignment.align_documents(
        docs_df, aligner, pair_counts, alignment.AS_TEXT, carried_pairs
    )
    assert_rows(result_df, reference_scores(input_rows, plain_groups))


def test_groups_include_byte_ranges_and_unseen_pairs_score_zero(
    spark, aligner, plain_groups
):
    input_rows = [(1, "Straße 日本語 tokenization"), (2, None), (3, "▁"), (4, "ok")]
    empty_counts = alignment.count_linked_pairs(documents(spark, []), aligner)
    result_df = alignment.align_documents(
        documents(spark, input_rows, 1), aligner, empty_counts
    )
    for (_, text), (*_, count_sum, groups) in zip(
        input_rows, sorted(result_df.collect())
    ):
        assert list(map(tuple, groups)) == plain_groups(text) and count_sum == 0
    assert alignment.align_documents(
        documents(spark, []), aligner, empty_counts
    ).isEmpty()


def test_job_matches_reference_digests_on_sample_data(spark, samples, plain_groups):
    data_dir = str(samples / "sf0.001")
    scores = reference_scores(
        run_sql(data_dir, "SELECT doc_id, text FROM documents")[1], plain_groups
    )
    expected = [
        (*row, text and hashlib.sha256(text.encode()).hexdigest())
        for *row, text in scores
    ]
    assert_rows(queries.token_alignment(spark, data_dir), expected)
