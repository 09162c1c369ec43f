from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adweave.llm.batches import Words, limit_batch_bytes, rebatch_by_key
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", "\x00", "a", "A", "É", "abcdefgh", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_words_match_reference_and_shingles_hash_one_to_one(texts, width):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [words_of(text, lower=True) for text in texts]
    strings = [word.decode() for word in words.strings().to_pylist()]
    assert [strings[start:end] for start, end in pairwise(words.offsets)] == expected

    shingles = [
        tuple(doc_words[start : start + width])
        for doc_words in filter(None, expected)
        for start in range(max(len(doc_words) - width + 1, 1))
    ]
    hashes = words.shingles(width)[0].tolist()
    assert (
        len({*shingles}) == len({*hashes}) == len({*zip(shingles, hashes, strict=True)})
    )


def test_limit_batch_bytes_splits_without_dropping_rows():
    texts = ["aaaa", None, "bbbb", "c" * 50, "", "d"]
    batches = limit_batch_bytes([pa.record_batch({"text": texts})], budget=8)
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_rebatch_by_key_merges_groups_that_span_batches():
    keys = np.array([1, 1, 2, 2, 2, 2, 2, 3, 4, 4])
    batches = pa.table({"key": keys}).to_batches(3)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_key(batches, "key")
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1, 1], [2] * 5, [3], [4, 4]]
