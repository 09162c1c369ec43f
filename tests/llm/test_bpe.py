import json
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from adweave.llm import bpe
from adweave.llm.token_automaton import NO_TOKEN, TokenAutomaton
from adweave.runtime import small_frame
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, get_executed_plan, rows

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *" \n\t'sldS1!=é日😀\x00\x1c\x85 　",
    "  ",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
]


def encode_texts(codec, texts) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def random_merges(rng) -> tuple[dict, list]:
    vocabulary = dict(BYTE_VOCABULARY)
    merges = []
    tokens = [b"a", b"b"]
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in vocabulary and len(left + right) <= 6:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
            tokens.append(left + right)
    return vocabulary, merges


def reference_bpe_merge(word: bytes, merges: list) -> list[bytes]:
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(p), pos) for pos, p in enumerate(pairwise(parts)) if p in merges
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_automaton_matches_reference_bpe(seed):
    vocabulary, merges = random_merges(random.Random(seed))
    automaton = TokenAutomaton(vocabulary, merges)
    words = [bytes(letters) for letters in product(b"ab", repeat=8)]
    path = automaton.paths(
        np.frombuffer(b"".join(words), np.uint8), np.arange(len(words) + 1) * 8
    )
    expected = [
        vocabulary[part] for word in words for part in reference_bpe_merge(word, merges)
    ]
    assert path[path != NO_TOKEN].tolist() == expected

    tokens = [token for token, token_id in vocabulary.items() if token_id in expected]
    for left, right in product(tokens, repeat=2):
        is_valid_pair = reference_bpe_merge(left + right, merges) == [left, right]
        assert automaton.has_arc(vocabulary[left], vocabulary[right]) == is_valid_pair


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
)
def test_encode_matches_tokenizers_library(codec, tokenizer, texts):
    assert encode_texts(codec, texts) == [tokenizer.encode(text).ids for text in texts]


def test_character_classes_match_tokenizers_library_across_unicode_planes(
    codec, tokenizer
):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x32400, 7),
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}" for code_point in code_points
    )
    assert encode_texts(codec, [text]) == [tokenizer.encode(text).ids]


def test_decode_matches_tokenizers_library(codec, tokenizer):
    rng = random.Random(0)
    id_lists = [rng.choices(range(rng.choice([300, 50_400])), k=5) for _ in range(500)]
    actual = codec.decode(np.concatenate(id_lists), np.arange(len(id_lists) + 1) * 5)
    assert actual == tokenizer.decode_batch(id_lists, skip_special_tokens=False)


def test_edge_case_documents_round_trip_without_shuffle(spark, codec, tokenizer):
    result_df = bpe.encode_documents(documents(spark, make_edge_case_rows()), codec)
    result_df = result_df.withColumn("text", bpe.decoded(col("ids"), codec))
    assert (
        get_executed_plan(result_df).count("Exchange") == 1
    )  # Only the test input is shuffled
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    assert_rows(
        result_df,
        [(doc_id, tokenizer.encode(text).ids, text) for doc_id, text in texts],
    )


def test_empty_input_and_invalid_ids_produce_empty_output(spark, codec):
    assert rows(bpe.encode_documents(documents(spark, []), codec)) == []
    ids_df = small_frame(
        spark, [(None,), ([],), ([None, -5, 10**6],)], "ids array<int>"
    )
    assert rows(ids_df.select(bpe.decoded(col("ids"), codec))) == [("",)] * 3


def test_rejects_unsupported_tokenizers(tokenizer, tmp_path):
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton(
            BYTE_VOCABULARY | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )
    spec = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lowering.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_codec(str(tmp_path / "lowering.json"))
