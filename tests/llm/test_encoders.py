"""Test the end-of-word and SentencePiece encoders against their reference libraries."""

import pickle
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from adweave.llm import bpe, encoders

# Synthetic edge cases for splitting, Unicode composition, lowercasing and special tokens.
TEXT_FRAGMENTS = [
    *"aZ 1'\n\t.\x00\x1c\x85\xa0 ▁İΣé²٣日😀",
    *["  ", "'s", "'LL", "'re", "é", "̸", "</w>", "<s>", "<0x41>", "the", "ΟΔΟΣ"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def encode_texts(encoder: encoders.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
@example(texts=["", " ", "x" * 5_000, "It's 1984!'s"])
def test_word_encoder_matches_tokenizers_library(word_encoder, word_tokenizer, texts):
    expected = word_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_texts(word_encoder, texts) == [encoding.ids for encoding in expected]


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
@example(texts=["", " ", "a ", " a", "a  b c", " " * 40])
def test_per_word_encoding_matches_sentencepiece_on_full_text(
    piece_encoder, piece_model, texts
):
    texts = [text.replace("▁", "_") for text in texts]
    assert encode_texts(piece_encoder, texts) == piece_model.encode(texts)


def test_encoders_are_picklable(word_encoder, piece_encoder):
    for encoder in (word_encoder, piece_encoder):
        unpickled = pickle.loads(pickle.dumps(encoder))
        assert encode_texts(unpickled, ["Été 12"]) == encode_texts(encoder, ["Été 12"])


def test_word_encoder_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        encoders.load_word_encoder(
            bpe.resolve_tokenizer_path(None, bpe.DEFAULT_TOKENIZER)
        )
