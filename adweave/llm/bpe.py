"""Byte-level BPE encoding and decoding of documents using a tokenization automaton."""

import json
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from adweave.llm.batches import (
    binary_array,
    limit_batch_bytes,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    flatten_strings,
    sum_runs,
    split_by_weight,
)
from adweave.llm.documents import sanitized_text
from adweave.llm.token_automaton import NO_TOKEN, TokenAutomaton
from adweave.llm.word_splitter import WordSplitter

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each distinct word is encoded once per batch, so batches are larger here than elsewhere.
ENCODE_BYTES = 4 << 20
DECODE_BATCH_TOKENS = 1 << 18


class IdFormat(NamedTuple):
    """Storage format for token ids: a SQL type and a column builder taking flat ids and offsets."""

    sql_type: str
    column: Callable[[np.ndarray, np.ndarray], pa.Array]


def _to_little_endian(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype("<u4"), 4 * offsets.astype(np.int64)).cast(
        pa.binary()
    )


LIST_ID_FORMAT = IdFormat("array<int>", list_array)
# Little-endian uint32, the layout that training jobs memory-map.
BINARY_ID_FORMAT = IdFormat("binary", _to_little_endian)


def _build_char_to_byte_map() -> dict[int, int]:
    """Map the code points from U+0100 in tokenizer files to the unprintable bytes they encode."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + index: byte for index, byte in enumerate(unprintable)}


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, which leaves texts as they are, is supported."
        )


class Codec:
    """A compiled tokenizer. Its size depends only on the vocabulary, so it can ship to every task.

    ``added_tokens``, such as an end-of-text marker, are matched wherever they occur in a text.
    ``labels`` maps each token id to its bytes.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[bytes, int] | None = None,
        splitter: WordSplitter | None = None,
    ):
        added_tokens = added_tokens or {}
        self._automaton = TokenAutomaton(vocabulary, merges)
        self._splitter = splitter or WordSplitter(added_tokens)
        self._added_labels = pa.array(list(added_tokens), pa.large_binary())
        self._added_ids = list(added_tokens.values())
        id_to_token = {
            token_id: token
            for token, token_id in [*vocabulary.items(), *added_tokens.items()]
        }
        self.labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        words, text_offsets = self._splitter.split(texts)
        words = words.dictionary_encode()
        data, word_offsets = flatten_strings(words.dictionary)
        path = self._automaton.paths(data, word_offsets)
        added_indices = (
            pc.index_in(words.dictionary, self._added_labels).fill_null(-1).to_numpy()
        )
        for word_index in np.flatnonzero(added_indices >= 0):
            path[word_offsets[word_index] : word_offsets[word_index + 1]] = NO_TOKEN
            path[word_offsets[word_index]] = self._added_ids[added_indices[word_index]]
        is_token = path != NO_TOKEN
        ids_by_word = list_array(
            path[is_token].astype(np.int32),
            lengths_to_offsets(sum_runs(is_token, word_offsets)),
        )
        ordered_ids = ids_by_word.take(words.indices)
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[text_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to text. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self.labels))
        indices = pa.array(np.where(in_vocab, ids, 0).astype(np.int32), mask=~in_vocab)
        data, token_offsets = flatten_strings(self.labels.take(indices))
        text_offsets = token_offsets[offsets].tolist()
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the path of ``default_name`` in ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name))


def parse_tokenizer_spec(
    spec: dict, word_end: bytes = b""
) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[bytes, int]]:
    """Return a tokenizer spec's vocabulary, merges and added tokens, with tokens as bytes.

    If the spec defines an end-of-word suffix, it is replaced with ``word_end``.
    """
    model = spec["model"]
    char_to_byte = _build_char_to_byte_map()

    def to_bytes(token: str) -> bytes:
        stem = token.removesuffix(model.get("end_of_word_suffix") or "")
        return stem.translate(char_to_byte).encode("latin-1") + word_end * (
            stem != token
        )

    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return (
        {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        },
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        {token.encode(): token_id for token, token_id in added_tokens.items()},
    )


@lru_cache(maxsize=2)
def _compile_codec(tokenizer_json: str, special_tokens: bool) -> Codec:
    spec = json.loads(tokenizer_json)
    _check_supported(spec)
    vocabulary, merges, added_tokens = parse_tokenizer_spec(spec)
    return Codec(vocabulary, merges, added_tokens if special_tokens else None)


def load_codec(path: str | None = None, special_tokens: bool = True) -> Codec:
    """Load and compile a ``tokenizers`` JSON file, by default the one in ``TOKENIZER_DIR``.

    The file's truncation and padding settings are ignored. If ``special_tokens`` is False,
    special token strings in the input are encoded as plain text.
    """
    return _compile_codec(
        resolve_tokenizer_path(path, DEFAULT_TOKENIZER).read_text("utf-8"),
        special_tokens,
    )


def encode_documents(
    docs: DataFrame,
    codec: Codec,
    id_format: IdFormat = LIST_ID_FORMAT,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` without a shuffle, returning ``doc_id`` and token ``ids``.

    ``decode_again`` adds a ``decoded`` column for verifying that the round trip is lossless.

    Null or empty text produces no tokens. Null and duplicate document ids pass through, and empty
    input returns an empty result. Runtime is linear in text length, even for a single long word.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, budget=ENCODE_BYTES):
            ids, offsets = codec.encode(batch["text"])
            columns = {"doc_id": batch["doc_id"], "ids": id_format.column(ids, offsets)}
            if decode_again:
                columns["decoded"] = pa.array(codec.decode(ids, offsets), pa.string())
            yield pa.record_batch(columns)

    schema = (
        f"doc_id bigint, ids {id_format.sql_type}" + ", decoded string" * decode_again
    )
    return docs.select(docs["doc_id"].cast("bigint"), sanitized_text()).mapInArrow(
        encode, schema
    )


def decoded(ids: Column, codec: Codec) -> Column:
    """Decode a column of token id arrays to text, skipping nulls and out-of-vocabulary ids."""

    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = (
            id_lists[start:end]
            for start, end in split_by_weight(lengths, DECODE_BATCH_TOKENS)
        )
        texts = (
            text for chunk in chunks for text in codec.decode(*flatten_lists(chunk))
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    return arrow_udf(decode, "string")(ids)
