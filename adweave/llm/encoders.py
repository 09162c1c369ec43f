"""Encoders for BPE tokenizers with an end-of-word suffix and for SentencePiece models.

Both split a batch of texts at boundaries no token can cross and encode each distinct part once.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import normalizers

from adweave.llm.batches import (
    Words,
    binary_array,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    flatten_strings,
)
from adweave.llm.bpe import Codec, parse_tokenizer_spec, resolve_tokenizer_path
from adweave.llm.word_splitter import NUMBER, SPACE, WordSplitter, split_contractions

DEFAULT_WORD_TOKENIZER = "word_bpe_49k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

EncodedBatch = tuple[np.ndarray, np.ndarray]

# The only pre-tokenization pattern supported for end-of-word BPE.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Safe as sentinels: 0xFF never occurs in UTF-8, and 0x80 never starts a character.
_WORD_END, _STAND_IN = b"\xff", b"\x80"
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the concatenated token ids of all texts and each text's offset into them."""


def _encode_deduplicated(
    parts: pa.Array, offsets: np.ndarray, encode: Callable[[pa.Array], EncodedBatch]
) -> EncodedBatch:
    """Encode each distinct value in ``parts`` once, then group the ids by the text ``offsets``."""
    parts = parts.dictionary_encode()
    ids, part_offsets = encode(parts.dictionary.cast(pa.large_string()))
    ordered_ids = list_array(ids, part_offsets).take(parts.indices)
    return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[offsets]


class _WordEndPreTokenizer(WordSplitter):
    """Normalizes texts, splits them by ``_WORD_PATTERN`` and appends ``_WORD_END`` to each word.

    ``literals`` are case-sensitive, so they are replaced with placeholders before lowercasing.
    """

    def __init__(self, literals: Sequence[str]):
        super().__init__()
        self.stand_ins = {
            text: _STAND_IN * index for index, text in enumerate(literals, 1)
        }
        self._literals = "|".join(
            map(re.escape, sorted(literals, key=len, reverse=True))
        )
        self._normaliser = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        # Characters below the first combining mark never compose, so most words skip the normalizer.
        chars = map(chr, range(0x80, ord("\N{COMBINING GRAVE ACCENT}")))
        stable_chars = "".join(
            char for char in chars if self._normaliser.normalize_str(char) == char
        )
        self._may_change = rf"[^\x00-\x7f{stable_chars}]"

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = flatten_strings(self._normalised(texts))
        byte_classes = self._byte_classes(data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]
        is_start[:-1] |= (byte_classes == NUMBER) & (data >> 6 != 0b10)
        split_contractions(is_start, is_text_boundary, data)

        offsets = np.flatnonzero(is_start)
        is_word = byte_classes[offsets[:-1]] != SPACE
        lengths = np.diff(offsets)[is_word]
        suffixed_data = np.insert(
            data[byte_classes != SPACE], np.cumsum(lengths), ord(_WORD_END)
        )
        words = binary_array(suffixed_data, lengths_to_offsets(lengths + 1))
        return words, offsets[:-1][is_word].searchsorted(text_offsets)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        def normalize(text: str) -> bytes:
            return self._normaliser.normalize_str(text).encode()

        def normalize_with_literals(text: str) -> bytes:
            parts = re.split(f"({self._literals})", text)
            return b" ".join(
                self.stand_ins.get(part) or normalize(part) for part in parts
            )

        slow_paths = [(pc.match_substring_regex(texts, self._may_change), normalize)]
        if self._literals:
            slow_paths.append(
                (
                    pc.match_substring_regex(texts, self._literals),
                    normalize_with_literals,
                )
            )
        normalized = pc.ascii_lower(texts).cast(pa.large_binary())
        for mask, normalize_fn in slow_paths:
            replacements = pa.array(
                map(normalize_fn, texts.filter(mask).to_pylist()), pa.large_binary()
            )
            normalized = pc.replace_with_mask(normalized, mask, replacements)
        return normalized


class WordEndEncoder:
    """A BPE encoder with NFC, lowercasing, whitespace removal and an end-of-word suffix."""

    def __init__(self, spec: dict):
        self._check_supported(spec)
        vocabulary, merges, added_tokens = parse_tokenizer_spec(spec, _WORD_END)
        # The suffix is a separate byte, so the first merges attach it to each word's last byte.
        suffix_merges = [(bytes([byte]), _WORD_END) for byte in range(ord(_WORD_END))]
        splitter = _WordEndPreTokenizer([token.decode() for token in added_tokens])
        placeholder_ids = {
            splitter.stand_ins[token.decode()] + _WORD_END: token_id
            for token, token_id in added_tokens.items()
        }
        self._codec = Codec(
            vocabulary, suffix_merges + merges, placeholder_ids, splitter
        )

    @staticmethod
    def _check_supported(spec: dict) -> None:
        normalizer_steps = (spec["normalizer"] or {}).get("normalizers", [])
        pre_tokenizer_steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [
            (step["type"], step.get("pattern"))
            for step in normalizer_steps + pre_tokenizer_steps
        ]
        if not spec["model"].get("end_of_word_suffix") or steps != [
            ("NFC", None),
            ("Replace", {"Regex": r"\s+"}),
            ("Lowercase", None),
            ("Split", {"Regex": _WORD_PATTERN}),
            ("ByteLevel", None),
        ]:
            raise ValueError(
                "Only lower-casing byte-level BPE with word ends is supported."
            )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        words = Words.of(texts)
        return _encode_deduplicated(words.strings(), words.offsets, self._codec.encode)


class SentencePieceEncoder:
    """An encoder for SentencePiece models that add a prefix space and split at word boundaries.

    ``labels`` maps each token id to its bytes.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if any(_PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in pieces):
            raise ValueError(
                "Models whose pieces span several words are not supported."
            )

        def to_bytes(token_id: int, piece: str) -> bytes:
            if processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace(_PIECE_SPACE, " ").encode()

        self.labels = pa.array(
            map(to_bytes, range(len(pieces)), pieces), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        # Drop single spaces between words, since the model adds them back as a prefix.
        data, text_offsets = flatten_strings(texts)
        is_space = data == ord(" ")
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[text_offsets] = False
        is_separator = is_space & is_interior[:-1] & is_interior[1:]
        is_separator[1:-1] &= ~is_space[:-2] & ~is_space[2:]
        starts = np.flatnonzero(~is_interior | np.append(False, is_separator))
        words = binary_array(
            data[~is_separator], starts - lengths_to_offsets(is_separator)[starts]
        )
        return _encode_deduplicated(
            words, starts.searchsorted(text_offsets), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> EncodedBatch:
        id_lists = self._processor.encode(words.to_pylist(), num_threads=1)
        return flatten_lists(pa.array(id_lists, pa.list_(pa.int32())))


@lru_cache(maxsize=1)
def _compile_word_encoder(tokenizer_json: str) -> WordEndEncoder:
    return WordEndEncoder(json.loads(tokenizer_json))


def load_word_encoder(path: str | None = None) -> WordEndEncoder:
    """Compile an end-of-word BPE ``tokenizers`` file, by default the one in ``TOKENIZER_DIR``."""
    return _compile_word_encoder(
        resolve_tokenizer_path(path, DEFAULT_WORD_TOKENIZER).read_text("utf-8")
    )


def load_piece_encoder(path: str | None = None) -> SentencePieceEncoder:
    """Load a SentencePiece model, by default the one in ``TOKENIZER_DIR``."""
    return SentencePieceEncoder(
        resolve_tokenizer_path(path, DEFAULT_PIECE_MODEL).read_bytes()
    )
