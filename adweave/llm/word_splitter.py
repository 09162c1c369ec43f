r"""Vectorized pre-tokenization for byte-level BPE, applied to a whole batch of texts at once.

The output is equivalent to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on the nearby characters, so all word boundaries
can be found by comparing shifted arrays of character classes.
"""

import re
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from adweave.llm.batches import binary_array, flatten_strings

OTHER, LETTER, NUMBER, SPACE = range(4)
_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def _build_character_classes() -> np.ndarray:
    """Build a code point to class lookup table, using the tokenizers library's Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.r_[:0xD800, 0xE000 : len(classes)].astype("<u4")
    for char_class, pattern in _CLASS_PATTERNS.items():
        class_filter = Replace(Regex(f"[^{pattern}]+"), "")
        for chunk in np.array_split(code_points, 256):
            matched = class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
            classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return classes


class WordSplitter:
    """Splits texts into words, treating every occurrence of ``literals`` as a separate word."""

    def __init__(self, literals: Iterable[bytes] = ()):
        longest_first = sorted(literals, key=len, reverse=True)
        self._literal = longest_first and re.compile(
            b"|".join(map(re.escape, longest_first))
        )
        self._classes = _build_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of all words, and each text's offset into that array."""
        data, text_offsets = flatten_strings(texts)
        literal_spans = self._literal_spans(data, text_offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(literal_spans, np.int64)] = (
            True
        )

        classes = self._byte_classes(data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_spaces(is_start, is_boundary, data, classes == SPACE)
        split_contractions(is_start, is_boundary, data)
        for start, end in literal_spans:
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)
        return binary_array(data, word_offsets), word_offsets.searchsorted(text_offsets)

    def _literal_spans(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._literal or not self._literal.search(data.data):
            return []
        return [
            match.span()
            for start, end in zip(text_offsets[:-1], text_offsets[1:])
            for match in self._literal.finditer(data.data, start, end)
        ]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        table = self._classes[:256].tobytes()
        classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
        lead_positions = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_positions[
                (widths == width) & (lead_positions + width <= len(data))
            ]
            code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            classes[starts[:, None] + np.arange(width)] = self._classes.take(
                code_points, mode="clip"
            )[:, None]
        return classes


def _split_trailing_spaces(
    is_start: np.ndarray,
    is_boundary: np.ndarray,
    data: np.ndarray,
    is_space: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; an ASCII space prefixes that word."""
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_start[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    is_start[:-2] |= is_last_space & (data[:-1] < 0x80)
    multibyte_positions = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    for _ in range(3):
        multibyte_positions -= (data[multibyte_positions] < 0xC0) & (
            multibyte_positions > 0
        )
    is_start[multibyte_positions] = True


def split_contractions(
    is_start: np.ndarray, is_boundary: np.ndarray, data: np.ndarray
) -> None:
    """Mark each English contraction that begins at a word start as a separate word, in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        positions = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[data[positions + offset] == byte]
        is_start[positions + 1] = False
        is_start[positions + len(contraction)] = True
