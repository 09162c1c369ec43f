"""Licence detection by matching digests of normalised text.

Text is normalised to remove differences that do not affect a licence's meaning, broadly following
the SPDX matching guidelines. Its digest is then joined to the digests of known licences.
Only complete texts match: either a whole document or a span of consecutive lines, such as a source
file header. A span may start after a copyright notice on the same line. A sentence that only
mentions or negates a licence therefore does not match.
"""

import hashlib
import re
import string
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    max_by,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from adweave.llm.documents import fingerprint, sanitized_text
from adweave.llm.licence_catalogue import (
    LICENCE_CATEGORIES,
    iter_known_texts,
    get_version_prefix_words,
)
from adweave.operators.joins import broadcast_if_small, join_null_safe
from adweave.runtime import scratch_table, small_frame

# Maps variants that are equivalent in licence text to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    b"acknowledgement": b"acknowledgment",
    b"authorisation": b"authorization",
    b"authorised": b"authorized",
    b"favour": b"favor",
    b"fulfil": b"fulfill",
    b"https": b"http",
    b"judgement": b"judgment",
    b"licence": b"license",
    b"licenced": b"licensed",
    b"licences": b"licenses",
    b"merchantibility": b"merchantability",
    b"organisation": b"organization",
    b"owner": b"holder",
    b"owners": b"holders",
    b"programme": b"program",
    b"sublicence": b"sublicense",
    b"whilst": b"while",
    b"wilful": b"willful",
}

_ALL_RIGHTS_RESERVED = b"allrightsreserved"
# Require a symbol, year or placeholder, since a wrapped licence line can also start with "copyright".
_COPYRIGHT_NOTICE = re.compile(
    r"copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4}"
)
_COPYRIGHT_LINE = re.compile(
    rf"\n[^\w\n]*(?:{_COPYRIGHT_NOTICE.pattern}).*?(?=all rights reserved|\n|\Z)"
)
_LIST_NUMBER = re.compile(r"(?<![\w.'’(-])\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?!\S)")
_LAST_WORD = re.compile(r"(?:(v)\.|(\w+))[^\w.,:;]*\Z")
_VERSION_PREFIX_WORDS = get_version_prefix_words()
# Patterns that locate the licensor's name by the words before and after it.
_NAME_PLACEHOLDER_PATTERNS = [
    re.compile(rb"(%b\s)(.{1,120}?)(?=\s%b\s)" % delimiters, re.DOTALL)
    for delimiters in [
        (rb"neither\s+the\s+names?\s+of", rb"nor"),
        (rb"software\s+is\s+provided\s+by", rb"as\s+is"),
        (rb"no\s+event\s+shall", rb"be\s+liable"),
    ]
]
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_CANDIDATE_SPANS_TYPE = pa.list_(
    pa.struct(
        {"first_line": pa.int32(), "last_line": pa.int32(), "digest": pa.binary()}
    )
)
_FINGERPRINT_TYPE = pa.struct(
    {"digest": pa.binary(), "opening": pa.int32(), "size": pa.int64()}
)

# "opening" is the hash bucket of a text's prefix. There are few enough to send to every task.
_PREFIX_BYTES = 16
_PREFIX_BUCKETS = 1 << 16
_LONG_TEXT_BYTES = 128
# Maps each prefix bucket to the (min, max) size of the known texts in it.
SizeRangesByPrefix = dict[int, tuple[int, int]]


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower().replace("&", " and ")


def _strip_list_numbers(text: str) -> str:
    """Remove apparent list numbers anywhere in a line, preserving licence versions."""

    def get_replacement(match: re.Match) -> str:
        prev_word = _LAST_WORD.search(text[max(match.start() - 32, 0) : match.start()])
        is_version = (
            prev_word and prev_word[prev_word.lastindex] in _VERSION_PREFIX_WORDS
        )
        return match[0] if is_version and match[0][0].isdigit() else ""

    return _LIST_NUMBER.sub(get_replacement, text)


def _normalise_lines(text: str) -> list[bytes]:
    data = (text if text.isascii() else _NON_ASCII_PUNCTUATION.sub(" ", text)).encode()
    data = data.translate(_PUNCTUATION_TO_SPACE)
    for pattern in _NAME_PLACEHOLDER_PATTERNS:
        data = pattern.sub(lambda match: match[1] + b"\n" * match[2].count(b"\n"), data)
    lines = map(bytes.split, data.split(b"\n"))
    return [b"".join(map(EQUIVALENT_SPELLINGS.get, words, words)) for words in lines]


def canonical_lines(text: str) -> list[bytes]:
    """Return each line as lowercase letters and digits only, with canonical spellings.

    List numbers and licensor names are removed regardless of line wrapping. Copyright lines are
    also removed, except for any "all rights reserved".
    """
    return _normalise_lines(
        _strip_list_numbers(_COPYRIGHT_LINE.sub("\n", "\n" + _normalise_text(text)))
    )[1:]


def _strip_rights_reserved(lines: list[bytes]) -> list[bytes]:
    """Blank "all rights reserved" lines, which in a longer text belong to the copyright notice."""
    return [b"" if line == _ALL_RIGHTS_RESERVED else line for line in lines]


def _compute_digest(canonical_text: bytes) -> bytes:
    return hashlib.sha256(canonical_text or _ALL_RIGHTS_RESERVED).digest()


def _opening(canonical_text: bytes, start: int = 0) -> int:
    return zlib.crc32(canonical_text[start : start + _PREFIX_BYTES]) % _PREFIX_BUCKETS


def _fingerprint_known_text(text: str) -> tuple[bytes | None, int, int]:
    """Return a catalogue text's digest (None if it has no words), prefix bucket and size."""
    lines = canonical_lines(text)
    canonical_text = b"".join(_strip_rights_reserved(lines))
    return (
        _compute_digest(canonical_text) if any(lines) else None,
        _opening(canonical_text),
        len(canonical_text),
    )


def _find_suffixes_after_notice(
    line: str, lookahead: bytes, sizes: SizeRangesByPrefix
) -> Iterator[tuple[bytes, int]]:
    """Yield line suffixes after a copyright notice that share a prefix bucket with a known text.

    Each suffix is paired with its minimum match size. A short text must start a clause, since a
    preceding word could negate it.
    """
    words = _strip_list_numbers(line).split()
    canonical_words = _normalise_lines("\n".join(words))
    canonical_text = b"".join(canonical_words)
    extended_text = canonical_text + lookahead
    for prev_word, start in zip(words, accumulate(map(len, canonical_words))):
        max_size = sizes.get(_opening(extended_text, start), (0, 0))[1]
        if 0 < len(canonical_text) - start <= max_size:
            yield canonical_text[start:], _LONG_TEXT_BYTES * prev_word[-1].isalnum()


def _extract_candidate_spans(
    text: str, sizes: SizeRangesByPrefix
) -> list[tuple[int, int, bytes]]:
    """Return (first line, last line, digest) for the text, its paragraphs, lines and likely spans."""
    lines = canonical_lines(text)
    nonempty_line_nos = [line_no for line_no, line in enumerate(lines, 1) if line]
    paragraphs = (
        list(group)
        for _, group in groupby(
            enumerate(nonempty_line_nos), lambda pair: pair[1] - pair[0]
        )
    )
    spans = [(nonempty_line_nos[0], nonempty_line_nos[-1])] if nonempty_line_nos else []
    spans += [(group[0][1], group[-1][1]) for group in paragraphs] + [
        *zip(nonempty_line_nos, nonempty_line_nos)
    ]
    lines = _strip_rights_reserved(lines)
    canonical_text = b"".join(lines)
    offsets = [0, *accumulate(map(len, lines))]
    candidates = [
        (a, b, _compute_digest(canonical_text[offsets[a - 1] : offsets[b]]))
        for a, b in dict.fromkeys(spans)
    ]

    def add_candidates(first_line: int, head: bytes, min_size: int = 0) -> None:
        """Add spans starting with ``head`` that fit a known prefix bucket and its size range."""
        start = offsets[first_line]
        if size_range := sizes.get(
            _opening(head[:_PREFIX_BYTES] + get_lookahead(first_line))
        ):
            min_end, max_end = (
                start + size - len(head)
                for size in (max(size_range[0], min_size), size_range[1])
            )
            for last_line in range(
                bisect_left(offsets, min_end, first_line),
                bisect_right(offsets, max_end),
            ):
                if last_line == first_line or lines[last_line - 1]:
                    candidates.append(
                        (
                            first_line,
                            last_line,
                            _compute_digest(
                                head + canonical_text[start : offsets[last_line]]
                            ),
                        )
                    )

    def get_lookahead(line_no: int) -> bytes:
        return canonical_text[offsets[line_no] : offsets[line_no] + _PREFIX_BYTES]

    for line_no, line in enumerate(lines, 1):
        if line:
            add_candidates(line_no, line)
    normalised = _normalise_text(text)
    for line_no, line in enumerate(
        normalised.split("\n") if _COPYRIGHT_NOTICE.search(normalised) else (), 1
    ):
        if notice := _COPYRIGHT_NOTICE.search(line):
            for head, min_size in _find_suffixes_after_notice(
                line[notice.start() :], get_lookahead(line_no), sizes
            ):
                add_candidates(line_no, head, min_size)
    return candidates


def _apply_text_udf(func: Callable[[str], object], return_type: pa.DataType) -> Column:
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), return_type, size=len(texts)
        )

    return arrow_udf(process_batch, from_arrow_type(return_type))(sanitized_text())


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the catalogue of common licences and notices. Append rows to detect other licences."""
    return small_frame(
        spark, iter_known_texts(), "licence string, terms string, text string"
    )


def scan_licences(docs_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Match documents against a catalogue with ``licence``, ``terms`` and ``text`` columns.

    Returns one row per input row with ``doc_id``, the sorted ``licences``, their most restrictive
    ``terms``, and the ``matches`` with 1-based first and last line numbers. "All rights reserved"
    determines ``terms`` only if no licence is granted. A text listed under several licences
    matches all of them.

    If nothing matches, including for null or empty text, the arrays are empty and ``terms`` is
    null. Rows with null or duplicate ids are preserved, and empty input gives empty output. Each
    text is loaded whole by one task, so task memory scales with the longest document.
    """
    known_df = catalogue_df.select(
        "licence",
        "terms",
        _apply_text_udf(_fingerprint_known_text, _FINGERPRINT_TYPE).alias("known"),
    )
    known_df = scratch_table(known_df.select("licence", "terms", "known.*").distinct())
    size_ranges = (
        known_df.groupBy("opening").agg(F.min("size"), F.max("size")).collect()
    )
    extract_spans = partial(
        _extract_candidate_spans,
        sizes={
            bucket: (min_size, max_size) for bucket, min_size, max_size in size_ranges
        },
    )
    strictness = array_position(lit(list(LICENCE_CATEGORIES)), col("terms"))
    matches_df = (
        docs_df.select(
            "doc_id",
            fingerprint(),
            _apply_text_udf(extract_spans, _CANDIDATE_SPANS_TYPE).alias("units"),
        )
        .select("doc_id", "fingerprint", inline_outer("units"))
        .join(broadcast_if_small(known_df), "digest")
        .groupBy("doc_id", "fingerprint")
        .agg(
            collect_set("licence").alias("licences"),
            max_by("terms", struct(col("terms") != "reserved", strictness)).alias(
                "terms"
            ),
            collect_set(struct("first_line", "last_line", "licence")).alias("matches"),
        )
    )

    def sorted_or_empty(col_name: str) -> Column:
        return coalesce(array_sort(col_name), array()).alias(col_name)

    doc_keys_df = docs_df.select("doc_id", fingerprint())
    joined_df = join_null_safe(doc_keys_df, matches_df, doc_keys_df.columns, "left")
    return joined_df.select(
        "doc_id", sorted_or_empty("licences"), "terms", sorted_or_empty("matches")
    )
