"""Parsers and formatters for lists, numbers and records stored as strings."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

INTEGER_PATTERN = r"^[+-]?\d++\z"
NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_INTEGER = rf"{_JSON_SPACE}-?+(?:0|[1-9]\d*+){_JSON_SPACE}"
_JSON_INTEGER_ARRAY = rf"^{_JSON_SPACE}\[(?:{_JSON_INTEGER}(?:,{_JSON_INTEGER})*+|{_JSON_SPACE})\]{_JSON_SPACE}\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_bracket_list(text: Column) -> Column:
    """Parse ``[a, b]`` into an array in order, dropping empty items. Null gives an empty array."""
    stripped = coalesce(text, lit(""))
    for char in "[] ":
        stripped = replace(stripped, lit(char))
    return array_remove(split(stripped, ","), "")


def format_bracket_list(values: Column) -> Column:
    """Format an array as ``[a, b]``."""
    return concat(lit("["), array_join(values.cast("array<string>"), ", "), lit("]"))


def parse_json_integers(text: Column) -> Column:
    """Parse a JSON integer array, or return null. Elements that overflow 32 bits become null."""
    elements = regexp_extract_all(text, lit(r"-?\d++"), 0).try_cast("array<int>")
    return when(text.rlike(_JSON_INTEGER_ARRAY), elements)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer, returning null for anything else."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal with an optional exponent, returning null for anything else."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, handling quoted fields and doubled quotes."""

    def unquote(field: Column) -> Column:
        inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), inner).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def canonical_number(text: Column) -> Column:
    """Strip leading zeros and any fraction from an unsigned number (``0501.9`` becomes ``501``).

    Other strings are unchanged. No cast is involved, so ids of any length keep their precision.
    """
    return regexp_replace(text, r"^0*(\d++)(?:\.\d++)?\z", "$1")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring ASCII case only."""
    if not substrings:
        return lit(False)
    return text.rlike(
        "(?i)" + "|".join(re.escape(substring) for substring in substrings)
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def is_in_values(column: str, values: Iterable[str]) -> Column:
    """Build the equivalent of ``isin`` in a single JVM call. Requires at least one string value."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"`{column}` IN ({literals})")
