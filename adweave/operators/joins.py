"""Join helpers for null keys, skewed keys and substring matches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    to_json,
    transform,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates memory usage, sizing nested values by JSON length."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        value = col(f"`{field.name}`")
        if not isinstance(field.dataType, AtomicType):
            row_bytes += coalesce(octet_length(to_json(value)), lit(0))
        elif isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(value), lit(0))
    return coalesce(F.sum(row_bytes), lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    This triggers a full scan, so pass a materialised or checkpointed DataFrame.
    """
    return df.agg(_estimate_size_bytes(df)).collect()[0][0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small, to avoid shuffling the other side.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if fits_broadcast(df) else df


def split_broadcast_lookups(
    df: DataFrame, column: str, values: Sequence[str]
) -> list[DataFrame]:
    """Split into one lookup table per column value, adding a broadcast hint to each small one."""
    sizes = dict(
        df.filter(col(column).isin(*values))
        .groupBy(column)
        .agg(_estimate_size_bytes(df))
        .collect()
    )
    lookups = {value: df.filter(col(column) == value).drop(column) for value in values}
    return [
        broadcast(lookup) if sizes.get(value, 0) <= MAX_BROADCAST_BYTES else lookup
        for value, lookup in lookups.items()
    ]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def overlay(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``base``, replacing all rows that have a matching key."""
    return join_null_safe(base, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def keep_latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return all rows with the highest version for their key."""
    latest = df.groupBy(*keys).agg(F.max(version).alias(version))
    return join_null_safe(df, latest, [*keys, version], "left_semi")


def join_on_substring(
    texts: DataFrame, text: str, names: DataFrame, name: str
) -> DataFrame:
    """Join each row of ``texts`` to the rows of ``names`` whose name is a substring of its text.

    Each text is exploded into its substrings of every distinct name length, which replaces a cross
    join with an equi-join. Best suited to short texts such as file names.
    """
    lengths = names.agg(collect_set(F.length(name))).collect()[0][0]
    length, text_col = col("_length"), col(text)
    starts = sequence(lit(1), F.length(text_col) - length + 1)
    substrings = array_distinct(
        transform(starts, lambda start: text_col.substr(start, length))
    )
    return (
        texts.withColumn("_length", explode(lit(lengths).cast("array<int>")))
        .filter(length <= F.length(text_col))
        .withColumn(name, explode(substrings))
        .drop("_length")
        .join(names, name)
    )
