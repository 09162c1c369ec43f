"""Helpers for reading documents and joining operator results back to the source rows.

Operators select only the columns they need, so extra input columns never cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from adweave.operators.joins import broadcast_if_small
from adweave.runtime import scratch_table


def sanitized_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def fingerprint() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents that share an id."""
    return xxhash64("doc_id", sanitized_text()).alias("fingerprint")


def in_fold(folds: int, fold: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, mod ``folds``, is ``fold``; false if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % folds == fold, lit(False))


def join_documents(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialized DataFrame keyed by ``doc_id`` and ``fingerprint``.

    ``doc_keys`` is broadcast if it is small enough, which avoids shuffling the text.
    """
    keys_df = broadcast_if_small(doc_keys).alias("names")
    texts_df = docs.alias("texts")
    same_id = col("texts.doc_id").eqNullSafe(col("names.doc_id"))
    same_text = xxhash64("texts.doc_id", sanitized_text("texts.text")) == col(
        "names.fingerprint"
    )
    return texts_df.join(keys_df, same_id & same_text, how)


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``dedup_results``, preserving all columns.

    At most one row is kept among rows with the same id and text.
    """
    flagged_keys = scratch_table(
        dedup_results.groupBy("doc_id", "fingerprint")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
    )
    unflagged_df = join_documents(docs, flagged_keys, "anti")
    duplicate_keys = flagged_keys.filter("one_stays")
    if duplicate_keys.isEmpty():
        return unflagged_df
    deduplicated_df = (
        join_documents(docs, duplicate_keys, "semi")
        .select("doc_id", fingerprint(), struct("*").alias("row"))
        .dropDuplicates(["doc_id", "fingerprint"])
    )
    return unflagged_df.union(deduplicated_df.select("row.*"))
