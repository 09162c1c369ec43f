"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, language filtering, exact deduplication, near deduplication, and
tokenization with packing. Each stage is a function of (spark, docs, sf_dir) that fits any models on
its input ``docs`` only. All but the last return a subset of ``docs`` with rows unchanged, including
any extra columns. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from adweave.llm.bpe import load_codec
from adweave.llm.documents import filter_kept_documents, sanitized_text
from adweave.llm.exact_duplicates import find_exact_duplicates
from adweave.llm.language import fit_language_identifier
from adweave.llm.near_duplicates import find_near_duplicates
from adweave.llm.packing import pack_documents
from adweave.llm.quality_classifier import fit_quality_classifier
from adweave.llm.queries import read_documents
from adweave.runtime import resolve_output_root

MIN_QUALITY = 0.5
CONTEXT_WINDOW = 1024
EOS_TOKEN_ID = 0


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, blank or rejected by a weakly supervised quality classifier.

    The ``MIN_QUALITY`` threshold is inclusive. Duplicate rows are all kept or all dropped.
    """
    return docs.filter(
        fit_quality_classifier(docs).score(sanitized_text()) >= MIN_QUALITY
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear best match among the compression dictionaries.

    Indistinguishable labels count as one language; documents tied between other languages are
    dropped. Rows with a null ``lang`` are classified like any other, and duplicate rows are all
    kept or all dropped. If no row has a ``lang``, there is no training data and all rows are kept.
    """
    identifier = fit_language_identifier(docs)
    if identifier.dictionaries.isEmpty():
        return docs
    return identifier.predict(docs, struct("*")).filter("accepted").select("carried.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace, treating null as empty."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Documents are linked if they share 80% of their five-word shingles. Documents with no words are
    never linked and are always kept.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning its chunks with token IDs and sequence positions.

    Null or empty text yields only the EOS token. Duplicate rows are packed separately.
    """
    return pack_documents(docs, load_codec(), CONTEXT_WINDOW, EOS_TOKEN_ID)


STAGES = [
    ("quality_classifier", drop_junk),
    ("language_id", drop_unclear_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to a new directory named after the stage, then read
    back as the next stage's input. Output goes under ``out_dir``, or the shared directory by default.
    """
    output_root = resolve_output_root(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
