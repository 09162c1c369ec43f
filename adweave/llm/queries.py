"""Jobs that run the LLM operators on the ``documents``, ``conversations`` and ``embeddings`` tables.

Jobs whose operator output is large return digests instead, so a run can still be audited.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from adweave.llm import (
    alignment,
    best_fit,
    bpe,
    chat,
    encoders,
    language,
    language_model,
    licences,
    quality_classifier,
)
from adweave.llm.documents import in_fold
from adweave.llm.exact_duplicates import find_exact_duplicates
from adweave.llm.hard_negatives import MiningSettings, mine_hard_negatives
from adweave.llm.minhash import MinHashSettings
from adweave.llm.near_duplicates import find_near_duplicates
from adweave.llm.packing import pack_documents
from adweave.llm.quality_rules import apply_quality_rules
from adweave.runtime import repartition_for_parallelism
from adweave.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "conversations"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_documents(spark, data_dir), "doc_id")


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations with the tagged template and compute round-trip audit digests."""
    return chat.compute_audit_digests(
        chat.format_conversations(turns, chat.build_tagged_template())
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all conversations as training text, with assistant turns marked for the loss."""
    return chat.format_conversations(
        read_conversations(spark, data_dir), chat.build_tagged_template()
    )


def formatting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute round-trip digests for each conversation to verify that formatting is lossless."""
    return audit_formatting(read_conversations(spark, data_dir))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licence texts and notices in each document."""
    return licences.scan_licences(
        _read_repartitioned_documents(spark, data_dir),
        licences.builtin_catalogue(spark),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Train a quality classifier on heuristic labels only and use it to score each document."""
    docs = _read_repartitioned_documents(spark, data_dir)
    classifier = quality_classifier.fit_quality_classifier(docs)
    return quality_classifier.classify_quality(docs, classifier, min_score)


def language_predictions(
    spark: SparkSession, data_dir: str, min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language with a model trained on the 75% not ``held_out``."""
    docs = _read_repartitioned_documents(spark, data_dir)
    held_out = in_fold(folds=4, fold=2)
    identifier = language.fit_language_identifier(
        docs.filter(~held_out), min_margin=min_margin
    )
    predictions = language.identify_languages(docs, identifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: MinHashSettings = MinHashSettings(shingle_words=2),
) -> DataFrame:
    """Group near-duplicate documents, by default at 80% or higher word-bigram similarity."""
    return find_near_duplicates(
        _read_repartitioned_documents(spark, data_dir), similarity
    ).drop("fingerprint")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against quality thresholds learned for its language and source."""
    return apply_quality_rules(_read_repartitioned_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep per group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("fingerprint")


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    settings: language_model.ModelSettings = language_model.ModelSettings(),
) -> DataFrame:
    """Score each document with a language model trained on the 80% not ``held_out``."""
    docs = _read_repartitioned_documents(spark, data_dir)
    held_out = in_fold(folds=5, fold=1)
    model = language_model.fit_language_model(docs.filter(~held_out), settings)
    scores = language_model.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each chunk."""
    codec = bpe.load_codec(tokenizer_file)
    chunks = pack_documents(
        read_documents(spark, data_dir), codec, window, end_id, bpe.BINARY_ID_FORMAT
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its token ids and its decoded text."""
    docs = _read_repartitioned_documents(spark, data_dir)
    codec = bpe.load_codec(tokenizer_file)
    encoded = bpe.encode_documents(docs, codec, bpe.BINARY_ID_FORMAT, decode_again=True)
    return encoded.select(
        "doc_id",
        (length("ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    anchor_every: int = 100,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine training triplets for the vectors whose id is a multiple of ``anchor_every``."""
    is_anchor = col("vec_id") % anchor_every == 0
    return mine_hard_negatives(read_embeddings(spark, data_dir), is_anchor, settings)


def _compute_group_digests(found: alignment.Alignment) -> pa.Array:
    buffers = (text.as_buffer() for text in alignment.AS_TEXT.column(found))
    return pa.array(
        [
            hashlib.sha256(buffer).hexdigest() if buffer.size else ""
            for buffer in buffers
        ]
    )


def token_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align each document's two tokenizations and score the links using corpus-wide counts."""
    docs = _read_repartitioned_documents(spark, data_dir)
    codec = bpe.load_codec(tokenizer_file, special_tokens=False)
    aligner = alignment.Aligner(codec, encoders.load_piece_encoder(piece_model))
    pair_counts = alignment.count_linked_pairs(docs, aligner)
    digest_format = alignment.GroupFormat("string", _compute_group_digests)
    aligned = alignment.align_documents(docs, aligner, pair_counts, digest_format)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def best_fit_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 0,
    search: best_fit.SearchSettings = best_fit.SearchSettings(),
) -> DataFrame:
    """Bin-pack documents into as few sequences as the search finds, splitting only oversized ones."""
    docs = _read_repartitioned_documents(spark, data_dir)
    encoder = encoders.load_word_encoder(tokenizer_file)
    chunks = best_fit.chunk_documents(
        docs, encoder, window, end_id, bpe.BINARY_ID_FORMAT
    )
    checksums = chunks.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return best_fit.pack_pieces(checksums, window, search)


JOBS = (
    formatted_conversations,
    formatting_audit,
    licence_scan,
    quality_scores,
    language_predictions,
    near_duplicate_groups,
    quality_rule_verdicts,
    exact_duplicate_groups,
    language_model_scores,
    packing_plan,
    token_round_trip,
    hard_negatives,
    token_alignment,
    best_fit_plan,
)
