"""Integration tests that run the LLM jobs against the sample tables."""

import hashlib
import zlib

import numpy as np
import pytest

from adweave import cli
from adweave.llm import expected_sql, queries
from tests.support import assert_matches_sql, assert_rows, rows, run_sql

JOBS_WITH_REFERENCE_SQL = [
    job for job in queries.JOBS if hasattr(expected_sql, job.__name__.upper())
]


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return dict(run_sql(data_dir, f"SELECT doc_id, {column} FROM {table}")[1])


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_jobs_match_reference_sql(spark, data_dir, job):
    assert_matches_sql(
        job(spark, data_dir), data_dir, getattr(expected_sql, job.__name__.upper())
    )


def test_quality_classifier_agrees_with_unseen_labels(spark, data_dir):
    predictions = dict(rows(queries.quality_scores(spark, data_dir), "doc_id", "kept"))
    labels = read_column_by_doc_id(data_dir, "labels", "quality")
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean([predictions[n] == quality for n in labels if labels[n] == quality])
            > min_recall
        )


def test_language_predictions_are_accurate_on_held_out_split(spark, data_dir):
    held_out_df = queries.language_predictions(spark, data_dir).filter("held_out")
    predictions = dict(rows(held_out_df, "doc_id", "lang_pred"))
    labels = read_column_by_doc_id(data_dir, "documents", "lang")
    assert predictions.keys() == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert np.mean([labels[n] == lang for n, lang in predictions.items()]) > 0.98


def test_language_model_beats_unigram_baseline_on_held_out_split(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    doc_ids, base_scores, scores = np.array(
        rows(held_out_df, "doc_id", "base_score", "score")
    ).T
    assert {zlib.crc32(b"%d" % n) % 5 for n in doc_ids} == {1}
    assert scores.sum() > base_scores.sum() and (scores > base_scores).mean() > 0.8


def test_token_digests_match_tokenizers_library(spark, data_dir, tokenizer):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    token_ids = {
        n: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for n, text in texts.items()
    }

    def sha256_hex(data) -> str:
        return hashlib.sha256(data).hexdigest()

    assert_rows(
        queries.token_round_trip(spark, data_dir),
        [
            (n, len(ids) - 1, sha256_hex(ids[:-1]), sha256_hex(texts[n].encode()))
            for n, ids in token_ids.items()
        ],
    )
    chunks = rows(
        queries.packing_plan(spark, data_dir), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in chunks) == sum(
        map(len, token_ids.values())
    )
    assert all(
        zlib.crc32(token_ids[n][start : start + length]) == crc
        for n, start, length, crc in chunks
    )


def test_jobs_run_from_the_command_line(spark, data_dir, out):
    jobs = {job.__name__: job for job in queries.JOBS}
    cli.main(["formatted_conversations", data_dir, "--save", str(out)], jobs)
    _, expected_ids = run_sql(data_dir, "SELECT DISTINCT conv_id FROM conversations")
    assert_rows(spark.read.parquet(str(out)).select("conv_id"), expected_ids)
