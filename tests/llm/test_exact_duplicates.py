import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from adweave.llm import exact_duplicates as module
from adweave.llm.exact_duplicates import (
    BucketDirectory,
    ExtendibleHashIndex,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, make_edge_case_rows, words_of
from tests.support import assert_rows, rows


def brute_force_duplicates(input_rows) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text, *_ in input_rows:
        groups["".join(words_of(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for content, members in groups.items():
        ids, digest = [m[-1] for m in sorted(members)], hashlib.sha256(
            content.encode()
        ).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return result


def make_text_variants(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices("abÉ \t\n ", k=rng.randrange(6)))) for n in range(count)
    ]


def test_splits_only_overfull_buckets_and_doubles_directory():
    directory = BucketDirectory()
    assert directory.split_overfull(np.array([6, 6, 3, 3, 1, 1, 1, 1]), capacity=10)
    assert directory.local_depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.buckets().tolist() == [0b1000, 0b1001, 0b101, 0b101, *[0b11] * 4]
    assert np.array_equal(
        BucketDirectory([0b11, 0b1001, 0b101, 0b1000]).buckets(), directory.buckets()
    )
    assert not BucketDirectory().split_overfull(np.array([11, 1]), capacity=10)


def test_duplicates_match_brute_force_with_edge_cases_and_skew(spark):
    input_rows = (
        make_text_variants(400)
        + [(n, "the same") for n in range(400, 700)]
        + make_edge_case_rows()
    )
    assert_rows(
        find_exact_duplicates(documents(spark, input_rows)).drop("fingerprint"),
        brute_force_duplicates(input_rows),
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, out, tiny_batches):
    index = ExtendibleHashIndex(spark, out, bucket_bytes=64, key_bits=3)
    result_df = index.insert(documents(spark, make_text_variants(300)))
    assert_rows(
        result_df.drop("fingerprint"), brute_force_duplicates(make_text_variants(300))
    )


def test_incremental_insert_finds_duplicates_and_rewrites_only_affected_buckets(
    spark, out, monkeypatch
):
    def insert(input_rows) -> list[tuple]:
        result_df = ExtendibleHashIndex(spark, out, bucket_bytes=2_000).insert(
            documents(spark, input_rows)
        )
        return rows(result_df, "doc_id", "keep_id", "group_size", "kept")

    insert([(n, f"text {n}") for n in range(10, 30)])
    assert len(ExtendibleHashIndex(spark, out).bucket_folders()) == 1
    inserted_rows = insert(
        [(1, "text  12"), *((n, f"text {n}") for n in range(30, 200))]
    )
    assert inserted_rows == [
        (1, 12, 2, False),
        *((n, n, 1, True) for n in range(30, 200)),
    ]
    folders_before = ExtendibleHashIndex(spark, out).bucket_folders()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        failing_df = spark.range(1).select(raise_error("stop").cast("int"))
        patch.setattr(module, "small_frame", lambda *_: failing_df)
        insert([(2, "text12")])
    assert insert([(2, "text12")]) == [(2, 12, 3, False)]
    folders_after = ExtendibleHashIndex(spark, out).bucket_folders()
    assert (
        len(folders_before) > 4
        and len(folders_after.items() - folders_before.items()) == 1
    )


def test_empty_insert_leaves_index_unchanged(spark, out):
    index = ExtendibleHashIndex(spark, out)
    no_rows = []
    single_row = [(1, "text")]
    sizes = [
        rows(index.insert(documents(spark, batch)), "group_size")
        for batch in [no_rows, single_row] * 2
    ]
    assert sizes == [[], [(1,)], [], [(2,)]]
