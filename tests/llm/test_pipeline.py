import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, left, lit

import corpus_pipeline
from adweave.llm.queries import read_documents
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    junk,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows


def make_clean_documents() -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, generate_text(rng, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 40)
    ]


def test_each_stage_drops_only_its_target_rows(spark, tables, out):
    rng = random.Random(1)
    clean_rows = make_clean_documents()
    unknown_lang_text = " ".join(
        "".join(rng.choices("αβγδεζηθικ", k=rng.randint(1, 5))) for _ in range(200)
    )
    bad_rows_by_stage = {
        "quality_classifier": [(200 + kind, junk(rng, kind)) for kind in range(20)],
        "language_id": [(300, unknown_lang_text, None)],
        "exact_dedup": [
            (400, clean_rows[0][1]),
            (401, clean_rows[3][1].replace(" ", "", 1)),
        ],
        "near_dedup": [
            (500, f"{clean_rows[6][1]} And an ending."),
            (501, clean_rows[9][1].lower()),
        ],
    }
    documents(spark, sum(bad_rows_by_stage.values(), clean_rows)).write.parquet(
        f"{tables.dir}/documents.parquet"
    )
    chunks_df = corpus_pipeline.run(spark, tables.dir, out)

    remaining_ids = {row[0] for row in sum(bad_rows_by_stage.values(), clean_rows)}
    for stage, bad_rows in bad_rows_by_stage.items():
        remaining_ids -= {row[0] for row in bad_rows}
        assert rows(spark.read.parquet(f"{out}/{stage}"), "doc_id") == [
            (n,) for n in sorted(remaining_ids)
        ]
    assert rows(chunks_df.filter("start = 0"), "doc_id") == [
        (row[0],) for row in clean_rows
    ]


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_classifier", {-8: 3, -6: 1, -2: 0, -1: 0}),
        ("language_id", {-8: 3, -6: 1, -4: 0, -1: 0}),
        ("exact_dedup", {None: 1, -8: 2, -3: 1, -2: 0, -1: 0}),
        ("near_dedup", {None: 2, -8: 2, -3: 1, -2: 1, -1: 1}),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(spark, name, staying):
    docs_df = documents(spark, make_clean_documents() + make_edge_case_rows())
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    actual = rows(filtered_df)
    assert filtered_df.columns == docs_df.columns and Counter(actual) <= Counter(
        rows(docs_df)
    )
    assert {
        doc_id: sum(row[0] == doc_id for row in actual) for doc_id in staying
    } == staying


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, tokenizer):
    chunks_df = corpus_pipeline.pack(
        spark, documents(spark, make_edge_case_rows()), "unused"
    )
    actual = Counter(
        (n, token) for n, ids in rows(chunks_df, "doc_id", "ids") for token in ids
    )
    encoded = (
        (n, [*tokenizer.encode(text or "").ids, 0])
        for n, text, *_ in make_edge_case_rows()
    )
    assert actual == Counter((n, token) for n, ids in encoded for token in ids)


def test_language_filter_retains_documents_when_labels_include_regional_variants(
    spark, samples
):
    docs_df = read_documents(spark, str(samples / "sf0.1")).select(
        "doc_id", "text", "lang"
    )
    regional_lang = expr("if(lang = 'en' AND doc_id % 10 = 0, 'en-GB', lang)")
    unknown_lang_text = " ".join(
        "".join(random.Random(n).choices("αβγδεζηθικ", k=4)) for n in range(200)
    )
    unknown_lang_df = documents(spark, [(-1, unknown_lang_text, None)]).select(
        docs_df.columns
    )
    input_df = docs_df.withColumn("lang", regional_lang).union(unknown_lang_df)
    filtered_df = corpus_pipeline.drop_unclear_language(spark, input_df, "unused")
    before, after = (
        Counter(rows(df.select(left("lang", lit(2))))) for df in (input_df, filtered_df)
    )
    assert after["en",] >= 0.99 * before["en",] and after[None,] == before[None,] - 1


def test_language_filter_retains_unlabelled_corpus(spark):
    docs_df = documents(spark, [(1, "some words", None), (2, None, None)])
    assert rows(
        corpus_pipeline.drop_unclear_language(spark, docs_df, "unused")
    ) == rows(docs_df)


def test_handles_empty_input(spark, tables):
    documents(spark, []).write.parquet(f"{tables.dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, tables.dir)) == []
