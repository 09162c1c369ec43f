import random
from collections import Counter
from itertools import batched

import pytest
from pyspark.sql.functions import lit

from adweave.llm import language
from adweave.llm.language import fit_language_identifier, identify_languages
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, rows


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (n, generate_text(rng, rng.randrange(8, 200), lang), lang)
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return fit_language_identifier(
        documents(spark, make_labelled_documents(0, 150) + make_edge_case_rows())
    )


def test_identifies_held_out_texts_case_insensitively(spark, identifier):
    input_rows = [
        (n, text.upper() if n % 2 else text, lang)
        for n, text, lang in make_labelled_documents(1, 200)
    ]
    mislabelled_df = documents(spark, [(n, text, "xx") for n, text, _ in input_rows])
    predictions = rows(identify_languages(mislabelled_df, identifier))
    assert [(lang, accepted) for _, lang, _, accepted in predictions] == [
        (row[2], True) for row in input_rows
    ]
    assert all(0 < score < 1 for _, _, score, _ in predictions)


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(2)
    text = f"{generate_text(rng, 2_000, 'en')} {generate_text(rng, 9_000, 'fi')}"
    result_df = identify_languages(documents(spark, [(1, text)]), identifier)
    assert rows(result_df, "lang_pred") == [("fi",)]


def test_tie_is_broken_alphabetically_and_rejected(spark):
    text = generate_text(random.Random(3), 40)
    same_text_df = documents(spark, [(1, text, "b"), (2, text, "a")])
    result_df = identify_languages(same_text_df, fit_language_identifier(same_text_df))
    assert rows(result_df) == [(1, "a", 0.0, False), (2, "a", 0.0, False)]


def test_every_edge_case_row_gets_a_prediction(spark, identifier):
    predictions = rows(
        identify_languages(documents(spark, make_edge_case_rows()), identifier)
    )
    assert len(predictions) == len(make_edge_case_rows())
    undetermined = [row for row in predictions if row[1] == "und"]
    assert undetermined == [
        (doc_id, "und", 0.0, False) for doc_id in (None, -4, -3, -2, -1)
    ]


def test_tolerates_invalid_utf8(spark, identifier):
    # The invalid bytes are synthetic test data.
    invalid_utf8 = lit(
        generate_text(random.Random(5), 30, "de").encode() + b"\xff\xed\xa0\x80"
    ).cast("string")
    docs_df = documents(spark, [(1, "")]).withColumn("text", invalid_utf8)
    assert rows(identify_languages(docs_df, identifier), "lang_pred") == [("de",)]


def test_dictionaries_are_size_bounded_and_independent_of_partitioning(spark):
    input_dfs = (
        documents(spark, make_labelled_documents(0, 150), partitions)
        for partitions in (1, 6)
    )
    first, second = (
        rows(fit_language_identifier(docs_df, 5, 800).dictionaries)
        for docs_df in input_dfs
    )
    assert first == second and all(len(content) <= 800 for *_, content in first)


def test_dictionary_includes_full_sampled_text_when_under_size_limit(spark):
    text = generate_text(random.Random(6), 5_000)
    ((*_, content),) = rows(
        fit_language_identifier(documents(spark, [(1, text)])).dictionaries
    )
    assert Counter(content.replace(" ", "")) == Counter(text.replace(" ", ""))


def reference_language_prediction(text: str, compressors: list[tuple]) -> tuple:
    data = language._normalise_text(text)
    chunks = [bytes(part) + bytes(32) for part in batched(data, language.CHUNK_BYTES)]
    sizes = [
        (sum(len(compressor.compress(chunk)) for chunk in chunks), lang, family)
        for lang, family, compressor in compressors
    ]
    best_size, lang, family = min(sizes)
    score = 1 - best_size / min(
        size for size, _, other_family in sizes if other_family != family
    )
    return lang, score, score >= 0.02


def test_predictions_match_reference_for_hundreds_of_languages(spark):
    def make_text(lang: int, seed: int) -> str:
        # Each synthetic language has its own 30-word vocabulary.
        words = [
            "".join(random.Random(30 * lang + n).choices("abcdefgh", k=6))
            for n in range(30)
        ]
        return " ".join(random.Random(seed).choices(words, k=200))

    training_rows = [(n, make_text(n, 0), f"l{n:03d}") for n in range(300)]
    identifier = fit_language_identifier(documents(spark, training_rows))
    compressors = [
        (*labels, language._build_compressor(language._normalise_text(content)))
        for *labels, content in rows(identifier.dictionaries)
    ]
    expected = [
        (n, *reference_language_prediction(make_text(n, 1), compressors))
        for n in range(0, 300, 7)
    ]
    assert all(row[1] == f"l{row[0]:03d}" for row in expected)
    held_out_df = documents(spark, [(n, make_text(n, 1)) for n, *_ in expected])
    assert_rows(identify_languages(held_out_df, identifier), expected)


def test_handles_single_language_and_empty_training_set(spark):
    docs_df = documents(spark, [(1, generate_text(random.Random(4), 50), "en")])
    assert rows(
        identify_languages(docs_df, fit_language_identifier(docs_df)), "accepted"
    ) == [(True,)]
    empty_identifier = fit_language_identifier(documents(spark, []))
    assert rows(identify_languages(docs_df, empty_identifier)) == [
        (1, "und", 0.0, False)
    ]
    assert rows(identify_languages(documents(spark, []), empty_identifier)) == []
