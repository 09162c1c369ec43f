import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from adweave.llm import quality_rules
from adweave.llm.quality_rules import (
    QualityRule,
    apply_quality_rules,
    compute_text_statistics,
)
from adweave.runtime import small_frame
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows, get_executed_plan, rows


def reference_text_stats(text: str | None) -> tuple:
    words = words_of(text)
    lines = [*filter(words_of, (text or "").split("\n"))]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_chars, num_symbols = len("".join(words)), len(
        re.findall(r"[#*$%&|<>]", text or "")
    )
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines),
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a b", "\n", "\r\n", "é|", " ", "\x0b"]
    input_rows = [
        (n, "".join(rng.choices(fragments, k=n % 30)), "en", "web") for n in range(300)
    ]
    input_rows += [
        (300 + kind, junk(rng, kind), "en", "web") for kind in range(4)
    ] + make_edge_case_rows()
    stats_df = compute_text_statistics(documents(spark, input_rows))
    assert_rows(
        stats_df,
        [
            (n, lang, source, *reference_text_stats(text))
            for n, text, lang, source in input_rows
        ],
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(stats_df))


def test_sketches_merge_and_estimate_quartiles_within_one_percent(spark):
    char_counts = np.random.default_rng(0).integers(100, 100_000, 4_000)
    schema = "lang string, source string, word_chars bigint, n_words bigint"
    full_df, *split_dfs = (
        small_frame(
            spark, [("en", "web", count, 10) for count in part.tolist()], schema
        )
        for part in (char_counts, char_counts[:900], char_counts[900:])
    )
    rules = [
        QualityRule(
            "length", "word_chars", "n_words", slack=0.0, two_sided=True, reach=0.0
        )
    ]
    first_df, second_df = (
        quality_rules.build_quantile_sketches(df, rules) for df in split_dfs
    )
    merged_df = quality_rules.merge_sketches(first_df.union(second_df))
    assert rows(merged_df) == rows(
        quality_rules.build_quantile_sketches(full_df, rules)
    )
    bounds = (
        quality_rules.compute_adaptive_thresholds(merged_df, rules)
        .first()
        .fences["length"]
    )
    assert list(bounds) == pytest.approx(
        np.quantile(char_counts / 10, [0.25, 0.75]), rel=0.011
    )


def test_thresholds_adapt_per_source(spark):
    rng = random.Random(1)

    def make_markup_text() -> str:
        return re.sub(r"(\S+ \S+) ", r"*\1* ", generate_text(rng, 100))

    input_rows = [(n, generate_text(rng, 100), "en", "news") for n in range(300)]
    input_rows += [(n, make_markup_text(), "en", "forum") for n in range(300, 360)]
    input_rows += [
        (900, make_markup_text(), "en", "news"),
        (901, make_markup_text(), "en", "too small to judge by"),
    ]
    input_rows += [
        (902, generate_text(rng, 100), None, None),
        (903, make_markup_text(), None, None),
    ]
    result_df = apply_quality_rules(documents(spark, input_rows))
    rejected = rows(
        result_df.where("NOT kept"), "doc_id", "base_failed", "failed_rules"
    )
    assert rejected == [(doc_id, False, ["symbols"]) for doc_id in (900, 901, 903)]


def test_thresholds_adapt_per_group_when_iqr_is_zero(spark):
    def make_text(num_words: int, num_symbols: int = 0) -> str:
        return " ".join(
            f"{'#' if n < num_symbols else 'w'}{n:04d}" for n in range(num_words)
        )

    input_rows = [(n, make_text(1_000), "en", "books") for n in range(60)]
    input_rows += [(n, make_text(50), "en", "notes") for n in range(60, 120)]
    input_rows += [
        (900, make_text(100, 4), "en", "books"),
        (901, make_text(100, 4), "en", "notes"),
    ]
    input_rows += [(902, make_text(1_000, 2), "en", "books")]
    result_df = apply_quality_rules(documents(spark, input_rows))
    assert rows(result_df.where("NOT kept"), "doc_id", "failed_rules") == [
        (900, ["symbols"])
    ]


def test_filtering_matches_reference_using_binned_quartiles(spark):
    rng = random.Random(2)
    group_keys = (
        [("en", "a")] * 70
        + [("en", "b")] * 20
        + [("de", "a")] * 60
        + [("fi", None)] * 10
    )
    input_rows = []
    for doc_id, (lang, source) in enumerate(group_keys):
        lines = generate_text(rng, rng.randrange(30, 400), lang).split("\n")
        noise_options = [
            [],
            [],
            [],
            lines[:1] * rng.randrange(5),
            ["# " * rng.randrange(9)],
            ["x" * 400],
        ]
        input_rows.append(
            (doc_id, "\n".join(lines + rng.choice(noise_options)), lang, source)
        )
    stat_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    ]
    stats = [
        dict(zip(stat_names, reference_text_stats(text))) for _, text, *_ in input_rows
    ]
    base_passed_ids = [
        n
        for n, s in enumerate(stats)
        if max(50, 2 * s["n_repeat_words"]) <= s["n_words"]
    ]

    def binned_quantile(values: list[float], q: float) -> float:
        exact = np.quantile(values, q, method="inverted_cdf")
        ratio = quality_rules.BIN_RATIO
        return ratio ** math.ceil(math.log(max(exact, 1e-4), ratio)) * 2 / (ratio + 1)

    def passes_rule(doc_id: int, rule: QualityRule) -> bool:
        groups = (
            [n for n in base_passed_ids if group_keys[n][:k] == group_keys[doc_id][:k]]
            for k in (2, 1, 0)
        )
        group_stats = [
            stats[n] for n in next(group for group in groups if len(group) >= 50)
        ]
        values = [s[rule.count] / s[rule.per] for s in group_stats]
        q1 = binned_quantile(values, 0.25)
        q3 = binned_quantile(values, 0.75)
        margin = 3 * max(
            q3 - q1,
            rule.step / binned_quantile([s[rule.per] for s in group_stats], 0.5),
        )
        value = stats[doc_id][rule.count] / stats[doc_id][rule.per]
        return value <= q3 + margin and (value >= q1 - margin or not rule.two_sided)

    expected_ids = [
        n
        for n in base_passed_ids
        if all(passes_rule(n, rule) for rule in quality_rules.QUALITY_RULES)
    ]
    assert 50 < len(expected_ids) < len(base_passed_ids) - 10
    result_df = apply_quality_rules(documents(spark, input_rows))
    assert rows(result_df.where("kept"), "doc_id") == [*zip(expected_ids)]


def test_base_rules_at_boundary_values(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        return " ".join(
            ["again"] * num_repeated + [f"w{n:04d}" for n in range(num_unique)]
        )

    input_rows = enumerate(
        [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)]
    )
    actual = rows(
        apply_quality_rules(documents(spark, input_rows)), "doc_id", "base_failed"
    )
    assert actual == [(0, True), (1, False), (2, False), (3, True)]


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = rows(
        apply_quality_rules(documents(spark, make_edge_case_rows())), "doc_id", "kept"
    )
    assert len(actual) == len(make_edge_case_rows())
    assert [doc_id for doc_id, kept in actual if kept] == [None, None, -8, -8, -8, -6]
    assert rows(apply_quality_rules(documents(spark, []))) == []
