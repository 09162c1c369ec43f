"""Quality rules with adaptive thresholds per language and source, in pure Spark SQL.

Typical word lengths and symbol ratios vary by language and by source, such as a forum or a code
host. Each group's metrics are therefore summarised in a quantile sketch, and a document fails if
it is an outlier relative to its own group's quartiles.

The sketch is DDSketch (Masson, Rim and Lee, 2019), a histogram with logarithmic bins. It takes a
few hundred rows per metric and group, merges by addition, and does not depend on row order.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    map_from_entries,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from adweave.llm.documents import sanitized_text
from adweave.operators.joins import broadcast_if_small, join_null_safe
from adweave.runtime import scratch_table

GROUP_KEYS = ("lang", "source")
# Quantiles have 1% relative accuracy. Values below MIN_SKETCH_VALUE, such as 0, are clamped to it.
BIN_RATIO = 1.01 / 0.99
MIN_SKETCH_VALUE = 1e-4

_SPACE = r"[\x20\x09-\x0D]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on the ratio of two counts from ``compute_text_statistics``.

    A group's thresholds (Tukey fences) lie ``reach`` interquartile ranges beyond its quartiles.
    The IQR is often zero, since most documents have no symbols or duplicate lines. It is therefore
    floored at ``step`` divided by the group's median denominator, where ``step`` is the amount one
    occurrence adds to the count. ``slack`` optionally sets a fixed minimum margin.
    """

    name: str
    count: str
    per: str
    slack: float = 0.0
    two_sided: bool = False
    reach: float = 3.0
    step: int = 1

    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words"),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines"),
    QualityRule("repetition", "n_repeat_words", "n_words", step=2 * _WINDOW_WORDS),
)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items of a sorted array whose key occurs more than once."""
    return F.filter(
        items,
        lambda item, i: (key(item) == key(get(items, i - 1)))
        | (key(item) == key(get(items, i + 1))),
    )


def _with_repeated_word_count(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by n-grams repeated within the row.

    N-grams are first sorted as integers, with the hash in the high bits and the position in the
    low bits. Only the few that share a hash are then sorted as text, which makes the count exact.
    """
    words, starts = col("words"), col("starts")

    def get_ngram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def decode_ngram(code: Column) -> Column:
        position = code.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("window"), position.alias("at")
        )

    first_words = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
    codes = transform(
        first_words,
        lambda _, i: shiftleft(F.hash(*get_ngram(i)).cast("bigint"), 32) + i,
    )
    candidates = _filter_duplicate_items(
        col("codes"), lambda code: shiftright(code, 32)
    )
    repeated_ngrams = _filter_duplicate_items(
        col("suspects"), lambda candidate: candidate["window"]
    )
    newly_covered = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS))
    )
    return (
        texts.withColumn("codes", sort_array(codes))
        .withColumn("suspects", sort_array(transform(candidates, decode_ngram)))
        .withColumn("starts", sort_array(repeated_ngrams["at"]))
        .withColumn(
            "n_repeat_words", aggregate(newly_covered, lit(0), lambda acc, x: acc + x)
        )
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and six counts over the full text of each row.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words
    in trigrams that occur more than once). All are 0 for a null or empty text.
    """
    text, lines = sanitized_text(), col("lines")
    tokenized = docs.select(
        "doc_id",
        *(docs[name].cast("string") for name in GROUP_KEYS),
        text,
        array_remove(split(text, _SPACE), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": col("n_repeat_words"),
    }
    return _with_repeated_word_count(tokenized).select(
        "doc_id",
        *GROUP_KEYS,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def build_quantile_sketches(
    statistics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Count the documents in each ``bin``, grouped by language, source and ``rule``.

    The rules' denominators are also sketched, under their column names.
    """
    metrics = {rule.per: col(rule.per) for rule in rules}
    metrics |= {rule.name: rule.value() for rule in rules}
    metric_map = create_map(
        *(expr for name in metrics for expr in (lit(name), metrics[name]))
    )
    bin_index = ceil(ln(greatest("value", lit(MIN_SKETCH_VALUE))) / math.log(BIN_RATIO))
    return (
        statistics.select(*GROUP_KEYS, explode(metric_map).alias("rule", "value"))
        .filter(col("value").isNotNull())
        .groupBy(*GROUP_KEYS, "rule", bin_index.alias("bin"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge sketches by ``keys``, for example across runs or across a language's sources."""
    return sketches.groupBy(*keys, "rule", "bin").agg(F.sum("count").alias("count"))


def _compute_quartiles(
    sketches: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return a struct of the document count and three quartiles, grouped by ``keys`` and rule."""
    sketch_window = Window.partitionBy(*keys, "rule")
    cdf = F.sum("count").over(sketch_window.orderBy("bin")) / F.sum("count").over(
        sketch_window
    )

    def estimate_quantile(probability: float) -> Column:
        bin_index = F.min(when(col("share") >= probability, col("bin")))
        return F.pow(lit(BIN_RATIO), bin_index) * 2 / (BIN_RATIO + 1)

    quartiles = (estimate_quantile(i / 4).alias(f"q{i}") for i in (1, 2, 3))
    summary = struct(F.sum("count").alias("documents"), *quartiles)
    cumulative_bins = merge_sketches(sketches, keys).withColumn("share", cdf)
    return cumulative_bins.groupBy(*keys, "rule").agg(summary.alias(output_col))


def compute_adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_documents: int = 50,
) -> DataFrame:
    """Return ``fences``, a map from rule to ``low`` and ``high`` bounds, per language and source.

    A group with fewer than ``min_documents`` documents falls back to its language's quartiles, or
    to the global quartiles if the language also has too few.
    """
    quartiles = _compute_quartiles(sketches, GROUP_KEYS, "own")
    for keys, level in ((GROUP_KEYS[:1], "language"), ((), "overall")):
        quartiles = join_null_safe(
            quartiles, _compute_quartiles(sketches, keys, level), [*keys, "rule"]
        )
    selected_quartiles = (
        when(col("own.documents") >= min_documents, col("own"))
        .when(col("language.documents") >= min_documents, col("language"))
        .otherwise(col("overall"))
    )

    def build_threshold_entry(rule: QualityRule) -> Column:
        q1, q3 = (col("chosen")[rule.name][quartile] for quartile in ("q1", "q3"))
        min_iqr = rule.step / col("chosen")[rule.per]["q2"]
        margin = greatest(rule.reach * greatest(q3 - q1, min_iqr), lit(rule.slack))
        low = q1 - margin if rule.two_sided else lit(-math.inf)
        bounds = struct(low.alias("low"), (q3 + margin).alias("high"))
        return struct(lit(rule.name), bounds)

    quartiles_by_metric = map_from_entries(
        collect_list(struct("rule", selected_quartiles))
    ).alias("chosen")
    thresholds = map_from_entries(array(*map(build_threshold_entry, rules))).alias(
        "fences"
    )
    return (
        quartiles.groupBy(*GROUP_KEYS)
        .agg(quartiles_by_metric)
        .select(*GROUP_KEYS, thresholds)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_documents: int = 50,
) -> DataFrame:
    """Return each document's text statistics with ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts that are too short or too repetitive regardless of group. They are
    never kept and are excluded when computing thresholds. Other texts are kept unless a rule's
    value falls outside its thresholds, which are inclusive.

    Null and empty texts fail the base checks. A null language or source forms its own group. Every
    row is counted and evaluated, including those with null or duplicate ids, and empty input
    returns no rows. Each text is loaded in full, so task memory scales with the longest text.
    """
    too_short = col("n_words") < min_words
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    statistics = scratch_table(compute_text_statistics(docs))
    statistics = statistics.withColumn("base_failed", too_short | too_repetitive)
    sketches = scratch_table(
        build_quantile_sketches(statistics.filter(~col("base_failed")), rules)
    )
    thresholds = scratch_table(
        compute_adaptive_thresholds(sketches, rules, min_documents)
    )

    def flag_violation(rule: QualityRule) -> Column:
        bounds = col("fences")[rule.name]
        return when(
            ~rule.value().between(bounds["low"], bounds["high"]), lit(rule.name)
        )

    return (
        join_null_safe(statistics, broadcast_if_small(thresholds), GROUP_KEYS, "left")
        .withColumn("failed_rules", array_compact(array(*map(flag_violation, rules))))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("fences")
    )
