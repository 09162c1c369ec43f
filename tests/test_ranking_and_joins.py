import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    lit,
    ntile,
    randn,
    repeat,
    when,
)

from adweave.operators import joins, ranking
from adweave.runtime import small_frame
from tests.support import assert_rows, get_executed_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed data with a null key and one duplicated row that makes up a third of all rows."""
    rng = random.Random(1)
    records = [
        (rng.choice(["hot"] * 8 + ["b", None]), rng.randrange(200)) for _ in range(600)
    ]
    records += [("hot", 77)] * 300 + [("tiny", 2), ("tiny", 1)]
    return small_frame(spark, records, "key string, value int")


def test_running_total_matches_window_function(skewed):
    counts_df = skewed.groupBy("key", "value").count()
    window = Window.partitionBy("key")
    preceding_sum = F.sum("count").over(window.orderBy(desc("value"))) - col("count")
    expected_df = counts_df.select("*", preceding_sum, F.sum("count").over(window))
    result_df = ranking.running_total(counts_df, ["key"], [desc("value")], col("count"))
    assert_rows(result_df, rows(expected_df))


def compute_ntile_means(df, num_bins: int, avg_cols: list[str]) -> list[tuple]:
    bin_no = ntile(num_bins).over(
        Window.partitionBy("key").orderBy(asc_nulls_last("value"), "tie")
    )
    grouped = df.withColumn("bin_no", bin_no).groupBy("key", "bin_no")
    return rows(grouped.agg(count("*"), *map(avg, avg_cols)))


@pytest.mark.parametrize("bins", [1, 30])
def test_bins_match_ntile(skewed, bins):
    nullable_col = when(col("value") % 3 == 0, F.hash("value") % 1_000)
    df = skewed.withColumns({"tie": lit(0), "mark": nullable_col})
    avg_cols = ["value", "mark"]
    result_df = ranking.equal_count_bins(df, ["key"], "value", ["tie"], bins, avg_cols)
    assert_rows(result_df, compute_ntile_means(df, bins, avg_cols))


def test_bins_handle_ties_and_extreme_scores(spark):
    scores = [
        None,
        0.0,
        -0.0,
        1e-12,
        -1e-12,
        0.5,
        0.5000001,
        -3.0,
        1e308,
        -math.inf,
        math.nan,
    ]
    records = [
        ("a", scores[tiebreaker % len(scores)], tiebreaker) for tiebreaker in range(200)
    ]
    df = small_frame(spark, records, "key string, value double, tie int")
    result_df = ranking.equal_count_bins(df, ["key"], "value", ["tie"], 7, ["tie"])
    assert_rows(result_df, compute_ntile_means(df, 7, ["tie"]))
    assert not rows(
        ranking.equal_count_bins(df.limit(0), ["key"], "value", [], 7, ["tie"])
    )


def test_bins_rank_only_rows_near_bin_boundaries(spark, monkeypatch):
    row_counts = []
    running_total = ranking.running_total

    def running_total_spy(input_df, *args):
        row_counts.append(input_df.count())
        return running_total(input_df, *args)

    monkeypatch.setattr(ranking, "running_total", running_total_spy)
    df = (
        spark.range(60_000).select(lit("a"), randn(1), "id").toDF("key", "value", "tie")
    )
    result_df = ranking.equal_count_bins(df, ["key"], "value", ["tie"], 30, ["tie"])
    assert_rows(result_df, compute_ntile_means(df, 30, ["tie"]))
    assert sum(row_counts) < 60_000 * 0.03


def test_area_under_roc_counts_ties_as_half(spark):
    records = [
        ("a", 1, False),
        ("a", 2, False),
        ("a", 2, True),
        ("a", 3, True),
        ("b", 1, True),
    ]
    df = small_frame(spark, records, "key string, score int, hit boolean")
    result_df = ranking.area_under_roc(df, ["key"], "score", "hit")
    assert_rows(result_df, [("a", 4, 2, 0.875), ("b", 1, 1, None)])


def test_top_n_rows_returns_same_result_on_both_code_paths(spark, monkeypatch):
    df = spark.range(100)
    take_ordered_df = ranking.top_n_rows(df, [desc("id")], 3)
    assert "TakeOrderedAndProject" in get_executed_plan(take_ordered_df)
    monkeypatch.setattr(ranking, "MAX_ROWS_TO_MERGE", 2)
    fallback_df = ranking.top_n_rows(df, [desc("id")], 3)
    assert rows(take_ordered_df) == rows(fallback_df) == [(97, 3), (98, 2), (99, 1)]


def test_overlay_matches_null_keys(spark):
    base_df = small_frame(
        spark, [(None, 1), ("a", 1), ("b", 1), ("b", 2)], "key string, value int"
    )
    updates_df = small_frame(spark, [(None, 5), ("b", None), ("c", 5)], base_df.schema)
    assert_rows(
        joins.overlay(base_df, updates_df, ["key"]),
        [(None, 5), ("a", 1), ("b", None), ("c", 5)],
    )


def test_substring_join_matches_brute_force(spark):
    texts = ["Daily North East.xlsx", "north", "abab", "Süd 😀", "", None]
    names = [
        "North",
        "North East",
        "ab",
        "d 😀",
        "",
        "a name longer than any of the texts",
    ]
    joined_df = joins.join_on_substring(
        small_frame(spark, zip(texts), "text string"),
        "text",
        small_frame(spark, zip(names), "name string"),
        "name",
    )
    expected = [
        (name, text)
        for text in texts
        for name in names
        if text is not None and name in text
    ]
    assert_rows(joined_df, expected)


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), 1_000))

    def get_join_plan() -> str:
        return get_executed_plan(
            spark.range(100).join(joins.broadcast_if_small(lookup_df), "id")
        )

    assert "Broadcast" in get_join_plan()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5_000)
    assert "Broadcast" not in get_join_plan()


def test_large_lookup_does_not_prevent_broadcasting_small_lookups(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    combined_df = spark.range(100).withColumn(
        "part", when(col("id") < 3, "few").otherwise("many")
    )
    lookups = joins.split_broadcast_lookups(combined_df, "part", ["few", "many"])
    plans = (
        get_executed_plan(spark.range(100).join(lookup_df, "id"))
        for lookup_df in lookups
    )
    assert ["Broadcast" in plan for plan in plans] == [True, False]
