"""Streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from adweave.cli import load_jobs
from adweave.streaming import auctions, expected_sql, plays
from adweave.streaming.runner import TriggerConfig
from tests import hostile
from tests.support import TableWriter, assert_matches_sql, at, rows, session

STREAMING_JOBS = {
    name: job for name, job in load_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory) -> dict[str, list[dict]]:
    source = TableWriter(tmp_path_factory.mktemp("arrivals"))
    hostile.populate_tables(source, seed=1)
    rows_by_table = {}
    for name in ("won_sessions", "product_events", "delivery_buckets", "model_store"):
        rows_by_table[name] = pq.read_table(
            source.folder / f"{name}.parquet"
        ).to_pylist()
        random.Random(0).shuffle(rows_by_table[name])
    return rows_by_table


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_failure_between_write_and_commit(
    spark, shuffled, tables, out, monkeypatch, name
):
    def append_chunk(chunk_index: int) -> None:
        for table in ("won_sessions", "product_events", "delivery_buckets"):
            tables.add(table, shuffled[table][chunk_index::3])

    def write_then_fail(
        *args, original_write=DataFrameWriter.parquet, **kwargs
    ) -> None:
        original_write(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    tables.add("model_store", shuffled["model_store"])
    append_chunk(0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        STREAMING_JOBS[name](spark, tables.dir, out)
    append_chunk(1)
    append_chunk(2)
    result_df = STREAMING_JOBS[name](
        spark, tables.dir, out, TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(result_df, tables.dir, getattr(expected_sql, name.upper()))


def test_late_event_in_backdated_file_merges_play_sessions(spark, tables, out):
    def append_events(*minutes: int):
        times = {minute: at(f"2024-03-10 02:{minute:02d}") for minute in minutes}
        tables.add(
            "product_events", [(n, "T1", "s", ts, ts) for n, ts in times.items()]
        )

    def run_sessionization():
        sessions = rows(plays.stream_play_sessions(spark, tables.dir, out))
        return [
            (start.minute, end.minute, count) for _, start, end, count, *_ in sessions
        ]

    append_events(0, 10, 30)
    assert run_sessionization() == [(0, 0, 1), (10, 10, 1), (30, 30, 1)]
    append_events(5, 10)
    os.utime(max(tables.folder.rglob("part-*")), (1e9, 1e9))
    assert run_sessionization() == run_sessionization() == [(0, 10, 3), (30, 30, 1)]


def test_micro_batch_pushes_date_filter_down_to_plays_scan(
    spark, tables, out, written_plans
):
    times = ["01 12:00", "09 23:57", "10 00:06", "10 00:01", "09 23:53"]
    for event_id, event_time in enumerate(at(f"2024-03-{text}") for text in times):
        tables.add("product_events", [(event_id, "T1", "s", event_time, event_time)])
    df = plays.stream_play_sessions(
        spark, tables.dir, out, TriggerConfig(files_per_batch=1)
    )
    assert rows(df, "event_count") == [(1,), (4,)]
    scans = re.findall(
        r"FileScan.*live_plays.*PushedFilters: (.*)", "\n".join(written_plans)
    )
    assert scans and all(
        "GreaterThanOrEqual(last_day,2024-03-" in filters for filters in scans
    )


def test_exposure_updates_without_scanning_output_table(
    spark, tables, out, written_plans
):
    for i, day in enumerate([10, 8, 10]):
        tables.add(
            "won_sessions", [session(i, impression_time=at(f"2024-03-{day:02d}"))] * 2
        )
    df = auctions.stream_user_exposure(
        spark, tables.dir, out, TriggerConfig(files_per_batch=1)
    )
    assert rows(df) == [("c1", "u1", 3, at("2024-03-08"), at("2024-03-10"), 2, 2)]
    assert not any("live_exposure/table" in plan for plan in written_plans)


def test_reloads_models_only_when_model_store_changes(spark, tables, out, monkeypatch):
    load_scorer = auctions.published_scorer
    loaded_scorers = []

    def publish_model(day: int) -> None:
        model = [
            ("installRate", "", "", 0.1),
            ("scalingFactors", "city", "", float(day)),
        ]
        tables.add("model_store", [("87", date(2024, 3, day), *row) for row in model])

    def load_then_publish(latest_models):
        loaded_scorers.append(load_scorer(latest_models))
        if len(loaded_scorers) == 1:
            publish_model(day=4)
        return loaded_scorers[-1]

    monkeypatch.setattr(auctions, "published_scorer", load_then_publish)
    publish_model(day=2)
    for session_id in range(3):
        tables.add("won_sessions", [session(session_id)])
    df = auctions.stream_bid_scoring(
        spark, tables.dir, out, TriggerConfig(files_per_batch=1)
    )
    assert rows(df, "gamma") == [(1.0,), (2.0,), (2.0,)] and len(loaded_scorers) == 2


def test_bounded_deduplication_state_counts_late_rows_once(spark, tables, out):
    recent = session(1)
    late = session(2, impression_time=at("2020-01-01"))
    tables.add("won_sessions", [recent])
    tables.add("won_sessions", [recent, late, late])
    trigger = TriggerConfig(files_per_batch=1, copies_within_hours=1)
    totals_df = auctions.stream_campaign_activity(spark, tables.dir, out, trigger)
    assert rows(totals_df, "impressions") == [(1,), (1,)]


def test_polling_stream_processes_new_files_until_stopped(spark, tables, out):
    def append_and_await_commit(batch_id: int) -> None:
        tables.add("won_sessions", [session(batch_id)])
        commit_path = out / "live_activity" / "progress" / "commits" / str(batch_id)
        deadline = time.monotonic() + 120
        while not commit_path.exists() and time.monotonic() < deadline:
            time.sleep(0.2)

    (tables.folder / "won_sessions.parquet").mkdir(parents=True)
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(poll_seconds=1)
        future = pool.submit(
            auctions.stream_campaign_activity, spark, tables.dir, out, trigger
        )
        try:
            append_and_await_commit(0)
            append_and_await_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result(), "impressions") == [(2,)]


def test_stream_leaves_spark_conf_unchanged(spark, tables):
    tables.add("product_events", [])
    original_conf = spark.conf.getAll
    plays.stream_event_counts(spark, tables.dir)
    assert spark.conf.getAll == original_conf
