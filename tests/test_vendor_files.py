"""Tests for converting vendor CSV files to Parquet and incrementally joining them to users."""

import re
from datetime import date
from decimal import Decimal

import pytest
from py4j.java_gateway import JavaMember
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, spark_partition_id

from adweave.plans.ingest import vendor_files, vendor_join
from adweave.sources import bucketed_table
from adweave.sources.tables import table_path
from tests.support import assert_rows, history, rows


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def join(spark, tables, landing, out):
    """Return a function that runs the join and collects selected columns of all output so far."""

    def run_join(**options) -> list[tuple]:
        users_path = table_path(tables.dir, "user_histories")
        df = vendor_join.incremental_user_file_join(
            spark, str(landing), users_path, out, **options
        )
        return rows(df, "file_name", "user_id", "opens", "impressions")

    tables.add("user_histories", [history("AB", ["a"], impressions=3)])
    return run_join


@pytest.fixture
def configured(spark):
    keys = []
    yield lambda key, value: (keys.append(key), spark.conf.set(key, value))
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def jvm_calls(monkeypatch) -> list[str]:
    calls, real_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or real_call(*args)
    )
    return calls


def test_conversion_preserves_values_and_is_idempotent(spark, landing, out):
    header = "id,Id,,a.b c,huge,flag,day"
    lines = [
        header,
        f'+1,"x,""y""",,1e3,{"9" * 25},TRUE,2024-02-29,surplus',
        "",
        "2, ,,5",
    ]
    (landing / "odd [1].csv").write_text("\n".join(lines) + "\n")
    multipart_dir = landing / "pieces.csv"
    multipart_dir.mkdir()
    for name, text in {
        "0": "",
        "1": "n\r\n1\r2\n",
        "2": "n\n \n",
        "_SUCCESS": "",
    }.items():
        (multipart_dir / name).write_text(text)
    (landing / "still arriving.csv").mkdir()
    (landing / "still arriving.csv" / "0").write_text("n\n")

    for _ in range(2):
        report_df = vendor_files.csv_to_parquet(spark, str(landing), out)
        assert rows(report_df.filter("parquet_bytes > 0").drop("parquet_bytes")) == [
            (
                "odd [1].csv",
                header.split(","),
                2,
                5,
                (landing / "odd [1].csv").stat().st_size,
            ),
            ("pieces.csv", ["n"], 3, 0, 11),
        ]
    assert_rows(
        spark.read.parquet(f"{out}/converted/file_name=odd*"),
        [
            (1, 'x,"y"', None, 1000.0, Decimal("9" * 25), True, date(2024, 2, 29)),
            (2, " ", None, 5.0, None, None, None),
        ],
    )


def test_same_schema_files_share_one_write_and_can_be_truncated(
    spark, landing, out, written_plans
):
    def convert_and_count() -> list[tuple]:
        return rows(
            vendor_files.csv_to_parquet(spark, str(landing), out),
            "file_name",
            "records",
        )

    for name in "abcde":
        (landing / name).write_text("file_name,n\nx,1\n")
    assert convert_and_count() == [(name, 1) for name in "abcde"]
    assert (
        sum(" AS n#" in plan and "FileScan text" in plan for plan in written_plans) == 1
    )
    (landing / "a").write_text("file_name,n\n")
    assert convert_and_count() == [("a", 0), *((name, 1) for name in "bcde")]


def test_split_file_drops_header_but_keeps_rows_matching_it(
    spark, landing, out, configured
):
    configured("spark.sql.files.maxPartitionBytes", "64")
    (landing / "long.csv").write_text("n,m\n" + "1,2\nn,m\n" * 60)
    (landing / "blank.csv").write_text("\n1\n")
    report_df = vendor_files.csv_to_parquet(spark, str(landing), out)
    assert rows(report_df, "column_names", "records") == [([""], 1), (["n", "m"], 120)]


@pytest.mark.usefixtures("fixed_plans")
def test_planning_cost_ignores_file_count(
    spark, landing, written_plans, jvm_calls, configured
):
    # Raise the threshold, or Spark runs an extra job to list more than 32 directories.
    configured("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
    tracker = spark.sparkContext.statusTracker()

    def measure_cost(num_files: int) -> tuple[int, int, int]:
        for i in range(num_files):
            (landing / f"{i}.csv").write_text(f"n,text\n{i},\n")
        previous_job_id = max(tracker.getJobIdsForGroup(), default=-1)
        del written_plans[:], jvm_calls[:]
        report_df = vendor_files.csv_to_parquet(spark, str(landing))
        num_calls = len(jvm_calls)
        num_scans = "".join(written_plans).count("FileScan")
        num_jobs = max(tracker.getJobIdsForGroup()) - previous_job_id
        assert rows(report_df, "records", "null_cells") == [(1, 1)] * num_files
        return num_jobs, num_scans, num_calls

    (num_jobs, num_scans, num_calls), large_run_cost = measure_cost(10), measure_cost(
        1_000
    )
    assert large_run_cost == (num_jobs, num_scans, pytest.approx(num_calls, abs=50))


def test_join_skips_already_processed_files(spark, join, landing, out):
    out_dir = out / "joined_user_files"
    assert join() == []
    (landing / "1").write_text("opens,user_id,impressions\n4,aB,theirs\nn/a,ab\n5,\n")
    (landing / "none ü%41.csv").write_text("user_id\nunknown\n")
    (landing / "odd= 100%+.csv").write_text("user_id\nab\n")
    initial_rows = [
        ("1", "ab", None, 3),
        ("1", "ab", 4, 3),
        ("odd= 100%+.csv", "ab", None, 3),
    ]
    assert join() == initial_rows
    assert {"impressions_3", "dates"} < set(
        spark.read.parquet(f"{out_dir}/file_name=1").columns
    )

    for name in ("1", "none ü%41.csv", "z.csv"):
        (landing / name).write_text("user_id,opens\nab,9\n")
    assert join() == join() == initial_rows + [("z.csv", "ab", 9, 3)]
    assert len({part.parent for part in out_dir.glob("file_name=*/part-*")}) == 4


def test_batch_failing_after_write_is_replayed_without_duplicates(
    join, landing, monkeypatch
):
    written_batches = []
    original_write = vendor_join.write_per_file

    def write_then_fail_once(df, *args):
        original_write(df, *args)
        written_batches.append(rows(df, "file_name"))
        assert len(written_batches) != 2, "stopped"

    monkeypatch.setattr(vendor_join, "write_per_file", write_then_fail_once)
    for name in "abc":
        (landing / name).write_text("user_id\nab\n")
    with pytest.raises(StreamingQueryException, match="stopped"):
        join(files_per_batch=1)
    assert join(files_per_batch=1) == [(name, "ab", None, 3) for name in "abc"]
    assert len(written_batches) == 4 and written_batches[1] == written_batches[2]


def test_multipart_directory_waits_for_success_marker_and_is_joined_once(join, landing):
    (multipart_dir := landing / "pieces.csv").mkdir()
    (multipart_dir / "0").write_text("opens,user_id\n1,ab\n")
    (multipart_dir / "1").write_text("2,ab\n")
    assert join(files_per_batch=1) == []
    (multipart_dir / "_SUCCESS").touch()
    expected = [("pieces.csv", "ab", opens, 3) for opens in (1, 2)]
    assert join() == expected
    (multipart_dir / "2").write_text("3,ab\n")
    assert join() == expected


def test_processed_files_add_no_jvm_calls(join, landing, jvm_calls):
    def count_idle_run_calls(num_files: int) -> int:
        for i in range(num_files):
            (landing / f"{i}.csv").write_text("user_id\nab\n")
        assert len(join()) == num_files
        jvm_calls.clear()
        join()
        return len(jvm_calls)

    assert count_idle_run_calls(3) == pytest.approx(count_idle_run_calls(120), abs=20)


def test_users_are_bucketed_once_and_joined_without_shuffle(
    join, tables, landing, written_plans, many_partitions
):
    def ingest_file(name: str) -> str:
        written_plans.clear()
        (landing / name).write_text("user_id\nab\nnew\n")
        join()
        return "\n".join(written_plans)

    assert "user_histories" in ingest_file("1") and "user_histories" not in ingest_file(
        "2"
    )
    (plan,) = (
        plan.partition("SortMergeJoin")[2]
        for plan in written_plans
        if "Bucketed" in plan
    )
    _, user_side = re.split("FileScan", plan, maxsplit=1)
    assert "Bucketed: true" in user_side and "Exchange" not in user_side

    tables.add("user_histories", [history("NEW")])
    ingest_file("3")
    assert [row[:2] for row in join()] == [
        ("1", "ab"),
        ("2", "ab"),
        ("3", "ab"),
        ("3", "new"),
    ]


def test_hot_key_does_not_skew_bucketed_join(spark, out, many_partitions, monkeypatch):
    monkeypatch.setattr(bucketed_table, "HOT_KEY_ROWS", 100)
    keys_df = spark.range(0, 6_000, numPartitions=8).select(
        expr("if(id % 2 = 0, 7, id) AS id")
    )
    with bucketed_table.bucketed(spark.range(5_000), "id", str(out), size=0) as table:
        joined_df = bucketed_table.join_bucketed(keys_df, table, "id")
        row_counts = [
            n for _, n in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert (
        sum(row_counts) == 5_500
        and max(row_counts) < 600
        and not spark.catalog.listTables()
    )


def test_special_file_names_are_not_silently_lost(
    spark, join, landing, out, caplog, written_plans
):
    (landing / "file_name=.d%3A.csv").mkdir()
    (landing / "file_name=.d%3A.csv" / "_SUCCESS").touch()
    for i, name in enumerate(
        ["a.csv", "_b.csv", ".c.csv.tmp", "file_name=.d%3A.csv/0"]
    ):
        (landing / name).write_text(f"user_id,own{i}\nab,x\n")
    expected = [(".d:.csv",), ("_b.csv",), ("a.csv",)]

    df = vendor_files.csv_to_parquet(spark, str(landing), out)
    assert (
        rows(df.filter("records = 1"), "file_name") == expected
        and ".c.csv.tmp" in caplog.text
    )
    assert [row[:1] for row in join()] == expected
    assert sum("user_histories" in plan for plan in written_plans) == 1
    (landing / "_b.csv").write_text("user_id\n")
    (landing / "_c.csv").write_text("user_id\nab\n")
    assert [row[:1] for row in join()] == sorted([*expected, ("_c.csv",)])
