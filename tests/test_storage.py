from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rand

from adweave import runtime
from adweave.runtime import small_frame
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.sinks import write_report
from tests.support import assert_rows, rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, out):
    return KeyedTable(spark, str(out), SCHEMA, ["key"], max_layers=3)


@pytest.fixture
def frame(spark):
    return lambda *records: small_frame(spark, records, SCHEMA)


def test_upserts_match_dict_semantics_across_compactions(table, frame):
    expected = {}
    assert rows(table.read()) == []
    for step in range(9):
        updates = {None: step, f"k{step % 4}": step}
        deleted_key = f"k{(step + 1) % 4}"
        table.upsert(frame(*updates.items()), removed=frame((deleted_key, None)))
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if key != deleted_key
        }
        assert_rows(table.read(), expected.items())


def test_upsert_replaces_all_rows_for_a_key(table, frame):
    table.upsert(frame(("a", 1), ("a", 2), ("b", 1), ("b", 2)))
    table.upsert(frame(("a", 3)))
    assert_rows(table.read(), [("a", 3), ("b", 1), ("b", 2)])


def test_uncommitted_write_is_ignored_and_can_be_retried(table, frame, out):
    table.upsert(frame(("a", 1)))
    table.upsert(frame(("a", 2)), label="day")
    next(out.glob("*_day/_SUCCESS")).unlink()
    assert_rows(table.read(), [("a", 1)])
    table.upsert(frame(("a", 3)), label="day")
    table.upsert(frame(("a", 4)), label="day")
    assert_rows(table.read(), [("a", 3)])


def test_upsert_changed_skips_write_for_unchanged_rows(table, frame, out):
    for _ in range(2):
        table.upsert_changed(frame((None, 1), ("a", None)))
    assert len(list(out.iterdir())) == 1


def test_write_report_round_trips_values(frame, out):
    texts = [
        None,
        "",
        " ",
        ' "a", b ',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        "é😀",
        "\uffff",
    ]
    records = [(text, i) for i, text in enumerate(texts)] + [("no value", None)]
    assert_rows(write_report(frame(*records), str(out / "odd [name]")), records)


def test_write_report_does_not_overwrite_directory_with_unrelated_files(frame, out):
    out.mkdir()
    (out / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_report(frame(("a", 1)), str(out))
    assert (out / "notes.txt").read_text() == "keep"


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpointed_df = runtime.checkpoint(spark.range(3).select(rand().alias("value")))
    assert rows(checkpointed_df) == rows(checkpointed_df)
    assert runtime.get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
