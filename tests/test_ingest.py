import uuid
from datetime import date

import pytest
from pyspark.sql.functions import lit

from adweave.plans.ingest import sessions
from adweave.sources.tables import SchemaMismatchError, read_table, table_path
from tests.support import event, get_executed_plan, rows, session


@pytest.fixture
def database(spark):
    """Yield an in-memory counters database URL, with a JVM time zone that enters DST on 2024-03-10."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    statement.execute(
        """CREATE TABLE counters ("timeframe_start" TIMESTAMP, "dst" VARCHAR(9),
        "external_line_item_id" VARCHAR(9), "event_type_id" INT, "num_events" BIGINT,
        "aggregate_value1" BIGINT, "aggregate_value2" BIGINT)"""
    )
    for time in ["09 23:00", "10 00:00", "10 00:00", "10 02:00", "10 23:00"]:
        for event_type_id in (1, 2):
            values = f"'2024-03-{time}:00', 'T1', NULL, {event_type_id}, 5, NULL, 7"
            statement.execute(f"INSERT INTO counters VALUES ({values})")
    original_timezone = java.util.TimeZone.getDefault()
    java.util.TimeZone.setDefault(java.util.TimeZone.getTimeZone("America/New_York"))
    yield url
    java.util.TimeZone.setDefault(original_timezone)
    connection.close()


def test_validation_separates_clean_from_quarantined_sessions(spark, tables, out):
    valid = session("fine", event("engagement"))
    late = session("late", d=20240311)
    tables.add(
        "won_sessions",
        [valid, valid, late, session("blank", user_id=" ", rpm_micros=-1)],
    )
    sessions.session_validation(spark, tables.dir, out)
    clean, quarantine = (
        rows(
            spark.read.parquet(f"{out}/validated_sessions/verdict={verdict}"),
            "session_id",
            "status",
        )
        for verdict in ("clean", "quarantine")
    )
    assert (clean, quarantine) == (
        [("fine", "ok"), ("late", "late")],
        [("blank", "missing_id")],
    )


def test_validation_reports_every_schema_mismatch(spark, tables, out):
    tables.add("won_sessions", [session(1)])
    mismatched_df = read_table(spark, tables.dir, "won_sessions").withColumn(
        "d", lit("today")
    )
    mismatched_df.withColumnRenamed("city", "town").write.parquet(
        table_path(out, "won_sessions")
    )
    with pytest.raises(
        SchemaMismatchError, match="d: expected int, found string; city: .*; town: "
    ):
        sessions.session_validation(spark, str(out))


def test_reload_overwrites_only_requested_partition_and_scans_are_pruned(
    spark, tables, out
):
    tables.add(
        "won_sessions", [session(d, d=d) for d in (20240301, 20240302, 20240310)]
    )
    sessions.session_partition_scan(spark, tables.dir, out)
    tables.add("won_sessions", [session(f"late{d}", d=d) for d in (20240301, 20240302)])
    reload_day = date(2024, 3, 2)
    summary_df = sessions.session_partition_scan(
        spark, tables.dir, out, reload_days=[reload_day]
    )
    assert rows(summary_df, "d", "sessions") == [(20240301, 1), (20240302, 2)]
    partition_filters = (
        get_executed_plan(summary_df)
        .partition("PartitionFilters: ")[2]
        .partition("PushedFilters")[0]
    )
    assert "= T1" in partition_filters and ">= 20240227" in partition_filters
