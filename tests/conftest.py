import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import TableWriter, get_executed_plan


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xms800m -Xmn400m")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.maxMetadataStringLength", "2000")
        # The sample data spans a DST change in this zone, exposing any session time zone dependence.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(spark, tmp_path) -> TableWriter:
    """Return a table writer backed by an empty data directory."""
    return TableWriter(tmp_path / "data")


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of every DataFrame checkpointed or written during the test."""
    plans = []

    def with_plan_capture(method, df_arg_index: int):
        def wrapper(*args):
            plans.append(get_executed_plan(args[df_arg_index]))
            return method(*args)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint, 0)
    )
    monkeypatch.setattr(
        DataFrameWriter, "__init__", with_plan_capture(DataFrameWriter.__init__, 1)
    )
    return plans


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def fixed_plans(spark, many_partitions):
    """Disable adaptive query execution, whose job count depends on stage completion order."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
