"""Helpers for writing streams to tables with checkpointing, so they can be restarted safely."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, spark_partition_id

from adweave.runtime import small_frame, get_task_count
from adweave.sources import files
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.sinks import write_table

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and deduplication settings for a file stream.

    By default the stream processes all available files and returns, which suits scheduled jobs.
    With ``poll_seconds`` it polls for new files until it is stopped.

    Deduplication state is retained indefinitely unless duplicates are known to arrive within
    ``copies_within_hours``. Setting it bounds the largest part of the state, and must be done from
    the stream's first run. The watermark uses processing time, so late rows are not dropped.

    ``copy_lanes`` is the number of salt buckets that a row's duplicates are spread across. If rows
    are never redelivered in bulk, setting it to 1 halves the deduplication state. It also cannot
    change after the first run.
    """

    files_per_batch: int | None = 1_000
    poll_seconds: int | None = None
    copies_within_hours: int | None = None
    copy_lanes: int = 256


AVAILABLE_NOW = TriggerConfig()


def deduplicate_stream(
    stream: DataFrame, key: str, trigger: TriggerConfig
) -> DataFrame:
    """Deduplicate rows by key, within and across micro-batches.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. Deduplicating on
    a salted key first prevents bulk redeliveries from causing skew.
    """
    drop_duplicates = DataFrame.dropDuplicates
    if trigger.copies_within_hours is not None:
        stream = stream.withColumn("_arrived", current_timestamp())
        stream = stream.withWatermark(
            "_arrived", f"{trigger.copies_within_hours} hours"
        )
        drop_duplicates = DataFrame.dropDuplicatesWithinWatermark
    if trigger.copy_lanes > 1:
        stream = stream.withColumn("_lane", spark_partition_id() % trigger.copy_lanes)
        stream = drop_duplicates(stream, [key, "_lane"])
    return drop_duplicates(stream, [key]).drop("_arrived", "_lane")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    stream_dir: str,
    trigger: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of new or changed rows.

    The checkpoint is stored under ``stream_dir``. After a restart, the last micro-batch may be
    replayed with the same batch ID.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if trigger.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.poll_seconds} seconds")
    shuffle_config = {"spark.sql.shuffle.partitions": str(get_task_count(spark))}
    with _temporary_conf_defaults(spark, _STATE_STORE_CONFIG | shuffle_config):
        query = writer.start(checkpointLocation=f"{stream_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    changes: DataFrame, keys: Sequence[str], stream_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Upsert a stream's changed rows into the table under ``stream_dir`` and return the table.

    Each row holds the full current value for its key, so replaying a micro-batch is idempotent.
    """
    table = KeyedTable(
        changes.sparkSession, f"{stream_dir}/table", changes.schema, keys
    )
    run_stream(changes, stream_dir, trigger, lambda batch_df, _: table.upsert(batch_df))
    return table.read()


def append_stream_idempotently(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    stream_dir: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Append each transformed micro-batch to the table under ``stream_dir`` and return the table.

    Each micro-batch is written to its own partition, which is overwritten on replay.
    """
    spark = stream.sparkSession
    table_path = f"{stream_dir}/table"
    empty_df = small_frame(spark, [], schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            transform(batch_df).select(empty_df.columns),
            f"{table_path}/batch={batch_id}",
        )

    run_stream(stream, stream_dir, trigger, append_batch)
    if not files.is_folder(spark, table_path):
        return empty_df
    return (
        spark.read.schema(schema)
        .parquet(files.literal(table_path))
        .select(empty_df.columns)
    )
