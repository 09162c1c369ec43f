"""Cluster utilities for jobs: shared storage, reliable checkpoints and parallelism."""

import itertools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweave.sources.files import get_fs_and_path

T = TypeVar("T")
Materialiser = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="adweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_root(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared folder for ad hoc runs."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/adweave-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and clean up its shuffle files, back to any stored or cached input.

    Otherwise the files stay on disk until the driver happens to run garbage collection.
    """
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame with its current partitioning, and unpersist it on exit.

    Lineage is preserved, so partitions are recomputed after executor loss.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def cached_then_released(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame like ``cached``, and also clean up its shuffle files on exit."""
    with cached(df):
        lineage_rdd = df.select("*").rdd
        yield df
    lineage_rdd.cleanShuffleDependencies(blocking=True)


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet.

    Unlike ``checkpoint``, this provides size statistics and lets filters skip files.
    """
    return _materialise_to_parquet(df, resolve_output_root(df.sparkSession, None))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named subfolder of the shared folder, and delete it on exit."""
    folder = resolve_output_root(spark, None)
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like ``scratch_table`` for large intermediate results, deleted on exit."""
    with temporary_folder(spark) as folder:
        table_ids = itertools.count()
        yield lambda df: _materialise_to_parquet(df, f"{folder}/{next(table_ids)}")


def small_frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with a size known to the query planner."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose cost is not reflected in their input size.

    Uses ``spark.sql.shuffle.partitions`` if set, otherwise one task per core.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(shuffle_partitions or spark.sparkContext.defaultParallelism)


def apply_by_key(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., pa.Table],
    schema: str,
    *args,
) -> DataFrame:
    """Apply ``func(group, *args)`` to each group. The caller must bound the group size.

    Groups are spread over ``get_task_count`` partitions, as byte size is a poor proxy for cost.
    """

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group, *args)

    repartitioned_df = df.repartition(get_task_count(df.sparkSession), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key before expensive parsing, if the scan would leave cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(get_task_count(spark), key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
