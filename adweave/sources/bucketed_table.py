"""Bucket a large table by its join key so that later joins do not have to shuffle it."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweave.operators.joins import broadcast_if_small
from adweave.runtime import checkpoint, get_task_count
from adweave.sources import files

BUCKET_BYTES = 128 * 1024 * 1024
# Keys with more rows than this are skewed and are joined separately from the bucketed join.
HOT_KEY_ROWS = 1_000_000

# Each write attempt gets a new subfolder, prefixed with its bucket count and this separator.
_BUCKETS = "-buckets-"


@contextmanager
def bucketed(rows: DataFrame, key: str, folder: str, size: int) -> Iterator[DataFrame]:
    """Yield ``rows`` as a bucketed, sorted table in ``folder``, writing it first if needed.

    ``size`` is the estimated size in bytes. Each folder must correspond to one version of the data.
    Spark keeps bucketing metadata only in its catalog, so the table is registered there until exit.
    """
    spark = rows.sparkSession
    table_name = f"adweave_{uuid.uuid4().hex}"
    attempts = files.list_names(spark, folder)
    completed = [
        attempt for attempt in attempts if files.is_done(spark, f"{folder}/{attempt}")
    ]
    target_buckets = max(math.ceil(size / BUCKET_BYTES), get_task_count(spark))
    attempt = (
        completed[0] if completed else f"{target_buckets}{_BUCKETS}{uuid.uuid4().hex}"
    )
    num_buckets = int(attempt.split(_BUCKETS)[0])
    path = files.qualify_path(spark, f"{folder}/{attempt}")
    try:
        if completed:
            bucket_spec = (
                f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS"
            )
            ddl = f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) USING parquet"
            spark.sql(f"{ddl} {bucket_spec} LOCATION :path", {"path": path})
        else:
            writer = (
                rows.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(table_name, format="parquet", path=path)
            files.mark_complete(spark, path)
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def join_bucketed(rows: DataFrame, bucketed_df: DataFrame, key: str) -> DataFrame:
    """Join materialised rows to a bucketed table without shuffling the bucketed side.

    Spark cannot split a skewed bucket, so hot keys are joined separately.
    """
    rows = rows.filter(col(key).isNotNull())
    hot_keys_df = checkpoint(
        rows.groupBy(key).count().filter(col("count") > HOT_KEY_ROWS).select(key)
    )
    if hot_keys_df.isEmpty():
        return rows.join(bucketed_df, key)
    hot_keys_df = broadcast_if_small(hot_keys_df)
    hot_matches_df = broadcast_if_small(
        checkpoint(bucketed_df.join(hot_keys_df, key, "semi"))
    )
    non_skewed_df = rows.join(hot_keys_df, key, "anti").join(bucketed_df, key)
    return non_skewed_df.unionByName(rows.join(hot_matches_df, key))
