"""Convert each vendor CSV file to its own typed Parquet dataset.

A file's *layout* is its header plus the inferred column types. All files are profiled in a single
scan, and files with the same layout are written together.
"""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    when,
)

from adweave.functions.text import is_in_values
from adweave.jobs import job
from adweave.runtime import (
    checkpoint,
    resolve_output_root,
    run_concurrently,
    small_frame,
    temporary_folder,
)
from adweave.sources import files
from adweave.sources.csv_files import (
    FILE_PARTITION_PREFIX,
    RECORD_COUNT_COLUMN_NO,
    CsvFiles,
    LandingZone,
    field_at,
    profile_fields,
    deduplicate_column_names,
)
from adweave.sources.sinks import write_table

_FILE_STATS_SCHEMA = (
    "file_name string, records bigint, null_cells bigint, parquet_bytes bigint"
)


def write_per_file(
    rows: DataFrame, without_rows: Iterable[str], folder: str
) -> list[str]:
    """Overwrite the partition of each ``file_name`` in ``rows`` in a single write.

    Also write an empty dataset for each file in ``without_rows``, and return those paths.
    """
    spark = rows.sparkSession
    empty_df = rows.drop("file_name").limit(0)
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(folder, mode="overwrite", partitionBy="file_name")
    paths = [
        f"{folder}/{FILE_PARTITION_PREFIX}{files.escape_partition_value(spark, name)}"
        for name in without_rows
    ]
    run_concurrently(spark, (partial(write_table, empty_df, path) for path in paths))
    return paths


def _group_files_by_schema(csv_files: CsvFiles) -> DataFrame:
    """Collect file ``names``, ``paths`` and ``empty`` file names per ``header`` and ``types``."""
    type_map = map_from_entries(collect_list(struct("column_no", "storage_type")))
    profiles = (
        profile_fields(csv_files.records)
        .groupBy("file_name")
        .agg(type_map.alias("found"))
    )
    inferred_types = col("found")
    file_name = col("file_name")
    types = transform(
        "header", lambda _, i: coalesce(inferred_types[i + 1], lit("string"))
    )
    return (
        csv_files.headers.join(profiles, "file_name", "left")
        .groupBy("header", types.alias("types"))
        .agg(
            collect_list(file_name).alias("names"),
            flatten(collect_list("paths")).alias("paths"),
            collect_list(
                when(inferred_types[RECORD_COUNT_COLUMN_NO].isNull(), file_name)
            ).alias("empty"),
        )
    )


def _convert_to_parquet(records: DataFrame, layout: Row, folder: str) -> DataFrame:
    """Write the files of one layout as Parquet, then read them back to compute per-file stats."""
    spark = records.sparkSession
    column_names = deduplicate_column_names(layout.header, ["file_name", "_metadata"])
    columns = (
        field_at(i).cast(data_type).alias(name, metadata={"header": raw_name})
        for i, (name, raw_name, data_type) in enumerate(
            zip(column_names, layout.header, layout.types)
        )
    )
    typed_df = records.filter(is_in_values("file_path", layout.paths)).select(
        *columns, "file_name"
    )
    empty_outputs = zip(layout.empty, write_per_file(typed_df, layout.empty, folder))

    column_aliases = [f"c{i}" for i in range(len(column_names))]
    null_count = size(array_remove(array(*map(isnull, column_aliases)), False))
    output_df = spark.read.schema(typed_df.schema).parquet(files.literal(folder))
    return checkpoint(
        output_df.filter(is_in_values("file_name", layout.names))
        .select("*", "_metadata.file_path", "_metadata.file_size")
        .toDF(*column_aliases, "file_name", "part", "bytes")
        .groupBy("file_name", "part", "bytes")
        .agg(count("*").alias("records"), F.sum(null_count).alias("nulls"))
        .groupBy("file_name")
        .sum("records", "nulls", "bytes")
        .union(
            small_frame(
                spark,
                ((name, 0, 0, files.size(spark, path)) for name, path in empty_outputs),
                _FILE_STATS_SCHEMA,
            )
        )
    )


@job
def csv_to_parquet(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each CSV file to its own typed Parquet dataset, and report sizes before and after.

    Types are inferred from every value in a file, so casting never turns a value into null.
    """
    output_path = f"{resolve_output_root(spark, out_dir)}/converted"
    with temporary_folder(spark) as temp_dir:
        csv_files = LandingZone(spark, csv_dir).read(temp_dir)
        layouts = _group_files_by_schema(csv_files).collect()
        conversions = (
            partial(_convert_to_parquet, csv_files.records, layout, output_path)
            for layout in layouts
        )
        stats_dfs = run_concurrently(spark, conversions)
    return (
        reduce(DataFrame.union, stats_dfs, small_frame(spark, [], _FILE_STATS_SCHEMA))
        .join(
            csv_files.headers.withColumnRenamed("header", "column_names"), "file_name"
        )
        .select(
            "file_name",
            "column_names",
            "records",
            "null_cells",
            "csv_bytes",
            "parquet_bytes",
        )
    )
