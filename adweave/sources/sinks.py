"""Writers for Parquet tables, CSV reports and upload files.

Each writer overwrites only its target folder, which jobs name by output and date. A rerun therefore
leaves no stale files and never affects another date. Writers refuse to overwrite a folder that
contains unrelated files.
"""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from adweave.sources import files

# Maximum number of lines the ad exchange accepts per upload file.
MAX_UPLOAD_LINES = 180_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is set to a sentinel that never appears in a report.
_NULL_SENTINEL = uuid.uuid4().hex


def date_partition_path(folder: str, day: date, partition_col: str = "run_date") -> str:
    """Return a date's Hive-style partition path, so Spark reads ``folder`` as partitioned."""
    return f"{folder}/{partition_col}={day.isoformat()}"


def find_previous_table_path(
    spark: SparkSession, partition_path: str, table: str
) -> str | None:
    """Return the table's path in the latest earlier date partition where it is complete, if any."""
    root, _, current_partition = partition_path.rpartition("/")
    earlier_paths = [
        f"{root}/{name}/{table}"
        for name in files.list_names(spark, root)
        if name < current_partition
    ]
    return next(
        (path for path in reversed(earlier_paths) if files.is_done(spark, path)), None
    )


def rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Colocate each output partition's rows; adaptive execution splits large ones across tasks."""
    return df.hint("rebalance", *partition_cols)


def _validate_output_folder(df: DataFrame, folder: str) -> str:
    """Return ``folder`` after checking that it contains only part files and partition folders."""
    for entry in files.list_folder(df.sparkSession, folder):
        if not (
            "=" in entry.name if entry.is_folder else entry.name.startswith("part-")
        ):
            raise FileExistsError(
                f"{entry.path} is no job's output, so {folder} is not replaced."
            )
    return folder


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, which also truncates the lineage."""
    df.write.parquet(
        _validate_output_folder(df, folder),
        mode="overwrite",
        partitionBy=list(partition_by),
    )
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(folder))


def report_writer(df: DataFrame):
    """Return a CSV writer that adds a header and preserves whitespace, quotes and line breaks."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def report_reader(spark: SparkSession, schema: StructType):
    """Return a CSV reader that round-trips the output of ``report_writer`` exactly."""
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL)
    )


def write_report(df: DataFrame, folder: str) -> DataFrame:
    """Write a CSV report and read it back. Part files, sorted by name, preserve the row order."""
    report_writer(df).save(_validate_output_folder(df, folder))
    return report_reader(df.sparkSession, df.schema).load(files.literal(folder))


def write_upload_files(
    df: DataFrame,
    line: Column,
    folder: str,
    partition_by: Sequence[str] = (),
    max_lines: int = MAX_UPLOAD_LINES,
) -> None:
    """Write one line per row to headerless text files of at most ``max_lines`` lines each."""
    lines_df = rebalance_for_write(
        df.select(*partition_by, line.alias("line")), partition_by
    )
    writer = lines_df.write.mode("overwrite").option("maxRecordsPerFile", max_lines)
    writer.partitionBy(*partition_by).text(_validate_output_folder(df, folder))
