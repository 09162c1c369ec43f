"""Schema inference and user match rates for archived vendor CSV files, stored one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    struct,
)

from adweave.functions.sessions import INSTALL, has_event, is_served
from adweave.functions.text import csv_fields, empty_to_null
from adweave.jobs import job
from adweave.operators.joins import broadcast_if_small
from adweave.runtime import checkpoint
from adweave.sources.csv_files import RECORD_COUNT_COLUMN_NO, profile_fields
from adweave.sources.tables import read_table


def _parse_archived_headers(lines: DataFrame) -> DataFrame:
    first_line = F.min(struct("line_no", "line_text"))
    return checkpoint(
        lines.groupBy("file_name").agg(
            first_line["line_no"].alias("header_no"),
            csv_fields(first_line["line_text"]).alias("header"),
        )
    )


def _parse_archived_records(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into a ``fields`` array and extract ``columns`` by header name."""
    positions = (
        array_position("header", name).cast("int").alias(name) for name in columns
    )
    header_lookup = broadcast_if_small(
        headers.select("file_name", "header_no", *positions)
    )
    return (
        lines.join(header_lookup, "file_name")
        .filter((col("line_no") > col("header_no")) & (col("line_text") != ""))
        .withColumn("fields", csv_fields(col("line_text")))
        .withColumns(
            {name: empty_to_null(get("fields", col(name) - 1)) for name in columns}
        )
    )


@job
def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the nulls of each column in every archived CSV file."""
    lines = read_table(spark, data_dir, "user_file_lines")
    headers = _parse_archived_headers(lines)
    profile = checkpoint(profile_fields(_parse_archived_records(lines, headers)))
    record_counts = profile.filter(col("column_no") == RECORD_COUNT_COLUMN_NO).select(
        "file_name", col("filled_count").alias("records")
    )
    null_count = (col("records") - col("filled_count")).alias("null_count")
    return (
        headers.select(
            "file_name", posexplode("header").alias("position", "column_name")
        )
        .withColumn("column_no", col("position") + 1)
        .join(profile, ["file_name", "column_no"], "left")
        .join(record_counts, "file_name", "left")
        .fillna({"inferred_type": "text", "filled_count": 0, "records": 0})
        .select(
            "file_name",
            "column_no",
            "column_name",
            "inferred_type",
            "filled_count",
            null_count,
        )
    )


@job
def user_file_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known users, reached users and installers per vendor file and audience."""
    lines = read_table(spark, data_dir, "user_file_lines")
    user_id = lower("user_id").alias("user_id")
    vendor_users = (
        _parse_archived_records(
            lines, _parse_archived_headers(lines), ["user_id", "audience"]
        )
        .filter(col("user_id").isNotNull())
        .select("file_name", "audience", user_id)
        .distinct()
    )
    known_users = (
        read_table(spark, data_dir, "user_histories").select(user_id).distinct()
    )
    reached_users = (
        read_table(spark, data_dir, "won_sessions")
        .filter(is_served())
        .groupBy(user_id)
        .agg(bool_or(has_event(INSTALL)).alias("installed"))
    )
    return (
        vendor_users.join(known_users.withColumn("known", lit(True)), "user_id", "left")
        .join(reached_users, "user_id", "left")
        .groupBy("file_name", "audience")
        .agg(
            count("*").alias("users"),
            count("known").alias("known_users"),
            count("installed").alias("reached_users"),
            count_if("installed").alias("installers"),
        )
        .withColumn("match_rate", col("known_users") / col("users"))
    )
