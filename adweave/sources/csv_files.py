"""Read vendor CSV files with per-file headers. No field is multiline, so files are splittable.

A file may also arrive as a folder of sequential part files, where only the first has the header.
Such a folder is complete once it contains a ``_SUCCESS`` marker. If it is named
``file_name=<name>``, as in Spark's partitioned output, the name is percent-encoded and may contain
any character.

All files are read in a single text scan. A lookup table maps lines to their file and header, so the
query plans do not depend on the number of files.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from adweave.functions.dates import parse_iso_date
from adweave.functions.text import (
    BOOLEAN_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    csv_fields,
    empty_to_null,
)
from adweave.operators.joins import broadcast_if_small
from adweave.runtime import checkpoint, small_frame
from adweave.sources import files

# The profile row with this column number holds the file's record count.
RECORD_COUNT_COLUMN_NO = 0
FILE_PARTITION_PREFIX = "file_name="

_MARKER_STATUS_SCHEMA = "entry string, is_marked boolean"
_log = logging.getLogger(__name__)


class CsvFiles(NamedTuple):
    headers: DataFrame
    """One row per ``file_name``, with its ``header`` fields, ``csv_bytes`` and ``paths``."""
    records: DataFrame
    """One row per non-empty line after the header: ``file_name``, ``file_path`` and ``fields``."""


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


class LandingZone:
    """A landing folder for incoming files. An *entry* is the name of a file or folder in it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._depth = files.depth(spark, self.folder)

    def hidden_entries(self) -> list[str]:
        """List the ``.csv`` files that Spark's readers skip because of a ``_`` or ``.`` prefix.

        Other hidden files are assumed to be markers or in-progress uploads, and are only logged.
        """
        entries = files.glob_paths(
            self.spark, self.folder, f"[{''.join(files.HIDDEN_PREFIXES)}]*"
        )
        csv_entries = [entry for entry in entries if entry.lower().endswith(".csv")]
        if skipped := sorted({*entries} - {*csv_entries, files.SUCCESS_MARKER}):
            _log.warning(
                "Passing over the hidden files %s in %s.", skipped, self.folder
            )
        return csv_entries

    def is_complete(self, folder_entry: str) -> bool:
        return files.is_done(self.spark, f"{self.folder}/{folder_entry}")

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Return a stream with the ``entry`` and ``is_folder`` flag of each new file or part."""
        # By default Spark ignores files that are a week older than the newest, such as backfills.
        reader = self.spark.readStream.format("binaryFile").options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        paths_df = reader.load(files.literal(self.folder)).select("_metadata.file_path")
        return (
            self._placed(paths_df)
            .filter(~col("is_hidden"))
            .select("entry", "is_folder")
        )

    def read(self, staging_dir: str, entries: Sequence[str] | None = None) -> CsvFiles:
        """Read the given complete entries, or all complete ones by default. Skips empty files.

        Hidden files are copied to ``staging_dir`` and read from there.
        """
        if entries is None:
            markers = files.glob_paths(
                self.spark, self.folder, f"*/{files.SUCCESS_MARKER}"
            )
            complete_entries = [marker.partition("/")[0] for marker in markers]
            hidden, paths = self.hidden_entries(), [self.folder]
        else:
            complete_entries, hidden = entries, [
                e for e in entries if e.startswith(files.HIDDEN_PREFIXES)
            ]
            paths = [
                f"{self.folder}/{e}"
                for e in entries
                if not e.startswith(files.HIDDEN_PREFIXES)
            ]
        scans = [self._scan(paths, complete_entries)] if paths else []
        if hidden:
            staged_entries = [FILE_PARTITION_PREFIX + quote(entry) for entry in hidden]
            for entry, staged_entry in zip(hidden, staged_entries):
                files.copy(
                    self.spark,
                    f"{self.folder}/{entry}",
                    f"{staging_dir}/{staged_entry}/0",
                )
            scans.append(
                LandingZone(self.spark, staging_dir)._scan(
                    [staging_dir], staged_entries
                )
            )
        return _parse_csv_files(*(reduce(DataFrame.union, dfs) for dfs in zip(*scans)))

    def _placed(self, paths_df: DataFrame) -> DataFrame:
        """Derive ``entry`` and ``file_name`` from ``file_path``. Drop paths over 2 levels deep."""
        path_segments = split(regexp_replace("file_path", "^[^/]*(//[^/]*)?", ""), "/")
        relative_segments = F.slice(path_segments, self._depth + 2, 3)
        entry = col("entry")
        is_partition = col("is_folder") & entry.startswith(FILE_PARTITION_PREFIX)
        partition_value = _percent_decode(
            substr(entry, lit(len(FILE_PARTITION_PREFIX) + 1))
        )
        return (
            paths_df.filter(size(relative_segments) <= 2)
            .withColumns(
                {
                    "entry": _percent_decode(relative_segments[0]),
                    "is_folder": size(relative_segments) == 2,
                }
            )
            .withColumn("is_hidden", left(entry, lit(1)).isin(*files.HIDDEN_PREFIXES))
            .withColumn(
                "file_name", when(is_partition, partition_value).otherwise(entry)
            )
        )

    def _scan(
        self, paths: list[str], complete_entries: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return all lines under ``paths``, and one row per part of each complete file.

        Lines are split on LF. A trailing CR is stripped; any other CR is kept as data.
        """
        reader = self.spark.read.option("recursiveFileLookup", True)
        line = col("value")
        stripped_line = when(
            line.endswith("\r"), left(line, length(line) - 1)
        ).otherwise(line)
        metadata_cols = (
            f"_metadata.file_{name}" for name in ("path", "size", "block_start")
        )
        lines_df = reader.text([*map(files.literal, paths)], lineSep="\n")
        lines_df = lines_df.select(stripped_line.alias("line"), *metadata_cols)
        first_lines_df = (
            lines_df.filter(col("file_block_start") == 0)
            .withColumn("place", monotonically_increasing_id())
            .groupBy("file_path", "file_size")
            .agg(min_by("line", "place").alias("opening"))
        )
        markers_df = small_frame(
            self.spark,
            ((entry, True) for entry in complete_entries),
            _MARKER_STATUS_SCHEMA,
        )
        parts_df = self._placed(first_lines_df).join(markers_df, "entry", "left")
        return lines_df, parts_df.filter(
            "NOT is_hidden AND (is_marked OR NOT is_folder)"
        )


def _parse_csv_files(lines_df: DataFrame, parts_df: DataFrame) -> CsvFiles:
    part_name = _percent_decode(substring_index("file_path", "/", -1))
    files_df = checkpoint(
        parts_df.groupBy("file_name").agg(
            min_by(struct("file_path", "opening"), part_name).alias("first"),
            F.sum("file_size").alias("csv_bytes"),
            collect_list("file_path").alias("paths"),
        )
    )
    lookup_df = files_df.select(
        explode("paths").alias("file_path"), "file_name", "first"
    )
    line = col("line")
    header = col("first.opening")
    columns = ["file_name", "file_path", "line"]
    lines_df = lines_df.filter(line != "").join(
        broadcast_if_small(lookup_df), "file_path"
    )

    # A scan has no line numbers, so drop every line equal to the header, then add back all but one.
    is_header_block = (col("file_path") == col("first.file_path")) & (
        col("file_block_start") == 0
    )
    repeat_count = (
        (count("*") - F.max(is_header_block.cast("int"))).cast("int").alias("copies")
    )
    repeats_df = (
        lines_df.filter(line == header)
        .groupBy(*columns, "file_block_start")
        .agg(repeat_count)
    )
    repeats_df = checkpoint(repeats_df).withColumn(
        "line", explode(array_repeat(line, "copies"))
    )
    records_df = (
        lines_df.filter(line != header)
        .select(columns)
        .union(repeats_df.select(columns))
    )
    return CsvFiles(
        files_df.select(
            "file_name", csv_fields(header).alias("header"), "csv_bytes", "paths"
        ),
        records_df.select("file_name", "file_path", csv_fields(line).alias("fields")),
    )


def field_at(position: int | Column) -> Column:
    """Return the field at a zero-based position, or null if it is empty or out of range."""
    return empty_to_null(get("fields", position))


def deduplicate_column_names(
    header: Sequence[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Make column names unique by suffixing empty, duplicate or reserved ones with their position."""
    names = []
    seen = {"", *(name.lower() for name in reserved_names)}
    for position, name in enumerate(header, start=1):
        while name.lower() in seen:
            name = f"{name}_{position}"
        names.append(name)
        seen.add(name.lower())
    return names


def profile_fields(records_df: DataFrame) -> DataFrame:
    """Compute ``filled_count`` and infer the type for each file and non-empty ``column_no``.

    ``inferred_type`` is the first of integer, number, date, boolean or text to match all values.
    ``storage_type`` is a Spark type that can hold every value.
    """
    value = col("value")
    is_integer = col("inferred_type") == "integer"
    inferred_type = (
        when(bool_and(value.rlike(INTEGER_PATTERN)), "integer")
        .when(bool_and(value.rlike(NUMBER_PATTERN)), "number")
        .when(bool_and(parse_iso_date(value).isNotNull()), "date")
        .when(bool_and(value.rlike(BOOLEAN_PATTERN)), "boolean")
        .otherwise("text")
    )
    storage_type = (
        when(is_integer & (col("width") <= 18), "bigint")
        .when(is_integer & (col("width") <= 38), "decimal(38,0)")
        .when(col("inferred_type") == "number", "double")
        .when(col("inferred_type").isin("date", "boolean"), col("inferred_type"))
        .otherwise("string")
    )
    exploded_fields = posexplode(array_prepend("fields", "record")).alias(
        "column_no", "value"
    )
    return (
        records_df.select("file_name", exploded_fields)
        .filter(value != "")
        .groupBy("file_name", "column_no")
        .agg(
            count("*").alias("filled_count"),
            inferred_type.alias("inferred_type"),
            F.max(octet_length(value)).alias("width"),
        )
        .withColumn("storage_type", storage_type)
        .drop("width")
    )
