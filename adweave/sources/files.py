"""File listing and success marker helpers for any file system Spark is configured to use."""

import hashlib
import re
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Spark's readers skip files whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class FolderEntry(NamedTuple):
    name: str
    path: str
    is_folder: bool


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FolderEntry]:
    """List a folder's non-hidden entries, sorted by name. A missing folder is treated as empty."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    named_statuses = (
        (status.getPath().getName(), status) for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        FolderEntry(name, f"{folder}/{name}", status.isDirectory())
        for name, status in named_statuses
        if not name.startswith(HIDDEN_PREFIXES)
    )


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Convert file statuses to path strings, fetching them all from the JVM in one call."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Like ``list_folder``, but return only the names, without a JVM call per entry."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (
        path.rpartition("/")[2]
        for path in _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    )
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List relative paths matching a glob, including hidden ones, without a JVM call per match."""
    fs, hadoop_path = get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    num_segments = pattern.count("/") + 1
    paths = [] if statuses is None else _statuses_to_paths(spark, statuses)
    return sorted("/".join(path.split("/")[-num_segments:]) for path in paths)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute path."""
    return get_fs_and_path(spark, qualify_path(spark, path))[1].depth()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> str:
    """Return a hash of the paths, sizes and modification times of the files at or under a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    file_metadata = []
    if fs.exists(hadoop_path):
        statuses = fs.listFiles(hadoop_path, True)
        while statuses.hasNext():
            status = statuses.next()
            file_metadata.append(
                f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"
            )
    return hashlib.sha256("\n".join(sorted(file_metadata)).encode()).hexdigest()[:32]


def copy(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file to a new path and return that path."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *get_fs_and_path(spark, source),
        *get_fs_and_path(spark, target),
        False,
        False,
        hadoop_conf,
    )
    return target


def is_done(spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER) -> bool:
    """Return whether a folder contains the marker of a completed write."""
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{marker}")
    return fs.exists(hadoop_path)


def mark_complete(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> None:
    """Create the success marker in a folder, unless Spark's writer already has."""
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{marker}")
    fs.createNewFile(hadoop_path)


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Escape a value the way Spark does in partition folder names."""
    catalog = spark._jvm.org.apache.spark.sql.catalyst.catalog
    return catalog.ExternalCatalogUtils.escapePathName(value)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
