"""Read input tables from ``<data_dir>/<name>.parquet``, a Parquet file or a folder of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adweave.sources import files
from adweave.sources.schemas import SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a stored table's columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files that are a week older than the newest, such as backfills.
    reader = reader.option("maxFileAge", "36500d")
    path = table_path(data_dir, name)
    if not files.is_folder(spark, path):
        # File stream sources accept only folders and globs, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(path)


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` listing any missing, unexpected or wrongly typed columns."""

    def get_column_types(schema: StructType) -> dict[str, str]:
        return {field.name: field.dataType.simpleString() for field in schema}

    expected = get_column_types(StructType.fromDDL(SCHEMAS[name]))
    actual = get_column_types(
        spark.read.parquet(table_path(data_dir, name), mergeSchema=True).schema
    )
    mismatches = [
        f"{column}: expected {expected.get(column, 'no such column')}, "
        f"found {actual.get(column, 'no such column')}"
        for column in expected | actual
        if expected.get(column) != actual.get(column)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{name} differs from its declared schema. " + "; ".join(mismatches)
        )
