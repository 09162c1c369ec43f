"""Incrementally join vendor CSV user files to the user table as they arrive.

A file stream discovers new files, and its checkpoint tracks which have been processed. Each file
has its own header, so the stream carries only file names and each micro-batch reads its files in a
single scan. The user table is bucketed by id, so a batch shuffles at most its own records.
"""

from collections import defaultdict
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    lower,
    transform,
)
from pyspark.sql.types import StructType

from adweave.functions.dates import parse_iso_date
from adweave.functions.text import is_in_values, parse_integer, parse_number
from adweave.jobs import job
from adweave.plans.ingest.vendor_files import write_per_file
from adweave.runtime import (
    resolve_output_root,
    run_concurrently,
    small_frame,
    temporary_folder,
    temporary_tables,
)
from adweave.sources import files
from adweave.sources.bucketed_table import bucketed, join_bucketed
from adweave.sources.csv_files import (
    CsvFiles,
    LandingZone,
    field_at,
    deduplicate_column_names,
)
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.schemas import SCHEMAS
from adweave.streaming.runner import AVAILABLE_NOW, run_stream

# Columns in the vendor data contract, mapped to their parsers (None for string columns).
VENDOR_COLUMNS = {
    "user_id": None,
    "platform": None,
    "audience": None,
    "opens": parse_integer,
    "spend": parse_number,
    "last_seen": parse_iso_date,
}

_JOINED_SCHEMA = """
    file_name string, user_id string, platform string, audience string, opens bigint, spend double,
    last_seen date, apps string, impressions bigint, installs bigint
"""
_ENTRIES = "entry string, is_folder boolean"


def _parse_typed_records(
    csv_files: CsvFiles,
) -> tuple[DataFrame, dict[tuple[str, ...], list[str]]]:
    """Parse the contract columns (null if absent) and put extra fields in the ``others`` array.

    Extra fields remain strings. Also return the file names grouped by their extra column names,
    which are deduplicated to avoid name collisions.
    """
    reserved_names = [
        "file_name",
        *VENDOR_COLUMNS,
        *StructType.fromDDL(SCHEMAS["user_histories"]).names,
    ]
    files_by_header = csv_files.headers.groupBy("header").agg(collect_list("file_name"))
    lookup_rows, layouts = [], defaultdict(list)
    for header, file_names in files_by_header.collect():
        contract_indices = [
            header.index(name) if name in header else None for name in VENDOR_COLUMNS
        ]
        extra_indices = {
            name: i
            for i, name in enumerate(deduplicate_column_names(header, reserved_names))
            if i not in contract_indices
        }
        lookup_rows += [
            (name, contract_indices, list(extra_indices.values()))
            for name in file_names
        ]
        layouts[tuple(extra_indices)] += file_names

    def parse_contract_column(index: int, name: str) -> Column:
        raw_value = field_at(col("agreed")[index])
        parser = VENDOR_COLUMNS[name]
        return (parser(raw_value) if parser else raw_value).alias(name)

    schema = "file_name string, agreed array<int>, rest array<int>"
    # Small enough to broadcast: one row per file in the batch.
    lookup = broadcast(small_frame(files_by_header.sparkSession, lookup_rows, schema))
    extra_fields = transform("rest", field_at).alias("others")
    columns = [
        "file_name",
        *starmap(parse_contract_column, enumerate(VENDOR_COLUMNS)),
        extra_fields,
    ]
    return csv_files.records.join(lookup, "file_name").select(columns), layouts


class _VendorBatchJoiner:
    """Micro-batch handler that joins newly arrived vendor files to the user table.

    The ``ledger`` table tracks two cases the stream checkpoint cannot: directories of part files,
    which the stream may discover while incomplete, and hidden files, which it never discovers.
    """

    def __init__(
        self, landing_zone: LandingZone, user_table: str, root: str, fold_case: bool
    ):
        self.spark = landing_zone.spark
        self.landing = landing_zone
        self.user_table = user_table
        self.outputs = f"{root}/joined_user_files"
        self.state = f"{root}/user_file_join"
        self.fold_case = fold_case
        self.user_id = lower("user_id") if fold_case else col("user_id")
        schema = f"{_ENTRIES}, finished boolean"
        self.ledger = KeyedTable(self.spark, f"{self.state}/ledger", schema, ["entry"])
        self.batches = 0

    def take(self, batch_df: DataFrame | None = None, _: int = 0) -> None:
        """Join all new or pending entries that are complete. This operation is idempotent."""
        pending_df = small_frame(
            self.spark, ((e, False) for e in self.landing.hidden_entries()), _ENTRIES
        )
        pending_df = pending_df if batch_df is None else pending_df.union(batch_df)
        ledger_df = self.ledger.read()
        pending_df = pending_df.join(ledger_df, "entry", "anti").union(
            ledger_df.filter("NOT finished").drop("finished")
        )
        complete_entries, ledger_updates = [], []
        for entry, is_folder in sorted(set(pending_df.collect())):
            if is_complete := not is_folder or self.landing.is_complete(entry):
                complete_entries.append(entry)
            if is_folder or entry.startswith(files.HIDDEN_PREFIXES):
                ledger_updates.append((entry, is_folder, is_complete))
        if complete_entries:
            self._join(complete_entries)
        if ledger_updates:
            self.ledger.upsert_changed(
                small_frame(self.spark, ledger_updates, self.ledger.schema)
            )
        self.batches += 1

    def _users(self) -> AbstractContextManager[DataFrame]:
        """Return the user table bucketed by id, rebucketing only when its files have changed."""
        spark, path = self.spark, self.user_table
        users = spark.read.schema(SCHEMAS["user_histories"]).parquet(path)
        bucketed_path = f"{self.state}/users/fold_case={self.fold_case}/{files.version(spark, path)}"
        normalized_users = users.withColumn("user_id", self.user_id)
        return bucketed(
            normalized_users, "user_id", bucketed_path, files.size(spark, path)
        )

    def _join(self, entries: Sequence[str]) -> None:
        """Run a single join over the records of all files, then write one partition per file."""
        with ExitStack() as stack:
            materialize = stack.enter_context(temporary_tables(self.spark))

            def load_records() -> tuple[DataFrame, dict]:
                with temporary_folder(self.spark) as temp_dir:
                    typed_df, layouts = _parse_typed_records(
                        self.landing.read(temp_dir, entries)
                    )
                    return (
                        materialize(typed_df.withColumn("user_id", self.user_id)),
                        layouts,
                    )

            loaders = [load_records, lambda: stack.enter_context(self._users())]
            (records, layouts), users = run_concurrently(self.spark, loaders)
            joined_df = materialize(
                join_bucketed(records, users, "user_id").hint("rebalance", "file_name")
            )
            matched_files = set(joined_df.agg(collect_set("file_name")).first()[0])

            def write_layout(extra_names: Sequence[str], file_names: list[str]) -> None:
                extra_columns = (
                    col("others")[i].alias(name) for i, name in enumerate(extra_names)
                )
                layout_df = joined_df.filter(is_in_values("file_name", file_names))
                layout_df = layout_df.select(
                    *joined_df.drop("others").columns, *extra_columns
                )
                write_per_file(layout_df, set(file_names) - matched_files, self.outputs)

            run_concurrently(
                self.spark,
                (partial(write_layout, *layout) for layout in layouts.items()),
            )


@job
def incremental_user_file_join(
    spark: SparkSession,
    landing_dir: str,
    user_table: str,
    out_dir: str | None = None,
    fold_case: bool = True,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Join each new CSV file to the user table, matching ids case-insensitively by default.

    Each file gets its own output, with all columns from both sides. Later runs skip processed files
    without opening them, even if they have changed, and an interrupted batch is reprocessed without
    creating duplicates. Returns all output written so far.
    """
    landing_zone = LandingZone(spark, landing_dir)
    joiner = _VendorBatchJoiner(
        landing_zone, user_table, resolve_output_root(spark, out_dir), fold_case
    )
    run_stream(
        landing_zone.arrivals(files_per_batch), joiner.state, AVAILABLE_NOW, joiner.take
    )
    if not joiner.batches:
        joiner.take()

    empty_df = small_frame(spark, [], _JOINED_SCHEMA)
    if not files.is_folder(spark, joiner.outputs):
        return empty_df
    output_df = spark.read.schema(empty_df.schema).parquet(
        files.literal(joiner.outputs)
    )
    return output_df.select(empty_df.columns)
