"""Exact deduplication with an extendible hash index on shared storage.

The leading bits of a text's hash key select a directory slot, which points to a bucket file. An
overflowing bucket is split on its next bit, and the directory doubles when a local depth exceeds
the global depth (Fagin et al., "Extendible Hashing", 1979). Keys only co-locate candidates: texts
are compared byte for byte, and hash collisions are resolved by chaining.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adweave.llm.batches import rows_to_batches, limit_batch_bytes, batches_to_rows
from adweave.llm.documents import fingerprint, sanitized_text
from adweave.runtime import scratch_table, small_frame, get_task_count, temporary_folder
from adweave.sources import files

BUCKET_BYTES = 16 << 20
# Caps the size of the broadcast directory. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 20

_BITS_PER_MEASUREMENT = 8
_RECORD_OVERHEAD = 64
_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
_MANIFEST = "directory-"
# Rows with ``stays`` set are index records, at position ``link`` in their key's hash chain. Other
# rows only map an ``entry`` (all copies of one text within a batch) to the link it matched.
_RECORD = pa.schema(
    {
        "key": pa.int64(),
        "link": pa.int32(),
        "content": pa.binary(),
        "entry": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "stays": pa.bool_(),
        "bucket": pa.int32(),
    }
)


class BucketDirectory:
    """An extendible hash directory that stores the local depth of each slot's bucket.

    A bucket id is a 1 bit followed by the prefix bits shared by the bucket's keys.
    """

    def __init__(self, buckets: Iterable[int] = (1,)):
        depths = {bucket: bucket.bit_length() - 1 for bucket in buckets}
        global_depth = max(depths.values())
        sorted_buckets = sorted(
            depths, key=lambda bucket: bucket << (global_depth - depths[bucket])
        )
        sorted_depths = np.array([depths[bucket] for bucket in sorted_buckets])
        self.local_depths = np.repeat(
            sorted_depths, 1 << (global_depth - sorted_depths)
        )

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return the bucket id for each slot."""
        num_slots = len(self.local_depths)
        return np.arange(num_slots, 2 * num_slots) >> (self.depth - self.local_depths)

    def split_overfull(self, prefix_bytes: np.ndarray, capacity: int) -> bool:
        """Split buckets over ``capacity``, given the byte total for each fixed-length key prefix.

        Returns True if all buckets now fit. Otherwise, longer prefixes must be measured.
        """
        measured_depth = len(prefix_bytes).bit_length() - 1
        while True:
            buckets = self.buckets()
            slot_bytes = prefix_bytes.reshape(len(buckets), -1).sum(axis=1)
            is_overfull = np.bincount(buckets, slot_bytes)[buckets] > capacity
            should_split = is_overfull & (self.local_depths < measured_depth)
            if not should_split.any():
                return not is_overfull.any()
            self.local_depths += should_split
            if self.local_depths.max() > self.depth:
                self.local_depths = np.repeat(self.local_depths, 2)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep content only on each batch's top-ranked duplicate, which ``entry`` references."""
    sort_keys = [
        ("chars", "descending"),
        ("doc_id", "ascending"),
        ("fingerprint", "ascending"),
    ]
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, sort_keys))
        index_by_content: dict[bytes, int] = {}
        canonical_indices = [
            index_by_content.setdefault(text.as_py().translate(None, _SPACE), index)
            for index, text in enumerate(batch["text"].cast(pa.binary()))
        ]
        content_by_index = {
            index: content for content, index in index_by_content.items()
        }
        yield (
            batch.drop_columns("text")
            .append_column(
                "content",
                pa.array(
                    map(content_by_index.get, range(len(canonical_indices))),
                    pa.binary(),
                ),
            )
            .append_column("entry", batch["row"].take(canonical_indices))
            .append_column(
                "copies",
                pa.array(
                    np.bincount(canonical_indices, minlength=len(canonical_indices))
                ),
            )
        )


def _resolve_hash_chain(candidates: Iterable[dict]) -> Iterator[dict]:
    """Match one key's candidates, in priority order, against its hash chain, adding new texts."""
    chain: list[dict] = []
    for candidate in candidates:
        record = next(
            (record for record in chain if record["content"] == candidate["content"]),
            None,
        )
        if record is None:
            chain.append(candidate | {"link": len(chain), "stays": True})
        else:
            record["group_size"] += candidate["group_size"]
            yield candidate | {"link": record["link"], "stays": False, "content": None}
    yield from chain


def _process_key_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted key range, holding only one key's distinct texts in memory at a time."""
    groups = groupby(
        batches_to_rows(limit_batch_bytes(batches, "content")), itemgetter("key")
    )
    return rows_to_batches(
        (row for _, candidates in groups for row in _resolve_hash_chain(candidates)),
        _RECORD,
    )


class ExtendibleHashIndex:
    """A single-writer index of the distinct texts seen so far, persisted in ``folder``.

    Inserts are copy-on-write: affected buckets are written to a new location, followed by a new
    directory manifest. The index is unchanged until that manifest is committed, so a failed insert
    is safe to retry. ``key_bits`` must stay the same for the lifetime of an index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 63,
    ):
        self.spark, self.folder = spark, str(folder)
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits

    def bucket_folders(self) -> dict[int, str | None]:
        """Map each bucket to its folder relative to the index root, or to None if it is empty."""
        for name in reversed(self._manifests()):
            if files.is_done(self.spark, f"{self.folder}/{name}"):
                return dict(self.spark.read.parquet(f"{self.folder}/{name}").collect())
        return {1: None}

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return per-row results in the format of ``find_exact_duplicates``.

        A text that is already indexed keeps its original canonical row, and its ``group_size``
        counts copies across all inserts.
        """
        with temporary_folder(self.spark) as temp_dir:
            rows = self._keyed_rows(docs, f"{temp_dir}/rows")
            column_mapping = {"doc_id": "keep_id", "copies": "group_size"}
            entries = rows.where(col("copies") > 0).withColumnsRenamed(column_mapping)
            merged = self._merge(entries.drop("row"))
            records = merged.where("stays").drop("entry", "stays")
            dedup_results = (
                merged.select("key", "link", "entry", "stays")
                .join(records, ["key", "link"])
                .join(rows.select("doc_id", "fingerprint", "row", "entry"), "entry")
                .withColumn("kept", col("stays") & (col("row") == col("entry")))
            )
            columns = [
                "doc_id",
                "keep_id",
                "group_size",
                "kept",
                "text_sha256",
                "fingerprint",
            ]
            return scratch_table(dedup_results.select(*columns))

    def _manifests(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if _MANIFEST in name
        ]

    def _keyed_rows(self, docs: DataFrame, path: str) -> DataFrame:
        """Normalize and hash all rows, materializing them so that their ``row`` ids are stable."""
        texts = docs.select(
            docs["doc_id"].cast("bigint"),
            fingerprint(),
            monotonically_increasing_id().alias("row"),
            length(sanitized_text()).cast("bigint").alias("chars"),
            sanitized_text(),
        )
        schema = (
            texts.drop("text").schema.toDDL()
            + ", content binary, entry bigint, copies bigint"
        )
        rows = texts.mapInArrow(_deduplicate_within_batches, schema).select(
            "*",
            shiftrightunsigned(xxhash64("content"), 64 - self.key_bits).alias("key"),
            length("content").alias("size"),
        )
        rows.write.parquet(path, compression="zstd")
        return self.spark.read.schema(rows.schema).parquet(path)

    def _slot(self, depth: int) -> Column:
        return shiftright("key", self.key_bits - depth).alias("slot")

    def _records(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        schema = from_arrow_schema(_RECORD).add("text_sha256", "string")
        return self.spark.read.schema(schema).parquet(*paths).drop("bucket")

    def _merge(self, entries: DataFrame) -> DataFrame:
        """Upsert ``entries`` by rewriting the affected buckets, and return those buckets' rows."""
        folders = self.bucket_folders()
        directory = BucketDirectory(folders)
        if any(folders.values()):
            slots = (
                entries.select(self._slot(directory.depth)).distinct().toArrow()["slot"]
            )
            affected_buckets = {*directory.buckets()[slots.to_numpy()].tolist()}
            existing = self._records(
                filter(None, map(folders.pop, affected_buckets))
            ).where("stays")
            size = length("content").alias("size")
            existing = existing.select("key", "content", "keep_id", "group_size", size)
            entries = entries.unionByName(existing, allowMissingColumns=True)
        self._make_room(directory, entries)

        batch_dir = f"buckets-{uuid.uuid4().hex}"
        self._owned(directory, entries.drop("size")).write.parquet(
            f"{self.folder}/{batch_dir}", partitionBy="bucket", compression="zstd"
        )
        for name in files.list_names(self.spark, f"{self.folder}/{batch_dir}"):
            folders[int(name.removeprefix("bucket="))] = f"{batch_dir}/{name}"
        manifest_rows = [
            (bucket, folders.get(bucket)) for bucket in {*directory.buckets().tolist()}
        ]
        small_frame(self.spark, manifest_rows, "bucket int, folder string").coalesce(
            1
        ).write.parquet(
            manifest_path := f"{self.folder}/{_MANIFEST}{len(self._manifests()):08d}"
        )
        files.mark_complete(self.spark, manifest_path)
        return self._records([batch_dir])

    def _make_room(self, directory: BucketDirectory, entries: DataFrame) -> None:
        """Split buckets until the entries fit. Duplicates or one huge text cannot force a split."""
        weight = least(F.max("size") + _RECORD_OVERHEAD, lit(self.bucket_bytes // 4))
        key_weights = entries.groupBy("key").agg(weight.alias("weight"))
        depth = directory.depth
        max_depth = min(MAX_DEPTH, self.key_bits)
        done = False
        while not done:
            depth = min(depth + _BITS_PER_MEASUREMENT, max_depth)
            slots, totals = (
                key_weights.groupBy(self._slot(depth))
                .agg(F.sum("weight"))
                .toArrow()
                .columns
            )
            prefix_bytes = np.bincount(slots.to_numpy(), totals.to_numpy(), 1 << depth)
            done = (
                directory.split_overfull(prefix_bytes, self.bucket_bytes)
                or depth == max_depth
            )

    def _owned(self, directory: BucketDirectory, entries: DataFrame) -> DataFrame:
        """Partition entries by contiguous ranges of whole buckets and deduplicate each range."""
        buckets = directory.buckets()
        bucket_ranks = np.cumsum(np.diff(buckets, prepend=buckets[0]) != 0)
        num_buckets = int(bucket_ranks[-1]) + 1
        num_partitions = min(num_buckets, get_task_count(self.spark))
        routing_table = pa.table(
            {
                "slot": np.arange(len(buckets)),
                "bucket": buckets.astype(np.int32),
                "owner": (bucket_ranks * num_partitions // num_buckets).astype(
                    np.int32
                ),
            }
        )
        # Existing index records have a null entry, so they sort first.
        priority_order = [isnotnull("entry"), desc("chars"), asc_nulls_last("keep_id")]
        return (
            entries.select("*", self._slot(directory.depth))
            .join(broadcast(self.spark.createDataFrame(routing_table)), "slot")
            .repartitionById(num_partitions, "owner")
            .sortWithinPartitions("key", *priority_order, "fingerprint", "entry")
            .drop("slot", "owner")
            .mapInArrow(_process_key_range, from_arrow_schema(_RECORD))
            .withColumn("text_sha256", sha2("content", 256))
        )


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, using a temporary index.

    Returns per row: ``doc_id``, ``keep_id`` (the id of the canonical row), ``group_size``,
    ``kept``, ``text_sha256`` (of the text without whitespace) and ``fingerprint``. The canonical
    row is the one with the most code points, with ties broken by smallest id (nulls last).

    Null text is treated as empty. Duplicate rows are each counted and returned, but only one row
    per group is kept. Empty input returns no rows. Duplicates are combined map-side to limit skew,
    so a very frequent text is shuffled only once per input batch. Each text is held in memory by a
    single task, so task memory grows with the longest text.
    """
    with temporary_folder(docs.sparkSession) as folder:
        return ExtendibleHashIndex(docs.sparkSession, folder, bucket_bytes).insert(docs)
