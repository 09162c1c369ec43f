"""Upserts on plain Parquet."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from adweave.operators.joins import join_null_safe, keep_latest_version, overlay
from adweave.runtime import checkpoint, small_frame
from adweave.sources import files

_TOMBSTONE_COLUMN = "_removed"


class _Layer(NamedTuple):
    """The output folder of one write, covering all writes from ``since`` through ``number``."""

    number: int
    since: int
    label: str
    path: str


class KeyedTable:
    """A merge-on-read table in which the latest rows for a key replace all its earlier rows.

    Writes are atomic: each creates a numbered folder (a layer) that becomes visible only once it
    has a success marker. An upsert stores only the changed keys. At ``max_layers`` layers it also
    compacts the recent ones, which keeps reads cheap while rarely rewriting old rows.
    A write whose ``label`` is already committed is skipped, which makes retries idempotent.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_layers: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_layers = max_layers

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table, reading its schema and keys from the Parquet metadata."""
        layers = cls(spark, folder, StructType(), [])._layers()
        if not layers:
            raise FileNotFoundError(f"{folder} holds no completed write.")
        schema = (
            spark.read.parquet(files.literal(layers[-1].path))
            .drop(_TOMBSTONE_COLUMN)
            .schema
        )
        return cls(
            spark, folder, schema, [f.name for f in schema if f.metadata.get("is_key")]
        )

    def exists(self) -> bool:
        return bool(self._layers())

    def includes(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        attempts = (layer for layer in self._begun() if layer.label == label)
        return any(files.is_done(self.spark, layer.path) for layer in attempts)

    def version(self) -> int:
        """Return the table version, which increases with every committed write."""
        return max((layer.number for layer in self._layers()), default=0)

    def read(self, where: Column | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        ``where`` is pushed down to every layer to skip files. If it matches a row, it must also
        match any later row or tombstone that replaces or deletes that row.
        """
        layer_dfs = [self._load(layer) for layer in self._layers()]
        if not layer_dfs:
            return small_frame(self.spark, [], self.schema)
        filtered_dfs = (
            layer_dfs if where is None else [df.filter(where) for df in layer_dfs]
        )
        return (
            self._newest(*filtered_dfs)
            .filter(isnull(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the whole table with ``df``."""
        self._write(self._typed(df), label, since=1)

    def upsert(
        self, df: DataFrame, label: str = "", removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``. The two must not share any keys."""
        changes_df = self._typed(df).withColumn(
            _TOMBSTONE_COLUMN, lit(None).cast("boolean")
        )
        if removed is not None:
            common_cols = [
                name for name in self.schema.names if name in removed.columns
            ]
            tombstones_df = removed.select(
                *common_cols, lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        layers_to_compact = self._due_for_merging()
        merged_df = self._newest(*map(self._load, layers_to_compact), changes_df)
        self._write(
            merged_df,
            label,
            since=layers_to_compact[0].since if layers_to_compact else None,
        )

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only new or changed rows, if any. The table must have one row per key."""
        if self.exists():
            df = checkpoint(
                join_null_safe(df, self.read(), self.schema.names, "left_anti")
            )
            if df.isEmpty():
                return
        self.upsert(df)

    def _newest(self, base_df: DataFrame, *delta_dfs: DataFrame) -> DataFrame:
        if len(delta_dfs) > 1:
            versioned_dfs = (
                df.withColumn("_layer", lit(i)) for i, df in enumerate(delta_dfs)
            )
            latest_df = keep_latest_version(
                reduce(DataFrame.union, versioned_dfs), self.keys, "_layer"
            )
            return overlay(base_df, latest_df.drop("_layer"), self.keys)
        return overlay(base_df, delta_dfs[0], self.keys) if delta_dfs else base_df

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(f.name).cast(f.dataType.simpleString()) for f in self.schema)
        )

    def _load(self, layer: _Layer) -> DataFrame:
        layer_schema = StructType(list(self.schema)).add(_TOMBSTONE_COLUMN, "boolean")
        return self.spark.read.schema(layer_schema).parquet(files.literal(layer.path))

    def _write(self, df: DataFrame, label: str, since: int | None) -> None:
        if label and self.includes(label):
            return
        number = 1 + max((layer.number for layer in self._begun()), default=0)
        path = f"{self.folder}/{number:010d}_{since or number}_{label}"
        annotated_cols = (
            col(c).alias(c, metadata={"is_key": c in self.keys}) for c in df.columns
        )
        df.select(*annotated_cols).write.parquet(path)
        files.mark_complete(self.spark, path)

    def _begun(self) -> list[_Layer]:
        """List all layers, including uncommitted ones, oldest first."""
        layers = []
        for name in files.list_names(self.spark, self.folder):
            number, since, label = name.split("_", 2)
            layers.append(
                _Layer(int(number), int(since), label, f"{self.folder}/{name}")
            )
        return layers

    def _layers(self) -> list[_Layer]:
        """List the committed layers that no later layer supersedes, oldest first."""
        layers = []
        for layer in reversed(self._begun()):
            is_superseded = layers and layer.number >= layers[0].since
            if not is_superseded and files.is_done(self.spark, layer.path):
                layers.insert(0, layer)
        return layers

    def _due_for_merging(self) -> list[_Layer]:
        """Return the layers to compact once ``max_layers`` is reached.

        Compaction starts at the first layer that covers no more writes than come after it,
        counting the pending write.
        """
        layers = self._layers()
        if len(layers) >= self.max_layers:
            for index, layer in enumerate(layers):
                if layer.number - layer.since <= layers[-1].number - layer.number:
                    return layers[index:]
        return []
