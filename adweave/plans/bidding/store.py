"""The model store. Each model run is stored as the rows of four artifacts.

=================  =========  =========  ============  =============
artifact           feature    entry      v1            v2
=================  =========  =========  ============  =============
installRate                              base rate
scalingFactors     name                  weight
coordinates                   bin, 1-30  mean score    install rate
meanAndVariance    name       value      prior mean    prior variance
=================  =========  =========  ============  =============

An unused ``feature`` or ``entry`` is an empty string. Rows that do not match this layout are
ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.joins import keep_latest_version, overlay
from adweave.plans.auction_log import filter_allowed_values
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources import files
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.schemas import SCHEMAS
from adweave.sources.tables import read_table, table_path

# Artifact names expected by the bidder.
BINS = "coordinates"
RATE = "installRate"
PRIORS = "meanAndVariance"
WEIGHTS = "scalingFactors"
ARTIFACTS = [BINS, RATE, PRIORS, WEIGHTS]

BIN_COUNT = 30

# Fallback model for any artifact that a campaign is missing.
DEFAULT_MODEL_ID = "87"


def _is_artifact(artifact: str) -> Column:
    return col("artifact") == artifact


def _is_valid_artifact_row() -> Column:
    has_feature = col("feature") != ""
    has_entry = col("entry") != ""
    is_bin = col("entry").isin([str(bin_no) for bin_no in range(1, BIN_COUNT + 1)])
    return (
        (_is_artifact(RATE) & ~has_feature & ~has_entry)
        | (_is_artifact(WEIGHTS) & has_feature & ~has_entry)
        | (_is_artifact(BINS) & ~has_feature & is_bin)
        | (_is_artifact(PRIORS) & has_feature)
    )


def to_artifact_rows(df: DataFrame, artifact: str, **columns: str) -> DataFrame:
    """Convert a DataFrame with a ``campaign_id`` column to artifact rows.

    ``columns`` maps ``feature``, ``entry``, ``v1`` and ``v2`` to their source columns.
    """
    source_columns = {name: col(source) for name, source in columns.items()}
    return df.select(
        "campaign_id",
        lit(artifact),
        *(
            source_columns.get(name, lit("")).cast("string")
            for name in ("feature", "entry")
        ),
        *(source_columns.get(name, lit(None)).cast("double") for name in ("v1", "v2")),
    ).toDF("model_id", "artifact", "feature", "entry", "v1", "v2")


def with_default_model_fallback(latest: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each campaign's artifact rows, using the default model for any missing artifact."""
    available = latest.select(
        col("model_id").alias("campaign_id"), "artifact", "model_id"
    ).distinct()
    return (
        campaigns.withColumn("artifact", explode(lit(ARTIFACTS)))
        .join(available, ["campaign_id", "artifact"], "left")
        .fillna({"model_id": DEFAULT_MODEL_ID})
        .join(latest, ["model_id", "artifact"])
    )


class ModelStore:
    """Model runs from the ``model_store`` table, overlaid with those published under ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        schema = SCHEMAS["model_store"]
        self._spark, self._data_dir = spark, data_dir
        self.published = KeyedTable(
            spark, f"{root}/models", schema, ["model_id", "run_date"]
        )
        self.backups = KeyedTable(
            spark,
            f"{root}/model_backups",
            f"campaign_id string, backup_date date, {schema}",
            ["campaign_id", "backup_date"],
        )

    def version(self) -> tuple[str, int]:
        """Return a version that changes with the store's contents, without running a Spark job."""
        source_version = files.version(
            self._spark, table_path(self._data_dir, "model_store")
        )
        return source_version, self.published.version()

    def latest(self, before: date | None = None) -> DataFrame:
        """Return the rows of the latest run for each model and artifact."""
        runs = read_table(self._spark, self._data_dir, "model_store")
        if self.published.exists():
            runs = overlay(runs, self.published.read(), self.published.keys)
        if before is not None:
            runs = runs.filter(col("run_date") < before)
        runs = runs.filter(_is_valid_artifact_row())
        return checkpoint(
            keep_latest_version(runs, ["model_id", "artifact"], "run_date")
        )

    def back_up(self, campaigns: DataFrame, run_date: date) -> None:
        """Back up the artifacts that were in effect for each campaign before ``run_date``."""
        previous = with_default_model_fallback(self.latest(before=run_date), campaigns)
        self.backups.upsert(previous.withColumn("backup_date", lit(run_date)))

    def publish(self, artifacts: DataFrame, run_date: date) -> None:
        """Upsert all artifacts in one write, replacing only these models' runs for ``run_date``."""
        self.published.upsert(artifacts.withColumn("run_date", lit(run_date)))


def to_key_value_records(latest: DataFrame) -> DataFrame:
    """Convert artifacts to the bidder's key-value records, keyed by ``model:<id>:<artifact>``.

    The base rate and bins are plain values. Weights are a hash with one field per feature. Priors
    are one hash per feature, with the feature name appended to the key and one field per feature
    value. ``kv_value`` is ``numbers`` serialised as JSON.
    """
    feature = col("feature")
    key = concat_ws(
        ":", lit("model"), "model_id", "artifact", when(_is_artifact(PRIORS), feature)
    )
    numbers = when(_is_artifact(PRIORS), array("v1", "v2")).otherwise(array("v1"))
    non_bin_records = latest.filter(~_is_artifact(BINS)).select(
        key,
        when(_is_artifact(WEIGHTS), feature).when(_is_artifact(PRIORS), col("entry")),
        when(_is_artifact(PRIORS), to_json(numbers)).otherwise(
            btrim(to_json(numbers), lit("[]"))
        ),
        numbers,
    )
    point = struct(col("entry").try_cast("int"), array("v1", "v2").alias("pair"))
    bin_records = (
        latest.filter(_is_artifact(BINS))
        .groupBy(key.alias("key"))
        .agg(sort_array(collect_list(point))["pair"].alias("pairs"))
        .select("key", lit(None), to_json("pairs"), flatten("pairs"))
    )
    return non_bin_records.union(bin_records).toDF(
        "kv_key", "kv_field", "kv_value", "numbers"
    )


@job
def model_backup_with_fallback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Back up each campaign's previous artifacts, or the default model's, and return a summary."""
    store = ModelStore(spark, data_dir, resolve_output_root(spark, out_dir))
    campaigns = (
        read_table(spark, data_dir, "campaign_info").select("campaign_id").distinct()
    )
    store.back_up(campaigns, run_date)
    backup_summary = (
        store.backups.read()
        .filter(col("backup_date") == run_date)
        .groupBy(
            "campaign_id",
            "artifact",
            col("model_id").alias("source_model_id"),
            "run_date",
        )
        .agg(count("*").alias("entries"), F.sum("v1").alias("v1_total"))
    )
    return (
        campaigns.withColumn("artifact", explode(lit(ARTIFACTS)))
        .join(backup_summary, ["campaign_id", "artifact"], "left")
        .fillna({"entries": 0})
    )


@job
def model_kv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_ids: Sequence[str] | None = None,
    target_table: str = "bidder_records",
) -> DataFrame:
    """Upsert the latest published models into the bidder's key-value table."""
    root = resolve_output_root(spark, out_dir)
    latest = ModelStore(spark, data_dir, root).latest()
    records = to_key_value_records(filter_allowed_values(latest, model_id=model_ids))
    target = KeyedTable(
        spark, f"{root}/{target_table}", records.schema, ["kv_key", "kv_field"]
    )
    target.upsert_changed(records)
    return target.read()
