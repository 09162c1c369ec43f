"""Build and refresh the bid models of all campaigns that have priors.

A build trains new feature weights on an 11-day window. A refresh reuses the published weights and
recomputes the other artifacts on a 7-day window. Both windows end before the run date to allow for
late-arriving installs.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
)

from adweave.functions.dates import days_before
from adweave.functions.sessions import (
    INSTALL,
    count_events,
    in_partition_range,
    is_served,
)
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.joins import broadcast_if_small
from adweave.plans.auction_log import filter_allowed_values, with_event_fields
from adweave.plans.bidding.calibration import (
    calibration_bins,
    fit_cubic_calibration,
    fit_linear_calibration,
)
from adweave.plans.bidding.features import (
    FEATURES,
    LINE_ITEM,
    SCORED_FEATURES,
    WEEKDAY,
    feature_value_columns,
    label,
)
from adweave.plans.bidding.importance import MIN_SUPPORT, encode_rates, rank_features
from adweave.plans.bidding.priors import TIME_FEATURES, merged_priors
from adweave.plans.bidding.scoring import build_session_scorer, share_column
from adweave.plans.bidding.store import (
    BINS,
    PRIORS,
    RATE,
    WEIGHTS,
    ModelStore,
    to_artifact_rows,
    with_default_model_fallback,
)
from adweave.runtime import checkpoint, resolve_output_root, run_concurrently
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.schemas import SCHEMAS
from adweave.sources.sinks import (
    date_partition_path,
    rebalance_for_write,
    report_writer,
    write_table,
)
from adweave.sources.tables import read_table, table_path

# Inclusive start and end of each training window, in days before the run date.
BUILD_WINDOW_DAYS = (13, 3)
REFRESH_WINDOW_DAYS = (8, 2)

SCORE_COLUMNS = ["session_id", "campaign_id", "line_item_id", "gamma", "install"]


class TrainingScope(NamedTuple):
    """Campaign, line item and tenant filters for the training data. ``None`` disables a filter.

    ``priors_path`` overrides the ``model_priors`` table, for example with estimated priors.
    """

    campaigns: Sequence[str] | None = None
    line_items: Sequence[str] | None = None
    tenants: Sequence[str] | None = None
    priors_path: str | None = None


def compute_base_rates(sessions: DataFrame, target_event: str = INSTALL) -> DataFrame:
    """Compute mean target events per session by campaign. Unlike the label, this counts repeats."""
    return sessions.groupBy("campaign_id").agg(
        avg(count_events(target_event)).alias("base_rate")
    )


def build_model_artifacts(
    rates: DataFrame, weights: DataFrame, priors: DataFrame
) -> DataFrame:
    """Union and checkpoint the base rate, weight and prior artifacts required for scoring."""
    prior_columns = {
        "entry": "feature_value",
        "v1": "prior_mean",
        "v2": "prior_variance",
    }
    return checkpoint(
        to_artifact_rows(rates, RATE, v1="base_rate")
        .union(to_artifact_rows(weights, WEIGHTS, feature="feature", v1="weight"))
        .union(to_artifact_rows(priors, PRIORS, feature="feature", **prior_columns))
    )


def score_sessions(
    sessions: DataFrame, artifacts: DataFrame, target_event: str = INSTALL
) -> DataFrame:
    """Return the score, label and per-feature score contributions of each served session."""
    features = sessions.filter(is_served()).select(
        struct("session_id", "campaign_id", "line_item_id").alias("logged"),
        col("campaign_id").alias("model_id"),
        label(target_event),
        *feature_value_columns(),
    )
    share_columns = map(share_column, SCORED_FEATURES)
    return build_session_scorer(artifacts)(features).select(
        "logged.*", "gamma", "install", *share_columns
    )


def _load_training_data(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    window_days: tuple[int, int],
    scope: TrainingScope,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the campaigns to model, their priors and their sessions in the training window."""
    path = scope.priors_path or table_path(data_dir, "model_priors")
    priors = spark.read.schema(SCHEMAS["model_priors"]).parquet(path)
    priors = filter_allowed_values(priors, campaign_id=scope.campaigns)
    campaigns = checkpoint(priors.select("campaign_id").distinct())
    sessions = filter_allowed_values(
        with_event_fields(read_table(spark, data_dir, "won_sessions"), "ad_event_type"),
        campaign_id=scope.campaigns,
        line_item_id=scope.line_items,
        dst=scope.tenants,
    ).filter(
        in_partition_range(*(days_before(run_date, offset) for offset in window_days))
    )
    return (
        campaigns,
        priors,
        sessions.join(broadcast_if_small(campaigns), "campaign_id", "semi"),
    )


def _refresh_models(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_date: date,
    scope: TrainingScope = TrainingScope(),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the campaigns to model, their refreshed artifacts and the rescored sessions."""
    campaigns, priors, sessions = _load_training_data(
        spark, data_dir, run_date, REFRESH_WINDOW_DAYS, scope
    )
    previous_models = with_default_model_fallback(
        ModelStore(spark, data_dir, root).latest(), campaigns
    )
    weights = (
        previous_models.filter(
            (col("artifact") == WEIGHTS) & (col("feature") != LINE_ITEM.published)
        )
        .select("campaign_id", "feature", col("v1").alias("weight"))
        .union(campaigns.select("campaign_id", lit(LINE_ITEM.published), lit(1.0)))
    )
    rates = compute_base_rates(
        sessions.filter(is_served() & (col("device_type") == "Phone"))
    )
    artifacts = build_model_artifacts(
        rates, weights, merged_priors(priors, pinned=[WEEKDAY])
    )
    return campaigns, artifacts, score_sessions(sessions, artifacts)


def _publish_models(
    store: ModelStore, artifacts: DataFrame, bins: DataFrame, run_date: date
) -> None:
    """Publish all artifacts of the calibrated campaigns. Back up the current models first.

    Campaigns that could not be calibrated are skipped and keep their current model.
    """
    calibrated = bins.filter(col("mean_gamma").isNotNull()).select("campaign_id")
    bin_artifacts = to_artifact_rows(
        bins, BINS, entry="bin_no", v1="mean_gamma", v2="install_share"
    )
    models = artifacts.unionByName(bin_artifacts).join(
        calibrated.toDF("model_id"), "model_id", "semi"
    )
    store.publish(models, run_date)


def _with_base_rate(bins: DataFrame, artifacts: DataFrame) -> DataFrame:
    rates = artifacts.filter(col("artifact") == RATE).select("model_id", "v1")
    return bins.join(rates.toDF("campaign_id", "base_rate"), "campaign_id", "left")


def _write_run_results(results: DataFrame, path: str, run_date: date) -> None:
    """Upsert a run's results, keyed by campaign and run date like the models they describe."""
    rows = results.withColumn("run_date", lit(run_date))
    KeyedTable(
        rows.sparkSession, path, rows.schema, ["campaign_id", "run_date"]
    ).upsert(rows)


@job
def bid_model_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    target_event: str = INSTALL,
    campaigns: Sequence[str] | None = None,
    line_items: Sequence[str] | None = None,
    tenants: Sequence[str] | None = None,
    priors_path: str | None = None,
    min_support: int = MIN_SUPPORT,
    max_depth: int | None = None,
) -> DataFrame:
    """Train and publish each campaign's bid model, and return its calibration bins.

    Also writes the feature ranking and the cubic calibration curve alongside the models. The
    decision trees used to derive the weights grow until their leaves are pure or reach ``max_depth``.
    """
    root = resolve_output_root(spark, out_dir)
    scope = TrainingScope(campaigns, line_items, tenants, priors_path)
    campaign_ids, priors, sessions = _load_training_data(
        spark, data_dir, run_date, BUILD_WINDOW_DAYS, scope
    )
    store = ModelStore(spark, data_dir, root)
    served_sessions = sessions.filter(is_served())

    def compute_ranking() -> DataFrame:
        encoded = encode_rates(
            served_sessions, ["campaign_id"], min_support, target_event
        )
        return rank_features(encoded, ["campaign_id"], max_depth=max_depth)

    ranking, _ = run_concurrently(
        spark, [compute_ranking, lambda: store.back_up(campaign_ids, run_date)]
    )
    weights = ranking.withColumnRenamed("importance", "weight").replace(
        {feature.name: feature.published for feature in FEATURES}, subset="feature"
    )
    artifacts = build_model_artifacts(
        compute_base_rates(sessions, target_event),
        weights,
        merged_priors(priors, pinned=TIME_FEATURES),
    )
    scored = checkpoint(
        score_sessions(sessions, artifacts, target_event).select(SCORE_COLUMNS)
    )
    bins = checkpoint(calibration_bins(scored.filter(col("gamma").isNotNull())))
    run_concurrently(
        spark,
        [
            lambda: _write_run_results(ranking, f"{root}/feature_rankings", run_date),
            lambda: _write_run_results(
                fit_cubic_calibration(bins), f"{root}/calibration_curves", run_date
            ),
            lambda: _publish_models(store, artifacts, bins, run_date),
        ],
    )
    importances = map_from_entries(collect_list(struct("feature", "importance")))
    ordered_weights = array(*(importances[feature.name] for feature in FEATURES)).alias(
        "weights"
    )
    campaign_weights = ranking.groupBy("campaign_id").agg(ordered_weights)
    return _with_base_rate(bins, artifacts).join(campaign_weights, "campaign_id")


@job
def bid_model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    campaigns: Sequence[str] | None = None,
    line_items: Sequence[str] | None = None,
    tenants: Sequence[str] | None = None,
    priors_path: str | None = None,
) -> DataFrame:
    """Republish each campaign's model with its previous weights, and return its calibration bins."""
    root = resolve_output_root(spark, out_dir)
    scope = TrainingScope(campaigns, line_items, tenants, priors_path)
    campaign_ids, artifacts, scored = _refresh_models(
        spark, data_dir, root, run_date, scope
    )
    scored = checkpoint(scored.select(SCORE_COLUMNS))
    writer = report_writer(rebalance_for_write(scored, ["campaign_id"])).partitionBy(
        "campaign_id"
    )
    writer.option("partitionOverwriteMode", "dynamic")
    store = ModelStore(spark, data_dir, root)
    bins, *_ = run_concurrently(
        spark,
        [
            lambda: checkpoint(calibration_bins(scored)),
            lambda: writer.save(
                date_partition_path(f"{root}/refresh_scores", run_date)
            ),
            lambda: store.back_up(campaign_ids, run_date),
        ],
    )
    _publish_models(store, artifacts, bins, run_date)
    return _with_base_rate(bins, artifacts)


@job
def session_bid_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Score recent sessions as a refresh would, and write the per-feature score contributions."""
    root = resolve_output_root(spark, out_dir)
    *_, scored = _refresh_models(spark, data_dir, root, run_date)
    return write_table(
        scored, date_partition_path(f"{root}/session_scores", run_date)
    ).select(SCORE_COLUMNS)


@job
def calibration_cubic_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Fit a cubic curve to the calibration bins of each campaign's refreshed scores."""
    *_, scored = _refresh_models(
        spark, data_dir, resolve_output_root(spark, out_dir), run_date
    )
    return fit_cubic_calibration(
        calibration_bins(checkpoint(scored.select(SCORE_COLUMNS)))
    )


@job
def score_linear_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Fit a linear regression of the install label on the refreshed score for each campaign."""
    *_, scored = _refresh_models(
        spark, data_dir, resolve_output_root(spark, out_dir), run_date
    )
    return fit_linear_calibration(scored)
