"""Evaluation of the published bid models, plus a logistic regression challenger model."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    to_date,
    transform,
    weekday,
)

from adweave.functions.dates import to_date_key, days_before, week_start
from adweave.functions.sessions import INSTALL, in_partition_range, has_event, is_served
from adweave.functions.text import canonical_number
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.ranking import area_under_roc
from adweave.plans.auction_log import deduplicate_sessions
from adweave.plans.bidding.calibration import aggregate_outcomes_by_bin, rounded_score
from adweave.plans.bidding.features import feature_value_columns, label
from adweave.plans.bidding.scoring import published_scorer
from adweave.plans.bidding.store import BINS, ModelStore, with_default_model_fallback
from adweave.runtime import checkpoint, resolve_output_root, small_frame
from adweave.sources.sinks import date_partition_path
from adweave.sources.tables import read_table

# Features are hashed into this many buckets, so none are dropped regardless of cardinality.
NUM_HASH_BUCKETS = 1 << 20
# Constant feature present in every session.
BIAS_TERM = "session"
# L2 penalty relative to the summed loss, so regularisation weakens as the training set grows.
RIDGE_PENALTY = 10.0
MIN_PROBABILITY = 1e-6


def bid_time_features() -> Column:
    """Return the session features available at bid time as an array of ``name=value`` terms."""
    features = {
        "tenant": col("dst"),
        "campaign": col("campaign_id"),
        "line": concat_ws("/", "dst", canonical_number(col("line_item_id"))),
        "app": canonical_number(col("app_bundle_id")),
        "form": col("device_type"),
        "system": col("operating_system"),
        "device": col("device"),
        "city": canonical_number(col("city")),
        "metro": canonical_number(col("metro")),
        "country": col("country"),
        "weekday": weekday("bid_request_time").cast("string"),
        "hour": hour("bid_request_time").cast("string"),
    }
    scalars = array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
    segments = transform(
        "segment_ids", lambda value: concat_ws("=", lit("segment"), value)
    )
    return concat(lit([BIAS_TERM]), scalars, coalesce(segments, array()))


def fit_propensity(
    train_df: DataFrame, trait_buckets: int = NUM_HASH_BUCKETS
) -> PipelineModel:
    """Fit a logistic regression of ``install`` on ``traits``.

    One synthetic row per class acts as a prior, so the model can be fitted even without installs.
    """
    train_df = train_df.select("traits", "install")
    prior_rows = [([BIAS_TERM], outcome) for outcome in (0, 1)]
    prior_df = small_frame(train_df.sparkSession, prior_rows, train_df.schema).coalesce(
        1
    )
    train_df = checkpoint(train_df.union(prior_df))
    row_count = train_df.count()
    bucket_expr = (
        f"transform(traits, trait -> string(pmod(xxhash64(trait), {trait_buckets:d})))"
    )
    hasher = SQLTransformer(
        statement=f"SELECT *, {bucket_expr} AS buckets FROM __THIS__"
    )
    # The vocabulary can hold every bucket, but only observed buckets get a coefficient.
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", binary=True, vocabSize=trait_buckets
    )
    regression = LogisticRegression(
        labelCol="install",
        regParam=RIDGE_PENALTY / row_count,
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, vectorizer, regression]).fit(train_df)


@job
def install_propensity_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    holdout_days: int = 5,
    settle_days: int = 3,
    trait_buckets: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Train on earlier sessions and predict install probabilities for the holdout window.

    The window ends ``settle_days`` before the run date. Predictions use the reloaded saved model.
    """
    last_day = days_before(run_date, settle_days)
    first_day = days_before(last_day, holdout_days - 1)
    served = read_table(spark, data_dir, "won_sessions").filter(is_served())

    def build_examples(date_filter: Column) -> DataFrame:
        return deduplicate_sessions(
            served.filter(date_filter), label(), bid_time_features().alias("traits")
        )

    path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/propensity_model", run_date
    )
    model = fit_propensity(
        build_examples(col("d") < to_date_key(first_day)), trait_buckets
    )
    model.write().overwrite().save(path)
    predictions = PipelineModel.load(path).transform(
        build_examples(in_partition_range(first_day, last_day))
    )
    probability = F.round(vector_to_array(col("probability"))[1], 8)
    clipped = greatest(
        least(probability, lit(1 - MIN_PROBABILITY)), lit(MIN_PROBABILITY)
    )
    return predictions.select("session_id", "install", clipped.alias("probability"))


def scorable_session_outcomes(
    sessions: DataFrame, latest_artifacts: DataFrame
) -> DataFrame:
    """Return deduplicated served sessions the published models can score, with week and outcome."""
    features = sessions.filter(is_served() & col("campaign_id").isNotNull()).select(
        "session_id",
        "campaign_id",
        week_start(to_date("bid_request_time")).alias("week_start"),
        has_event(INSTALL).alias("installed"),
        *feature_value_columns(),
    )
    scored_df = published_scorer(latest_artifacts)(features).filter(
        col("gamma").isNotNull()
    )
    return deduplicate_sessions(
        scored_df, "campaign_id", "week_start", "installed", "gamma"
    )


@job
def published_model_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the published model's ROC AUC for installs, per campaign and week."""
    latest = ModelStore(spark, data_dir, resolve_output_root(spark, out_dir)).latest()
    outcomes = scorable_session_outcomes(
        read_table(spark, data_dir, "won_sessions"), latest
    )
    keys = ["campaign_id", "week_start"]
    scored_df = outcomes.withColumn("score", rounded_score())
    auc_df = area_under_roc(scored_df, keys, "score", "installed")
    return auc_df.toDF(*keys, "sessions", "installs", "auc")


@job
def published_model_calibration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the predicted and observed install rates of each published bin.

    The bidder sets prices from these bins, so a model can rank well and still overbid.
    """
    latest = ModelStore(spark, data_dir, resolve_output_root(spark, out_dir)).latest()
    score_counts = checkpoint(
        scorable_session_outcomes(read_table(spark, data_dir, "won_sessions"), latest)
        .groupBy("campaign_id", "gamma")
        .agg(count("*").alias("sessions"), count_if("installed").alias("installs"))
    )
    artifacts = with_default_model_fallback(
        latest, score_counts.select("campaign_id").distinct()
    )
    return aggregate_outcomes_by_bin(
        score_counts, artifacts.filter(col("artifact") == BINS)
    )
