"""The bid score ``gamma``: a weighted sum of feature scores relative to the campaign base rate."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p, sqrt, when

from adweave.functions.numbers import normal_tail, total
from adweave.operators.joins import broadcast_if_small, split_broadcast_lookups
from adweave.plans.bidding.features import SCORED_FEATURES, Feature
from adweave.plans.bidding.store import (
    DEFAULT_MODEL_ID,
    PRIORS,
    RATE,
    WEIGHTS,
    with_default_model_fallback,
)
from adweave.runtime import checkpoint

Scorer = Callable[[DataFrame], DataFrame]

# Default score for a feature value that has no prior.
NEUTRAL_SCORE = 0.5

# Beyond this many standard deviations below the base rate, the tail probability is 0 to double
# precision, so the value gets a penalty based on how far its mean is below the base rate.
PENALTY_Z_THRESHOLD = 8.292361


def score_feature_value(mean: Column, variance: Column, base_rate: Column) -> Column:
    """Return the probability that a feature value's install rate exceeds the base rate.

    Values far below the base rate get a negative penalty instead, floored at -1. The result is
    null if any input is null or the variance is not positive.
    """
    z = when(variance > 0, (base_rate - mean) / sqrt(variance))
    penalty = when(mean > 0, greatest(-log1p(base_rate / mean), lit(-1.0))).otherwise(
        -1.0
    )
    return when(z > PENALTY_Z_THRESHOLD, penalty).otherwise(normal_tail(z))


def share_column(feature: Feature) -> str:
    return f"{feature.column}_share"


def build_session_scorer(artifacts: DataFrame) -> Scorer:
    """Build a scorer that adds each feature's contribution and their sum, ``gamma``.

    Input rows must have a ``model_id``. ``artifacts`` holds the stored base rate, weight and prior
    rows of each model. Priors are scored once up front and joined to sessions as lookup tables.
    ``gamma`` is null if the model has no base rate.
    """

    def get_artifact_value(artifact: str, feature: str = "") -> Column:
        return when(
            (col("artifact") == artifact) & (col("feature") == feature), col("v1")
        )

    models = artifacts.groupBy("model_id").agg(
        F.min(get_artifact_value(RATE)).alias("base_rate"),
        *(
            total(get_artifact_value(WEIGHTS, f.published)).alias(f"{f.column}_weight")
            for f in SCORED_FEATURES
        ),
    )
    models = broadcast_if_small(checkpoint(models))
    score = score_feature_value(col("v1"), col("v2"), col("base_rate"))
    priors = artifacts.filter(col("artifact") == PRIORS).join(models, "model_id")
    scores = priors.select(
        "feature", "model_id", "entry", lit(True), score.alias("score")
    )
    lookups = split_broadcast_lookups(
        checkpoint(scores), "feature", [f.published for f in SCORED_FEATURES]
    )

    def score_sessions(features: DataFrame) -> DataFrame:
        scored_df = features.join(models, "model_id", "left")
        contributions = {}
        for feature, lookup in zip(SCORED_FEATURES, lookups):
            has_prior_col, score_col, weight_col = (
                f"{feature.column}_{suffix}" for suffix in ("known", "score", "weight")
            )
            join_keys = ["model_id", feature.column]
            scored_df = scored_df.join(
                lookup.toDF(*join_keys, has_prior_col, score_col), join_keys, "left"
            )
            feature_score = when(col(has_prior_col), col(score_col)).otherwise(
                NEUTRAL_SCORE
            )
            contributions[share_column(feature)] = col(weight_col) * feature_score
        gamma = when(
            col("base_rate").isNotNull(), reduce(operator.add, contributions.values())
        )
        return scored_df.withColumns(contributions).select(
            *features.columns, *contributions, gamma.alias("gamma")
        )

    return score_sessions


def published_scorer(latest: DataFrame) -> Scorer:
    """Build a scorer that uses each campaign's latest artifacts, falling back to the default model.

    Campaigns without a model share the default model's lookup tables, so lookup size depends only
    on the model store.
    """
    modelled_campaigns = checkpoint(
        latest.select(col("model_id").alias("campaign_id")).distinct()
    )
    artifacts = with_default_model_fallback(latest, modelled_campaigns).withColumn(
        "model_id", col("campaign_id")
    )
    model_lookup = broadcast_if_small(modelled_campaigns).withColumn(
        "model_id", col("campaign_id")
    )
    scorer = build_session_scorer(checkpoint(artifacts))
    defaults = {"model_id": DEFAULT_MODEL_ID}
    return lambda features: scorer(
        features.join(model_lookup, "campaign_id", "left").fillna(defaults)
    )
