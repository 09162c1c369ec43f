"""Per-campaign calibration of bid scores to install rates."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    transform,
    when,
)

from adweave.operators.joins import broadcast_if_small
from adweave.operators.ranking import equal_count_bins
from adweave.plans.bidding.store import BIN_COUNT
from adweave.runtime import checkpoint

# Scores are rounded to this many decimal places before they are compared.
SCORE_DECIMALS = 9
CURVE_DEGREE = 3


def rounded_score() -> Column:
    return F.round("gamma", SCORE_DECIMALS)


def calibration_bins(scored_df: DataFrame) -> DataFrame:
    """Compute mean score and install rate per equal-count bin, ordered by score with nulls last."""
    df = scored_df.select("campaign_id", "session_id", "gamma", "install")
    df = df.withColumn("score", rounded_score())
    avg_columns = ["gamma", "install"]
    bins = equal_count_bins(
        df, ["campaign_id"], "score", ["session_id"], BIN_COUNT, avg_columns
    )
    return bins.toDF("campaign_id", "bin_no", "sessions", "mean_gamma", "install_share")


def _with_fitted_share(bins: pd.DataFrame) -> pd.DataFrame:
    scores = bins["mean_gamma"]
    if scores.round(SCORE_DECIMALS).nunique() <= CURVE_DEGREE:
        return bins.assign(fitted_share=None)
    curve = np.polynomial.Polynomial.fit(scores, bins["install_share"], CURVE_DEGREE)
    return bins.assign(fitted_share=curve(scores.to_numpy()).round(8))


def fit_cubic_calibration(bins: DataFrame) -> DataFrame:
    """Add ``fitted_share`` from a least-squares cubic fit to each campaign's 30 bins.

    It is null for campaigns with fewer than four distinct scores, where the fit is underdetermined.
    """
    points = bins.select(
        "campaign_id", "bin_no", "mean_gamma", "install_share"
    ).dropna()
    schema = points.withColumn("fitted_share", lit(None).cast("double")).schema
    return points.groupBy("campaign_id").applyInPandas(_with_fitted_share, schema)


def fit_linear_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of install on score for each campaign.

    The slope and intercept are null for a campaign with only one distinct score.
    """
    min_score, max_score = (
        F.round(agg_fn("gamma"), SCORE_DECIMALS) for agg_fn in (F.min, F.max)
    )
    return (
        scored_df.where(col("gamma").isNotNull())
        .groupBy("campaign_id")
        .agg(
            count("*").alias("sessions"),
            avg("install").alias("install_share"),
            when(min_score < max_score, regr_slope("install", "gamma")).alias("slope"),
            when(min_score < max_score, regr_intercept("install", "gamma")).alias(
                "intercept"
            ),
        )
    )


def aggregate_outcomes_by_bin(
    score_counts: DataFrame, published_bins: DataFrame
) -> DataFrame:
    """Assign each campaign's ``gamma`` to the nearest bin and sum ``sessions`` and ``installs``.

    Ties go to the lower bin. Bins with missing values are skipped.
    """
    point = struct(col("entry").cast("int").alias("bin_no"), "v1", "v2")
    curves = (
        published_bins.dropna()
        .groupBy("campaign_id")
        .agg(collect_list(point).alias("bins"))
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = F.round(F.abs(candidate.v1 - col("gamma")), SCORE_DECIMALS)
        predicted_rate = candidate.v2.alias("promised_share")
        return struct(distance, candidate.bin_no.alias("bin_no"), predicted_rate)

    return (
        score_counts.join(broadcast_if_small(checkpoint(curves)), "campaign_id")
        .withColumn("nearest", array_min(transform("bins", build_sort_key)))
        .groupBy("campaign_id", "nearest.bin_no", "nearest.promised_share")
        .agg(F.sum("sessions").alias("sessions"), F.sum("installs").alias("installs"))
        .withColumn("install_share", col("installs") / col("sessions"))
    )
