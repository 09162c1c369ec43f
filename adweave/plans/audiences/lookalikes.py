"""Lookalike audience of users whose app histories resemble those of installers."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
)

from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.joins import broadcast_if_small
from adweave.operators.ranking import running_total
from adweave.plans.graph.covisits import read_app_histories
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources.sinks import (
    MAX_UPLOAD_LINES,
    date_partition_path,
    write_upload_files,
)

FOLDS = 5

# Pseudo-count of users for smoothing each app's installer rate towards the global rate.
PRIOR_USER_COUNT = 25


def lookalike_scores(histories: DataFrame) -> DataFrame:
    """Estimate each user's ``installer`` probability as the mean installer rate of their apps.

    Users are assigned to folds by hashing their set of apps, and each fold is scored with
    out-of-fold rates. This prevents target leakage and gives users with the same apps the same
    score. A single aggregation trains the models for all folds.
    """
    apps = sort_array(array_distinct("app_list"))
    user_apps = (
        histories.select("user_id", "installs", apps.alias("apps"))
        .withColumn("installer", coalesce(col("installs") > 0, lit(False)))
        .withColumn("fold", pmod(F.hash("apps"), lit(FOLDS)))
        .select(
            "user_id",
            "installer",
            "fold",
            posexplode_outer("apps").alias("position", "app"),
        )
        .filter(col("app").isNotNull())
    )
    is_first_app = col("position") == 0
    is_installer = col("installer")
    counts = checkpoint(
        user_apps.groupBy("app", "fold").agg(
            count("*").alias("users"),
            count_if(is_installer).alias("installers"),
            count_if(is_first_app).alias("users_once"),
            count_if(is_first_app & is_installer).alias("installers_once"),
        )
    )

    def compute_prior_rate(fold: int) -> Column:
        is_out_of_fold = (col("fold") != fold).cast("int")
        installers, users = (
            F.sum(is_out_of_fold * col(f"{name}_once"))
            for name in ("installers", "users")
        )
        return (installers + 1) / (users + 2)

    def sum_out_of_fold(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("app")) - col(column)

    prior_rate = lit(
        list(counts.agg(*map(compute_prior_rate, range(FOLDS))).collect()[0])
    )[col("fold")]
    smoothed_rate = (sum_out_of_fold("installers") + PRIOR_USER_COUNT * prior_rate) / (
        sum_out_of_fold("users") + PRIOR_USER_COUNT
    )
    app_rates = checkpoint(counts.select("app", "fold", smoothed_rate.alias("share")))
    return (
        user_apps.join(broadcast_if_small(app_rates), ["app", "fold"])
        .groupBy("user_id", "installer")
        .agg(F.round(avg("share"), 9).alias("score"))
    )


@job
def lookalike_audience(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    share: float = 0.1,
    max_lines: int = MAX_UPLOAD_LINES,
) -> DataFrame:
    """Score all users by app history and export the top ``share`` of non-installers."""
    scores = lookalike_scores(read_app_histories(spark, data_dir))
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    is_selected = ~col("installer") & (
        col("before") * denominator < col("total") * numerator
    )
    ranked = running_total(scores, ["installer"], [desc("score"), "user_id"])
    users = checkpoint(ranked.select(*scores.columns, is_selected.alias("selected")))
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/lookalikes", run_date
    )
    write_upload_files(
        users.filter("selected"), col("user_id"), output_path, max_lines=max_lines
    )
    return users
