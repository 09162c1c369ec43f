"""Feature drift since a bid model was trained, used to decide when to retrain it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from adweave.functions.dates import to_date_key, days_before
from adweave.functions.sessions import in_partition_range, is_served
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.operators.joins import broadcast_if_small
from adweave.plans.auction_log import deduplicate_sessions
from adweave.plans.bidding.features import FEATURES, WEEKDAY, feature_value_columns
from adweave.plans.bidding.training import BUILD_WINDOW_DAYS
from adweave.runtime import checkpoint
from adweave.sources.tables import read_table

# Weekday is excluded because its distribution always differs between the 2-day current window
# and the 11-day training window.
MONITORED_COLUMNS = [feature.column for feature in FEATURES if feature != WEEKDAY]


@job
def bid_feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each campaign's feature distributions between the training window and the days since.

    ``drift`` is the total variation distance between the two distributions.
    ``unseen_share`` is the fraction of current sessions with a value not seen in training.
    """
    train_start, train_end = (
        days_before(run_date, offset) for offset in BUILD_WINDOW_DAYS
    )
    served = read_table(spark, data_dir, "won_sessions").filter(
        is_served()
        & col("campaign_id").isNotNull()
        & in_partition_range(train_start, days_before(run_date, 1))
    )
    is_current = (col("d") > to_date_key(train_end)).alias("is_current")
    keys = ["campaign_id", "feature"]
    counts = checkpoint(
        deduplicate_sessions(
            served, "campaign_id", is_current, *feature_value_columns()
        )
        .unpivot(["campaign_id", "is_current"], MONITORED_COLUMNS, "feature", "value")
        .groupBy(*keys, "value")
        .agg(
            count_if(~col("is_current")).alias("old"),
            count_if("is_current").alias("new"),
        )
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("old").alias("training_sessions"), F.sum("new").alias("current_sessions")
    )

    # Cross-multiply to a common denominator so the differences sum without rounding error.
    train_count, current_count, train_total, current_total = (
        col(name).cast("decimal(18,0)") for name in ("old", "new", *totals.columns[2:])
    )
    abs_diff = F.sum(
        F.abs(train_count * current_total - current_count * train_total)
    ).cast("double")
    unseen_count = F.sum(when(train_count == 0, col("new")).otherwise(0))
    return (
        counts.join(broadcast_if_small(checkpoint(totals)), keys)
        .groupBy(totals.columns)
        .agg(
            (
                try_divide(abs_diff, (train_total * current_total).cast("double")) / 2
            ).alias("drift"),
            try_divide(unseen_count, "current_sessions").alias("unseen_share"),
        )
    )
