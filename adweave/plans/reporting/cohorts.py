"""In-app purchase revenue by cohort, where a cohort is the sessions in one date partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exists,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from adweave.functions.dates import day_key_to_date, days_before
from adweave.functions.numbers import micros_to_currency, total
from adweave.functions.sessions import (
    INSTALL,
    in_partition_range,
    is_purchase,
    is_served,
    purchase_amount,
)
from adweave.jobs import DEFAULT_RUN_DATE, job
from adweave.plans.auction_log import filter_allowed_values, deduplicate_sessions
from adweave.runtime import checkpoint, resolve_output_root
from adweave.sources.sinks import date_partition_path, write_report
from adweave.sources.tables import read_table

# Cumulative revenue horizons, in days after the cohort date (inclusive).
HORIZON_DAYS = (3, 7, 14)
ROLLING_WINDOW_ROWS = 7

# Default date range of the yield report, in days before the run date.
YIELD_FIRST_DAY, YIELD_LAST_DAY = 47, 3


def _rounded_revenue(amount: Column | str) -> Column:
    """Sum amounts and round to remove floating-point error that varies with summation order."""
    return F.round(total(amount), 9)


def purchase_cohorts(sessions: DataFrame) -> DataFrame:
    """Sum ``d3``, ``d7`` and ``d14`` revenue per campaign, cohort date and app with a purchase.

    ``price`` is the gross price of the earliest session with a purchase, not the total spend.
    """
    event_params = col("ad_event_parameters")
    purchases = (
        sessions.filter(is_served())
        .select("*", inline("ad_events"))
        .filter(is_purchase(col("ad_event_type"), event_params))
        .withColumn("cohort_date", day_key_to_date(col("d")))
        .filter(col("cohort_date").isNotNull())
        .withColumn("age", datediff("ad_event_time", "cohort_date"))
        .withColumn("amount", purchase_amount(event_params))
    )
    first_price = min_by("rpm_micros", struct("bid_request_time", "session_id"))
    return purchases.groupBy("campaign_id", "cohort_date", "app_bundle_id").agg(
        *(
            _rounded_revenue(when(col("age") <= days, col("amount"))).alias(f"d{days}")
            for days in HORIZON_DAYS
        ),
        micros_to_currency(first_price).alias("price"),
    )


def rolling_yield(cohorts: DataFrame) -> DataFrame:
    """Compute each campaign's daily yield (revenue / summed prices) and its 7-row rolling mean.

    The window runs over one row per campaign and day. The mean is null unless the window contains
    seven non-null values.
    """
    window = Window.partitionBy("campaign_id").orderBy("cohort_date")
    window = window.rowsBetween(1 - ROLLING_WINDOW_ROWS, Window.currentRow)

    def rolling_mean(column: str) -> Column:
        return when(
            count(column).over(window) == ROLLING_WINDOW_ROWS, avg(column).over(window)
        )

    return (
        cohorts.groupBy("campaign_id", "cohort_date")
        .agg(
            try_divide(_rounded_revenue("d3"), _rounded_revenue("price")).alias(
                "yield3"
            ),
            try_divide(_rounded_revenue("d7"), _rounded_revenue("price")).alias(
                "yield7"
            ),
        )
        .withColumns(
            {"rolling3": rolling_mean("yield3"), "rolling7": rolling_mean("yield7")}
        )
    )


def campaign_cohorts(sessions: DataFrame, run_date: date) -> DataFrame:
    """Aggregate spend, day-3 installs and revenue at each horizon per campaign and cohort date.

    Served sessions are deduplicated. Events are aggregated within each row, so the event arrays
    are never shuffled. A cohort is ``matured`` once its last horizon has passed.
    """
    cohort_date = col("cohort_date")

    def is_within_horizon(event: Column, days: int) -> Column:
        return datediff(event.ad_event_time, cohort_date) <= days

    def sum_revenue_within(days: int) -> Column:
        def add_purchase(acc: Column, event: Column) -> Column:
            event_params = event.ad_event_parameters
            is_eligible = is_within_horizon(event, days) & is_purchase(
                event.ad_event_type, event_params
            )
            return acc + when(is_eligible, purchase_amount(event_params)).otherwise(0.0)

        return aggregate("ad_events", lit(0.0), add_purchase)

    installed_early = exists(
        "ad_events",
        lambda event: (event.ad_event_type == INSTALL)
        & is_within_horizon(event, HORIZON_DAYS[0]),
    )
    cohort_sessions = (
        sessions.filter(is_served())
        .withColumn("cohort_date", day_key_to_date(col("d")))
        .filter(cohort_date.isNotNull())
    )
    return (
        deduplicate_sessions(
            cohort_sessions,
            "campaign_id",
            "cohort_date",
            "win_price_micros",
            installed_early.alias("installed_early"),
            *(
                sum_revenue_within(days).alias(f"revenue{days}")
                for days in HORIZON_DAYS
            ),
        )
        .groupBy("campaign_id", "cohort_date")
        .agg(
            micros_to_currency(total("win_price_micros")).alias("spend"),
            count_if("installed_early").alias("installs3"),
            *(
                _rounded_revenue(f"revenue{days}").alias(f"revenue{days}")
                for days in HORIZON_DAYS
            ),
        )
        .withColumn("matured", cohort_date < days_before(run_date, HORIZON_DAYS[-1]))
    )


def forecast_revenue(
    cohorts: DataFrame, run_date: date, prior_installs: float
) -> DataFrame:
    """Forecast ``revenue14`` for cohorts that have completed day 3 but not day 14.

    Revenue after day 3 is estimated from matured cohorts in two ways: per unit of day-3 revenue
    and per day-3 install. The baseline is the mean of the two. It is scaled by the ratio of actual
    to baseline revenue in the campaign's own matured cohorts, shrunk toward 1 with a credibility
    weight that reaches 0.5 at ``prior_installs`` installs.
    """
    cohorts = checkpoint(
        cohorts.withColumn("later", col("revenue14") - col("revenue3"))
    )

    def late_revenue_per(denominator: str) -> Column:
        rate = greatest(try_divide(F.sum("later"), F.sum(denominator)), lit(0.0))
        return cohorts.filter("matured").agg(rate).scalar()

    def sum_matured_by_campaign(column: str) -> Column:
        matured_value = when(col("matured"), col(column))
        return F.sum(matured_value).over(Window.partitionBy("campaign_id"))

    revenue_estimate = greatest("revenue3", lit(0.0)) * late_revenue_per("revenue3")
    install_estimate = col("installs3") * late_revenue_per("installs3")
    baseline = coalesce(
        (revenue_estimate + install_estimate) / 2, revenue_estimate, install_estimate
    )
    weight = try_divide(
        sum_matured_by_campaign("installs3"),
        sum_matured_by_campaign("installs3") + prior_installs,
    )
    deviation = (
        try_divide(sum_matured_by_campaign("later"), sum_matured_by_campaign("usual"))
        - 1
    )
    return (
        cohorts.withColumn("usual", baseline)
        .withColumn("campaign_factor", 1 + coalesce(weight * deviation, lit(0.0)))
        .filter(
            ~col("matured")
            & (col("cohort_date") < days_before(run_date, HORIZON_DAYS[0]))
        )
        .select(
            "campaign_id",
            "cohort_date",
            "spend",
            "installs3",
            "revenue3",
            "campaign_factor",
            (col("revenue3") + col("usual") * col("campaign_factor")).alias(
                "forecast14"
            ),
        )
    )


@job
def cohort_revenue_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    campaigns: Sequence[str] | None = None,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Report purchase revenue within 3, 7 and 14 days per campaign, cohort date and app."""
    raw_sessions = read_table(spark, data_dir, "won_sessions")
    sessions = filter_allowed_values(raw_sessions, campaign_id=campaigns, dst=tenants)
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/cohort_revenue", run_date
    )
    return write_report(purchase_cohorts(sessions), output_path)


@job
def rolling_yield_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    first_day: date | None = None,
    last_day: date | None = None,
    campaigns: Sequence[str] | None = None,
    tenants: Sequence[str] | None = None,
) -> DataFrame:
    """Report each campaign's daily day-3 and day-7 purchase yield with its rolling mean.

    The date range defaults to the 45 daily cohorts ending three days before the run date.
    """
    partition_filter = in_partition_range(
        first_day or days_before(run_date, YIELD_FIRST_DAY),
        last_day or days_before(run_date, YIELD_LAST_DAY),
    )
    raw_sessions = read_table(spark, data_dir, "won_sessions")
    sessions = filter_allowed_values(raw_sessions, campaign_id=campaigns, dst=tenants)
    yield_df = rolling_yield(purchase_cohorts(sessions.filter(partition_filter)))
    output_path = date_partition_path(
        f"{resolve_output_root(spark, out_dir)}/rolling_yield", run_date
    )
    return write_report(yield_df.orderBy("campaign_id", "cohort_date"), output_path)


@job
def cohort_return_on_spend(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute day-7 and day-14 return on ad spend (ROAS) per campaign and cohort date."""
    return campaign_cohorts(
        read_table(spark, data_dir, "won_sessions"), run_date
    ).select(
        "campaign_id",
        "cohort_date",
        "spend",
        "revenue7",
        "revenue14",
        try_divide("revenue7", "spend").alias("return7"),
        try_divide("revenue14", "spend").alias("return14"),
        "matured",
    )


@job
def cohort_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    prior_installs: float = 200.0,
) -> DataFrame:
    """Forecast day-14 purchase revenue for immature cohorts from their first three days."""
    cohorts = campaign_cohorts(read_table(spark, data_dir, "won_sessions"), run_date)
    return forecast_revenue(cohorts, run_date, prior_installs)
