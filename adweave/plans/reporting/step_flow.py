"""Step transition analysis for playable ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    struct,
)

from adweave.jobs import job
from adweave.operators.joins import join_null_safe
from adweave.operators.ranking import lower_medians, with_previous_row
from adweave.plans.reporting.engagement import (
    SEGMENTATION_RULES,
    HEARTBEAT,
    split_value,
)
from adweave.runtime import checkpoint
from adweave.sources.tables import read_table

_LINE_ITEM_KEY = ["dst", "line_item_id"]
_SESSION_KEY = [*_LINE_ITEM_KEY, "session_id"]
_TRANSITION_KEY = [*_LINE_ITEM_KEY, "from_step", "to_step"]


def step_transitions(events: DataFrame) -> DataFrame:
    """Return one row per step transition in each session, with its duration in ``micros``.

    A session's entry has a null ``from_step`` and its exit has a null ``to_step``. A step is the
    event name plus its split value, if any. Heartbeats are excluded, and events that were exported
    more than once are deduplicated.
    """
    line_item_id = col("properties")["line_item_id"].alias("line_item_id")
    step = concat_ws(":", "event_name", split_value(SEGMENTATION_RULES)).alias("step")
    steps = (
        events.filter(col("event_name") != HEARTBEAT)
        .select("dst", line_item_id, "session_id", "ts", "event_id", step)
        .dropna(subset=["line_item_id", "session_id"])
        .distinct()
    )
    steps = with_previous_row(steps, _SESSION_KEY, ["ts", "event_id"])
    duration_micros = expr("CAST(ts - previous.ts AS DECIMAL(24, 6)) * 1000000").cast(
        "bigint"
    )
    transitions = steps.select(*_SESSION_KEY, "previous.step", "step", duration_micros)
    last_steps = steps.groupBy(_SESSION_KEY).agg(
        max_by("step", struct("ts", "event_id"))
    )
    exits = last_steps.select("*", lit(None), lit(None))
    return transitions.union(exits).toDF(
        *_SESSION_KEY, "from_step", "to_step", "micros"
    )


@job
def play_step_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step transition counts, durations and drop-off for each line item's ad.

    ``share`` is the transition's fraction of all transitions with the same ``from_step``.
    ``median_seconds`` is the exact lower median of its durations, and is null for entries and exits.
    """
    transitions = checkpoint(
        step_transitions(read_table(spark, data_dir, "product_events"))
    )
    count_exprs = count("*").alias("moves"), count_distinct("session_id").alias(
        "sessions"
    )
    counts = checkpoint(transitions.groupBy(_TRANSITION_KEY).agg(*count_exprs))
    outgoing_totals = counts.groupBy(_TRANSITION_KEY[:-1]).agg(
        F.sum("moves").alias("leaving")
    )
    with_totals = join_null_safe(counts, outgoing_totals, _TRANSITION_KEY[:-1])
    return join_null_safe(
        with_totals,
        lower_medians(transitions, _TRANSITION_KEY, "micros"),
        _TRANSITION_KEY,
        "left",
    ).select(
        *counts.columns,
        (col("moves") / col("leaving")).alias("share"),
        (col("median") / 1e6).alias("median_seconds"),
    )
