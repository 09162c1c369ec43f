"""Auction log transformations shared by jobs across domains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col


def deduplicate_sessions(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``session_id`` and the given columns, dropping duplicates caused by redelivery.

    Duplicates are identical in every column, so only the selected columns need to be shuffled, and
    each task deduplicates locally first.
    """
    return sessions.select("session_id", *columns).distinct()


def filter_allowed_values(
    df: DataFrame, **allowed_values: Sequence[str] | None
) -> DataFrame:
    """Keep rows where each named column has an allowed value; ``None`` allows any value."""
    for column, values in allowed_values.items():
        if values is not None:
            df = df.filter(col(column).isin(list(values)))
    return df


def with_event_fields(sessions: DataFrame, *fields: str) -> DataFrame:
    """Prune ``ad_events`` to the given fields to avoid reading the large event parameters.

    Spark only prunes nested fields automatically when they are accessed directly above the scan.
    """
    selected_fields = (col("ad_events")[field].alias(field) for field in fields)
    return sessions.withColumn("ad_events", arrays_zip(*selected_fields))
