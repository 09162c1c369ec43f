"""Select the most frequent rows of a counts table, to broadcast while the rest is joined."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows of a materialized table with the highest ``count``.

    Tied rows are kept or dropped together. Only the distinct counts are sorted, not the rows.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("rows"))
    histogram = histogram.orderBy(desc("count")).limit(max_rows + 1).toArrow()
    exceeds_limit = np.cumsum(histogram["rows"].to_numpy()) > max_rows
    max_excluded_count = int(
        histogram["count"].to_numpy()[exceeds_limit].max(initial=0)
    )
    return counts.filter(col("count") > max_excluded_count)
