"""Exact ranks, bins and rank statistics for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    log1p,
    max_by,
    rint,
    row_number,
    sequence,
    signum,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from adweave.functions.numbers import integer_divide
from adweave.operators.joins import broadcast_if_small, join_null_safe
from adweave.runtime import checkpoint

MAX_ROWS_TO_MERGE = 10_000

# Cell width as a fraction of the score's magnitude, or of _SMALL_SCORE for scores closer to zero.
_CELL_WIDTH = 1 / 256
_SMALL_SCORE = 1e-3


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add each group's exclusive cumulative weight as ``before`` and its full weight as ``total``.

    With the default weight of 1, ``before`` is the zero-based position. ``order`` must be unique
    within a group, so aggregate duplicate rows into a weight first.

    Rows are range-partitioned evenly, regardless of group size. Each partition is summed
    independently and then offset by the preceding partitions, which needs only one row from each.
    """
    partitioned_df = checkpoint(
        df.withColumn("_weight", lit(1) if weight is None else weight)
        .repartitionByRange(*keys, *order)
        .withColumn("_range", struct(*keys, spark_partition_id().alias("number")))
    )

    def sum_preceding(window):
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_weight").over(frame) - col("_weight")

    group_window = Window.partitionBy(*(col("_range")[key] for key in keys))
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_range",
            sum_preceding(group_window.orderBy("_range.number")).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    return (
        partitioned_df.withColumn(
            "before", sum_preceding(Window.partitionBy("_range").orderBy(*order))
        )
        .join(offsets, "_range")
        .withColumn("before", col("before") + col("_offset"))
        .drop("_range", "_weight", "_offset")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the group, or null for the first row.

    ``order`` must be unique within a group. Rows are range-partitioned evenly, and each partition
    is joined with the last row of the preceding one.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    row = struct(*df.columns)
    last_rows = partitioned_df.groupBy("_range").agg(
        max_by(row, struct(*keys, *order)).alias("_last")
    )
    # Only one row per partition, so the global window and the broadcast are cheap.
    boundary_rows = broadcast(
        last_rows.withColumn("_last", lag("_last").over(Window.orderBy("_range")))
    )
    is_same_group = struct(*(col("_last")[key].alias(key) for key in keys)) == struct(
        *keys
    )
    local_previous = lag(row).over(Window.partitionBy("_range", *keys).orderBy(*order))
    previous = coalesce(local_previous, when(is_same_group, col("_last"))).alias(
        "previous"
    )
    return partitioned_df.join(boundary_rows, "_range").select(*df.columns, previous)


def lower_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the exact lower ``median`` of each group that has at least one non-null value."""
    value_counts = df.filter(col(value).isNotNull()).groupBy(*keys, value).count()
    ranked = running_total(value_counts, keys, [value], col("count"))
    lower_half = ranked.filter(2 * col("before") < col("total"))
    return lower_half.groupBy(*keys).agg(F.max(value).alias("median"))


def assign_balanced_tiles(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], size: int
) -> DataFrame:
    """Add ``tile``, splitting ordered groups into the fewest even tiles of up to ``size`` rows."""
    tile = integer_divide(col("before") * ceil(col("total") / size), col("total"))
    return running_total(df, keys, order).select(*df.columns, tile.alias("tile"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows of each group with a one-based ``rank``.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the global top ``count`` rows under a total order, with a one-based ``rank``.

    For a small ``count``, the top rows of each task are merged. For a large one, rows are ranked
    without moving them to a single partition.
    """
    if count <= MAX_ROWS_TO_MERGE:
        return top_n_per_group(df, [], order, count)
    ranked = running_total(df, [], order).filter(col("before") < count)
    return ranked.select(*df.columns, (col("before") + 1).alias("rank"))


def _cell(score: Column) -> Column:
    """Quantise a score to a non-decreasing cell index with fewer than 400,000 possible values."""
    return signum(score) * rint(log1p(F.abs(score) / _SMALL_SCORE) / _CELL_WIDTH)


def equal_count_bins(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    tiebreakers: Sequence[str],
    num_bins: int,
    mean_columns: Sequence[str],
) -> DataFrame:
    """Split each group into bins like ``ntile``: sizes differ by at most one, larger bins first.

    Rows are ordered by ascending ``score``, nulls last, then by ``tiebreakers``. Returns one row
    per group and one-based ``bin_no``, with the count in ``rows`` and the mean of each of
    ``mean_columns``, ignoring nulls.

    Rows are pre-aggregated into narrow score cells. Only rows in the few cells that span a bin
    boundary are shuffled and ranked. The input is read twice, so materialise it first.
    """
    start = col("before")
    end = col("before") + col("copies")
    bin_no = col("bin_no")
    base_size = integer_divide(col("total"), lit(num_bins))
    num_larger_bins = col("total") % num_bins

    def get_bin_end(bin_no: Column) -> Column:
        return bin_no * base_size + least(bin_no, num_larger_bins)

    def get_bin_no(position: Column) -> Column:
        larger_bin_index = when(
            position < get_bin_end(num_larger_bins),
            integer_divide(position, base_size + 1),
        )
        return (
            larger_bin_index.otherwise(
                integer_divide(position - num_larger_bins, base_size)
            )
            + 1
        ).cast("int")

    aggregates = (
        F.count("*").alias("copies"),
        struct(*(F.sum(name).alias(name) for name in mean_columns)).alias("_sums"),
        struct(*(F.count(name).alias(name) for name in mean_columns)).alias("_counts"),
    )
    rows = df.withColumn("_cell", _cell(col(score)))
    cell_keys = [*keys, "_cell"]
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("copies").over(
        group_window.orderBy(asc_nulls_last("_cell"))
    )
    position_columns = {
        "before": cumulative_count - col("copies"),
        "total": F.sum("copies").over(group_window),
    }
    cells = checkpoint(
        rows.groupBy(cell_keys).agg(*aggregates).withColumns(position_columns)
    )

    spans_boundary = get_bin_no(start) != get_bin_no(end - 1)
    boundary_cells = broadcast_if_small(
        cells.filter(spans_boundary).select(
            *cell_keys, struct(*position_columns).alias("_place")
        )
    )
    boundary_rows = (
        join_null_safe(rows, boundary_cells, cell_keys)
        .groupBy(*rows.columns, "_place")
        .agg(*aggregates)
    )
    ranked = running_total(
        boundary_rows, cell_keys, [score, *tiebreakers], col("copies")
    ).withColumns(
        {"before": start + col("_place.before"), "total": col("_place.total")}
    )

    rows_in_bin = least(end, get_bin_end(bin_no)) - greatest(
        start, get_bin_end(bin_no - 1)
    )

    def compute_mean(name: str) -> Column:
        fraction = rows_in_bin / col("copies")
        total, count = (
            F.sum(col(aggregate)[name] * fraction) for aggregate in ("_sums", "_counts")
        )
        return try_divide(total, count).alias(name)

    return (
        cells.filter(~spans_boundary)
        .union(ranked.select(cells.columns))
        .withColumn("bin_no", explode(sequence(get_bin_no(start), get_bin_no(end - 1))))
        .groupBy(*keys, "bin_no")
        .agg(F.sum(rows_in_bin).alias("rows"), *map(compute_mean, mean_columns))
    )


def area_under_roc(
    df: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return ``rows``, ``positives`` and the exact ``auc`` per group. Tied scores count as half."""
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = df.groupBy(*keys, score).agg(
        count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
    )
    u_statistic = F.sum(positives * (col("before") + negatives / 2))
    return (
        running_total(counts_by_score, keys, [score], negatives)
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("rows"),
            F.sum(positives).alias("positives"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
        )
    )
