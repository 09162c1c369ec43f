"""Array helpers that operate within a single row and need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Referencing it directly in a higher-order function's lambda would re-evaluate it per element.
    """
    return transform(array(value), func)[0]


def sorted_runs(values: Column) -> Column:
    """Sort and run-length encode a null-free array, returning one struct per distinct value.

    ``copies`` is the value's count and ``running`` is the cumulative count. ``next`` is the next
    distinct value in ascending order, or null for the last one.
    """

    def encode_runs(sorted_values: Column) -> Column:
        positions = transform(sorted_values, lambda _, index: index + 1)
        run_ends = F.filter(
            positions,
            lambda end: ~sorted_values[end - 1].eqNullSafe(get(sorted_values, end)),
        )
        return _once(run_ends, lambda ends: build_run_structs(sorted_values, ends))

    def build_run_structs(sorted_values: Column, run_ends: Column) -> Column:
        return transform(
            run_ends,
            lambda end, index: struct(
                sorted_values[end - 1].alias("value"),
                (end - coalesce(get(run_ends, index - 1), lit(0))).alias("copies"),
                end.alias("running"),
                get(sorted_values, end).alias("next"),
            ),
        )

    return _once(sort_array(values), encode_runs)


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``. ``count`` must be positive."""
    return sequence(lit(0), count.cast("int") - 1)
