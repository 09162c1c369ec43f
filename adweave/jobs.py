"""Registry of runnable jobs.

A job is a function ``(spark, data_dir, ...) -> DataFrame`` whose remaining parameters all have
defaults. Jobs that write output take an ``out_dir`` and only write to their own subdirectories.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

# Jobs never read the system clock, so any date can be rerun. This is the run date of the sample
# tables; scheduled runs pass their own, and the CLI requires one.
DEFAULT_RUN_DATE = date(2024, 3, 11)

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Register a function as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function
