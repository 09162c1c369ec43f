"""Numeric expressions for currency, counts and the normal distribution."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, exp, least, lit

MICROS_PER_UNIT = 1_000_000

# Coefficients, highest power first, of the rational approximation to the normal tail in
# Hart, "Computer Approximations" (1968). Its absolute error is about 1e-16.
_TAIL_NUMERATOR = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_UNDERFLOW = 40.0


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0. Returns 0 if every value is null."""
    return coalesce(F.sum(value), lit(0))


def micros_to_currency(micros: Column) -> Column:
    """Convert micros to currency units. Aggregate before converting to keep sums exact."""
    return micros / MICROS_PER_UNIT


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, divisor)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coeff: acc * x + coeff, coefficients[1:], lit(coefficients[0])
    )


def normal_tail(z: Column) -> Column:
    """Return the standard normal survival function, ``P(Z > z)``."""
    x = least(F.abs(z), lit(_TAIL_UNDERFLOW))
    upper_tail = (
        exp(-x * x / 2)
        * _evaluate_polynomial(_TAIL_NUMERATOR, x)
        / _evaluate_polynomial(_TAIL_DENOMINATOR, x)
    )
    # Using the long expression only once keeps the generated code small enough for the JIT.
    is_negative = (z < 0).cast("int")
    return is_negative + (1 - 2 * is_negative) * upper_tail
