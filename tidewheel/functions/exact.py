"""Exact decimal sums, and ratios of those sums that are rounded only once.

Spark's 38-digit decimal precision is too low to sum very large and very small values together, so integer and
fractional parts are summed separately. Only the final totals, one per group, are converted to Python fractions.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from tidewheel.functions.numbers import PLAIN_DECIMAL

# Maximum digits in the integer or fractional part of a value, leaving ten digits of headroom for the sum.
PART_DIGITS = 28


def exact_sum(text: Column) -> Column:
    """Sum the plain decimal strings in ``text`` into a struct for ``exact_ratio`` and ``exact_value``.

    A number with too many digits, or a sum that overflows, fails the job instead of being silently dropped.
    """
    part_type = f"decimal({PART_DIGITS}, 0)"
    number = F.when(text.rlike(PLAIN_DECIMAL), text)
    integer_part = F.substring_index(number, ".", 1).try_cast(part_type)
    fractional_digits = F.rtrim(F.split_part(number, F.lit("."), F.lit(2)), F.lit("0"))
    sign = F.when(number.startswith("-"), "-").otherwise("")
    fractional_part = F.concat(sign, F.rpad(fractional_digits, PART_DIGITS, "0")).cast(
        part_type
    )
    exceeds_precision = number.isNotNull() & (
        integer_part.isNull() | (F.length(fractional_digits) > PART_DIGITS)
    )
    precision_check = F.when(
        exceeds_precision,
        F.raise_error(F.concat(F.lit("Too many digits to sum exactly: "), number)),
    )
    sums = F.struct(
        F.sum(precision_check.otherwise(integer_part)).alias("whole"),
        F.sum(fractional_part).alias("fraction"),
    )
    return F.when(F.count(number) > 0, sums)


def exact_ratio(
    numerator: Column, denominator: Column, scale: int | None = None
) -> Column:
    """Divide two exact sums and return a double, optionally rounded half away from zero to ``scale`` decimal places.

    The result is null if either sum had no values or the denominator is zero.
    """

    @F.udf("double", useArrow=False)
    def divide_sums(dividend: Row | None, divisor: Row | None) -> float | None:
        if dividend is None or divisor is None or not _as_fraction(divisor):
            return None
        quotient = _as_fraction(dividend) / _as_fraction(divisor)
        if scale is None:
            return float(quotient)
        scaled_magnitude = math.floor(abs(quotient) * 10**scale + Fraction(1, 2))
        return (scaled_magnitude if quotient >= 0 else -scaled_magnitude) / 10**scale

    return divide_sums(numerator, denominator)


def exact_value(total: Column, scale: int | None = None) -> Column:
    """Convert an exact sum to a double, with the same rounding as ``exact_ratio``."""
    return exact_ratio(
        total, F.struct(F.lit(1).alias("whole"), F.lit(0).alias("fraction")), scale
    )


def _as_fraction(total: Row) -> Fraction:
    return int(total.whole) + Fraction(int(total.fraction), 10**PART_DIGITS)
