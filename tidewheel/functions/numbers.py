"""Strict number parsing and exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"^-?[0-9]+\z"
PLAIN_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"
NUMBER_PATTERNS = {"int": INTEGER, "bigint": INTEGER, "double": PLAIN_DECIMAL}


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain number as ``data_type``, or return null. Unlike a cast, reject ``' 1'``, ``1e3`` and ``NaN``."""
    return F.when(text.rlike(NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def truncating_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)


def digit_bucket(text: Column, num_buckets: int = 10) -> Column:
    """Return the digits of ``text`` as an integer of any length modulo ``num_buckets``, or null if there are none."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    if 10**18 % num_buckets == 0:
        return (F.right(digits, F.lit(18)).try_cast("bigint") % num_buckets).cast("int")
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0).cast("bigint"),
        lambda acc, digit: (acc * 10 + digit.try_cast("int")) % num_buckets,
    )
    return F.when(digits != "", remainder.cast("int"))


def zero_pad(number: Column, width: int) -> Column:
    """Left-pad ``number`` with zeros to exactly ``width`` characters. Longer values are truncated on the right."""
    return F.lpad(number.cast("string"), width, "0")


def split_packed_key(key: Column, widths: dict[str, int]) -> dict[str, Column]:
    """Split an integer into zero-padded fields of the given widths. Excess digits go to the first, which is truncated."""
    fields = {}
    remaining_digits = sum(widths.values())
    for name, width in widths.items():
        remaining_digits -= width
        prefix = truncating_div(key, 10**remaining_digits)
        fields[name] = zero_pad(prefix % 10**width if fields else prefix, width)
    return fields
