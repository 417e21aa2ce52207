"""Infer column types from all values across many files in a single aggregation.

Each value gets a bitmask of its compatible types. The bitwise AND of these masks, which Spark partially
aggregates like a sum, gives the types compatible with the whole column.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewheel.functions.numbers import INTEGER, PLAIN_DECIMAL, parse_number

# In order of preference.
TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "date": 8}
EXACT_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
EXACT_DOUBLE_DIGITS = 15


def type_mask(checks: Mapping[str, Column]) -> Column:
    """Return a bitmask of the types whose predicate in ``checks`` is true."""
    return sum(
        F.when(predicate, TYPE_BITS[name]).otherwise(0)
        for name, predicate in checks.items()
    )


def numeric_type_checks(value: Column) -> dict[str, Column]:
    """Return a predicate per numeric type that checks only the format of ``value``."""
    return {"bigint": value.rlike(INTEGER), "double": value.rlike(PLAIN_DECIMAL)}


def parse_fits(value: Column) -> dict[str, Column]:
    """Return a predicate per type that checks whether ``value`` can be parsed as that type."""
    return {
        "bigint": parse_number(value, "bigint").isNotNull(),
        "double": value.rlike(PLAIN_DECIMAL),
        "boolean": value.rlike(r"(?i)^(?:true|false)\z"),
        "date": value.rlike(EXACT_DATE) & value.try_cast("date").isNotNull(),
    }


def lossless_fits(value: Column) -> dict[str, Column]:
    """Return a predicate per type that checks whether ``value`` casts without losing leading zeros or precision."""
    checks = parse_fits(value)
    is_unpadded = ~value.rlike("^-?0[0-9]")
    is_exact = F.length(F.translate(value, "-.", "")) <= EXACT_DOUBLE_DIGITS
    return {
        **checks,
        "bigint": checks["bigint"] & is_unpadded,
        "double": checks["double"] & is_unpadded & is_exact,
    }


def type_name(mask: Column, empty_column_type: str = "string") -> Column:
    """Return the preferred type that ``mask`` allows. A null mask indicates a column with no values."""
    inferred_type = F.when(mask.isNull(), empty_column_type)
    for data_type, bit in TYPE_BITS.items():
        inferred_type = inferred_type.when(mask.bitwiseAND(bit) != 0, data_type)
    return inferred_type.otherwise("string")
