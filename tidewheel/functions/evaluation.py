"""Helpers that control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, which repeats expensive work such as parsing.
    Spark does not push filters on a generator's output below it, and this generator yields exactly one row.
    """
    return F.explode_outer(F.array(expression))
