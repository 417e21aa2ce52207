"""Lead values and running sums over time series, without sorting a whole series in a single task.

Both operators expect one row per key and integer ``time``. One window runs within each bucket of ``bucket_size`` time
units, and a second window over one row per bucket propagates values across bucket boundaries. Null keys compare equal.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewheel.functions.numbers import floor_div

BUCKET_KEY = ["_key", "_stretch"]


def with_next_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    time: Column,
    by: Sequence[str],
    bucket_size: int,
) -> DataFrame:
    """Add ``output_col``, the non-null ``value`` of the key's next row, or null for its last row.

    Negate ``time`` to get the previous value instead.
    """
    bucketed = _with_time_buckets(df, time, by, bucket_size)
    first_values = bucketed.groupBy(*BUCKET_KEY).agg(
        F.min_by(value, time).alias("_first")
    )
    next_bucket = first_values.select(
        *BUCKET_KEY, F.lead("_first").over(_cross_bucket_window()).alias("_handed_on")
    )
    lead = F.coalesce(
        F.lead(value).over(Window.partitionBy(*BUCKET_KEY).orderBy(time)), "_handed_on"
    )
    return (
        bucketed.join(next_bucket, BUCKET_KEY, "left")
        .withColumn(output_col, lead)
        .drop(*BUCKET_KEY, "_handed_on")
    )


def with_running_sums(
    df: DataFrame,
    sums: Mapping[str, str],
    time: Column,
    by: Sequence[str],
    bucket_size: int,
) -> DataFrame:
    """Add running sums that include the current row. ``sums`` maps each output column to its input column."""
    bucketed = _with_time_buckets(df, time, by, bucket_size)
    preceding_window = _cross_bucket_window().rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(*BUCKET_KEY).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    offsets = totals.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sums
        }
    )
    running_window = (
        Window.partitionBy(*BUCKET_KEY)
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(column).over(running_window)
        for name, column in sums.items()
    }
    return (
        bucketed.join(offsets, BUCKET_KEY, "left")
        .withColumns(running_sums)
        .drop(*BUCKET_KEY)
    )


def _with_time_buckets(
    df: DataFrame, time: Column, by: Sequence[str], bucket_size: int
) -> DataFrame:
    return df.withColumns(
        {"_key": F.struct(*by), "_stretch": floor_div(time, bucket_size)}
    )


def _cross_bucket_window() -> WindowSpec:
    return Window.partitionBy("_key").orderBy("_stretch")
