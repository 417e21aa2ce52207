"""Centered rolling sums and maxima, without sending a whole series to a single task.

Both operators expect a series already aggregated to one row per key and integer timestamp, such as epoch
seconds. They split the time axis into buckets and replicate rows near a boundary to the adjacent bucket.
Window partition size is therefore bounded by bucket size, however many events a key or timestamp has.
Window bounds are inclusive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewheel.functions.numbers import floor_div

# Bucket size as a multiple of the window radius. At this size, a quarter of the rows are replicated.
BUCKET_SIZE_FACTOR = 8


def centered_sums(
    df: DataFrame,
    time_col: str,
    sums: Mapping[str, tuple[str, int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add centered rolling sums. ``sums`` maps each output column to ``(integer input column, window radius)``.

    Each sum is the difference of two running totals, so its cost does not grow with the radius.
    """
    max_radius = max(radius for _, radius in sums.values())
    bucket_size = max(1, BUCKET_SIZE_FACTOR * max_radius)
    window = Window.partitionBy("_stretch", *by).orderBy(time_col)

    def running_total(column: str, offset: int) -> Column:
        total = F.sum(column).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(total, F.lit(0))

    rolling_sums = {
        name: running_total(column, radius) - running_total(column, -radius - 1)
        for name, (column, radius) in sums.items()
    }
    return _drop_replicas(
        _replicate_to_buckets(df, time_col, max_radius, bucket_size).withColumns(
            rolling_sums
        )
    )


def centered_max(
    df: DataFrame,
    time_col: str,
    output_col: str,
    value_col: str,
    radius: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` within ``radius`` time units before or after each row.

    A bucket is exactly one window wide, so every row's window includes its bucket's midpoint. The result is
    the greater of two running maxima computed outward from that midpoint, whereas a sliding frame would
    rescan the whole window for every row.
    """
    bucket_size = 2 * radius + 1
    mid_offset = F.col(time_col) - (F.col("_stretch") * bucket_size + radius)

    def running_max(order: Column, condition: Column) -> Column:
        window = Window.partitionBy("_stretch", *by).orderBy(order)
        return F.max(F.when(condition, F.col(value_col))).over(
            window.rangeBetween(Window.unboundedPreceding, radius)
        )

    maximum = F.greatest(
        running_max(F.asc(time_col), mid_offset >= 0),
        running_max(F.desc(time_col), mid_offset <= 0),
    )
    return _drop_replicas(
        _replicate_to_buckets(df, time_col, radius, bucket_size).withColumn(
            output_col, maximum
        )
    )


def _replicate_to_buckets(
    df: DataFrame, time_col: str, radius: int, bucket_size: int
) -> DataFrame:
    time = F.col(time_col)
    buckets = F.sequence(
        floor_div(time - radius, bucket_size), floor_div(time + radius, bucket_size)
    )
    return df.select(
        "*",
        floor_div(time, bucket_size).alias("_home"),
        F.explode(buckets).alias("_stretch"),
    )


def _drop_replicas(df: DataFrame) -> DataFrame:
    return df.where("_stretch = _home").drop("_stretch", "_home")
