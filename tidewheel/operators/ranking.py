"""Row numbers, running totals and order statistics that never sort a large group in a single task."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewheel.functions.numbers import truncating_div
from tidewheel.session import materialize, get_shuffle_partitions

Order = Sequence[Column | str]

MAX_GROUP_ROWS = 100_000
QUANTILE_BINS = 4096


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for ``columns`` with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_key(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group. Spark shuffles only each task's top row per group."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Order,
    by: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number in ``order`` within each group, or globally if ``by`` is empty."""
    return with_running_total(df, output_col, F.lit(1), order, by, max_group_rows)


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Order,
    by: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` within each group, including the current row.

    Uses a single window if all groups are small. Otherwise the data is range-partitioned evenly, each partition
    is summed independently, and a group that spans partitions is offset by its total from preceding partitions.
    """

    def running_total_by(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    if by and not _has_large_group(df, by, max_group_rows):
        return df.withColumn(output_col, running_total_by(*by))

    # Range boundaries are sampled, so materialize to give both downstream steps the same partitions.
    partition_cols = {
        "_slice": F.spark_partition_id(),
        "_group": F.struct(*by) if by else F.lit(0),
    }
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumns(partition_cols), "slices"
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", "_group")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_slice", "_group", F.sum("_total").over(preceding_window).alias("_carry")
        )
        .where("_carry IS NOT NULL")
    )
    # Only the first group in a partition can have an offset, so the broadcast has at most one row per partition.
    return (
        partitioned.repartitionById(
            get_shuffle_partitions(df.sparkSession), F.col("_slice")
        )
        .join(F.broadcast(offsets), ["_slice", "_group"], "left")
        .withColumn(
            output_col,
            running_total_by("_slice", "_group") + F.coalesce("_carry", F.lit(0)),
        )
        .drop("_slice", "_group", "_carry")
    )


def exact_quantile(df: DataFrame, value: Column, quantile: float) -> int | None:
    """Return the integer ``value`` at ascending rank ``ceil(quantile * n)``, or None if there are no values.

    Instead of sorting the data, each pass builds a histogram of at most ``QUANTILE_BINS`` bins and narrows to the
    bin containing the target rank. Microsecond timestamps spanning several years need at most four passes.
    """
    values = df.select(value.alias("value"))
    stats = [F.min("value"), F.max("value"), F.count("value")]
    low, high, count = values.agg(*stats).first()
    rank = max(1, math.ceil(Fraction(str(quantile)) * count))
    while low != high:
        bin_index = truncating_div(
            F.col("value") - low, (high - low) // QUANTILE_BINS + 1
        )
        bins = (
            values.where(F.col("value").between(low, high))
            .groupBy(bin_index)
            .agg(*stats)
            .collect()
        )
        for _, low, high, count in sorted(bins):
            if rank <= count:
                break
            rank -= count
    return low


def _has_large_group(df: DataFrame, by: Sequence[str], max_rows: int) -> bool:
    """Return whether any group has more than ``max_rows`` rows. Only the key columns are read."""
    return not df.groupBy(*by).count().where(F.col("count") > max_rows).isEmpty()
