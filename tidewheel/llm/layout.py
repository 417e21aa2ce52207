"""Helpers for range partitioning and size-checked broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.operators.joins import force_sort_merge_join

MAX_BROADCAST_ROWS = 500_000
SAMPLES_PER_PARTITION = 64


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table with narrow rows is small enough to broadcast."""
    return materialized_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table with narrow rows: broadcast if small, sort-merge otherwise."""
    return (
        F.broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else force_sort_merge_join(materialized_df)
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count that scales with ``df``: one per input split, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def sample_range_bounds(
    df: DataFrame, key: Column, n_partitions: int
) -> list[int | bytes]:
    """Return fewer than ``n_partitions`` ascending bounds that roughly balance rows by an integer or binary ``key``.

    As in ``repartitionByRange``, the bounds are sampled and only affect partition balance. Unlike in that method,
    they are computed without evaluating other columns and can be reused for another table.
    """
    keys = df.select(key.alias("key")).where("key IS NOT NULL")
    fraction = min(1.0, n_partitions * SAMPLES_PER_PARTITION / max(1, keys.count()))
    sample = keys.sample(fraction, seed=0).toArrow()["key"].sort()
    if not len(sample):
        return []
    return (
        sample.take([len(sample) * i // n_partitions for i in range(n_partitions)])
        .unique()
        .to_pylist()[1:]
    )


def range_partition_id(key: Column, bounds: Sequence[int | bytes]) -> Column:
    """Return the number of ascending ``bounds`` that are <= ``key``, using binary search. Null keys map to 0."""
    if not bounds:
        return F.lit(0)
    literals = (
        f"{bound}L" if isinstance(bound, int) else f"X'{bound.hex()}'"
        for bound in bounds
    )
    bounds_array = F.expr(f"array({', '.join(literals)})")
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, position + step - 1) <= key, position + step
        ).otherwise(position)

    return F.aggregate(steps, F.lit(0), advance)
