"""Distribute skewed join keys across tasks with a fragment-and-replicate join.

For each skewed key, left rows are hashed into ``_left_tiles`` bands and right rows into ``_right_tiles`` bands.
Each row is replicated once per band of the other side, so every left/right pair shares exactly one tile.
Other keys form a single tile and are not replicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.session import materialize, get_default_task_count

TILE_KEY = ["_left_tile", "_right_tile"]
ROWS_PER_BAND = 500
# More bands per task would increase replication without adding parallelism.
MAX_BANDS_PER_TASK = 4


def key_sizes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_weight: Column | int = 1,
) -> DataFrame:
    """Return each key's total left row weight (``n_left``) and right row count (``n_right``)."""
    left_sizes = left.select(
        *keys, F.lit(left_weight).alias("n_left"), F.lit(0).alias("n_right")
    )
    right_sizes = right.select(
        *keys, F.lit(0).alias("n_left"), F.lit(1).alias("n_right")
    )
    totals = [F.sum(column).alias(column) for column in ("n_left", "n_right")]
    return left_sizes.unionByName(right_sizes).groupBy(*keys).agg(*totals)


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grid: DataFrame,
    left_id: str,
    right_id: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE_KEY`` columns to both sides, replicating rows whose keys appear in ``grid``.

    ``grid`` has the join keys, ``_left_tiles`` and ``_right_tiles``. Bands are assigned by hashing the ID column,
    so assignment is deterministic across task retries. Each side retains the other side's band count.
    """
    # Materialize so that Spark knows the grid's size and broadcasts it only if it is small.
    grid = materialize(grid.select(*keys, "_left_tiles", "_right_tiles"), "tile-grid")
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))

    def tile_side(df: DataFrame, id_col: str, side: str, other_side: str) -> DataFrame:
        df = df.join(grid, list(keys), "left").fillna(
            1, ["_left_tiles", "_right_tiles"]
        )
        salt = F.xxhash64(id_col)
        # Null keys never match, so spread those rows across partitions to avoid skew.
        band = F.when(has_null_key, salt).otherwise(F.pmod(salt, f"_{side}_tiles"))
        other_bands = F.explode(F.expr(f"sequence(0L, _{other_side}_tiles - 1)"))
        tiled = df.select(
            "*", band.alias(f"_{side}_tile"), other_bands.alias(f"_{other_side}_tile")
        )
        return tiled.drop(f"_{side}_tiles")

    return tile_side(left, left_id, "left", "right"), tile_side(
        right, right_id, "right", "left"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_id: str,
    right_id: str,
    rows_per_band: int = ROWS_PER_BAND,
) -> DataFrame:
    """Return the same rows as ``left.join(right, keys, how)``, distributing skewed keys across tasks.

    Adaptive query execution only considers a join's input size and cannot split the nullable side of an outer
    join. Use this when keys repeat on that side or on both. The ID columns should distinguish rows that share
    a key. Falls back to a plain sort-merge join if no key is skewed.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"Unsupported join type {how!r}")
    pair_count = F.expr("greatest(n_left, 1D) * greatest(n_right, 1D)")
    skewed_keys = key_sizes(left, right, keys).where(pair_count > rows_per_band**2)
    if skewed_keys.isEmpty():
        return left.join(force_sort_merge_join(right), list(keys), how)

    num_tasks = get_default_task_count(left.sparkSession)

    def count_bands(size_col: str) -> Column:
        return F.expr(
            f"least(greatest(ceil({size_col} / {rows_per_band}), 1), {MAX_BANDS_PER_TASK * num_tasks})"
        )

    grid = skewed_keys.withColumns(
        {"_left_tiles": count_bands("n_left"), "_right_tiles": count_bands("n_right")}
    )
    join_keys = [*keys, *TILE_KEY]
    # A fixed partition count stops Spark from coalescing tiles with small input but large output.
    tiled_left, tiled_right = (
        side.repartition(num_tasks, *join_keys)
        for side in assign_tiles(left, right, keys, grid, left_id, right_id)
    )
    # A replicated row always matches in some tile, so drop the spurious unmatched rows produced by empty bands.
    return (
        tiled_left.join(force_sort_merge_join(tiled_right), join_keys, how)
        .where("_left_tiles IS NOT NULL OR _right_tiles = 1")
        .where("_right_tiles IS NOT NULL OR _left_tiles = 1")
        .drop(*TILE_KEY, "_left_tiles", "_right_tiles")
    )
