"""Key salting for joining aggregates back to their source rows without sending a skewed key to one task.

Each row's salt is derived from its ID. During aggregation, a bitmask records the salts seen for each key.
The aggregate is then replicated once per recorded salt and joined on the key and salt. Single-row keys are
not replicated, and no extra pass is needed to detect skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
NUM_SALTS = 32


def salt_mask(id_col: str) -> Column:
    """Return a row's salt as a bitmask with one bit set."""
    return F.expr(f"shiftleft(1L, pmod(hash({id_col}), {NUM_SALTS}))")


def merge_salt_masks() -> Column:
    """Return an aggregate expression that merges the salt masks of rows or earlier aggregates."""
    return F.bit_or(SALT).alias(SALT)


def replicate_per_salt(aggregates: DataFrame) -> DataFrame:
    """Replicate each row once per salt in its mask."""
    all_salts = ", ".join(f"{1 << bit}L" for bit in range(NUM_SALTS))
    candidates = F.expr(f"IF(bit_count(_mask) > 1, array({all_salts}), array(_mask))")
    replicated = aggregates.withColumnRenamed(SALT, "_mask").withColumn(
        SALT, F.explode(candidates)
    )
    return replicated.where(f"(_mask & {SALT}) != 0").drop("_mask")
