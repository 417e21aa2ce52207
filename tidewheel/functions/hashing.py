"""Row-level hashes for comparing wide rows without shuffling them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit fingerprint as two hash columns. The collision probability for 10^12 rows is about 10^-15."""
    return [row_hash(columns, seed).alias(f"_fingerprint_{seed}") for seed in (0, 1)]
