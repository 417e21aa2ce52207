"""Many-to-one joins that use salting to handle skewed join keys.

Adaptive query execution only splits a skewed key when that needs no extra shuffle. Here, a hot key's rows are always
spread across several salts, and its lookup row is replicated for each salt. Other keys are not replicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.layout import is_broadcastable
from tidewheel.operators.joins import force_sort_merge_join
from tidewheel.session import materialize

ROWS_PER_SALT = 100_000
MAX_HEAVY_KEYS = 500_000


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    size_col: str | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a materialized lookup table with one narrow row per ``key``.

    Uses a broadcast join if ``lookup_df`` is small, and a salted join otherwise. To skip counting ``df``, set
    ``size_col`` to a lookup column that holds an upper bound on each key's row count in ``df``.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    key_counts = (
        lookup_df.select(key, size_col) if size_col else df.groupBy(key).count()
    )
    return SkewSalts(key_counts).join(df, lookup_df, salt_by, how)


class SkewSalts:
    """Salt counts for hot keys, derived from a two-column table of join key and row count.

    A key is hot if it has more than ``ROWS_PER_SALT`` rows and more than ``1 / MAX_HEAVY_KEYS`` of the rows of all
    such keys. This keeps the number of hot keys below ``MAX_HEAVY_KEYS``, so they can be broadcast at any scale.
    """

    def __init__(self, key_counts: DataFrame) -> None:
        self._key = key_counts.columns[0]
        self._heavy = None
        large_keys = materialize(
            key_counts.toDF(self._key, "_rows").where(F.col("_rows") > ROWS_PER_SALT),
            "large-keys",
        )
        if total_rows := large_keys.agg(F.sum("_rows")).first()[0]:
            hot_keys = large_keys.where(F.col("_rows") > total_rows / MAX_HEAVY_KEYS)
            self._heavy = hot_keys.select(
                self._key, F.ceil(F.col("_rows") / ROWS_PER_SALT).alias("_salts")
            )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Sort-merge join (inner or left) ``df`` to ``lookup_df``, which has one row of any width per key.

        ``salt_by`` should vary across rows with the same key. Salts are hashed from it, so retries are deterministic.
        """
        if self._heavy is None:
            return df.join(force_sort_merge_join(lookup_df), self._key, how)

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                side.join(F.broadcast(self._heavy), self._key, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        n_salts = F.coalesce("_salts", F.lit(1))
        salted_df = add_salt(df, F.pmod(F.xxhash64(salt_by), n_salts))
        replicated_df = add_salt(
            lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(
            force_sort_merge_join(replicated_df), [self._key, "_salt"], how
        ).drop("_salt")
