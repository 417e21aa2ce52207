"""Prevent large tables from being broadcast.

Spark chooses broadcast joins based on compressed file size, but repetitive text can be a hundred times larger in
memory. Jobs therefore use a left join for lookups, so only the lookup table can be broadcast and adaptive query
execution (AQE) splits skewed keys on the left side. Large lookup tables are marked with ``force_sort_merge_join``.
"""

from pyspark.sql import DataFrame


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Make the next join of ``df`` a sort-merge join, which spills to disk instead of running out of memory."""
    return df.hint("merge")
