"""Aggregate child rows into ordered arrays by parent key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.operators.ranking import Order, with_row_number

# Spark builds up to 128 arrays at once per task, so a page must be much smaller than a task's memory.
MAX_PAGE_ROWS = 1_000


def nest_in_pages(
    df: DataFrame,
    by: Sequence[str],
    order: Order,
    element_exprs: Mapping[str, Column],
    max_page_rows: int = MAX_PAGE_ROWS,
) -> DataFrame:
    """Return one row per key and ``page_no``, with one array column per entry of ``element_exprs``.

    Each array holds the non-null values of its expression, in ascending ``order``. Keys with more than
    ``max_page_rows`` rows are split into multiple pages, which bounds row size regardless of group size.
    """
    page_no = F.expr(f"int((_position - 1) div {max_page_rows} + 1) AS page_no")
    arrays = [
        _collect_sorted_list(value, F.col("_position")).alias(name)
        for name, value in element_exprs.items()
    ]
    return (
        with_row_number(df, "_position", order, by).groupBy(*by, page_no).agg(*arrays)
    )


def merge_pages(pages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concatenate each key's pages in order, for consumers that need one row per key.

    The merged row must fit in memory, so prefer consuming pages directly where possible.
    """
    array_cols = [name for name in pages.columns if name not in (*by, "page_no")]
    arrays = [
        F.flatten(_collect_sorted_list(F.col(name), F.col("page_no"))).alias(name)
        for name in array_cols
    ]
    return pages.groupBy(*by).agg(*arrays)


def _collect_sorted_list(value: Column, sort_key: Column) -> Column:
    item = F.when(
        value.isNotNull(), F.struct(sort_key.alias("place"), value.alias("value"))
    )
    return F.sort_array(F.collect_list(item))["value"]
