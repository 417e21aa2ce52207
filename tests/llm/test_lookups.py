"""Test salted lookups against an unsalted join."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tidewheel.llm import lookups
from tidewheel.llm.lookups import look_up


@pytest.fixture
def rows(spark):
    """Create skewed input: half of the rows have key 0, ten have a null key, and every other key has ten rows."""
    return spark.range(1200).selectExpr(
        "id", "CASE WHEN id < 600 THEN 0 WHEN id >= 610 THEN id div 10 END AS key"
    )


@pytest.fixture
def table(rows):
    return rows.where("key % 2 = 0").groupBy("key").agg(F.count("*").alias("n"))


@pytest.mark.parametrize(("how", "size_col"), [("inner", "n"), ("left", None)])
def test_salting_distributes_skewed_key_without_changing_results(
    rows, table, how, size_col, salted_joins, unmerged_partitions
):
    joined_df = look_up(rows, table, "key", "id", how, size_col)
    assert_same_rows(joined_df, rows.join(table, "key", how))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 300
    )


def test_keys_beyond_heavy_key_limit_are_joined_unsalted(
    rows, table, salted_joins, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_HEAVY_KEYS", 3)
    assert_same_rows(
        look_up(rows, table, "key", "id", "left"), rows.join(table, "key", "left")
    )


def test_small_table_is_broadcast(rows, table):
    assert "SortMergeJoin" not in get_physical_plan(look_up(rows, table, "key", "id"))


def test_empty_input_returns_no_rows(rows, table, salted_joins):
    assert look_up(rows.where("id < 0"), table, "key", "id").isEmpty()
