"""Compare each operator with a naive implementation, including with limits low enough to split skewed keys."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tidewheel.errors import DataQualityError, ReconciliationError
from tidewheel.operators.columns import clean_name, make_unique_names
from tidewheel.operators.containment import join_contains
from tidewheel.operators.nesting import merge_pages, nest_in_pages
from tidewheel.operators.quality import reconcile_row_counts, enforce_unique_key
from tidewheel.operators.ranking import (
    exact_quantile,
    nulls_last,
    with_row_number,
    with_running_total,
)
from tidewheel.operators.tiling import tiled_join
from tidewheel.operators.windows import centered_max, centered_sums
from tidewheel.session import create_literal_table


def generate_skewed_rows(seed, n_rows, keys=("hot", "hot", "hot", None, "a", "b", "c")):
    rng = random.Random(seed)
    return [
        (row_id, rng.choice(keys), rng.choice([None, *range(20)]))
        for row_id in range(n_rows)
    ]


@pytest.mark.parametrize("reach", [0, 1, 7])
def test_centered_windows_match_brute_force(spark, reach):
    rng = random.Random(reach)
    ticks = range(-150, 150)
    series = [
        (key, tick, rng.randrange(100))
        for key in ("a", None)
        for tick in rng.sample(ticks, 120)
    ]
    df = create_literal_table(spark, series, "key string, tick bigint, n bigint")
    sums_df = centered_sums(
        df, "tick", {"total": ("n", reach), "wide": ("n", 2 * reach)}, ["key"]
    )

    def get_window_values(key, tick, radius):
        return [
            n
            for other_key, other_tick, n in series
            if other_key == key and abs(other_tick - tick) <= radius
        ]

    expected = [
        {
            "key": key,
            "tick": tick,
            "n": n,
            "total": sum(get_window_values(key, tick, reach)),
            "wide": sum(get_window_values(key, tick, 2 * reach)),
            "peak": max(get_window_values(key, tick, reach)),
        }
        for key, tick, n in series
    ]
    assert_same_rows(
        centered_max(sums_df, "tick", "peak", "n", reach, ["key"]), expected
    )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_sliced_running_totals_match_single_window(spark, unmerged_partitions, by):
    df = create_literal_table(
        spark, generate_skewed_rows(1, 600), "id int, key string, value int"
    )
    order_by = nulls_last("value", "id")
    window = Window.partitionBy(*by).orderBy(*order_by)
    sliced_df = with_running_total(
        with_row_number(df, "place", order_by, by, 10),
        "total",
        F.col("value"),
        order_by,
        by,
        10,
    )
    running_total = F.coalesce(F.sum("value").over(window), F.lit(0))
    assert get_physical_plan(sliced_df).count("Exchange hashpartitioning(_slice") == 1
    assert_same_rows(
        sliced_df,
        df.withColumns({"place": F.row_number().over(window), "total": running_total}),
    )


@pytest.mark.parametrize("fraction", [0, 0.07, 0.75, 1])
def test_exact_quantile_matches_sorting(spark, fraction):
    rng = random.Random(2)
    values = [rng.randrange(10 ** rng.randrange(1, 16)) - 50 for _ in range(70)] + [
        7
    ] * 30
    df = create_literal_table(
        spark, [(value,) for value in [*values, None]], "value bigint"
    )
    rank = max(1, math.ceil(round(fraction * len(values), 9)))
    assert exact_quantile(df, F.col("value"), fraction) == sorted(values)[rank - 1]


def test_exact_quantile_returns_none_for_empty_input(spark):
    assert exact_quantile(spark.range(0), F.col("id"), 0.5) is None


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_tiled_join_matches_standard_join(spark, how):
    left_df = create_literal_table(
        spark,
        generate_skewed_rows(3, 70, ["hot", "hot", None, "left", "a"]),
        "l int, key string, x int",
    )
    right_df = create_literal_table(
        spark,
        generate_skewed_rows(4, 70, ["hot", "hot", None, "right", "a"]),
        "r int, key string, y int",
    )
    # Salting on x and y leaves some bands empty because these columns contain duplicate values.
    joined_df = tiled_join(left_df, right_df, ["key"], how, "x", "y", rows_per_band=2)
    assert "_left_tile" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_tiled_join_spreads_skewed_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(2_000).selectExpr(f"id AS {name}", "int(id < 0) AS key")
        for name in "lr"
    )
    joined_df = tiled_join(
        left_df, right_df, ["key"], "inner", "l", "r", rows_per_band=100
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000_000
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    "limits", [{}, {"text_bytes_per_tile": 100, "needles_per_tile": 4}]
)
def test_join_contains_matches_brute_force(spark, limits):
    rng = random.Random(5)

    def generate_text(length_bound):
        return "".join(rng.choices("ab.(😀", k=rng.randrange(length_bound)))

    texts = [(rng.choice("xxyz"), text_id, generate_text(40)) for text_id in range(60)]
    substrings = {(rng.choice("xxyw"), generate_text(4)) for _ in range(60)}
    substrings = sorted(
        substrings
        | {(rng.choice("xxy"), text[3 : rng.randrange(20)]) for _, _, text in texts}
    )
    matches_df = join_contains(
        create_literal_table(
            spark, [*texts, ("x", 99, None)], "grp string, id int, text string"
        ),
        create_literal_table(
            spark, [*substrings, *substrings, ("x", None)], "grp string, needle string"
        ),
        *("grp", "id", "text", "needle"),
        **limits,
    )
    expected = [
        {"grp": group, "id": text_id, "needle": substring}
        for group, text_id, text in texts
        for substring_group, substring in substrings
        if group == substring_group and substring in text
    ]
    assert_same_rows(matches_df, expected)


def test_pages_are_bounded_and_merge_in_order(spark, unmerged_partitions):
    rows = generate_skewed_rows(6, 300)
    df = create_literal_table(spark, rows[::-1], "id int, key string, value int")
    pages_df = nest_in_pages(
        df, ["key"], ["id"], {"values": F.col("value")}, max_page_rows=25
    )
    key_counts = Counter(key for _, key, _ in rows)
    assert Counter(page["key"] for page in collect_rows(pages_df)) == {
        key: math.ceil(n / 25) for key, n in key_counts.items()
    }
    expected = [
        {
            "key": key,
            "values": [
                value
                for _, row_key, value in rows
                if row_key == key and value is not None
            ],
        }
        for key in key_counts
    ]
    assert_same_rows(merge_pages(pages_df, ["key"]), expected)


@pytest.mark.parametrize("offender", [(None, "a", None), ("1", None, "a")])
def test_enforce_unique_key_rejects_null_and_conflicting_keys(spark, offender):
    duplicate_rows = [("1", "a", None)] * 2
    enforce_unique_key(
        create_literal_table(spark, duplicate_rows, "key string, x string, y string"),
        "key",
    )
    with pytest.raises(DataQualityError):
        enforce_unique_key(
            create_literal_table(
                spark, [*duplicate_rows, offender], "key string, x string, y string"
            ),
            "key",
        )


def test_reconciliation_detects_missing_key(spark):
    source_df = create_literal_table(
        spark, [("a", 1), ("a", 2), ("b", 1), ("empty", 0)], "key string, n_rows bigint"
    )
    target_df = create_literal_table(
        spark, [("a", 3), ("b", 1)], "key string, n_rows bigint"
    )
    reconcile_row_counts(source_df, target_df, ["key"])
    with pytest.raises(ReconciliationError, match="'b'"):
        reconcile_row_counts(source_df, target_df.where("key = 'a'"), ["key"])


def test_column_names_are_normalized_and_made_unique():
    assert clean_name("Heat & Power (MW).1") == "heat_and_power_mw_1"
    assert make_unique_names(["a", "A", None, "a_2", "id"], reserved=["ID"]) == [
        "a",
        "A_2",
        "column_3",
        "a_2_2",
        "id_2",
    ]
