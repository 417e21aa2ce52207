"""Test source targets against hand-computed values, and verify the guarantees of systematic sampling."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import with_conflicting_columns, words_of
from tests.support import assert_same_rows, collect_rows, read_table_rows
from tidewheel.llm import queries
from tidewheel.llm.mixing import Mixture, mix_sources, plan_mix, compute_source_targets
from tidewheel.session import create_literal_table
from tidewheel.sources.tables import read_table


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        # Of 1,500 words, B hits its cap first, then the null source; a and é split the remaining 880 in a 2:1 ratio.
        (queries.MIXTURE, {"B": 20, "a": 1760 / 3, "é": 880 / 3, None: 600}),
        (
            Mixture({"a": 1, None: 3, "absent": 9}, total_share=0.4),
            {"B": 0, "a": 100, "é": 0, None: 300},
        ),
        (
            Mixture([1], total_share=9, max_epochs=1),
            {"B": 10, "a": 400, "é": 290, None: 300},
        ),
    ],
)
def test_targets_are_capped_and_excess_is_redistributed(spark, mixture, expected):
    sizes = [("é", 290), (None, 300), ("a", 400), ("B", 10)]
    targets_df = compute_source_targets(
        create_literal_table(spark, sizes, "source string, source_size bigint"), mixture
    )
    assert {
        row["source"]: row["target"] for row in collect_rows(targets_df)
    } == pytest.approx(expected)


def test_each_source_is_within_one_document_of_target(spark, sample_dir):
    rows = collect_rows(queries.source_mix(spark, sample_dir))
    rows_by_source = defaultdict(list)
    sizes = {
        doc["doc_id"]: len(words_of(doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    }
    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(sizes.items())
    for row in rows:
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)
    assert sum(target for *_, target in rows_by_source) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for (_, source_size, target), docs in rows_by_source.items():
        rate = target / source_size
        assert source_size == sum(doc["size"] for doc in docs)
        assert (
            {doc["copies"] for doc in docs}
            <= {math.floor(rate), math.ceil(rate)}
            <= {0, 1, 2}
        )
        assert abs(sum(doc["copies"] for doc in docs) - rate * len(docs)) < 1
        assert abs(sum(doc["taken"] for doc in docs) - target) < max(
            doc["size"] for doc in docs
        )


def test_mix_plan_depends_on_seed_but_not_partitioning(
    spark, sample_dir, unmerged_partitions
):
    docs = read_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "'hot' AS source", "text"
    )
    plan = collect_rows(plan_mix(docs, Mixture([1], total_share=0.5)))
    assert sum(row["copies"] for row in plan) == len(plan) / 2
    assert_same_rows(plan_mix(docs.repartition(5), Mixture([1], total_share=0.5)), plan)
    with pytest.raises(AssertionError):
        assert_same_rows(plan_mix(docs, Mixture([1], total_share=0.5, seed=1)), plan)


def test_edge_case_rows_are_emitted_unmodified(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, None, "w " * 50_000),
        (2, "a", None),
        (3, "b", ""),
    ]
    docs = with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id bigint, source string, text string")
    )
    mixed_df = mix_sources(docs, Mixture([1], total_share=2, max_epochs=2))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(
        (row["doc_id"], row["source"], row["text"]) for row in collect_rows(mixed_df)
    ) == Counter(rows[:-1] * 2)


def test_skewed_null_source_reaches_target_without_broadcast(spark, salted_joins):
    docs = spark.range(90).selectExpr(
        "id AS doc_id", "IF(id < 30, NULL, string(id div 2)) AS source", "'x y' AS text"
    )
    mixed_rows = collect_rows(
        mix_sources(docs, Mixture({None: 15, "20": 1}, total_share=32 / 90))
    )
    assert Counter(row["source"] for row in mixed_rows) == {None: 30, "20": 2}


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": math.nan}])
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
