"""Test graph-based nearest neighbour search against brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_rows, read_table_rows
from tidewheel.llm import queries
from tidewheel.llm.neighbours import (
    SEARCH_BEAM,
    build_index,
    measure_recall,
    search_index,
)
from tidewheel.llm.proximity_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    insertion_order,
    robust_prune,
)
from tidewheel.session import create_literal_table

SCHEMA = "vec_id bigint, embedding array<double>"


def unit_vectors(rng, n):
    vectors = rng.normal(size=(n, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def with_uneven_lengths(rng, n):
    return unit_vectors(rng, n) * rng.lognormal(0, 1, (n, 1))


def in_tight_clusters(rng, n):
    return unit_vectors(rng, 12)[rng.integers(12, size=n)] + 0.2 * unit_vectors(rng, n)


def exact_nearest_neighbours(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    return [
        vec_id
        for vec_id in np.argsort(-scores.round(12), kind="stable")
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize("make", [unit_vectors, with_uneven_lengths, in_tight_clusters])
def test_recall_within_one_shard(make):
    vectors = make(np.random.default_rng(0), 3100).astype(np.float32)
    points = vectors[insertion_order(vectors[:3000])]
    query_vectors = vectors[3000:]
    edges = build_graph(points, GraphSettings())
    assert all(
        len(set(row[row != NO_NODE]) - {node}) == (row != NO_NODE).sum()
        for node, row in enumerate(edges)
    )
    approx = beam_search(points, edges, query_vectors, SEARCH_BEAM)[:, :20]
    exact = np.argsort(-query_vectors @ points.T)[:, :20]
    assert (
        np.mean(
            [
                len(set(approx_ids) & set(exact_ids))
                for approx_ids, exact_ids in zip(approx, exact)
            ]
        )
        / 20
        > 0.95
    )


def test_pruning_drops_redundant_edges_and_relaxation_keeps_more():
    angles = np.radians([0, 10, 12, 100, -15])
    points = np.column_stack([np.cos(angles), np.sin(angles)])

    def prune_neighbours(relaxation):
        settings = GraphSettings(degree=4, relaxation=relaxation)
        return robust_prune(
            points, np.array([0]), np.array([[3, 2, NO_NODE, 1, 4]]), settings
        )[0].tolist()

    assert (prune_neighbours(1.0), prune_neighbours(1.2)) == (
        [1, 4, NO_NODE, NO_NODE],
        [1, 4, 3, NO_NODE],
    )


def test_merges_shards_and_blocks_breaking_ties_by_smallest_id(spark):
    vectors = unit_vectors(np.random.default_rng(1), 300)
    vectors[::3] = vectors[0]
    vectors_df = create_literal_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(vectors_df, shard_vectors=70)
    assert sorted(
        vec_id for node in collect_rows(index) for vec_id in node["ids"]
    ) == list(range(300))
    results = collect_rows(
        search_index(
            index,
            vectors_df.where("vec_id < 30"),
            10,
            skip_own_id=True,
            block_queries=12,
        )
    )
    assert sorted((row["query_id"], row["rank"], row["vec_id"]) for row in results) == [
        (query_id, rank, vec_id)
        for query_id in range(30)
        for rank, vec_id in enumerate(
            exact_nearest_neighbours(vectors, query_id, 10), 1
        )
    ]


def test_streamed_queries_search_only_graphs_of_matching_dimension(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vectors = unit_vectors(np.random.default_rng(3), 60)
    rows = list(enumerate(vectors.tolist()))
    mismatched_dim_rows = [(100, [1.0] * 63), (101, [1.0] * 65)]
    index = build_index(create_literal_table(spark, rows, SCHEMA), shard_vectors=30)
    results_df = search_index(
        index,
        create_literal_table(spark, rows + mismatched_dim_rows, SCHEMA),
        3,
        skip_own_id=True,
    )
    assert sorted(
        (row["query_id"], row["rank"], row["vec_id"])
        for row in collect_rows(results_df)
    ) == [
        (query_id, rank, vec_id)
        for query_id in range(60)
        for rank, vec_id in enumerate(exact_nearest_neighbours(vectors, query_id, 3), 1)
    ]


def test_measured_recall_equals_fraction_of_true_neighbours_found(spark):
    vectors = unit_vectors(np.random.default_rng(2), 1500)
    vectors_df = create_literal_table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    sparse_index = build_index(vectors_df, GraphSettings(degree=4))
    queries_df = vectors_df.where("vec_id < 40")
    results = collect_rows(
        search_index(sparse_index, queries_df, 5, beam=6, skip_own_id=True)
    )
    n_hits = sum(
        row["vec_id"] in exact_nearest_neighbours(vectors, row["query_id"], 5)
        for row in results
    )
    assert (
        0
        < measure_recall(sparse_index, queries_df, 5, beam=6, skip_own_id=True)
        == n_hits / 200
        < 1
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 1.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [1e100, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_table(
            spark,
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
            SCHEMA,
        )
    )
    results_df = search_index(
        build_index(vectors_df),
        vectors_df.where("vec_id NOT IN (2, 3, 4)"),
        20,
        skip_own_id=True,
    )
    assert sorted(tuple(row.values()) for row in collect_rows(results_df)) == [
        (1, 1, 4, 1e100),
        (1, 2, 3, 2.0),
        (1, 3, 2, -3.0),
    ]


def test_recall_and_scores_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = collect_rows(queries.nearest_embeddings(spark, sample_dir))
    exact = {
        (query_id, vec_id)
        for query_id in range(0, len(rows), 20)
        for vec_id in exact_nearest_neighbours(vectors, query_id, 20)
    }
    assert len(results) == len(exact)
    assert (
        np.mean([(row["query_id"], row["vec_id"]) in exact for row in results]) > 0.98
    )
    assert all(
        row["score"]
        == pytest.approx(vectors[row["query_id"]] @ vectors[row["vec_id"]], 1e-12)
        for row in results
    )
