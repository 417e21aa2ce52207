"""Approximate maximum inner product search (MIPS), using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense clusters and duplicate vectors do not cause
skew. Every vector is indexed. Query blocks are streamed through each shard and the top results are merged. A task
holds only one graph and one query batch in memory, so blocks can be large and graphs rarely need to be replicated.
"""

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewheel.llm.batches import (
    Batches,
    Columns,
    list_array,
    map_batches,
    offsets_to_segment_ids,
    iter_group_batches,
    iter_group_streams,
)
from tidewheel.llm.proximity_graph import (
    NO_NODE,
    SEARCH_BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
    insertion_order,
    scale_by_max_abs,
)
from tidewheel.session import materialize

SHARD_VECTORS = 8192
BLOCK_QUERIES = 32_768
SEARCH_BEAM = 160
# Above this limit, each task processes multiple shards sequentially.
MAX_TASKS = 100_000
INDEX_SCHEMA = "dims int, shard bigint, node int, ids array<bigint>, vector array<double>, edges array<int>"
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_vectors: int = SHARD_VECTORS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build a materialized graph index with one row per node, which can be saved and searched repeatedly.

    Identical vectors in a shard share one node with multiple ``ids``. Vectors of different dimensions are sharded
    separately. Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite component. Empty input returns an empty index, and other columns are ignored.
    """

    def index_partition(batches: Batches) -> Iterator[Columns]:
        return (
            _index_shard(shard, settings)
            for shard in iter_group_batches(batches, "task")
        )

    sharded, n_shards = _assign_hash_buckets(
        _filter_valid_vectors(vectors, id_col, vector_col), shard_vectors, "shard"
    )
    tasks = sharded.withColumn("task", F.expr("shiftleft(bigint(dims), 32) + shard"))
    return materialize(
        map_batches(
            _repartition_by_task(tasks, n_shards), index_partition, INDEX_SCHEMA
        ),
        "graph-index",
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int | None = SEARCH_BEAM,
    skip_own_id: bool = False,
    block_queries: int = BLOCK_QUERIES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the double-precision inner product
    of the original vectors, with ties broken by the smaller id. Queries only match vectors of the same dimension, and
    invalid queries (see ``build_index``) return no results. Duplicate query or index ids are deduplicated, keeping
    the highest score. If ``beam`` is None, each shard is scanned by brute force.
    """
    blocks, n_blocks = _assign_hash_buckets(
        _filter_valid_vectors(queries, id_col, vector_col), block_queries, "block"
    )
    n_shards = index.agg(F.coalesce(F.max("shard") + 1, F.lit(1))).first()[0]
    task = F.expr(f"(dims * {n_blocks}L + block) * {n_shards} + shard").alias("task")

    def replicate(df: DataFrame, replica_col: str, n: int) -> DataFrame:
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        ).withColumn("task", task)

    combined = replicate(index, "block", n_blocks).unionByName(
        replicate(blocks, "shard", n_shards), allowMissingColumns=True
    )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        nodes, graph_key = None, None
        for sort_key, group_batches in iter_group_streams(batches, "turn"):
            if sort_key % 2 == 0:
                nodes = pa.concat_batches(list(group_batches)).sort_by("node")
                graph_key = sort_key
            elif sort_key - 1 == graph_key:
                for query_batch in group_batches:
                    yield from _search_shard(nodes, query_batch, k, beam, skip_own_id)

    # Sort each graph just before its queries: graph rows get an even key, and query rows get the next odd key.
    combined = combined.withColumn(
        "turn", F.expr("2 * task + int(id IS NOT NULL)")
    ).drop("dims", "shard", "block")
    matches = map_batches(
        _repartition_by_task(combined, n_blocks * n_shards, "turn"),
        search_partition,
        RESULT_SCHEMA,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    **options: Any,
) -> float | None:
    """Return the recall@k of ``search_index`` against exact search, or None if exact search has no results."""
    exact, approximate = (
        search_index(index, queries, k, beam_width, **options)
        for beam_width in (None, beam)
    )
    joined = exact.join(
        approximate.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_col).cast("bigint"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return df.where(F.isnotnull("id") & is_finite & is_nonzero).withColumn(
        "dims", F.size("vector")
    )


def _assign_hash_buckets(
    vectors: DataFrame, bucket_size: int, bucket_col: str
) -> tuple[DataFrame, int]:
    """Hash rows by id and vector into buckets of up to about ``bucket_size``. Return the rows and the bucket count."""
    n_buckets = max(1, math.ceil(vectors.count() / bucket_size))
    return (
        vectors.withColumn(bucket_col, F.pmod(F.xxhash64("id", "vector"), n_buckets)),
        n_buckets,
    )


def _repartition_by_task(
    df: DataFrame, n_groups: int, sort_col: str = "task"
) -> DataFrame:
    n_tasks = min(n_groups, MAX_TASKS)
    return df.repartitionById(
        n_tasks, (F.col("task") % n_tasks).cast("int")
    ).sortWithinPartitions(sort_col)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _index_shard(rows: pa.RecordBatch, settings: GraphSettings) -> Columns:
    vectors, row_to_node = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    order = insertion_order(vectors)
    vectors, n_nodes = vectors[order], len(order)
    nodes, ids = np.unique(
        [order.argsort()[row_to_node], rows["id"].to_numpy()], axis=1
    )
    ids = list_array(ids, np.searchsorted(nodes, np.arange(n_nodes + 1)))
    edges = _to_list_array(build_graph(vectors, settings))
    return (
        rows["dims"][:n_nodes],
        rows["shard"][:n_nodes],
        np.arange(n_nodes),
        ids,
        _to_list_array(vectors),
        edges,
    )


def _search_shard(
    nodes: pa.RecordBatch,
    queries: pa.RecordBatch,
    k: int,
    beam: int | None,
    skip_own_id: bool,
) -> Iterator[Columns]:
    vectors = _to_matrix(nodes["vector"])
    scaled_vectors = scale_by_max_abs(vectors)
    ids = pc.list_slice(nodes["ids"], 0, k + 1)
    # Add an edge from each node to the next, forming a ring so that every node is reachable.
    edges = np.column_stack(
        [_to_matrix(nodes["edges"]), np.roll(nodes["node"].to_numpy(), -1)]
    )
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = queries.slice(start, SEARCH_BATCH_SIZE)
        query_vectors, query_ids = _to_matrix(batch["vector"]), batch["id"].to_numpy()
        if beam is None:
            candidates = np.argsort(-query_vectors @ vectors.T)[:, : k + SEARCH_BEAM]
        else:
            candidates = beam_search(
                scaled_vectors,
                edges,
                scale_by_max_abs(query_vectors, axis=1),
                max(beam, k + 1),
            )
        query_idx, node_idx = (
            np.nonzero(candidates != NO_NODE)[0],
            candidates[candidates != NO_NODE],
        )
        # Sum from left to right so that identical vectors get exactly the same score in every shard.
        score = sum(
            query_vectors[query_idx, dim] * vectors[node_idx, dim]
            for dim in range(vectors.shape[1])
        )

        candidate_ids = ids.take(node_idx)
        candidate_idx = offsets_to_segment_ids(candidate_ids.offsets.to_numpy())
        query_idx, score, vec_id = (
            query_idx[candidate_idx],
            score[candidate_idx],
            candidate_ids.flatten().to_numpy(),
        )
        order = np.lexsort([vec_id, -score, query_idx])
        if skip_own_id:
            order = order[vec_id[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield query_ids[query_idx[top_k]], vec_id[top_k], score[top_k]
