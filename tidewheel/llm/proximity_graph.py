"""Directed proximity graph with robust pruning for one shard of vectors. Search and pruning run in batches.

Edges connect vectors with high cosine similarity. Search ranks nodes by their inner product with the query and starts
from the vectors with the largest norms, which are the most likely matches.
"""

from dataclasses import dataclass

import numpy as np

from tidewheel.llm.batches import binary_array, find_run_starts
from tidewheel.llm.hashing import hash_strings

NO_NODE = -1
ENTRY_NODES = 96
SEARCH_BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 4
MAX_DISTANCE = 2


@dataclass(frozen=True)
class GraphSettings:
    """Graph build settings. Each node keeps up to ``degree`` edges from a beam search of width ``build_beam``.

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than the source node is.
    Values above 1 retain some long-range edges, which shorten search paths.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return indices that sort the vectors by descending norm, breaking near-ties with a deterministic hash."""
    log_norms = np.log2(np.abs(vectors).max(axis=1)) + np.log2(
        np.linalg.norm(scale_by_max_abs(vectors, axis=1), axis=1)
    )
    hashes = hash_strings(
        binary_array(vectors, np.arange(len(vectors) + 1) * vectors.shape[1])
    )
    return np.lexsort([hashes, -log_norms.round(1)])


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency lists, padded with ``NO_NODE``. The vectors must be distinct and in ``insertion_order``.

    Nodes are inserted in batches of increasing size. For each node, a greedy search of the current graph finds
    candidates, pruning selects a diverse subset, and reverse edges are added. A node can accumulate up to twice
    ``degree`` edges before it is pruned again.
    """
    points = _normalize_vectors(vectors)
    degree = settings.degree
    edges = np.full((len(points), 2 * degree), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(len(points), n_inserted + min(n_inserted // 4 + 1, SEARCH_BATCH_SIZE)),
        )
        candidates = beam_search(
            points[:n_inserted], edges, points[new_nodes], settings.build_beam
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, settings
        )
        _add_reverse_edges(points, edges, new_nodes, settings)
        n_inserted += len(new_nodes)
    to_prune = np.flatnonzero(edges[:, degree] != NO_NODE)
    edges[to_prune, :degree] = robust_prune(points, to_prune, edges[to_prune], settings)
    return edges[:, :degree]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Search from the entry nodes and return the approximate top ``width`` nodes by inner product for each query."""
    rows = np.arange(len(queries))[:, None]
    beam = np.full((len(queries), width), NO_NODE, np.int32)
    scores = np.full(beam.shape, -np.inf, np.float32)
    in_frontier = np.zeros(beam.shape, bool)
    # The extra column is a sentinel, indexed by ``NO_NODE``.
    is_unvisited = np.ones((len(queries), len(points) + 1), bool)
    is_unvisited[:, NO_NODE] = False
    candidates = [
        np.tile(
            np.arange(min(ENTRY_NODES, len(points)), dtype=np.int32), (len(queries), 1)
        )
    ]
    while True:
        unvisited_masks = []
        for nodes in candidates:
            unvisited_masks.append(is_unvisited[rows, nodes])
            is_unvisited[rows, nodes] = False
        is_new = np.hstack(unvisited_masks)
        nodes = np.hstack(candidates)
        candidate_scores = np.full(nodes.shape, -np.inf, np.float32)
        repeated_queries = queries.repeat(is_new.sum(axis=1), axis=0)
        candidate_scores[is_new] = np.einsum(
            "ij,ij->i", points.take(nodes[is_new], axis=0), repeated_queries
        )

        merged_scores = np.hstack([scores, candidate_scores])
        top_indices = np.argsort(-merged_scores, axis=1)[:, :width]
        scores = merged_scores[rows, top_indices]
        in_frontier = np.hstack([in_frontier, is_new])[rows, top_indices]
        beam = np.hstack([beam, np.where(is_new, nodes, NO_NODE)])[rows, top_indices]
        if not in_frontier.any():
            return beam
        candidates = []
        for _ in range(EXPANSIONS_PER_STEP):
            to_expand = rows, in_frontier.argmax(axis=1, keepdims=True)
            candidates.append(
                np.where(in_frontier[to_expand], edges[beam[to_expand][:, 0]], NO_NODE)
            )
            in_frontier[to_expand] = False


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours by repeatedly taking the nearest candidate and pruning those it occludes.

    Candidates that also pass the rule without relaxation take priority. Otherwise a dense cluster would fill every
    edge slot and lose its edges to other clusters. ``points`` are unit vectors, so half the squared distance equals
    one minus the inner product.
    """
    neighbours = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        targets = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        target_points = points[targets]
        distance = np.where(
            targets == NO_NODE,
            np.inf,
            1 - np.matvec(target_points, points[nodes[batch]]),
        )
        neighbour_dist = np.full(distance.shape, np.inf, np.float32)
        for slot in range(settings.degree):
            nearest = (distance + MAX_DISTANCE * (neighbour_dist <= distance)).argmin(
                axis=1
            )
            neighbours[batch, slot] = np.where(
                np.isfinite(distance[rows, nearest]), targets[rows, nearest], NO_NODE
            )
            np.minimum(
                neighbour_dist,
                1 - np.matvec(target_points, target_points[rows, nearest]),
                out=neighbour_dist,
            )
            distance[settings.relaxation**2 * neighbour_dist <= distance] = np.inf
            distance[rows, nearest] = np.inf
    return neighbours


def scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Divide ``vectors`` by their maximum absolute value so that products cannot overflow, and cast to float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    points = scale_by_max_abs(vectors, axis=1)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    row, slot = np.nonzero(edges[new_nodes] != NO_NODE)
    order = edges[new_nodes[row], slot].argsort(kind="stable")
    sources = edges[new_nodes[row], slot][order]
    targets = new_nodes[row][order]
    starts = find_run_starts(sources)
    unique_sources = sources[starts]
    n_added = np.diff([*starts, len(sources)])
    n_existing = (edges[unique_sources] != NO_NODE).sum(axis=1)
    capacity = edges.shape[1]

    extended = np.pad(
        edges[unique_sources], [(0, 0), (0, n_added.max())], constant_values=NO_NODE
    )
    free_slots = np.repeat(n_existing - starts, n_added) + np.arange(len(targets))
    extended[np.repeat(np.arange(len(unique_sources)), n_added), free_slots] = targets
    to_prune = np.flatnonzero(n_existing + n_added > capacity)
    extended[to_prune, : settings.degree] = robust_prune(
        points, unique_sources[to_prune], extended[to_prune], settings
    )
    extended[to_prune, settings.degree :] = NO_NODE
    edges[unique_sources] = extended[:, :capacity]
