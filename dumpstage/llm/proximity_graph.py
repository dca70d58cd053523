"""A flat proximity graph over one shard of vectors, with batched construction and search.

Implements the robust-pruned graph from Subramanya et al., "DiskANN" (2019). Points are unit vectors,
so a larger dot product means a smaller distance. Rows of node IDs are padded with -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_NODE_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 19
_N_MEDOIDS = 8


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length as float32. Zero vectors remain zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def refine_centroids(
    points: np.ndarray, centroids: np.ndarray, passes: int
) -> np.ndarray:
    """Return the centroids after ``passes`` iterations of spherical k-means, dropping empty clusters."""
    for _ in range(passes):
        assignments = (points @ centroids.T).argmax(axis=1)
        centroids = l2_normalize(
            (np.unique(assignments)[:, None] == assignments).astype(np.float32) @ points
        )
    return centroids


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few well-separated regions, so no single cluster contains them all."""
    seeds = [int((points @ points.mean(axis=0)).argmax())]
    while len(seeds) < min(_N_MEDOIDS, len(points)):
        seeds.append(int((points @ points[seeds].T).max(axis=1).argmin()))
    return np.unique(
        (points @ refine_centroids(points, points[seeds], 1).T).argmax(axis=0)
    )


def _iter_batches(items: np.ndarray) -> Iterator[np.ndarray]:
    return (
        items[i : i + _NODE_BATCH_SIZE] for i in range(0, len(items), _NODE_BATCH_SIZE)
    )


def _dot_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each query with every node in its row of ``nodes``."""
    return np.where(nodes >= 0, (points[nodes] @ queries[:, :, None])[:, :, 0], -np.inf)


def greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Beam search for the ``width`` nearest nodes to each query, from its row of ``entry_points``."""
    beam = np.full((len(queries), width), -1)
    similarities = np.full(beam.shape, -np.inf, np.float32)
    is_unexpanded = np.zeros(beam.shape, bool)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        candidates = np.where(visited[active[:, None], candidates], -1, candidates)
        visited[active[:, None], candidates] = True
        merged = np.hstack(
            (similarities[active], _dot_products(points, candidates, queries[active]))
        )
        top_k = (
            np.arange(len(active))[:, None],
            np.argsort(-merged, kind="stable")[:, :width],
        )
        similarities[active] = merged[top_k]
        beam[active] = np.hstack((beam[active], candidates))[top_k]
        is_unexpanded[active] = np.hstack((is_unexpanded[active], candidates >= 0))[
            top_k
        ]
        active = active[is_unexpanded[active].any(axis=1)]
        nearest = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, nearest] = False
        candidates = edges[beam[active, nearest]]
    return beam


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node, nearest first.

    A candidate is pruned if it is over ``alpha`` times closer to a selected neighbour than to the node.
    """
    rows = np.arange(len(nodes))
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    distances = np.maximum(1 - _dot_products(points, candidates, points[nodes]), 0)
    candidate_points = points[candidates]
    pairwise_distances = 1 - candidate_points @ candidate_points.transpose(0, 2, 1)
    neighbours = np.full((len(nodes), degree), -1)
    for rank in range(degree):
        nearest = distances.argmin(axis=1)
        neighbours[:, rank] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        is_pruned = alpha**2 * pairwise_distances[rows, nearest] < distances
        distances[is_pruned | (candidates == neighbours[:, rank, None])] = np.inf
    return neighbours


def to_padded_matrix(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Group ``values`` by row index into a matrix padded with -1."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    columns = np.arange(len(rows)) - np.searchsorted(rows, rows)
    padded = np.full((n_rows, columns.max(initial=0) + 1), -1)
    padded[rows, columns] = values[order]
    return padded


def build_graph(
    points: np.ndarray, entry_points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build the adjacency lists: insert nodes in growing batches, then relink all in a second pass."""
    edges = np.full((len(points), degree), -1)
    order = np.random.default_rng(0).permutation(len(points))
    insert_batches = [
        batch for part in np.split(order, [8, 32, 128]) for batch in _iter_batches(part)
    ]
    for pass_alpha, batches in ((1.0, insert_batches), (alpha, _iter_batches(order))):
        for nodes in batches:
            batch_entry_points = np.tile(entry_points, (len(nodes), 1))
            nearest = greedy_search(
                points, edges, batch_entry_points, points[nodes], width
            )
            candidates = np.hstack((edges[nodes], nearest))
            edges[nodes] = robust_prune(points, nodes, candidates, degree, pass_alpha)
            _add_reverse_edges(points, edges, nodes, pass_alpha)
    return edges


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, alpha: float
) -> None:
    degree = edges.shape[1]
    rank, row = np.nonzero(edges[nodes].T >= 0)
    # Incoming edges are ordered by rank, so a hub node considers the sources that rank it highest.
    incoming = to_padded_matrix(edges[nodes[row], rank], nodes[row], len(points))[
        :, :degree
    ]
    for targets in _iter_batches(np.flatnonzero(incoming[:, 0] >= 0)):
        candidates = np.hstack((edges[targets], incoming[targets]))
        edges[targets] = robust_prune(points, targets, candidates, degree, alpha)


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
    min_cosine: float,
) -> np.ndarray:
    """Which nodes are found for each query, with their cosine verified in double precision.

    A greedy search finds the nearest nodes. The range then expands along the edges of every node
    within it, in either direction, until no new one is, so the beam does not limit the result.
    """
    points = l2_normalize(vectors)
    norms, query_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (vectors, queries)
    )
    adjacency = np.zeros((len(points), len(points) + 1), np.float32)
    adjacency[np.arange(len(points))[:, None], edges] = 1
    adjacency = adjacency[:, :-1] + adjacency[:, :-1].T
    hits = np.zeros((len(queries), len(points)), bool)
    for batch in _iter_batches(np.arange(len(queries))):
        beam = greedy_search(
            points, edges, entry_points[batch], l2_normalize(queries[batch]), width
        )
        visited = np.zeros((len(batch), len(points) + 1), bool)
        visited[np.arange(len(batch))[:, None], beam] = True
        candidates = visited = visited[:, :-1]
        while len(batch):
            pairs = np.argwhere(candidates)
            for chunk in np.array_split(
                pairs, pairs.size * points.shape[1] // _MAX_BATCH_ELEMENTS + 1
            ):
                query, node = batch[chunk[:, 0]], chunk[:, 1]
                dots = np.einsum("ij,ij->i", queries[query], vectors[node])
                hits[query, node] = (
                    dots / (query_norms[query] * norms[node]) >= min_cosine
                )
            frontier = hits[batch] & candidates
            is_active = frontier.any(axis=1)
            batch = batch[is_active]
            visited = visited[is_active]
            candidates = (
                frontier[is_active].astype(np.float32) @ adjacency > 0
            ) & ~visited
            visited = visited | candidates
    return hits
