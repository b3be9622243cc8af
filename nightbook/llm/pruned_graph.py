"""A directed proximity graph over one shard's vectors, for greedy approximate nearest neighbour search.

Implements Vamana (Subramanya et al., 2019). Points are inserted in batches of doubling size so that the
searches in a batch can be vectorised. Points have unit length, so a larger dot product means a smaller distance.
"""

import numpy as np

from nightbook.llm.arrays import find_equal_runs, expand_ranges, segment_ids

# Sentinel for a missing edge or result. As an index it selects an array's spare last column or row.
NO_NODE = -1
# Every search starts from the first points, which are effectively random, so it cannot get stuck in a tight cluster.
_NUM_ENTRY_POINTS = 16
# Number of the beam's best points expanded per step.
_EXPANSION_BATCH_SIZE = 4
_SEARCH_BATCH_SIZE = 256
_DOT_PRODUCT_BATCH_SIZE = 2048

# A beam entry is packed into one integer that sorts by distance: distance bits, point id, then an "expanded" flag.
_EMPTY_ENTRY = np.int64(2**63 - 1)


def build_graph(
    points: np.ndarray, degree: int, beam: int, relaxation: float
) -> np.ndarray:
    """Build an adjacency list with at most ``degree`` out-edges per point. Points must be in random order.

    Each point has an edge to the next one, which keeps the graph strongly connected.
    """
    n_points, pruned_degree = len(points), degree - 1
    # Allocate double capacity so that a row does not need pruning every time it gains an edge.
    edges = np.full((n_points, 2 * pruned_degree), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < n_points:
        batch = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + n_points // 16 + 1, n_points)
        )
        candidates = beam_search(
            points[:n_inserted],
            edges[:n_inserted],
            points[batch],
            beam,
            with_route=True,
        )
        edges[batch, :pruned_degree] = robust_prune(
            points, batch, candidates, pruned_degree, relaxation
        )
        _add_reverse_edges(points, edges, batch, pruned_degree, relaxation)
        n_inserted += len(batch)
    overfull_rows = np.flatnonzero(edges[:, pruned_degree] != NO_NODE)
    edges[overfull_rows, :pruned_degree] = robust_prune(
        points, overfull_rows, edges[overfull_rows], pruned_degree, relaxation
    )
    next_ids = (np.arange(n_points, dtype=np.int32) + 1) % max(n_points, 1)
    edges[:, pruned_degree] = np.where(
        (edges[:, :pruned_degree] == next_ids[:, None]).any(axis=1), NO_NODE, next_ids
    )
    return edges[:, :degree]


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam: int,
    with_route: bool = False,
) -> np.ndarray:
    """Return the ``beam`` nearest points found for each query, nearest first.

    ``with_route`` appends the points expanded in the first two steps that have since been evicted from the beam.
    """
    batches = (
        queries[start : start + _SEARCH_BATCH_SIZE]
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE)
    )
    return np.vstack(
        [_search_batch(points, edges, batch, beam, with_route) for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each source's row of candidates.

    Candidates are selected nearest first, skipping any that is closer to a selected neighbour than to the
    source. A second pass fills the remaining slots, skipping a candidate only if a selected neighbour is
    closer to it by a factor of ``relaxation``.
    """
    neighbours = np.full((len(sources), degree), NO_NODE, np.int32)
    for start in range(0, len(sources), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        _prune_into(
            neighbours[batch], points, sources[batch], candidates[batch], relaxation
        )
    return neighbours


def _search_batch(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    with_route: bool,
) -> np.ndarray:
    n_queries, stride = len(queries), len(points) + 1
    unvisited = np.ones(n_queries * stride, bool)
    unvisited[stride - 1 :: stride] = False
    beam = np.full((n_queries, beam_width), _EMPTY_ENTRY)
    expanded = []
    active = np.arange(n_queries)
    frontier = np.tile(
        np.arange(min(_NUM_ENTRY_POINTS, len(points))), (1, n_queries, 1)
    )
    while len(active):
        flat_indices = frontier + (active * stride)[:, None]
        is_new = np.empty(flat_indices.shape, bool)
        for slot, idx in enumerate(flat_indices):
            is_new[slot] = unvisited[idx]
            unvisited[idx] = False
        new_idx = np.flatnonzero(is_new.swapaxes(0, 1))
        row = new_idx // (is_new.size // len(active))
        point_ids = frontier.swapaxes(0, 1).ravel()[new_idx]
        distances = 2 - _pairwise_dot_products(queries, active[row], points, point_ids)
        entries = distances.view(np.int32).astype(np.int64) << 32 | point_ids << 1
        merged = np.hstack(
            [
                beam[active],
                _to_padded_matrix(
                    entries, np.bincount(row, minlength=len(active)), _EMPTY_ENTRY
                ),
            ]
        )
        merged.sort()
        best = merged[:, :beam_width]

        to_expand = np.full((_EXPANSION_BATCH_SIZE, n_queries), NO_NODE)
        for slot in to_expand:
            idx = np.arange(len(active)), (best & 1).argmin(axis=1)
            slot[active] = np.where(
                best[idx] & 1, NO_NODE, _decode_point_ids(best[idx])
            )
            best[idx] |= 1
        beam[active] = best
        expanded.append(to_expand.T)
        active = np.flatnonzero(to_expand[0] != NO_NODE)
        to_expand = to_expand[:, active]
        frontier = edges[np.where(to_expand == NO_NODE, to_expand[0], to_expand)]
    nearest = _decode_point_ids(beam)
    if not with_route:
        return nearest
    route_start = np.hstack((expanded * 2)[:2])
    return np.hstack(
        [
            nearest,
            np.where(
                (route_start[:, :, None] == nearest[:, None]).any(axis=2),
                NO_NODE,
                route_start,
            ),
        ]
    )


def _prune_into(
    out: np.ndarray,
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    relaxation: float,
) -> None:
    # Centre on the source to preserve the precision of distances within a tight cluster.
    offsets = points[candidates] - points[sources, None]
    products = offsets @ np.ascontiguousarray(offsets.swapaxes(1, 2))
    squared_norms = np.einsum("ijj->ij", products).copy()
    candidate_dist = np.where(candidates == NO_NODE, np.inf, squared_norms)
    dist_to_selected = np.full_like(candidate_dist, np.inf)
    n_selected = np.zeros(len(sources), np.int64)
    for factor in (1, relaxation**2):
        rows = np.flatnonzero(n_selected < out.shape[1])
        while len(rows):
            eligible_dist = np.where(
                factor * dist_to_selected[rows] > candidate_dist[rows],
                candidate_dist[rows],
                np.inf,
            )
            best = eligible_dist.argmin(axis=1)
            has_candidate = eligible_dist[np.arange(len(rows)), best] < np.inf
            rows = rows[has_candidate]
            best = best[has_candidate]
            out[rows, n_selected[rows]] = candidates[rows, best]
            candidate_dist[rows, best] = np.inf
            dist_to_best = (
                squared_norms[rows]
                + squared_norms[rows, best, None]
                - 2 * products[rows, best]
            )
            dist_to_selected[rows] = np.minimum(dist_to_selected[rows], dist_to_best)
            n_selected[rows] += 1
            rows = rows[n_selected[rows] < out.shape[1]]


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    pruned_degree: int,
    relaxation: float,
) -> None:
    """Add the reverse of each new edge in place, first pruning any rows that would overflow."""
    row, column = np.nonzero(edges[batch] != NO_NODE)
    targets, sources = np.divmod(
        np.sort(edges[batch[row], column] * np.int64(len(points)) + batch[row]),
        len(points),
    )
    while len(targets):
        starts, n_new = find_equal_runs(targets)
        rows = targets[starts]
        n_new = np.minimum(n_new, pruned_degree)
        full_rows = rows[(edges[rows] != NO_NODE).sum(axis=1) + n_new > edges.shape[1]]
        edges[full_rows, :pruned_degree], edges[full_rows, pruned_degree:] = (
            robust_prune(
                points, full_rows, edges[full_rows], pruned_degree, relaxation
            ),
            NO_NODE,
        )
        added_idx = expand_ranges(starts, n_new)
        edges[
            targets[added_idx],
            expand_ranges((edges[rows] != NO_NODE).sum(axis=1), n_new),
        ] = sources[added_idx]
        targets = np.delete(targets, added_idx)
        sources = np.delete(sources, added_idx)


def _pairwise_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches that fit in the CPU cache."""
    products = np.empty(len(left_rows), np.float32)
    for start in range(0, len(products), _DOT_PRODUCT_BATCH_SIZE):
        batch = slice(start, start + _DOT_PRODUCT_BATCH_SIZE)
        np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], 0),
            right.take(right_rows[batch], 0),
            out=products[batch],
        )
    return products


def _to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, fill_value: np.int64
) -> np.ndarray:
    matrix = np.full((len(lengths), lengths.max()), fill_value)
    matrix[segment_ids(lengths), expand_ranges(0, lengths)] = values
    return matrix


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
