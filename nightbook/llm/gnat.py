"""A geometric near-neighbour access tree (Brin, 1995) for exact top-k inner product search in a score window.

Vectors are augmented with one extra component so that they all lie on a sphere of radius R. The squared
distance from a query q to each is then ``|q|^2 + R^2 - 2 * score``, so a window of inner products maps to
an annulus around the query.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from nightbook.llm.arrays import find_equal_runs

# Components and scores are clamped to this magnitude.
MAGNITUDE_LIMIT = 2**62
# Sentinel for a missing result.
NO_INDEX = -1

_MAX_DEGREE = 16
# Equidistant points split off only a few per level, so beyond this depth fall back to a linear scan.
_MAX_DEPTH = 12
# Annuli are widened by this fraction of the maximum possible distance, well above any rounding error.
_PRUNING_TOLERANCE = 1e-6


class _Node(NamedTuple):
    """An internal node that assigns each point to the subtree of its nearest split point. ``nearest[j, i]``
    and ``farthest[j, i]`` bound the distances from split point ``i`` to the points of subtree ``j``.
    """

    split_points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: list["_Node | np.ndarray"]


class Gnat:
    """A search tree over ``vectors``, a matrix of integer-valued doubles."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = 256):
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        squared_norms = _squared_norms(vectors)
        self._squared_radius = squared_norms.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self._squared_radius - squared_norms)]
        )
        self._root = self._split(np.arange(len(vectors)), _MAX_DEPTH)

    def best_in_windows(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        count: int,
        is_allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``count`` rows scoring from ``min_scores`` to ``max_scores``, and their scores.

        Only (query, row) pairs that pass ``is_allowed`` are considered. Ties go to the lower row index. Once a
        query has ``count`` rows, its lower bound rises to the lowest of their scores, which narrows its annulus.
        """
        best_rows = np.full((len(queries), count), NO_INDEX)
        min_scores = min_scores.copy()
        best_scores = np.full_like(best_rows, -MAGNITUDE_LIMIT - 1)
        for query_ids, rows in self.leaves(queries, min_scores, max_scores):
            scores = _exact_dot_products(queries[query_ids], self._vectors[rows])
            in_window = np.flatnonzero(
                (scores >= min_scores[query_ids, None])
                & (scores <= max_scores[query_ids, None])
            )
            query_idx, row_idx = np.divmod(in_window, len(rows))
            candidates = np.stack(
                [rows[row_idx], -scores[query_idx, row_idx], query_ids[query_idx]]
            )
            candidates = candidates[:, is_allowed(candidates[2], candidates[0])]

            updated_ids = np.unique(candidates[2])
            current_best = [
                best_rows[updated_ids].ravel(),
                -best_scores[updated_ids].ravel(),
                np.repeat(updated_ids, count),
            ]
            merged = np.hstack([candidates, current_best])
            row_idx, negated_scores, query_idx = merged[:, np.lexsort(merged)]
            top_k = find_equal_runs(query_idx)[0][:, None] + np.arange(count)
            best_rows[updated_ids], best_scores[updated_ids] = (
                row_idx[top_k],
                -negated_scores[top_k],
            )
            min_scores[updated_ids] = np.maximum(
                min_scores[updated_ids], best_scores[updated_ids, -1]
            )
        return best_rows, best_scores

    def leaves(
        self, queries: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per leaf, the indices of the queries whose annulus may intersect it and the leaf's rows.

        The caller may raise ``min_scores`` in place during iteration.
        """
        squared_norm_sums = _squared_norms(queries) + self._squared_radius
        centres = np.pad(queries, [(0, 0), (0, 1)])
        tolerance = _PRUNING_TOLERANCE * np.sqrt(2 * squared_norm_sums)

        def score_to_radius(
            query_ids: np.ndarray, scores: np.ndarray, tolerance_sign: int
        ) -> np.ndarray:
            radius = np.sqrt(
                np.maximum(squared_norm_sums[query_ids] - 2.0 * scores[query_ids], 0)
            )
            return radius + tolerance_sign * tolerance[query_ids]

        def visit(
            node: _Node | np.ndarray, query_ids: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), self._leaf_rows):
                    yield query_ids, node[start : start + self._leaf_rows]
                return
            split_distances = _distances(node.split_points, centres[query_ids])
            for nearest, farthest, subtree in zip(
                node.nearest, node.farthest, node.subtrees
            ):
                inner = score_to_radius(query_ids, max_scores, -1)
                outer = score_to_radius(query_ids, min_scores, 1)
                # Distance range from each split point to the annulus. Prune if any range misses the subtree's.
                low = np.maximum(split_distances - outer, inner - split_distances)
                high = split_distances + outer
                active_ids = query_ids[
                    ((low <= farthest[:, None]) & (high >= nearest[:, None])).all(
                        axis=0
                    )
                ]
                if len(active_ids):
                    yield from visit(subtree, active_ids)

        return visit(self._root, np.arange(len(queries)))

    def _split(self, rows: np.ndarray, remaining_depth: int) -> _Node | np.ndarray:
        """Recursively partition ``rows``, choosing split points by farthest-first traversal."""
        if len(rows) <= self._leaf_rows or not remaining_depth:
            return rows
        points = self._points[rows]
        split_indices = [0]
        distances = []
        for _ in range(min(2 * len(rows) // self._leaf_rows, _MAX_DEGREE)):
            distances.append(_distances(points[split_indices[-1:]], points)[0])
            split_indices.append(np.min(distances, axis=0).argmax())
        assignments = np.argmin(distances, axis=0)
        non_empty_splits = np.unique(assignments)
        if len(non_empty_splits) == 1:
            return rows
        split_distances = np.array(distances)[non_empty_splits]
        return _Node(
            points[np.array(split_indices)[non_empty_splits]],
            np.array(
                [
                    split_distances[:, assignments == i].min(axis=1)
                    for i in non_empty_splits
                ]
            ),
            np.array(
                [
                    split_distances[:, assignments == i].max(axis=1)
                    for i in non_empty_splits
                ]
            ),
            [
                self._split(rows[assignments == i], remaining_depth - 1)
                for i in non_empty_splits
            ],
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise integer dot products, clamped to ``MAGNITUDE_LIMIT``.

    Doubles are exact up to 2**53. Beyond that they are used only to detect integer overflow.
    """
    float_products = left @ right.T
    if _squared_norms(left).max() * _squared_norms(right).max() < 2.0**104:
        return float_products.astype(np.int64)
    int_products = left.astype(np.int64) @ right.astype(np.int64).T
    return np.where(
        np.abs(float_products) < MAGNITUDE_LIMIT,
        int_products,
        np.sign(float_products).astype(np.int64) * MAGNITUDE_LIMIT,
    )
