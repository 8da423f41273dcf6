"""A vantage-point tree for batched nearest-neighbour search by cosine similarity.

The tree is stored as a permutation of the rows. Each node is a contiguous range: the vantage point, then the nearer
half of the remaining rows, then the farther half. The metric is the chord distance between unit vectors, which
satisfies the triangle inequality.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate rounding error of a small chord distance. Allowed for so that an exact search never prunes a neighbour.
_DISTANCE_TOLERANCE = 1e-6
# Generous upper bound on the difference between a cosine from a matrix product and the reported score.
_DOT_PRODUCT_TOLERANCE = 1e-9
# Number of queries that traverse the tree together. Bounds memory when an entire leaf ties for all of them.
_QUERY_BATCH_SIZE = 512


class Points(NamedTuple):
    """Double-precision vectors with their ids and L2 norms."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Points:
        """Create points from a matrix with one row per id."""
        vectors = vectors.astype(np.float64)
        return cls(ids, vectors, np.sqrt(np.einsum("nd,nd->n", vectors, vectors)))

    def take(self, rows: np.ndarray | slice) -> Points:
        """Return the points at the given rows."""
        return Points(self.ids[rows], self.vectors[rows], self.norms[rows])

    def cosines(self, others: Points) -> np.ndarray:
        """Return the cosine similarity matrix with ``others``. Fast, but identical vectors may round differently."""
        return self.vectors @ (others.vectors.T / others.norms) / self.norms[:, None]

    def paired_cosines(self, others: Points) -> np.ndarray:
        """Return row-wise cosine similarities with ``others``. Identical vectors round the same way, so they tie."""
        return np.einsum("nd,nd->n", self.vectors, others.vectors) / (
            self.norms * others.norms
        )


def build_tree(points: Points, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row permutation and the radius (median distance) of the node at each position, or -1 within a leaf."""
    order = np.argsort(points.ids)
    radii = np.full(len(points.ids), -1.0)
    stack = [(0, len(order))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_rows, 2):
            # Use the row farthest from the parent's vantage point, since distances vary most from the periphery.
            vantage = order[end - 1]
            others = order[start : end - 1]
            distances = _chord_distance(
                points.take(others).cosines(points.take([vantage]))[:, 0]
            )
            by_distance = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start:end] = [vantage, *others[by_distance]]
            radii[start] = distances[by_distance[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


class NearestNeighbourSearch:
    """Finds the top ``count`` ``scores`` and ``ids`` for each query. Missing neighbours score negative infinity.

    By the triangle inequality, the gap between a query and a node's radius is a lower bound on its distance to any
    point on the other side. A subtree is pruned if this bound times ``relaxation`` exceeds the distance to the worst
    neighbour found so far.
    """

    def __init__(
        self,
        tree: Points,
        radii: np.ndarray,
        queries: Points,
        count: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._radii = radii
        self._queries = queries
        self._relaxation = relaxation
        all_idx = np.arange(len(queries.ids))
        self.scores = np.full((len(all_idx), count), -np.inf)
        self.ids = np.zeros((len(all_idx), count), np.int64)
        self.comparisons = 0
        self._home_leaf = np.zeros_like(all_idx)
        for query_idx in np.split(
            all_idx, range(_QUERY_BATCH_SIZE, len(all_idx), _QUERY_BATCH_SIZE)
        ):
            self._descend(0, len(radii), query_idx)
            self._visit(0, len(radii), query_idx)

    def _descend(self, start: int, end: int, query_idx: np.ndarray) -> None:
        """Search the leaf that each query falls into, so that pruning starts with a tight bound."""
        if self._radii[start] < 0:
            self._home_leaf[query_idx] = start
            self._offer(start, end, query_idx, self._cosines(start, end, query_idx))
        elif len(query_idx):
            is_inside = (
                _chord_distance(self._cosines(start, start + 1, query_idx)[:, 0])
                < self._radii[start]
            )
            self._descend(start + 1, _split_index(start, end), query_idx[is_inside])
            self._descend(_split_index(start, end), end, query_idx[~is_inside])

    def _visit(self, start: int, end: int, query_idx: np.ndarray) -> None:
        if self._radii[start] < 0:
            pending_idx = query_idx[self._home_leaf[query_idx] != start]
            self._offer(start, end, pending_idx, self._cosines(start, end, pending_idx))
        elif len(query_idx):
            cosines = self._cosines(start, start + 1, query_idx)
            middle = _split_index(start, end)
            self._offer(start, start + 1, query_idx, cosines)
            signed_gaps = _chord_distance(cosines[:, 0]) - self._radii[start]
            self._visit(start + 1, middle, self._within_reach(query_idx, signed_gaps))
            self._visit(middle, end, self._within_reach(query_idx, -signed_gaps))

    def _within_reach(self, query_idx: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        return query_idx[
            (gaps - _DISTANCE_TOLERANCE) * self._relaxation
            <= _chord_distance(self.scores[query_idx, -1])
        ]

    def _cosines(self, start: int, end: int, query_idx: np.ndarray) -> np.ndarray:
        self.comparisons += len(query_idx) * (end - start)
        return self._queries.take(query_idx).cosines(self._tree.take(slice(start, end)))

    def _offer(
        self, start: int, end: int, query_idx: np.ndarray, cosines: np.ndarray
    ) -> None:
        """Merge a range of rows into the top-k results. ``cosines`` is only used to select the pairs to rescore."""
        count = self.ids.shape[1]
        has_candidates = (
            cosines.max(axis=1) >= self.scores[query_idx, -1] - _DOT_PRODUCT_TOLERANCE
        )
        query_idx = query_idx[has_candidates]
        is_not_self = self._queries.ids[query_idx, None] != self._tree.ids[start:end]
        cosines = np.where(is_not_self, cosines[has_candidates], -np.inf)
        kth_best = np.partition(np.hstack([self.scores[query_idx], cosines]), -count)[
            :, -count, None
        ]
        pair_queries, pair_rows = np.nonzero(
            is_not_self & (cosines >= kth_best - _DOT_PRODUCT_TOLERANCE)
        )
        pair_scores = self._queries.take(query_idx[pair_queries]).paired_cosines(
            self._tree.take(start + pair_rows)
        )

        group_keys = np.concatenate(
            [np.repeat(query_idx, count), query_idx[pair_queries]]
        )
        scores = np.concatenate([self.scores[query_idx].ravel(), pair_scores])
        ids = np.concatenate(
            [self.ids[query_idx].ravel(), self._tree.ids[start + pair_rows]]
        )
        order = np.lexsort((ids, -scores, group_keys))
        top_k = order[
            np.searchsorted(group_keys[order], query_idx)[:, None] + np.arange(count)
        ]
        self.scores[query_idx], self.ids[query_idx] = scores[top_k], ids[top_k]


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
