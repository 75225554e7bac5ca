"""A vantage-point tree for batched nearest neighbor search under Euclidean distance.

See Yianilos, "Data structures and algorithms for nearest neighbor search in general metric
spaces", SODA 1993.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
# Relative tolerance subtracted from lower bounds so that floating-point error cannot prune a tie.
_ROUNDING = 1e-9
_UNDERFLOW = np.finfo(float).tiny


class VpTree(NamedTuple):
    """A vantage-point tree stored in preorder: vantage point, inner subtree, outer subtree.

    ``radii`` holds the split radius at the index of each vantage point.
    """

    ids: np.ndarray
    points: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray) -> "VpTree":
        """Build a tree, splitting by rank so that duplicate points cannot unbalance it."""
        order, radii = np.argsort(ids), np.zeros(len(ids))
        subtrees = [(0, len(ids))]
        while subtrees:
            low, high = subtrees.pop()
            if high - low > LEAF_SIZE:
                # The point farthest from the parent is on the boundary, so it gives the best split.
                vantage = order[high - 1]
                rest = order[low : high - 1]
                dists = _distances(points[[vantage]], points[rest])
                sorted_idx = np.argsort(dists, kind="stable")
                mid = _midpoint(low, high)
                order[low:high] = np.append(vantage, rest[sorted_idx])
                radii[low] = dists[sorted_idx[mid - low - 1]]
                subtrees += [(low + 1, mid), (mid, high)]
        return cls(ids[order], points[order], radii)

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, point ids and distances for each query's ``k`` nearest neighbors.

        Self-matches are excluded. A subtree is pruned if its triangle inequality lower bound,
        times ``relaxation``, exceeds the current ``k``-th nearest distance. In a leaf, exact
        distances are computed only for points that could be within that distance.
        """
        # NaN marks an empty slot: it sorts last, and no bound compares greater than it.
        best = np.full((len(queries), k), np.nan)
        best_ids = np.zeros(best.shape, np.int64)

        def update_neighbors(
            active: np.ndarray, candidate_idx: np.ndarray
        ) -> np.ndarray:
            dists = _distances(queries[active], self.points[candidate_idx])
            ids = self.ids[candidate_idx]
            eligible = ~(dists > best[active, -1]) & (ids != query_ids[active])
            if eligible.any():
                _merge_top_k(
                    best, best_ids, active[eligible], dists[eligible], ids[eligible]
                )
            return dists

        def search_subtree(active: np.ndarray, low: int, high: int) -> None:
            if not len(active):
                return
            if high - low <= LEAF_SIZE:
                lower_bounds = _distance_floors(queries[active], self.points[low:high])
                query_idx, point_idx = np.nonzero(~(lower_bounds > best[active, -1:]))
                update_neighbors(active[query_idx], low + point_idx)
                return
            dists = update_neighbors(active, np.full(len(active), low))
            radius = self.radii[low]
            bound = (np.abs(dists - radius) - _ROUNDING * (dists + radius)) * relaxation
            inside, mid = dists < radius, _midpoint(low, high)
            search_subtree(active[inside], low + 1, mid)
            search_subtree(active[~(inside & (bound > best[active, -1]))], mid, high)
            search_subtree(active[~(inside | (bound > best[active, -1]))], low + 1, mid)

        with np.errstate(over="ignore", invalid="ignore"):
            search_subtree(np.arange(len(queries)), 0, len(self.ids))
        query_idx, slot = np.nonzero(~np.isnan(best))
        return query_ids[query_idx], best_ids[query_idx, slot], best[query_idx, slot]


def _midpoint(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Euclidean distances between ``left`` and ``right``."""
    diffs = left - right
    return np.sqrt(np.einsum("pd,pd->p", diffs, diffs))


def _distance_floors(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return a tight lower bound on each query-to-point distance, or NaN if none is available.

    A matrix product is much faster than pairwise differences, but too imprecise for ranking.
    """
    sq_norms = np.vecdot(queries, queries)[:, None] + np.vecdot(points, points)
    return np.sqrt(
        sq_norms - (_ROUNDING * sq_norms + _UNDERFLOW) - 2 * (queries @ points.T)
    )


def _merge_top_k(
    best: np.ndarray,
    best_ids: np.ndarray,
    rows: np.ndarray,
    dists: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge candidates into the top-k arrays in place. Candidates must be sorted by ``rows``."""
    unique_rows, first_idx, inverse = np.unique(
        rows, return_index=True, return_inverse=True
    )
    k = best.shape[1]
    slot = np.arange(len(rows)) - first_idx[inverse]
    merged = np.full((len(unique_rows), k + slot.max() + 1), np.nan)
    merged_ids = np.zeros(merged.shape, np.int64)
    merged[:, :k], merged_ids[:, :k] = best[unique_rows], best_ids[unique_rows]
    merged[inverse, k + slot], merged_ids[inverse, k + slot] = dists, ids
    top_k_idx = (
        np.arange(len(unique_rows))[:, None],
        np.lexsort((merged_ids, merged))[:, :k],
    )
    best[unique_rows], best_ids[unique_rows] = merged[top_k_idx], merged_ids[top_k_idx]
