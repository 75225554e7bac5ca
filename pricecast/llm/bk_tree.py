"""A BK-tree of 64-bit keys under Hamming distance, built and searched breadth-first.

See Burkhard and Keller, "Some approaches to best-match file searching", CACM 16(4), 1973.
"""

from typing import NamedTuple

import numpy as np

from pricecast.llm.arrays import expand_ranges

_DISTANCES = 65


class BkTree(NamedTuple):
    """A BK-tree stored as ``keys`` in breadth-first order and sorted ``edges`` to non-root nodes.

    Edge ``i`` points to node ``i + 1`` and is encoded as ``65 * parent + distance``, so a node's
    children within a distance range are contiguous.
    """

    keys: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "BkTree":
        """Build a tree from one or more distinct keys."""
        node_keys, edges = keys[:1], np.zeros(0, np.int64)
        pending = keys[1:]
        parent_idx = np.zeros(len(keys) - 1, np.int64)
        while len(pending):
            candidate_edges = parent_idx * _DISTANCES + hamming_distance(
                pending, node_keys[parent_idx]
            )
            new_edges, first_idx, inverse = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parent_idx = np.delete(len(node_keys) + inverse, first_idx)
            node_keys = np.append(node_keys, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(node_keys, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and key indices of all pairs within Hamming distance ``radius``."""
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matches = [np.zeros((2, 0), np.int64)]
        while len(query_idx):
            distance = hamming_distance(queries[query_idx], self.keys[node_idx])
            is_match = distance <= radius
            matches.append(np.stack([query_idx[is_match], node_idx[is_match]]))
            min_edge = node_idx * _DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node_idx * _DISTANCES + np.minimum(
                distance + radius, _DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_edge)
            range_idx, node_idx = expand_ranges(
                starts + 1, np.searchsorted(self.edges, max_edge, "right") - starts
            )
            query_idx = query_idx[range_idx]
        return tuple(np.concatenate(matches, axis=1))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
