"""A BK-tree (Burkhard and Keller, 1973) over 64-bit keys, built and searched one level at a time."""

from typing import NamedTuple, Self

import numpy as np

from presslens.llm.batches import lengths_to_offsets, expand_ranges

# The Hamming distance between two keys ranges from 0 to 64.
_NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """A BK-tree in breadth-first order. `edges[i]` encodes the edge to node i + 1 as 65 * parent + distance."""

    keys: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a tree from one or more unsigned keys. The first key routed to an edge becomes its child node."""
        keys = np.unique(keys)
        nodes = keys[:1]
        edges = np.empty(0, np.int64)
        pending_keys = keys[1:]
        parents = np.zeros(len(pending_keys), np.int64)
        while len(pending_keys):
            target_edges = parents * _NUM_DISTANCES + np.bitwise_count(
                pending_keys ^ nodes[parents]
            )
            new_edges, first_indices, edge_indices = np.unique(
                target_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.append(nodes, pending_keys[first_indices])
            edges = np.append(edges, new_edges)
            pending_keys = np.delete(pending_keys, first_indices)
        return cls(nodes, edges.astype(np.int32))

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, key) pairs within Hamming distance `radius`, as two parallel arrays.

        A query at distance d from a node follows only the edges from d - radius to d + radius.
        """
        child_offsets = (
            lengths_to_offsets(
                np.bincount(self.edges, minlength=len(self.keys) * _NUM_DISTANCES)
            )
            + 1
        )
        nodes = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.uint64)]
        while len(queries):
            keys = self.keys[nodes]
            distances = np.bitwise_count(queries ^ keys).astype(np.int64)
            is_match = distances <= radius
            matches.append(np.stack([queries[is_match], keys[is_match]]))
            low = child_offsets[
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            ]
            high = child_offsets[
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES)
            ]
            query_indices, nodes = expand_ranges(low, high - low)
            queries = queries[query_indices]
        return tuple(np.concatenate(matches, axis=1))
