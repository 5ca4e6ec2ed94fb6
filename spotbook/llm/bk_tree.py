"""BK-trees (Burkhard and Keller, 1973) of 64-bit fingerprints, in flat arrays that fit in a row."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from spotbook.llm.arrays import ranges

_NUM_DISTANCES = 65
_VISITS_PER_STEP = 1 << 16


class BKForest(NamedTuple):
    """A forest with one BK-tree per cell. Each node has at most one child per Hamming distance.

    Node ``i`` stores ``fingerprints[i]`` and belongs to ``cells[i]``. ``cells`` is sorted, and the
    first node of each cell is its root. ``edges`` is also sorted and stores the edge key
    ``parent * 65 + distance`` for each node in ``children``.
    """

    cells: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, cells: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build all trees level by level; the first node with each edge key becomes the child."""
        order = np.lexsort((fingerprints, cells))
        cells = cells[order]
        fingerprints = fingerprints[order]
        pending = np.arange(len(cells))
        parents = np.searchsorted(cells, cells)
        node_edges = np.full(len(cells), -1)
        while (unplaced := pending != parents).any():
            pending = pending[unplaced]
            parents = parents[unplaced]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            edges, first_idx, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            node_edges[pending[first_idx]] = edges
            parents = pending[first_idx][inverse]
        children = np.argsort(node_edges)[np.count_nonzero(node_edges < 0) :]
        return cls(cells, fingerprints, node_edges[children], children)

    def search(
        self, cells: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (probe, node) index batches for nodes within ``radius`` of a probe in its cell.

        For a probe at distance ``d`` from a node, the triangle inequality limits the search to
        edges between ``d - radius`` and ``d + radius``.
        """
        roots = np.searchsorted(self.cells, cells).clip(max=len(self.cells) - 1)
        probes = np.flatnonzero(self.cells[roots] == cells)
        stack = [(probes, roots[probes])]
        while stack:
            probes, nodes = stack.pop()
            distances = _hamming_distance(
                fingerprints[probes], self.fingerprints[nodes]
            )
            yield probes[distances <= radius], nodes[distances <= radius]

            min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            edge_starts = np.searchsorted(self.edges, min_keys)
            counts = np.searchsorted(self.edges, max_keys, "right") - edge_starts
            probes = np.repeat(probes, counts)
            nodes = self.children[ranges(edge_starts, counts)]
            for start in range(0, len(probes), _VISITS_PER_STEP):
                chunk = slice(start, start + _VISITS_PER_STEP)
                stack.append((probes[chunk], nodes[chunk]))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
