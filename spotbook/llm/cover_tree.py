"""Cover trees (Beygelzimer, Kakade and Langford, 2006) for dual-tree cosine similarity search.

Distances are Euclidean between unit vectors, so cosine ``c`` maps to distance ``sqrt(2 - 2c)``.
"""

import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from spotbook.llm.arrays import ranges

# Distances derived from cosines have a rounding error of about 1e-8, so bounds use this tolerance.
DISTANCE_TOLERANCE = 1e-6

_ROWS_PER_STEP = 256


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """A cover tree stored in flat arrays, rooted at node 0.

    Node ``i`` is centred on vector ``points[i]``, and all its descendants lie within ``radii[i]``.
    Its ``child_counts[i]`` children are stored contiguously from ``first_children[i]``. They cover
    it with balls whose radius is the next lower power of two. Their centres are separated by more
    than that radius, and the first child shares its parent's centre. Each vector has one leaf,
    which is stored as its own only child.
    """

    vectors: np.ndarray
    norms: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    child_counts: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> Self:
        """Build a tree from one or more finite, non-zero vectors."""
        # Scaling by a power of two preserves cosines and prevents overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        nodes = []
        queue = deque([np.arange(len(unit_vectors))])
        while queue:
            members = queue.popleft()
            if len(members) == 1:
                nodes.append((members[0], 0.0, len(nodes), 1))
                continue
            radius = cosine_to_distance(
                (unit_vectors[members] @ unit_vectors[members[0]]).min()
            )
            balls = _greedy_cover(unit_vectors[members], radius)
            nodes.append((members[0], radius, len(nodes) + len(queue) + 1, len(balls)))
            queue.extend(members[ball] for ball in balls)
        return cls(vectors, norms, *map(np.array, zip(*nodes)))

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated child indexes of ``nodes``."""
        return ranges(self.first_children[nodes], self.child_counts[nodes])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left index, right index, cosine) batches of vector pairs at or above ``threshold``.

    Each pair is yielded once. Both trees are traversed together, one block of node pairs at a time.
    A node pair is pruned when the distance between its centres exceeds the threshold distance plus
    both covering radii.
    """
    max_distance = cosine_to_distance(threshold) + DISTANCE_TOLERANCE
    stack = [(np.zeros(1, int), np.zeros(1, int))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if len(left_nodes) > _ROWS_PER_STEP:
            stack.append((left_nodes[_ROWS_PER_STEP:], right_nodes))
            left_nodes = left_nodes[:_ROWS_PER_STEP]
        left_points = left.points[left_nodes]
        right_points = right.points[right_nodes]
        cosines = left.vectors[left_points] @ right.vectors[right_points].T
        cosines /= np.outer(left.norms[left_points], right.norms[right_points])
        bounds = np.add.outer(
            left.radii[left_nodes] + max_distance, right.radii[right_nodes]
        )
        row, col = np.nonzero(2 - 2 * cosines <= bounds * bounds)
        left_is_leaf = left.child_counts[left_nodes[row]] == 1
        right_is_leaf = right.child_counts[right_nodes[col]] == 1

        is_match = left_is_leaf & right_is_leaf & (cosines[row, col] >= threshold)
        if is_match.any():
            yield left_points[row[is_match]], right_points[col[is_match]], cosines[
                row[is_match], col[is_match]
            ]
        if (descend_right := left_is_leaf & ~right_is_leaf).any():
            right_children = right.children_of(
                right_nodes[np.unique(col[descend_right])]
            )
            stack.append((left_nodes[np.unique(row[descend_right])], right_children))
        internal_rows, starts = np.unique(row[~left_is_leaf], return_index=True)
        for node, candidates in zip(
            left_nodes[internal_rows],
            np.split(right_nodes[col[~left_is_leaf]], starts[1:]),
        ):
            stack.append(
                (left.children_of(np.array([node])), right.children_of(candidates))
            )


def _greedy_cover(unit_vectors: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily build covering balls (centre first) at the largest power of two below ``radius``."""
    if radius < 4 * DISTANCE_TOLERANCE:
        return list(np.arange(len(unit_vectors))[:, None])
    child_radius = 2.0 ** math.floor(math.log2(radius - DISTANCE_TOLERANCE))
    min_cosine = 1 - child_radius * child_radius / 2
    uncovered = np.ones(len(unit_vectors), bool)
    balls = []
    while len(centres := np.flatnonzero(uncovered)[:_ROWS_PER_STEP]):
        for centre, in_ball in zip(
            centres, unit_vectors[centres] @ unit_vectors.T >= min_cosine
        ):
            if uncovered[centre]:
                in_ball[centre] = True
                balls.append(np.flatnonzero(in_ball & uncovered))
                uncovered[balls[-1]] = False
    return balls
