"""Tests for cover trees and embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from spotbook.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, find_similar_pairs
from spotbook.llm.embedding_dedup import embedding_components, embedding_pairs
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    reference_component_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


def generate_clustered_vectors(seed: int, count: int, dim: int) -> np.ndarray:
    """Generate randomly scaled vectors in clusters with similarities near the match threshold."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(12, dim))
    vectors = centres[rng.integers(12, size=count)] + rng.normal(0, 0.15, (count, dim))
    return vectors * rng.uniform(0.1, 9, (count, 1))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("size", "threshold"), [(2, 0.9999), (8, 0.98), (64, 0.98), (64, 0.1)]
)
def test_dual_tree_traversal_finds_each_similar_pair_once(size, threshold):
    left = generate_clustered_vectors(1, 600, size)
    right = generate_clustered_vectors(2, 300, size)
    batches = find_similar_pairs(
        CoverTree.build(left), CoverTree.build(right), threshold
    )
    actual = sorted(
        pair
        for left_indices, right_indices, _ in batches
        for pair in zip(left_indices, right_indices)
    )
    assert actual and actual == list(
        zip(*np.nonzero(units(left) @ units(right).T >= threshold))
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    vectors = generate_clustered_vectors(3, 300, 3)
    tree = CoverTree.build(vectors)
    unit_vectors = units(vectors)

    def validate_and_collect_leaves(node: int) -> list[int]:
        if tree.child_counts[node] == 1:
            return [tree.points[node]]
        children = tree.children_of(np.array([node]))
        scale = 2 ** math.floor(math.log2(tree.radii[node]))
        centres = unit_vectors[tree.points[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2) + 9 * np.eye(
            len(centres)
        )
        assert tree.points[children[0]] == tree.points[node]
        assert (
            tree.radii[children].max() - DISTANCE_TOLERANCE
            <= scale
            <= distances.min() + DISTANCE_TOLERANCE
        )
        leaves = [
            leaf for child in children for leaf in validate_and_collect_leaves(child)
        ]
        assert (
            np.linalg.norm(unit_vectors[leaves] - centres[0], axis=1).max()
            <= tree.radii[node] + DISTANCE_TOLERANCE
        )
        return leaves

    assert sorted(validate_and_collect_leaves(0)) == list(range(300))


def test_components_match_brute_force_across_many_slabs(large_spark):
    vectors = generate_clustered_vectors(4, 300, 16)[[*range(300), *[7] * 150]]
    labels = np.arange(450) % 5 // 4
    ids = list(range(450, 0, -1))
    adjacency = (units(vectors) @ units(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_component_ids(ids, lambda a, b: adjacency[a, b])
    df = make_dataframe(
        large_spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    )
    expected = list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids))
    )
    assert_same_rows(embedding_components(df, slab_size=25), expected)


def test_invalid_vectors_are_singletons_and_extreme_magnitudes_match_by_direction(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    parallel_rows = [(50, [1.0, 0.0], 1)] * 2 + [
        (51, [1e300, 0.0], 1),
        (None, [1e-300, 0.0], 1),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)] + parallel_rows
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(singletons))]
    expected += [(50, 3, 50, True)] * 2 + [(51, 3, 50, False), (None, 3, 50, False)]
    df = with_conflicting_columns(make_dataframe(spark, EMBEDDINGS_SCHEMA, rows))
    assert_same_rows(embedding_components(df), expected)


def test_pairs_use_inclusive_threshold_and_first_duplicate_id(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, 0.0], 0),
        (3, [4.0, 3.0], 0),
        (4, [4.0, -3.000001], 0),
    ]
    assert collect_sorted_rows(
        embedding_pairs(make_dataframe(spark, EMBEDDINGS_SCHEMA, rows), 0.8)
    ) == [(1, 3, 0.8)]
