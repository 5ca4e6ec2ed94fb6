"""Test SimHash grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from spotbook.llm.bk_tree import BKForest
from spotbook.llm.queries import simhash_groups
from spotbook.llm.simhash import cell_masks, drop_near_duplicates, simhash_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    documents,
    reference_simhash,
    generate_text,
    reference_component_ids,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_simhash_groups(rows: list[tuple], max_distance: int = 3) -> list[tuple]:
    doc_ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = reference_component_ids(
        doc_ids,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )
    return list(zip(doc_ids, fingerprints, groups))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_forest_search_matches_brute_force_within_each_cell(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(-2048, 2048, (2, 600))
    cells = rng.integers(0, [[3], [5]], (2, 600))
    forest = BKForest.build(cells[0], fingerprints[0])
    matches = [
        pair
        for batch in forest.search(cells[1], fingerprints[1], radius)
        for pair in zip(*batch)
    ]
    hamming_distances = np.bitwise_count(
        (fingerprints[1][:, None] ^ forest.fingerprints).view(np.uint64)
    )
    is_match = (hamming_distances <= radius) & (cells[1][:, None] == forest.cells)
    assert matches and sorted(matches) == list(zip(*np.nonzero(is_match)))

    parents, edge_distances = np.divmod(forest.edges, 65)
    differing_bits = forest.fingerprints[parents] ^ forest.fingerprints[forest.children]
    assert (np.bitwise_count(differing_bits.view(np.uint64)) == edge_distances).all()
    assert len(set(forest.edges)) == len(forest.edges) == 600 - 3


@pytest.mark.parametrize(
    ("fingerprints", "count"), [(10, 4), (10**8, 10), (10**11, 20)]
)
def test_any_three_bit_difference_is_disjoint_from_at_least_one_mask(
    fingerprints, count
):
    masks = cell_masks(3, fingerprints)
    assert len(masks) == count
    for bits in itertools.combinations([1 << bit for bit in range(64)], 3):
        assert not all(map(sum(bits).__and__, masks))


def test_sample_groups_match_brute_force(spark, sample):
    groups = reference_simhash_groups(
        list(read_column_by_doc_id(sample, "documents", "text").items())
    )
    assert any(doc_id != group for doc_id, _, group in groups)
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert_same_rows(simhash_groups(spark, sample), expected)


def test_components_match_brute_force_with_skewed_shards_and_edge_cases(large_spark):
    words = generate_text(1, 200).split()
    rng = random.Random(0)
    edited_rows = []
    for i in range(150):
        words[rng.randrange(len(words))] = f"edit{i}"
        edited_rows.append((1000 - i, " ".join(words)))
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        *((2000 + copy_index, generate_text(2, 30)) for copy_index in range(100)),
    ]
    expected = reference_simhash_groups(rows)
    assert (
        len({group for *_, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 50
    )
    expected_signed = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, group)
        for doc_id, fingerprint, group in expected
    ]
    assert_same_rows(
        simhash_components(documents(large_spark, rows), shard_size=4), expected_signed
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(3, 2000)
    other_text = generate_text(4, 50)
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (5, other_text),
        (None, "alone"),
    ]
    source_df = documents(spark, [*rows, (7, None), (8, " ")])
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    expected = [(None, "alone"), (5, text), (5, other_text), (7, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_shingle_length_and_max_distance_are_configurable(spark):
    source_df = documents(spark, [(1, "a b c"), (2, "C B A"), (3, "a b d")])
    components_df = simhash_components(source_df, shingle_words=1, max_distance=0)
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
