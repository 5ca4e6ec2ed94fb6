"""Tests for connected components on chains, stars, self-loops, and duplicate or null edges."""

import itertools
import random

from spotbook.llm.components import connected_components
from tests.support import make_dataframe, collect_sorted_rows


def test_merges_shuffled_chain_and_star_components_across_chunks(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [*itertools.pairwise(chain), *((2000, leaf) for leaf in range(1000, 1300))]
    edges += [(7, 7), (-1, 5), (5, -1), (5, -1), (9, None)]
    result = connected_components(
        make_dataframe(spark, "a long, b long", edges), links_per_chunk=60
    )
    expected = dict.fromkeys(chain, 100) | dict.fromkeys(
        [2000, *range(1000, 1300)], 1000
    )
    assert collect_sorted_rows(result.rows) == sorted(
        (expected | {7: 7, -1: -1, 5: -1}).items()
    )


def test_empty_edge_list_returns_no_nodes(spark):
    assert connected_components(
        make_dataframe(spark, "a long, b long", [])
    ).rows.isEmpty()
