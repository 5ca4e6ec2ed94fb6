"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated into one weighted point. Each label's points are sorted along one
axis and split into slabs of bounded size, each indexed by a cover tree, so a large label is spread
across many tasks. Every pair of slabs close enough to contain a match is compared. Pruning depends
on the data: it is ineffective for uniformly distributed high-dimensional vectors, where the cost
becomes quadratic in the label's size, as with any exact search.

Input rows are (``vec_id``, ``embedding``, ``label``). Only vectors with the same label and
dimension are compared, using double-precision cosine similarity. A row has no matches if its label
is null, or if its vector is null, empty, zero or has a null or non-finite component. Every row is
counted, even if its id is null or duplicated. Other columns are never read, and empty input
produces an empty result.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.llm.arrays import from_bytes, to_bytes
from spotbook.llm.components import merge_roots, with_component_ids
from spotbook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_similar_pairs,
    cosine_to_distance,
)
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.joins import skew_safe_lookup_join, salted_many_to_many_join

SIMILARITY_THRESHOLD = 0.98
SLAB_SIZE = 4096

_VALID_EMBEDDING_SQL = """label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
# First coordinate of the unit vector. The gap between two projections is a lower bound on distance.
_PROJECTION_SQL = (
    "vector[0] / peak / sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x / peak, 2)))"
)


def embedding_components(
    embeddings_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    slab_size: int = SLAB_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows match if their cosine similarity is at least ``threshold``; exact duplicates always match.
    ``n_links`` counts a row's direct matches. ``component_id`` is the smallest id in its connected
    component, including its own, and rows with that id are marked ``kept``. A row with a null id is
    kept if it has no matches. Tasks return counts and a spanning forest, so dense clusters are
    never expanded into pairs.
    """
    hashed_df = _with_digests(embeddings_df)
    points_df = _distinct_points(hashed_df)
    edges_df = _slab_pairs(points_df, threshold, slab_size).mapInArrow(
        functools.partial(_summarise_edges, threshold=threshold),
        "a long, b long, n_links long",
    )
    edges_df = checkpoint(edges_df)
    degrees_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_df = with_component_ids(
        points_df.select("node", "digest", "copies", "first_id"), edges_df
    )
    components_df = components_df.join(degrees_df, "node", "left").selectExpr(
        "digest", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    hashed_df = checkpoint(
        hashed_df.selectExpr(
            "vec_id", "digest", "monotonically_increasing_id() AS place"
        )
    )
    joined_df = skew_safe_lookup_join(
        hashed_df, components_df, "digest", "left", spread_by="place"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return joined_df.withColumn(
        "kept", F.expr("coalesce(vec_id = component_id, n_links = 0)")
    )


def embedding_pairs(
    embeddings_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    *,
    slab_size: int = SLAB_SIZE,
) -> DataFrame:
    """Return each matching pair of distinct vectors once: ``left_id``, ``right_id``, ``cosine``.

    Exact duplicates are represented by their smallest id, and ``left_id`` is the smaller of a pair.
    """
    points_df = _distinct_points(_with_digests(embeddings_df))
    edges_df = _slab_pairs(points_df, threshold, slab_size).mapInArrow(
        functools.partial(_emit_edges, threshold=threshold),
        "a long, b long, cosine double",
    )
    for side in "ab":
        edges_df = edges_df.join(
            points_df.selectExpr(f"node AS {side}", f"first_id AS {side}_id"), side
        )
    return edges_df.selectExpr(
        "if(a_id <= b_id, a_id, b_id) AS left_id",
        "if(a_id <= b_id, b_id, a_id) AS right_id",
        "cosine",
    )


def _with_digests(embeddings_df: DataFrame) -> DataFrame:
    """Add a ``digest`` of the label and vector for deduplication; it is null for invalid rows."""
    df = embeddings_df.selectExpr(
        "vec_id", "label", "cast(embedding AS array<double>) AS vector"
    )
    digest = F.expr("unhex(sha2(to_json(struct(label, vector)), 256))")
    return df.withColumn("digest", F.when(F.expr(_VALID_EMBEDDING_SQL), digest))


def _distinct_points(hashed_df: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct (label, vector), with ``family`` as the blocking key."""
    points_df = hashed_df.filter(_VALID_EMBEDDING_SQL).groupBy("digest")
    points_df = points_df.agg(
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
        F.first("vector").alias("vector"),
        F.expr("to_json(struct(first(label), size(first(vector)))) AS family"),
    )
    points_df = points_df.withColumn(
        "peak", F.expr("greatest(array_max(vector), -array_min(vector))")
    )
    new_columns = {
        "height": F.expr(_PROJECTION_SQL),
        "node": F.monotonically_increasing_id(),
    }
    return checkpoint(points_df.withColumns(new_columns))


def _slab_pairs(points_df: DataFrame, threshold: float, slab_size: int) -> DataFrame:
    """Return the trees (``ours``, ``theirs``) of candidate slab pairs; ``same`` flags self-pairs."""
    sort_keys = ["family", "height", "node"]
    partitioned_df = points_df.select(
        *sort_keys, "copies", "vector"
    ).repartitionByRange(*sort_keys)
    slabs_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        functools.partial(_build_slabs, slab_size=slab_size),
        "family string, slab long, low double, high double, tree binary",
    )
    slabs_df = checkpoint(slabs_df)
    lower_df = slabs_df.selectExpr("family", "slab AS lower", "high")
    upper_df = slabs_df.selectExpr("family", "slab AS upper", "low")
    pairs_df = salted_many_to_many_join(
        lower_df, upper_df, "family", spread_by=("lower", "upper")
    )
    max_distance = float(cosine_to_distance(threshold)) + DISTANCE_TOLERANCE
    pairs_df = pairs_df.filter(
        (F.col("lower") <= F.col("upper")) & (F.expr("low - high") <= max_distance)
    )
    pairs_df = pairs_df.join(
        slabs_df.selectExpr("slab AS lower", "tree AS ours").hint("merge"), "lower"
    )
    pairs_df = pairs_df.join(
        slabs_df.selectExpr("slab AS upper", "tree AS theirs").hint("merge"), "upper"
    )
    return pairs_df.selectExpr("ours", "theirs", "lower = upper AS same")


def _build_slabs(
    batches: Iterator[pa.RecordBatch], slab_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted points into slabs and build their trees; slab ids increase with ``height``."""
    slab_ids = itertools.count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        family_codes = batch["family"].dictionary_encode().indices.to_numpy()
        boundaries = np.flatnonzero(np.diff(family_codes, prepend=-1, append=-1))
        for group_start, group_end in itertools.pairwise(boundaries):
            for start in range(group_start, group_end, slab_size):
                slab = batch[start : min(start + slab_size, group_end)]
                tree = CoverTree.build(
                    slab["vector"].flatten().to_numpy().reshape(len(slab), -1)
                )
                columns = {
                    "family": slab["family"][:1],
                    "slab": [next(slab_ids)],
                    "low": slab["height"][:1],
                    "high": slab["height"][-1:],
                    "tree": [
                        to_bytes(
                            slab["node"].to_numpy(), slab["copies"].to_numpy(), *tree
                        )
                    ],
                }
                yield pa.record_batch(columns)


class _SlabPair:
    """Two slabs in a shared index space, with the right slab's points indexed after the left's."""

    def __init__(self, left: pa.Scalar, right: pa.Scalar, is_self_pair: pa.Scalar):
        slabs = [list(from_bytes(payload.as_py())) for payload in (left, right)]
        self.trees = [CoverTree(*slab[2:]) for slab in slabs]
        self.shift = 0 if is_self_pair.as_py() else len(slabs[0][0])
        self.nodes = np.concatenate([slabs[0][0][: self.shift], slabs[1][0]])
        self.copies = np.concatenate([slabs[0][1][: self.shift], slabs[1][1]])

    def links(
        self, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for left, right, cosines in find_similar_pairs(*self.trees, threshold):
            is_canonical = left < right + self.shift
            yield left[is_canonical], right[is_canonical] + self.shift, cosines[
                is_canonical
            ]


def _iter_slab_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[_SlabPair]:
    for batch in batches:
        yield from map(_SlabPair, batch["ours"], batch["theirs"], batch["same"])


def _emit_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for slab_pair in _iter_slab_pairs(batches):
        for left, right, cosines in slab_pair.links(threshold):
            endpoints = {"a": slab_pair.nodes[left], "b": slab_pair.nodes[right]}
            yield pa.record_batch(endpoints | {"cosine": cosines})


def _summarise_edges(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each matched point ``a``, its local root ``b`` and matching row count per slab pair."""
    for slab_pair in _iter_slab_pairs(batches):
        nodes = slab_pair.nodes
        roots = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for left, right, _ in slab_pair.links(threshold):
            np.add.at(degrees, left, slab_pair.copies[right])
            np.add.at(degrees, right, slab_pair.copies[left])
            merge_roots(roots, left, right)
        summary = pa.record_batch({"a": nodes, "b": nodes[roots], "n_links": degrees})
        yield summary.filter(pa.array(degrees > 0))
