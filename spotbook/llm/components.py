"""Connected components of arbitrarily large graphs, using iterative per-task edge contraction."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.sizes import FIELD_BYTES, Sized

EDGES_PER_CHUNK = 1_000_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` and ``right[i]`` in place; ``roots`` maps nodes to their set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(
    links: DataFrame, links_per_chunk: int = EDGES_PER_CHUNK
) -> Sized:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with long columns ``a`` and ``b``. Each iteration contracts every
    chunk of edges independently. A node that appears in several chunks connects their roots, and
    only those edges carry over to the next iteration. Edges are partitioned by one endpoint, chosen
    by a hash reseeded each iteration, so even a long chain shrinks by a constant fraction each
    time. A node's edges can span tasks, so high-degree nodes do not become hot keys.

    Edges with a null endpoint are ignored; duplicate edges and self-loops have no effect.
    """
    links = links.select("a", "b").dropna()
    levels = []
    for iteration in itertools.count():
        shuffle_key = F.least(
            F.xxhash64("a", F.lit(iteration)), F.xxhash64("b", F.lit(iteration))
        )
        rebalanced_df = (
            links.withColumn("end", shuffle_key).hint("rebalance", "end").drop("end")
        )
        contracted_df = rebalanced_df.mapInArrow(
            lambda batches: map(_contract_edges, _rebatch(batches, links_per_chunk)),
            "node long, root long",
        )
        roots_df, metrics = checkpoint_with_metrics(
            contracted_df.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            ),
            nodes="count(*)",
            ties="count_if(size(roots) > 1)",
        )
        parents_df = roots_df.selectExpr("node", "roots[0] AS root")
        levels.append(Sized(parents_df, 2 * FIELD_BYTES * metrics["nodes"]))
        if not metrics["ties"]:
            break
        links = roots_df.selectExpr(
            "roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b"
        )

    roots = levels.pop()
    for level in reversed(levels):
        root_lookup = roots.derive(roots.rows.toDF("root", "final"))
        joined_df = skew_safe_lookup_join(
            level.rows, root_lookup, "root", "left", spread_by="node"
        )
        roots = level.derive(
            joined_df.selectExpr("node", "coalesce(final, root) AS root")
        )
    return roots


def with_component_ids(nodes_df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``first_id``. Expects one row per ``node``."""
    roots = connected_components(links)
    linked_df = checkpoint(roots.rows.join(nodes_df.select("node", "first_id"), "node"))
    min_ids_df = linked_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components_df = skew_safe_lookup_join(
        linked_df, roots.derive(min_ids_df), "root", spread_by="node"
    )
    joined_df = nodes_df.join(
        components_df.select("node", "component_id"), "node", "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of at most ``max_rows`` rows."""
    buffer = []
    for batch in batches:
        if buffer and sum(map(len, buffer)) + len(batch) > max_rows:
            yield pa.concat_batches(buffer)
            buffer = []
        while len(batch) > max_rows:
            yield batch[:max_rows]
            batch = batch[max_rows:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _contract_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    merge_roots(roots, *endpoints.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
