"""Near-duplicate detection using SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance
``max_distance`` match under at least one of a few fixed bitmasks (Manku, Jain and Das Sarma, 2007),
so each masked value, called a *cell*, gets its own tree. Cells are grouped into shards of bounded
size, and skewed cells are split across several shards. A shard's trees are built once and probed by
every shard that shares its cells. The trees are broadcast if their measured size is within the
session's broadcast threshold. Otherwise a shuffle join is used, so no machine has to hold them all.

Texts are not truncated. Null and blank texts have fingerprint zero and are matched like any other.
Rows are distinguished by their text, so IDs may be null or duplicated. Other columns are not read,
regardless of their names, and empty input produces an empty result.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName
from spotbook.llm.arrays import from_bytes, to_bytes
from spotbook.llm.bk_tree import BKForest
from spotbook.llm.components import merge_roots, with_component_ids
from spotbook.llm.texts import map_texts, sanitize_text
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join, get_shuffle_partitions
from spotbook.operators.sizes import Sized, checkpoint_and_measure

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 50_000

_BITS = 64
_SEED = 42
_RANDOM_COLLISIONS_PER_CELL = 64
_MAX_MASKS = 64


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, words are split on ASCII whitespace, and a shingle is ``shingle_words`` words joined
    by spaces. Repeated shingles count each time. A text with fewer words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(fingerprint_batch, "long", text)


def simhash_components(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum ID in the row's connected component, including its own. It is
    null only if every ID in the component is null.
    """
    df = checkpoint(
        documents.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    components = _group_fingerprints(df, F.col("doc_id"), max_distance, shard_size)
    df = df.withColumn("place", F.monotonically_increasing_id())
    joined_df = skew_safe_lookup_join(
        df, components.select("node", "component_id"), "node", spread_by="place"
    )
    return joined_df.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep only the row with the minimum ID in each connected component, preserving all columns.

    Null IDs sort last, and ties are broken by a digest of the text. Rows with the same ID and text
    are deduplicated to a single row.
    """
    digest = F.unhex(F.sha2(sanitize_text("text"), 256))
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", digest.alias("digest")
    )
    simhash = fingerprint("text", shingle_words)
    fingerprints = documents.select(row_key.alias("identity"), simhash.alias("node"))
    components = _group_fingerprints(
        fingerprints, F.col("identity"), max_distance, shard_size
    )
    canonical_keys = components.filter("first_id = component_id").selectExpr(
        "first_id AS identity"
    )
    keyed_df = documents.select(row_key.alias("identity"), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["identity"])
        .join(canonical_keys, "identity", "semi")
        .select("row.*")
    )


def cell_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bitmasks (as longs) such that fingerprints within the distance match on at least one.

    The bits are split into blocks, and each mask excludes ``max_distance`` blocks. Larger corpora
    use more blocks and therefore wider masks, which keeps cells small without changing the matches.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be between 0 and {_BITS - 1}")
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > _RANDOM_COLLISIONS_PER_CELL * 2 ** (_BITS * (1 - max_distance / num_blocks))
        and math.comb(num_blocks + 1, max_distance) <= _MAX_MASKS
    ):
        num_blocks += 1
    masks = [
        sum(1 << bit for bit in range(_BITS) if bit % num_blocks not in excluded_blocks)
        for excluded_blocks in itertools.combinations(range(num_blocks), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _group_fingerprints(
    df: DataFrame, row_key: Column, max_distance: int, shard_size: int
) -> DataFrame:
    """Return the minimum row key for each fingerprint (``node``) and for its whole component."""
    distinct_df = df.groupBy("node").agg(F.min(row_key).alias("first_id"))
    nodes, metrics = checkpoint_with_metrics(distinct_df, count="count(*)")
    shards = _build_shards(nodes, metrics["count"], max_distance, shard_size)
    trees = shards.rows.select("zone", "shard", "forest")
    target_shards_sql = "explode(sequence(shard, shards - 1)) AS shard"
    probes = shards.rows.selectExpr("zone", target_shards_sql, "forest AS probes")
    trees = F.broadcast(trees) if shards.fits_broadcast else trees
    shard_pairs = probes.join(trees, ["zone", "shard"])
    edges = shard_pairs.mapInArrow(
        functools.partial(_search_shard_pairs, radius=max_distance), "a long, b long"
    )
    return with_component_ids(nodes, edges)


def _build_shards(
    nodes: DataFrame, num_nodes: int, max_distance: int, shard_size: int
) -> Sized:
    """Build one BK-forest row per shard.

    Cells are hash-partitioned into zones. Each zone is one shard unless it exceeds ``shard_size``.
    """
    masks = cell_masks(max_distance, num_nodes)
    num_zones = max(
        get_shuffle_partitions(nodes),
        math.ceil(2 * num_nodes * len(masks) / shard_size),
    )
    cells = [F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks]
    entries = nodes.select("node", F.explode(F.array(*cells)).alias("cell"))
    entries = entries.withColumn("zone", F.pmod("cell", F.lit(num_zones)))
    shard_counts = entries.groupBy("zone").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    entries = skew_safe_lookup_join(
        entries, shard_counts.filter("shards > 1"), "zone", "left", spread_by="node"
    )
    entries = entries.fillna({"shards": 1}).selectExpr(
        "*", "pmod(xxhash64(node), shards) AS shard"
    )

    def build_forest(shard: pa.Table) -> pa.Table:
        forest = BKForest.build(shard["cell"].to_numpy(), shard["node"].to_numpy())
        shard_metadata = shard.select(["zone", "shard", "shards"])[:1]
        return shard_metadata.append_column("forest", pa.array([to_bytes(*forest)]))

    schema = "zone long, shard long, shards long, forest binary"
    return checkpoint_and_measure(
        entries.groupBy("zone", "shard").applyInArrow(build_forest, schema)
    )


def _search_shard_pairs(
    meetings: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard pair, yielding spanning forest edges instead of all matching pairs."""
    for batch in meetings:
        for pair in zip(batch["forest"], batch["probes"]):
            forest, probes = (BKForest(*from_bytes(value.as_py())) for value in pair)
            nodes = np.concatenate([probes.fingerprints, forest.fingerprints])
            nodes, node_idx = np.unique(nodes, return_inverse=True)
            roots = np.arange(len(nodes))
            for probe_idx, match_idx in forest.search(
                probes.cells, probes.fingerprints, radius
            ):
                merge_roots(
                    roots, node_idx[probe_idx], node_idx[len(probes.cells) + match_idx]
                )
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]}
            )
