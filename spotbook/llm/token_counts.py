"""Count tokens per document in unindexed flat token files by scanning for separators.

A flat token file contains only fixed-width ids, with an end-of-document id after each document.
Files are split into blocks that tasks scan independently. A prefix scan then gives each block the
preceding document count and last end offset, which resolves documents that span block boundaries.
"""

import math
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotbook.operators.checkpoints import checkpoint

BLOCK_TOKENS = 4 << 20

_BLOCKS_PER_TASK = 8
_BLOCKS_PER_SCAN_GROUP = 256


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of files at or under a path or glob, without opening them.

    As usual in Spark, files whose names start with a dot or an underscore are skipped.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(path).select("path", "length")


def count_tokens(
    files: DataFrame,
    separator_id: int,
    *,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in ``files`` (``path``, ``length`` in bytes).

    The output columns are ``path``, ``document`` (zero-based per file), ``start`` (token offset in
    the file), ``n_tokens`` (excluding the separator) and ``terminated``. ``id_type`` is the NumPy
    dtype of a token id. Tasks read byte ranges through Arrow, so files can be of any size and can
    be stored on a shared mount, HDFS, S3, GCS or Azure.

    Two consecutive separators produce a document of 0 tokens. Ids after a file's last separator
    form a document that is not ``terminated``, and the bytes of an incomplete last id are ignored.
    Files are deduplicated by path. Empty files, null paths or lengths, and an empty input produce
    no rows. Other columns are never read.
    """
    kind = np.dtype(id_type)
    if not np.iinfo(kind).min <= separator_id <= np.iinfo(kind).max:
        raise ValueError(f"{separator_id} is no id of type {id_type}")

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                start = block["block"] * block_tokens
                count = min(block_tokens, block["file_tokens"] - start)
                ids = _read_ids(block["path"], kind, start, count)
                ends = start + np.flatnonzero(ids == separator_id)
                if start + count == block["file_tokens"] and ids[-1] != separator_id:
                    ends = np.append(ends, start + count)
                yield batch.slice(row_index, 1).append_column("ends", pa.array([ends]))

    blocks = _split_into_blocks(files, kind.itemsize, block_tokens)
    block_ends = blocks.mapInArrow(
        find_document_ends,
        "path string, file_tokens long, block long, ends array<long>",
    )
    spans = F.expr("""transform(ends, (stop, place) -> named_struct(
        'document', documents_before + place,
        'start', if(place = 0, last_end, ends[place - 1]) + 1,
        'stop', stop))""")
    documents = _prefix_scan(checkpoint(block_ends)).select(
        "path", "file_tokens", F.inline(spans)
    )
    return documents.selectExpr(
        "path",
        "document",
        "start",
        "stop - start AS n_tokens",
        "stop < file_tokens AS terminated",
    )


def _split_into_blocks(
    files: DataFrame, bytes_per_id: int, block_tokens: int
) -> DataFrame:
    """Split files into blocks, repartitioned to a few per task regardless of file size skew."""
    sizes = files.groupBy("path").agg(
        F.expr(f"max(length) div {bytes_per_id} AS file_tokens")
    )
    sizes = sizes.filter("path IS NOT NULL AND file_tokens > 0")
    last_block = F.expr(f"(file_tokens - 1) div {block_tokens}")
    num_partitions = math.ceil(
        (sizes.agg(F.sum(last_block + 1)).first()[0] or 1) / _BLOCKS_PER_TASK
    )
    blocks = sizes.withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    return blocks.repartition(num_partitions, "path", "block")


def _read_ids(path: str, kind: np.dtype, start: int, count: int) -> np.ndarray:
    fs, fs_path = FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
    with fs.open_input_file(fs_path) as file:
        data = file.read_at(count * kind.itemsize, start * kind.itemsize)
    return np.frombuffer(data, kind, count)


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Add the count of documents ending before each block and the last end offset (-1 if none).

    The scan runs within groups of blocks and then over the group totals, so that a very large
    file is not processed by a single task.
    """
    blocks = blocks.filter("size(ends) > 0")
    blocks = blocks.withColumn("stretch", F.expr(f"block div {_BLOCKS_PER_SCAN_GROUP}"))
    doc_count = F.sum(F.size("ends"))
    last_end = F.max(F.element_at("ends", -1))
    group_totals = blocks.groupBy("path", "stretch").agg(
        doc_count.alias("ended"), last_end.alias("last")
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = preceding_rows.partitionBy("path").orderBy("stretch")
    group_window = preceding_rows.partitionBy("path", "stretch").orderBy("block")
    group_offsets = group_totals.select(
        "path",
        "stretch",
        F.coalesce(F.sum("ended").over(file_window), F.lit(0)).alias("ended"),
        F.coalesce(F.max("last").over(file_window), F.lit(-1)).alias("last"),
    )
    return blocks.join(group_offsets, ["path", "stretch"]).select(
        "*",
        (F.col("ended") + F.coalesce(doc_count.over(group_window), F.lit(0))).alias(
            "documents_before"
        ),
        F.coalesce(last_end.over(group_window), "last").alias("last_end"),
    )
