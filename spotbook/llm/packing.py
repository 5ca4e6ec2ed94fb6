"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each task tokenizes, splits and packs its own documents in a single pass with a bounded number of
open sequences, so no shuffle is needed and memory use does not grow with the input.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from spotbook.llm.texts import text_slices, sanitize_text
from spotbook.llm.tokenizing import broadcast_encoder
from spotbook.operators.sizes import estimate_size_from_files

SEQUENCE_TOKENS = 2048
OPEN_BINS = 2048

_RUN_BYTES = 8 << 20
_SEQUENCES_PER_TASK = 1 << 32
_PIECE_SCHEMA = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long"
)


class BestFitPacker:
    """Online best-fit bin packing with at most ``limit`` open bins.

    A bitmask tracks free space: bit ``f`` is set when an open bin has exactly ``f`` free slots. The
    lowest set bit at or above an item's length gives its best fit, and the lowest set bit overall
    gives the fullest bin.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.started = self.open = 0
        self._free_sizes = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and offset.

        The fullest bin is closed if opening a new one would exceed the limit.
        """
        if candidate_mask := self._free_sizes >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            if self.open == self.limit and length < self.capacity:
                self._take(_lowest_set_bit(self._free_sizes))
            free_space, bin_id = self.capacity, self.started
            self.started += 1
        if free_space > length:
            self._bins_by_free[free_space - length].append(bin_id)
            self._free_sizes |= 1 << (free_space - length)
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    *,
    end_id: int = 0,
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row, append ``end_id`` and pack it into sequences.

    Only documents longer than a sequence are split, into full-length pieces and a remainder. The
    result has one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``
    (contiguous from 0). Input is processed in chunks of a few megabytes, each packed longest piece
    first so that short pieces fill the gaps.

    A null or empty text becomes the single token ``end_id``. Every row is packed, even if its ID is
    null or duplicated. Partitions are sorted by a hash to break ties and make task retries
    deterministic. Other columns are not read, and empty input produces an empty result.
    """
    if sequence_tokens < 1 or open_bins < 1:
        raise ValueError("sequence_tokens and open_bins must be positive")
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        packer = BestFitPacker(sequence_tokens, open_bins)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in batches:
            for chunk in text_slices(batch["text"], _RUN_BYTES):
                token_ids = encoder.encode(batch["text"][chunk])
                pieces = _split_documents(
                    batch["doc_id"][chunk], token_ids, end_id, sequence_tokens
                )
                bin_ids, offsets = _pack_longest_first(packer, pieces["length"])
                assignments = {
                    "sequence_id": base_sequence_id + bin_ids,
                    "offset": offsets,
                }
                yield pa.record_batch(pieces | assignments)

    # Coalesce small partitions, since every task ends with partially filled sequences.
    num_partitions = min(
        max(math.ceil(estimate_size_from_files(documents).size / _RUN_BYTES), 1),
        2**31 - 1,
    )
    df = documents.select("doc_id", sanitize_text("text").alias("text")).coalesce(
        num_partitions
    )
    df = df.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return df.mapInArrow(pack_partition, f"doc_id {df.dtypes[0][1]}, {_PIECE_SCHEMA}")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list each piece's start in ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.expr("pieces.offset AS offsets")
    )


def _lowest_set_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def _split_documents(
    doc_ids: pa.Array, token_ids: pa.LargeListArray, end_id: int, capacity: int
) -> dict:
    """Append ``end_id``, split into pieces and return the columns ``doc_id`` through ``ids``."""
    doc_lengths = token_ids.value_lengths().to_numpy()
    tokens = np.insert(
        token_ids.flatten().to_numpy(), np.cumsum(doc_lengths), end_id
    ).astype("<u4", copy=False)
    piece_counts = doc_lengths // capacity + 1
    doc_idx = lengths_to_segment_ids(piece_counts)
    piece_idx = ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_idx] + 1 - piece_idx * capacity, capacity
    )
    byte_offsets = pa.array(
        tokens.itemsize * lengths_to_offsets(piece_lengths), pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(tokens)]
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": piece_idx * capacity,
        "length": piece_lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
    }


def _pack_longest_first(packer: BestFitPacker, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable")
    assignments = np.empty((2, len(lengths)), np.int64)
    assignments.T[order] = [packer.place(length) for length in lengths[order].tolist()]
    return assignments
