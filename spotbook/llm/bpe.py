"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in a corpus only once.

1. Texts are split into pre-tokens ("words") and their positions. Words are deduplicated within each
   block of documents, so even the most frequent word is shuffled only once per block.
2. Words are hash-partitioned into buckets. All occurrences of a word land in the same bucket, where
   it is encoded once for the whole corpus.
3. The token ids are joined back to the blocks, and each document is reassembled by position.

The words for each (block, bucket) pair are shuffled as a single compressed row, since one row per
word would be several times larger than the corpus. Decoding looks up ids in a table of token bytes.
"""

import array
import base64
import functools
import heapq
import itertools
import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.llm.arrays import from_bytes, lengths_to_offsets, slice_by_size, to_bytes
from spotbook.llm.texts import text_slices, sanitize_text
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.joins import get_shuffle_partitions
from spotbook.operators.sizes import estimate_size_from_files

# Standard byte-level pre-tokenizer: contractions, letters, digits, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 256 << 20

# Distinct words grow sublinearly with corpus size; this many buckets fit about 30 billion of them.
_MAX_BUCKETS = 1 << 14
# Blocks are both checkpointed and shuffled, so a higher compression level is worth the CPU cost.
_COMPRESSION_LEVEL = 9
_BLOCKS_PER_TASK = 1 << 32
_WORDS_PER_BATCH = 1 << 17
_LONG_CODE = 255

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no rank")
    return ranks


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token ids, merging the lowest-ranked adjacent pair first (leftmost on ties).

    A heap of candidate merges keeps this O(n log n), even for a million-byte word.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int, end: int) -> None:
        if (rank := ranks.get(word[start:end])) is not None:
            heapq.heappush(merge_heap, (rank, start, middle, end))

    for start in range(size - 1):
        push_candidate(start, start + 1, start + 2)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            if start:
                push_candidate(prev_starts[start], start, end)
            if end < size:
                push_candidate(start, end, token_ends[end])
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]


def bucket_count(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return the number of hash buckets to partition the documents' words into."""
    size = estimate_size_from_files(documents).size if documents.inputFiles() else 0
    return max(
        get_shuffle_partitions(documents),
        min(math.ceil(size / bucket_bytes), _MAX_BUCKETS),
    )


def encode(
    documents: DataFrame,
    ranks: Ranks,
    *,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Encode (``doc_id``, ``text``) rows as (``doc_id``, ``ids``), without special tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. A task
    holds the distinct words of one bucket at a time. There is one bucket per ``bucket_bytes`` of
    uncompressed input files, and at least one per shuffle partition.

    Null or empty text produces no ids. A text longer than ``block_bytes`` gets its own block. Every
    input row produces one output row, even if its id is null or duplicated. Other columns are never
    read, and empty input produces an empty result.
    """
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    id_type = texts_df.dtypes[0][1]
    num_buckets = bucket_count(documents, bucket_bytes)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = itertools.count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
        for batch in batches:
            for chunk in text_slices(batch["text"], block_bytes):
                yield _explode_block(
                    next(block_ids), batch[chunk], pattern, num_buckets
                )

    # Checkpoint the blocks so that both sides of the join see the same block assignment.
    schema = f"""block long, doc_ids array<{id_type}>, positions binary,
                 words array<struct<bucket int, words binary>>"""
    blocks_df = checkpoint(texts_df.mapInArrow(build_blocks, schema))
    words_df = blocks_df.select("block", F.inline("words"))
    words_df = words_df.repartition(num_buckets, "bucket").sortWithinPartitions(
        "bucket"
    )
    encoded_df = words_df.mapInArrow(
        functools.partial(_encode_buckets, ranks=ranks),
        "block long, bucket int, ids binary",
    )
    ids_by_bucket = F.sort_array(F.collect_list(F.struct("bucket", "ids")))["ids"]
    tokens_df = encoded_df.groupBy("block").agg(ids_by_bucket.alias("ids"))
    joined_df = blocks_df.drop("words").join(tokens_df.hint("merge"), "block", "left")
    reassemble = functools.partial(_reassemble_documents, kind=_token_id_dtype(ranks))
    return joined_df.mapInArrow(reassemble, f"doc_id {id_type}, ids array<int>")


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` to bytes in a ``decoded`` column, replacing any existing column of that name.

    The token table is only as large as the vocabulary, so it is sent to every task for a map-side
    lookup that preserves token order without a shuffle. The result is null if ``ids`` is null or
    contains a null or unknown id. It is binary because a truncated sequence may not be valid UTF-8.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    token_table = pa.array(
        [id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_chunk(ids: pa.ListArray) -> pa.Array:
        keys = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_table.take(
            np.where((keys < 0) | (keys > unknown_id), unknown_id, keys)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _WORDS_PER_BATCH
        )
        return pa.concat_arrays([decode_chunk(ids[chunk]) for chunk in chunks])

    return encoded_df.withColumn("decoded", decode_ids("ids"))


def _explode_block(
    number: int, rows: pa.RecordBatch, pattern: str, num_buckets: int
) -> pa.RecordBatch:
    """Build a block's row, with its distinct words by bucket and the word index at each position."""
    words, word_indices, word_counts = _split_words(rows["text"], pattern)
    frequencies = np.zeros(len(words), np.int32)
    np.add.at(frequencies, word_indices, np.int32(1))
    frequency_order = np.argsort(-frequencies, kind="stable")
    codes = _encode_word_indices(np.argsort(frequency_order), frequencies, word_indices)
    words_by_bucket = defaultdict(list)
    bucket_ids = []
    for word in map(words.__getitem__, frequency_order.tolist()):
        bucket_ids.append(bucket := zlib.crc32(word) % num_buckets)
        words_by_bucket[bucket].append(word)

    bucket_ids = np.array(bucket_ids, np.min_scalar_type(num_buckets))
    payloads = [
        (bucket, _pack_byte_strings(words)) for bucket, words in words_by_bucket.items()
    ]
    payload_type = pa.struct([("bucket", pa.int32()), ("words", pa.binary())])
    columns = {
        "block": [number],
        "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
        "positions": [_compress(word_counts, bucket_ids, *codes)],
        "words": pa.array([payloads], pa.list_(payload_type)),
    }
    return pa.record_batch(columns)


def _split_words(
    texts: pa.Array, pattern: str
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return distinct words in first-seen order, each occurrence's index and per-text counts."""
    split = regex.compile(pattern).findall
    word_to_index = defaultdict(itertools.count().__next__)
    word_indices, offsets = array.array("i"), [0]
    for text in texts:
        word_indices.extend(map(word_to_index.__getitem__, split(text.as_py())))
        offsets.append(len(word_indices))
    return (
        [word.encode() for word in word_to_index],
        np.asarray(word_indices),
        np.diff(offsets),
    )


def _encode_word_indices(
    frequency_ranks: np.ndarray, frequencies: np.ndarray, word_indices: np.ndarray
) -> list[np.ndarray]:
    """Encode the frequency rank of the word at each position, in about 10 bits after compression.

    Words that occur once are encoded as zero, since they are ranked last, in order of appearance.
    Frequent words take one byte. The rest overflow into a second, byte-transposed array.
    """
    codes = np.where(frequencies > 1, frequency_ranks + 1, 0).astype("<u4")[
        word_indices
    ]
    long_codes = codes[codes >= _LONG_CODE].view(np.uint8).reshape(-1, 4)
    return [codes.clip(max=_LONG_CODE, out=codes).astype(np.uint8), long_codes.T.copy()]


def _decode_word_indices(short_codes: np.ndarray, long_codes: np.ndarray) -> np.ndarray:
    """Invert ``_encode_word_indices``, returning the word's frequency rank at each position."""
    codes = short_codes.astype(np.int32)
    is_singleton = short_codes == 0
    codes[short_codes == _LONG_CODE] = long_codes.T.ravel().view("<u4")
    codes[is_singleton] = (
        codes.max(initial=0) + 1 + np.arange(np.count_nonzero(is_singleton))
    )
    codes -= 1
    return codes


def _encode_buckets(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    """Encode packed words as token ids, caching per bucket. Expects input sorted by bucket."""
    current_bucket, cache, id_dtype = None, {}, _token_id_dtype(ranks)
    for batch in batches:
        encoded = []
        for bucket, payload in zip(batch["bucket"].to_pylist(), batch["words"]):
            if bucket != current_bucket:
                current_bucket, cache = bucket, {}
            lengths, content = _decompress(payload.as_py())
            content, offsets = content.tobytes(), lengths_to_offsets(lengths).tolist()
            words = [content[start:end] for start, end in itertools.pairwise(offsets)]
            for word in itertools.filterfalse(cache.__contains__, words):
                cache[word] = np.array(merge_word(word, ranks), id_dtype).tobytes()
            encoded.append(_pack_byte_strings([cache[word] for word in words]))
        yield batch.select(["block", "bucket"]).append_column(
            "ids", pa.array(encoded, pa.binary())
        )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch], kind: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, positions, payloads in zip(
            batch["doc_ids"], batch["positions"], batch["ids"]
        ):
            word_counts, bucket_ids, *codes = _decompress(positions.as_py())
            word_ranks = _decode_word_indices(*codes)
            doc_offsets = lengths_to_offsets(word_counts)
            payload_indices = np.argsort(np.argsort(bucket_ids, kind="stable"))
            ids_by_word = _unpack_ids(
                payloads.as_py() or [_pack_byte_strings([])], kind
            ).take(payload_indices)
            for chunk in slice_by_size(word_counts, _WORDS_PER_BATCH):
                ids = ids_by_word.take(
                    word_ranks[doc_offsets[chunk.start] : doc_offsets[chunk.stop]]
                )
                offsets = ids.offsets.take(lengths_to_offsets(word_counts[chunk]))
                ids = pa.ListArray.from_arrays(offsets, ids.values)
                yield pa.record_batch({"doc_id": doc_ids.values[chunk], "ids": ids})


def _token_id_dtype(ranks: Ranks) -> np.dtype:
    return np.min_scalar_type(max(ranks.values())).newbyteorder("<")


def _unpack_ids(payloads: list[bytes], kind: np.dtype) -> pa.ListArray:
    lengths, content = map(np.concatenate, zip(*map(_decompress, payloads)))
    ids = content.view(kind).astype(np.int32)
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths // kind.itemsize), ids)


def _pack_byte_strings(values: list[bytes]) -> bytes:
    lengths = list(map(len, values))
    lengths = np.array(lengths, np.min_scalar_type(max(lengths, default=0)))
    return _compress(lengths, np.frombuffer(b"".join(values), np.uint8))


def _compress(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(to_bytes(*arrays), _COMPRESSION_LEVEL)


def _decompress(value: bytes) -> list[np.ndarray]:
    return list(from_bytes(zstandard.decompress(value)))
