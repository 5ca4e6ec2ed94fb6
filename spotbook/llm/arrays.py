"""NumPy helpers for ragged arrays, stored as variable-length segments of one flat array."""

import io
from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis; empty segments sum to zero."""
    sums = np.zeros((*values.shape[:-1], len(lengths)), values.dtype)
    non_empty = lengths > 0
    sums[..., non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], axis=-1
    )
    return sums


def count_distinct(
    segment_ids: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return distinct (segment id, item) pairs and their counts; items must be below ``2**32``."""
    keys, counts = np.unique(
        segment_ids.astype(np.int64) << 32 | items, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single value for a binary column."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def from_bytes(value: bytes) -> Iterator[np.ndarray]:
    """Deserialize the arrays written by ``to_bytes``."""
    buffer = io.BytesIO(value)
    while buffer.tell() < len(value):
        yield np.load(buffer)
