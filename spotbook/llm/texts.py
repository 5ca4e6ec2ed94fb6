"""Helpers for passing untruncated texts to NumPy in size-bounded slices, as bytes or bags of words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName
from spotbook.llm.arrays import slice_by_size, segment_sum

SLICE_BYTES = 2 << 20


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of up to ``max_bytes`` bytes; a longer text gets its own slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    func: Callable[..., pa.Array], kind: str, text: ColumnOrName, *extra_cols: Column
) -> Column:
    """Apply ``func`` to the sanitized text and extra columns, one slice at a time.

    The function runs in an Arrow UDF whose SQL return type is ``kind``.
    """

    @F.arrow_udf(kind)
    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in slices]
        )

    return apply_in_slices(sanitize_text(text), *extra_cols)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the byte length of each text. Texts must be non-null."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


@dataclass(frozen=True)
class WordIndex:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    ``occurrences`` lists all words in reading order as indices into ``distinct``, and ``counts``
    holds the number of words in each text.
    """

    distinct: pa.Array
    occurrences: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build the index by splitting on ASCII whitespace. Texts must be non-null."""
        parts = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(parts.flatten()).to_numpy() > 0
        words = parts.flatten().filter(pa.array(non_empty)).dictionary_encode()
        counts = segment_sum(
            non_empty.astype(np.int64), parts.value_lengths().to_numpy()
        )
        return cls(words.dictionary, words.indices.to_numpy(), counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over each text's words. The last axis indexes the distinct words."""
        return segment_sum(word_values.take(self.occurrences, axis=-1), self.counts)
