"""Tokenize text inside Spark tasks using a ``tokenizers`` vocabulary file."""

import operator
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spotbook.llm.arrays import lengths_to_offsets
from spotbook.llm.texts import WordIndex, text_slices

_IDS = pa.large_list(pa.uint32())
_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 11


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes texts without truncating them or adding special tokens.

    A tokenizer that drops whitespace gives a word the same ids regardless of its position. In that
    case the encoder keeps a bounded word cache and tokenizes only cache misses, which is several
    times faster. With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        probe = " One,  two\t3\n\nfour\r\v\f five "
        per_word_ids = [
            token_id for word in probe.split() for token_id in self._ids_of(word)
        ]
        self._drops_white_space = per_word_ids == self._ids_of(probe)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must be non-null."""
        if not self._drops_white_space:
            return pa.array((self._ids_of(text.as_py()) for text in texts), _IDS)
        return pa.concat_arrays(
            [self._encode_by_word(texts[chunk]) for chunk in text_slices(texts)]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], _IDS)

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        words = WordIndex.of(texts.cast(pa.string()))
        word_indices = pc.index_in(self._known, words.distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(words.distinct.take(cache_misses))

        ids = self._known_ids.take(cache_indices[words.occurrences])
        offsets = ids.offsets.to_numpy()[lengths_to_offsets(words.counts)]
        return pa.LargeListArray.from_arrays(offsets, ids.values)

    def _learn(self, words: pa.Array) -> None:
        new_ids = [
            self._ask(words[chunk]) for chunk in text_slices(words, _BYTES_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, words])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])

    def _ask(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words as one string, which is far cheaper, then split the ids by start offset."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(
            map(operator.itemgetter(0), encoding.offsets), np.int64
        )
        offsets = np.searchsorted(
            token_starts, lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        )
        return pa.LargeListArray.from_arrays(
            offsets, pa.array(encoding.ids, pa.uint32())
        )


def broadcast_encoder(
    spark: SparkSession, path: str | Path, specials_as_text: bool = False
) -> Callable[[], TextEncoder]:
    """Broadcast a vocabulary file and return a function that gets the current worker's encoder.

    The encoder lives as long as the broadcast, so later tasks reuse its word cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                broadcast.value["definition"], specials_as_text
            )
        return broadcast.value["encoder"]

    return get_encoder
