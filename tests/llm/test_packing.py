"""Test sequence packing against the reference tokenizer and a naive best-fit implementation."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spotbook.llm import tokenizing
from spotbook.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from spotbook.llm.queries import WORD_VOCABULARY, packed_pieces
from spotbook.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    read_column_by_doc_id,
    documents,
)
from tests.support import (
    assert_same_rows,
    group_by_first_column,
    get_physical_plan,
    collect_sorted_rows,
)


def reference_packed_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(WORD_VOCABULARY)))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def get_validated_sequence_lengths(pieces: pa.Table) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = []
    for spans in group_by_first_column(
        pieces.select(["sequence_id", "offset", "length"])
    ).values():
        ends = [offset + length for offset, length in spans]
        assert [offset for offset, _ in spans] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    return lengths


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_bitset_packer_matches_linear_search_of_open_bins(limit):
    packer, free_spaces, used_by_bin = BestFitPacker(50, limit), [], {}
    for length in random.Random(limit).choices(range(1, 51), k=2000):
        best_fit = min((space for space in free_spaces if space >= length), default=50)
        if best_fit < 50:
            free_spaces.remove(best_fit)
        elif len(free_spaces) == limit and length < 50:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit - length] if best_fit > length else []
        bin_id, offset = packer.place(length)
        assert (
            offset == 50 - best_fit == used_by_bin.get(bin_id, 0)
            and packer.open == len(free_spaces) <= limit
        )
        used_by_bin[bin_id] = offset + length


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_with_cold_warm_and_evicted_cache(name, monkeypatch):
    tokenizer_json = resolve_vocabulary_path(name).read_text()
    texts = EDGE_CASE_TEXTS[1:]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(tokenizer_json)
    for cache_bytes in (10**9, 10**9, 0):
        monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", cache_bytes)
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in encodings
        ]


def test_packs_sample_losslessly_and_efficiently_without_shuffle(spark, sample):
    packed_df = packed_pieces(spark, sample)
    pieces = packed_df.toArrow()
    expected = reference_packed_pieces(
        read_column_by_doc_id(sample, "documents", "text").items(), 2048
    )
    assert_same_rows(
        pieces.select(range(5)), [(*row[:4], zlib.crc32(row[4])) for row in expected]
    )
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) == 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )
    assert "Exchange" not in get_physical_plan(packed_df)


def test_splits_and_assembles_edge_cases_and_exact_fits(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n_words, "a " * n_words) for n_words in (62, 63, 64, 127, 128)),
    ]
    source_df = documents(spark, rows)
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY)
    packed_df = pack_documents(
        source_df, vocabulary_path, sequence_tokens=64, open_bins=2
    )
    pieces = packed_df.toArrow()
    assert_same_rows(pieces.select(range(5)), reference_packed_pieces(rows, 64))
    assert max(get_validated_sequence_lengths(pieces)) == 64
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        pieces, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)
