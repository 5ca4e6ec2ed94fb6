"""Tests that byte-level BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random

import pytest
import tiktoken

from spotbook.llm import bpe
from spotbook.llm.queries import BYTE_VOCABULARY, bpe_round_trip, read_table
from spotbook.llm.tokenizing import resolve_vocabulary_path
from spotbook.operators.sizes import estimate_size_from_files
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_doc_id,
    documents,
    write_tables,
)
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def plain_ids(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_matches_tiktoken_and_round_trips(spark, sample, plain_ids):
    expected = [
        (
            doc_id,
            len(ids := plain_ids(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in read_column_by_doc_id(sample, "documents", "text").items()
    ]
    assert_same_rows(bpe_round_trip(spark, sample), expected)


def test_edge_case_and_random_texts_round_trip_with_small_blocks(
    large_spark, ranks, plain_ids
):
    rng = random.Random(0)
    alphabet = "aaeeth  \n\t'sll10.-=é中\x1f\x85  ²😀"
    random_rows = [
        (100 + n, "".join(rng.choices(alphabet, k=n % 90))) for n in range(400)
    ]
    rows = EDGE_CASE_ROWS + random_rows
    encoded = bpe.encode(documents(large_spark, rows), ranks, block_bytes=500)
    expected = [
        (doc_id, plain_ids(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(bpe.decode(encoded, ranks), expected)


def test_bucket_count_scales_without_changing_token_ids(
    spark, tmp_path, ranks, plain_ids
):
    df = read_table(spark, write_tables(tmp_path, EDGE_CASE_ROWS), "documents")
    bucket_bytes = estimate_size_from_files(df).size // 20
    assert bpe.bucket_count(df) == 4 and bpe.bucket_count(df, bucket_bytes) >= 20
    expected = [(doc_id, plain_ids(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(bpe.encode(df, ranks, bucket_bytes=bucket_bytes), expected)


def test_block_with_no_words_preserves_rows(spark, ranks):
    assert collect_sorted_rows(
        bpe.encode(documents(spark, [(1, None), (2, "")]), ranks)
    ) == [(1, []), (2, [])]


def test_each_distinct_word_is_merged_once(spark, ranks, monkeypatch):
    merge_count = spark.sparkContext.accumulator(0)

    def count_merge(word: bytes, ranks: bpe.Ranks) -> list[int]:
        merge_count.add(1)
        return [0]

    monkeypatch.setattr(bpe, "merge_word", count_merge)
    rows = [(doc_id, f" red green {doc_id % 7}") for doc_id in range(60)]
    assert (
        bpe.encode(documents(spark, rows), ranks, block_bytes=50).toArrow().num_rows
        == 60
    )
    assert merge_count.value == 2 + 7


def test_out_of_vocabulary_ids_decode_to_null(spark, ranks):
    valid_ids = [ranks[b"a"], ranks[b"\xff"]]
    rows = enumerate([valid_ids, [], None, [None], [-1], [len(ranks)], [1, 10**9]])
    decoded = bpe.decode(
        make_dataframe(spark, "number int, ids array<int>, decoded int", rows), ranks
    )
    assert [row[1] for row in collect_sorted_rows(decoded, "number", "decoded")] == [
        b"a\xff",
        b"",
        *[None] * 5,
    ]
