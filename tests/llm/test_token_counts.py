"""Test that scanning token files for separators recovers the original document boundaries."""

import itertools

import numpy as np
import pytest

from spotbook.llm.token_counts import count_tokens, list_token_files
from tests.support import make_dataframe, collect_sorted_rows

END = 0x0100
FILES_SCHEMA = "path string, length long, block string"


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 3), (">u4", 100), ("<u2", 10**6)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    # A run of token ID 1 contains the separator's bytes, but not aligned to a token boundary.
    counts_by_file = {"a b%20.bin": [0, 0, 2, 800, 3, 0, 1], "deep/c.bin": [5]}
    expected = []
    for name, counts in counts_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        ids = [token for count in counts for token in [1] * count + [END]]
        np.array(ids, id_type).tofile(tmp_path / name)
        starts = itertools.accumulate((count + 1 for count in counts), initial=0)
        spans = zip(itertools.count(), starts, counts)
        expected += [(f"file:{tmp_path / name}", *span, True) for span in spans]
    files_df = list_token_files(spark, str(tmp_path))
    counts = count_tokens(files_df, END, id_type=id_type, block_tokens=block_tokens)
    assert collect_sorted_rows(counts) == expected


def test_flags_truncated_document_and_ignores_duplicate_empty_and_null_entries(
    spark, tmp_path
):
    truncated_path = tmp_path / "cut.bin"
    truncated_path.write_bytes(np.array([7, END, 7, 7, 7, END], "<u2").tobytes()[:-1])
    entries = [(str(truncated_path), 11, "x")] * 2 + [
        (str(tmp_path / "empty"), 0),
        (None, 8),
        ("/a", None),
    ]
    counts_df = count_tokens(
        make_dataframe(spark, FILES_SCHEMA, entries), END, block_tokens=2
    )
    assert collect_sorted_rows(counts_df.drop("path")) == [
        (0, 0, 1, True),
        (1, 2, 3, False),
    ]


def test_empty_file_list_returns_no_documents(spark):
    assert count_tokens(make_dataframe(spark, FILES_SCHEMA, []), END).isEmpty()


def test_rejects_separator_out_of_range_for_id_type(spark):
    with pytest.raises(ValueError, match="no id of type"):
        count_tokens(make_dataframe(spark, FILES_SCHEMA, []), 70_000)
