"""Tests for prefix-target expansion and its exact round trip. All conversations are synthetic."""

import random

from spotbook.llm.chat import expand_conversations, parse_turns, trainable_text
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_and_decode_examples(spark, rows, **options) -> list[tuple]:
    """Return each example's conversation ID, parsed (role, text) turns, and trainable text."""
    df = with_conflicting_columns(
        make_dataframe(spark, TURNS_SCHEMA, rows).repartition(3)
    )
    examples = expand_conversations(df, **options).orderBy("conv_id", "example")
    decoded = examples.select(
        "conv_id", parse_turns("text"), trainable_text()
    ).collect()
    return [
        (conv_id, list(map(tuple, turns)), reply) for conv_id, turns, reply in decoded
    ]


def test_creates_one_example_per_reply_with_only_that_reply_trainable(spark):
    turns = [
        ("user", "hi"),
        ("assistant", "é<|"),
        ("assistant", "ok"),
        ("user", "unanswered"),
    ]
    df = make_dataframe(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)]
    )
    first = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né<\\|<|im_end|>\n"
    second = first + "<|im_start|>assistant\nok<|im_end|>\n"
    expected = [(1, 0, first, first.index("é"), 4, False)]
    expected += [(1, 1, second, second.index("ok"), 2, False)]
    assert_same_rows(expand_conversations(df), expected)


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(0)
    parts = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "n",
        "<\\n",
        "😀",
    ]
    payloads = ["".join(rng.choices(parts, k=i % 7)) for i in range(300)]
    pairs = [
        *zip(payloads, reversed(payloads)),
        *(("user", text) for text in EDGE_CASE_TEXTS[1:]),
    ]
    conversations = [
        [(role, text), ("assistant", text)]
        for role, text in pairs
        if role != "assistant"
    ]
    rows = [
        (n, turn_index, *turn)
        for n, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    assert build_and_decode_examples(spark, rows) == [
        (n, turns, turns[1][1]) for n, turns in enumerate(conversations)
    ]


def test_long_conversation_preserves_full_context(spark):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(150)]
    expected = [(1, turns[:end], turns[end - 1][1]) for end in range(2, 151, 2)]
    assert (
        build_and_decode_examples(
            spark, [(1, i, *turn) for i, turn in enumerate(turns)]
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [
        (None, 0, None, None),
        (2, 0, "assistant", None),
        (2, 0, "assistant", None),
    ]
    empty_reply = ("assistant", "")
    assert build_and_decode_examples(spark, rows, keep_unanswered=True) == [
        (None, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        (2, [empty_reply], ""),
        (2, [empty_reply, empty_reply], ""),
    ]


def test_returns_no_examples_without_replies(spark):
    assert (
        build_and_decode_examples(spark, [])
        == build_and_decode_examples(spark, [(1, 0, "user", "hello")])
        == []
    )
