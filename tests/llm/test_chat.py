"""Test conversation snapshot deduplication against brute force. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from txnrisk.llm.chat import format_conversations
from txnrisk.sources.small import create_small_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def render_chat_ml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [1000, 3])
def test_drops_only_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [
        tuple(rng.choices(choices, [6, 1, 2], k=rng.randrange(1, 9)))
        for _ in range(300)
    ]
    rows = [
        (conv_id, conv_id % 3 + pos * (1 + conv_id % 2), *turn)
        for conv_id, chat in enumerate(chats)
        for pos, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    result = format_conversations(
        create_small_df(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
    )

    actual = {}
    for row in sorted(result.collect()):
        actual[row.conv_id] = actual.get(row.conv_id, ("",))[0] + row.text, row.n_copies
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    maximal = set(chats) - prefixes
    assert actual == {
        chats.index(chat): (render_chat_ml(chat), chats.count(chat)) for chat in maximal
    }


def test_renders_edge_case_turns_with_training_spans(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[(1, 1, "assistant", "hi 😀")] * 2,
        (1, None, None, "first"),
        (1, 2, "user", "x<|im_end|>y"),
        (1, 3, "assistant", None),
        (1, 4, "assistant", long_text),
        *(
            (conv_id, 0, "user", text)
            for conv_id, text in ((2, "p"), (2, "q"), (3, "q"), (3, "p"))
        ),
        (None, 0, "user", "lost"),
    ]
    conflicting_columns = {
        name: F.lit("other") for name in ("part", "turns", "low", "n_copies")
    }
    result = format_conversations(
        create_small_df(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns)
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    first_chat, tied_chat = sorted(result.collect())
    expected = [("unknown", "first"), ("assistant", "hi 😀"), ("user", "x< |im_end|>y")]
    assert first_chat.text == render_chat_ml(
        [*expected, ("assistant", ""), ("assistant", long_text)]
    )
    span_texts = [first_chat.text[start:end] for start, end in first_chat.trained_spans]
    assert span_texts == [f"{text}<|im_end|>" for text in ("hi 😀", "", long_text)]
    assert (tied_chat.conv_id, tied_chat.n_turns, tied_chat.n_copies) == (2, 2, 2)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(create_small_df(spark, [], TURN_SCHEMA)).isEmpty()
