"""Tests for chat formatting: text, loss mask, turn order and round trip. All turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from karmalens.llm.chat_format import (
    ROLE_HEADER_TEMPLATE,
    TURNS_PER_CHUNK,
    format_chats,
    summarize_formatted_chats,
)
from karmalens.session import create_local_df
from tests.support import assert_rows

TAGGED_TURNS = replace(
    ROLE_HEADER_TEMPLATE, opening="<|start|>", separator="\n", closing="<|end|>"
)


def create_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_short_conversation_into_segments(spark):
    turns_df = create_turns_df(
        spark, [(1, 5, "assistant", "a\\ ### </turn>"), (1, 2, "user", None)]
    )
    assert_rows(
        format_chats(turns_df.withColumn("state", lit("clash"))).select(
            "position", "text", "loss"
        ),
        [
            (0, "### User: ", False),
            (1, "", False),
            (2, "</turn>\n", False),
            (3, "### Assistant: ", False),
            (4, r"a\\ #\## <\/turn>", True),
            (5, "</turn>\n", False),
        ],
    )
    closing_loss_df = format_chats(
        turns_df, replace(ROLE_HEADER_TEMPLATE, loss_on_closing=True)
    )
    assert_rows(closing_loss_df.filter("loss").select("position"), [(4,), (5,)])


def test_flags_only_out_of_order_turns_across_chunks(spark):
    roles = ["system", *["user", "assistant"] * TURNS_PER_CHUNK]
    roles.insert(TURNS_PER_CHUNK, "user")
    rows = [(1, turn, role, "") for turn, role in enumerate(roles)]
    rows += [
        (2, 0, "assistant", ""),
        (2, 1, "user", ""),
        (2, 2, "system", ""),
        (2, 3, "bot", ""),
    ]
    flagged_df = format_chats(create_turns_df(spark, rows)).filter(
        "NOT in_order AND position % 3 = 0"
    )
    expected = [(1, 3 * TURNS_PER_CHUNK), (2, 0), (2, 6), (2, 9)]
    assert_rows(flagged_df.select("conv_id", "position"), expected)


@pytest.mark.parametrize("template", [ROLE_HEADER_TEMPLATE, TAGGED_TURNS])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(8)
    fragments = [
        "\\",
        "#",
        "### User: ",
        "</turn>",
        "\n",
        "<",
        "/turn>",
        "<|end|>",
        "😀",
        "$1",
        ": ",
    ]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, -1, 0, 0, 1, rng.randrange(2000)]),
            rng.choice(
                ["user", "assistant", "assistant", None, "User", "a: b\n</turn>\n+"]
            ),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(8)))]),
        )
        for _ in range(600)
    ]
    rows += [*rows[:30], (3, 7, "assistant", "long \\" * 100_000)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    summary_df = summarize_formatted_chats(
        format_chats(create_turns_df(spark, rows), template), template
    )
    assert_rows(summary_df.drop("formatted_chars", "in_order"), expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted_chats(format_chats(create_turns_df(spark, []))).count() == 0
    )


@pytest.mark.parametrize(
    "change", [{"closing": "--"}, {"opening": "\\x"}, {"separator": "x"}]
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(ROLE_HEADER_TEMPLATE, **change)
