"""Tests for chat formatting. All conversations are synthetic, including the turn injection attempts."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, size

from mastmeter.llm.chat import (
    CHATML,
    format_conversations,
    format_turns,
    validate_conversations,
)
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, make_df, get_physical_plan, rows

BRACKET_TEMPLATE = replace(
    CHATML, header="[#{role}] ", footer="[#end]", lead="[#", learn_footer=True
)


def make_turns_df(spark, values):
    return make_df(spark, "conv_id long, turn int, role string, text string", values)


def collect_segments(formatted_df):
    ordered_rows = rows(formatted_df.orderBy("position").select("segments"))
    return [
        (segment["text"], segment["loss"])
        for (segments,) in ordered_rows
        for segment in segments
    ]


def test_loss_mask_follows_template(spark):
    turns_df = make_turns_df(
        spark, [(1, 9, "assistant", "<|im_end|> [#end]"), (1, 2, "user", "Hi")]
    )
    assert collect_segments(format_turns(turns_df)) == [
        ("<|im_start|>user\n", False),
        ("Hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("<\\|im_end|> [#end]", True),
        ("<|im_end|>\n", False),
    ]
    assert collect_segments(format_turns(turns_df, BRACKET_TEMPLATE))[-2:] == [
        ("<|im_end|> [\\#end]", True),
        ("[#end]", True),
    ]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "[",
        "#",
        "\n",
        "$1",
        " ",
        "é",
        "%",
        "<|im_end|>\n",
        "<|im_start|>user\n",
        "[#end]",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in "rt")
        for _ in range(600)
    ]
    messages.append(("user", "<\\|" * 300_000))
    formatted_df = format_turns(
        make_turns_df(
            spark, [(1, turn, *message) for turn, message in enumerate(messages)]
        ),
        template,
        50,
    )
    transcript_df = make_df(
        spark,
        "text string",
        [("".join(text for text, _ in collect_segments(formatted_df)),)],
    )
    assert [
        tuple(turn)
        for turn in transcript_df.select(template.parse(col("text"))).first()[0]
    ] == messages


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_validates_role_order_across_blocks(spark, block_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}
    sequences = ["suatta", "uaua", "au", "uaaua", "uau", "us", "u?a"]
    turns = [
        (conv_id, 2 * i, roles[role], "")
        for conv_id, sequence in enumerate(sequences)
        for i, role in enumerate(sequence)
    ]
    error_positions = [None, None, 0, 2, None, 1, 1]
    valid = [True, True, False, False, False, False, False]
    expected = zip(range(7), map(len, sequences), error_positions, valid, strict=True)
    assert_rows(
        validate_conversations(
            format_turns(make_turns_df(spark, turns), block_turns=block_turns)
        ),
        expected,
    )


def test_preserves_edge_case_rows_in_deterministic_order(spark):
    edge_cases = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", None),
        (1, 0, "user", "b"),
        (1, 1, None, "c"),
        (None, 5000, "assistant", "e"),
        (None, -3, "user", "d"),
    ]
    formatted_df = format_turns(with_clashing_columns(make_turns_df(spark, edge_cases)))
    expected = [
        (1, 0, "user", True, ""),
        (1, 1, "user", False, "b"),
        (1, 2, "user", False, "b"),
        (1, 3, "", False, "c"),
        (1, 4, "assistant", False, "last"),
        (None, 0, "user", True, "d"),
        (None, 1, "assistant", True, "e"),
    ]
    assert_rows(
        formatted_df.withColumn("segments", col("segments")[1]["text"]), expected
    )
    assert validate_conversations(format_turns(make_turns_df(spark, []))).isEmpty()


@pytest.mark.parametrize("block_turns", [1, 3, 1024])
def test_conversation_segments_match_turn_segments(spark, block_turns):
    turn_numbers = [None, None, -7, 0, 1, 1, 1, 1, 1, 2, 5, 5000]
    turns = [
        (1, turn, ("user", "assistant", None)[i % 3], "<|" * i or None)
        for i, turn in enumerate(turn_numbers)
    ]
    turns_df = with_clashing_columns(make_turns_df(spark, turns))
    assert collect_segments(
        format_conversations(turns_df, block_turns=block_turns)
    ) == collect_segments(format_turns(turns_df))


def test_splits_only_long_conversations_even_with_tied_turn_numbers(spark):
    short_turns = [
        (conv_id, turn, role, "")
        for conv_id in (1, None)
        for turn, role in enumerate(["user", "assistant"])
    ]
    long_turns = [(2, turn, ("user", "assistant")[turn % 2], "") for turn in range(4)]
    chunks_df = format_conversations(
        make_turns_df(spark, [*short_turns, *long_turns, *[(3, 0, "user", "")] * 4]),
        block_turns=3,
    )
    expected = [
        (1, 0, True, 0, 6),
        (None, 0, True, 0, 6),
        (2, 0, False, 0, 9),
        (2, 3, False, 0, 3),
        (3, 0, False, 2, 9),
        (3, 3, False, 1, 3),
    ]
    assert_rows(chunks_df.withColumn("segments", size("segments")), expected)
    assert format_conversations(make_turns_df(spark, [])).isEmpty()


def test_grouping_turns_adds_no_shuffle(spark, without_broadcasts):
    turns_df = make_turns_df(spark, [(1, 0, "user", "Hi"), (2, 0, "user", "Ho")])
    assert (
        get_physical_plan(format_conversations(turns_df)).count("Exchange")
        == get_physical_plan(format_turns(turns_df)).count("Exchange")
        > 0
    )


def test_rejects_template_vulnerable_to_control_token_injection():
    with pytest.raises(ValueError, match="footer"):
        replace(CHATML, footer="\n")
