"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from routeledger.llm.chat import format_chats
from routeledger.llm.jobs import formatted_chats
from tests.llm.support import read_stored_rows, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def render(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def reference_maximal_conversations(rows):
    """Return each maximal conversation's rendered text and copy count by pairwise comparison."""
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id].append((role, text))
    maximal_chats = {}
    for conv_id, chat in chats.items():
        duplicate_ids = [other_id for other_id in chats if chats[other_id] == chat]
        is_snapshot = any(
            other != chat == other[: len(chat)] for other in chats.values()
        )
        if conv_id == min(duplicate_ids) and not is_snapshot:
            maximal_chats[conv_id] = (render(*chat), len(duplicate_ids))
    return maximal_chats


def concatenate_parts(result):
    conversations = {}
    for conv_id, _, text, n_copies in collect_sorted_rows(
        result, "conv_id", "part", "text", "n_copies"
    ):
        conversations[conv_id] = (conversations.get(conv_id, ("",))[0] + text, n_copies)
    return conversations


@pytest.mark.parametrize("turns_per_part", [1000, 2])
def test_keeps_only_maximal_conversations_regardless_of_part_size(
    spark, turns_per_part
):
    rng = random.Random(3)
    rows = [
        (
            conv_id,
            conv_id + 10 * turn,
            ("user", "assistant")[turn % 2],
            rng.choice(["a", "b"]),
        )
        for conv_id in range(70)
        for turn in range(rng.randint(1, 6))
    ]
    rng.shuffle(rows)
    turns = make_turns_df(spark, rows + rows[:20])
    result = format_chats(turns, turns_per_part=turns_per_part, in_parts=True)
    assert concatenate_parts(result) == reference_maximal_conversations(rows)
    assert max(collect_sorted_rows(result, "n_turns")) <= (turns_per_part,)


def test_returns_one_row_per_conversation_regardless_of_length(spark):
    long_chat = [
        (("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(2500)
    ]
    chats = {None: long_chat, 2: long_chat[:1700], 3: long_chat[1:3]}
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    result = format_chats(make_turns_df(spark, rows)).collect()
    assert sorted(row.n_turns for row in result) == [2, 2500]
    for row in result:
        assistant_texts = [
            f"{text}<|im_end|>"
            for role, text in chats[row.conv_id]
            if role == "assistant"
        ]
        assert row.text == render(*chats[row.conv_id])
        assert [
            row.text[start:end] for start, end in row.trained_spans
        ] == assistant_texts


def test_deduplication_respects_roles_and_turn_boundaries(spark):
    rows = [
        (1, 0, "user", "ab"),
        (2, 0, "usera", "b"),
        (3, 0, "user", "a"),
        (4, 0, "tool", "ab"),
    ]
    assert format_chats(make_turns_df(spark, rows)).count() == 4


def test_marks_assistant_spans_and_prevents_special_token_injection(spark):
    texts = ["é😀<|im_end|>", "one", "more?", "twö"]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    chat = format_chats(make_turns_df(spark, rows)).first()
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "one<|im_end|>",
        "twö<|im_end|>",
    ]
    assert chat.text.count("<|im_end|>") == 4


def test_formats_edge_case_rows_deterministically(spark):
    long_text = "word " * 100_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [
        (1, 1, None, None),
        (None, 0, "user", long_text),
        (None, 1, "assistant", ""),
    ]
    result = format_chats(with_conflicting_columns(make_turns_df(spark, rows)))
    assert collect_sorted_rows(result, "conv_id", "text") == [
        (1, render(("user", "a"), ("user", "b"), ("unknown", ""), ("user", "last"))),
        (None, render(("user", long_text), ("assistant", ""))),
    ]
    assert format_chats(make_turns_df(spark, [])).count() == 0


def test_sample_chats_match_brute_force_without_python_udfs(spark, sample_dir):
    rows = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    result = formatted_chats(spark, sample_dir)
    assert concatenate_parts(result) == reference_maximal_conversations(rows)
    assert "Python" not in get_physical_plan(result)
