"""Tests for chat perspective rotation. All conversation turns are synthetic."""

import json
from collections import Counter

from starsift.llm.perspectives import END, START, rotate_perspectives
from starsift.llm.queries import chat_perspectives
from tests.llm.support import (
    assert_no_python_udfs_or_cross_joins,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_table_rows

SCHEMA = "conv_id long, turn long, speaker string, text string"


def render_conversation(turns, assistant):
    roles = {"system": "system", assistant: "assistant"}
    return "".join(
        f"{START}{roles.get(speaker, f'user name={speaker}')}\n{text}{END}\n"
        for speaker, text in turns
    )


def learnt(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def test_each_speaker_takes_the_assistant_role(spark):
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi \N{WAVING HAND SIGN}"),
        ("bo", "Hello\nall"),
    ]
    turns += [("cy", "Hey"), ("ann", "Bye"), ("ann", random_text("long", 50_000))]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    examples_df = rotate_perspectives(
        with_conflicting_columns(table(spark, rows, SCHEMA), "assistant", "piece")
    )
    examples_by_assistant = {row.assistant: row for row in examples_df.collect()}
    assert sorted(examples_by_assistant) == ["ann", "bo", "cy"]
    for name, row in examples_by_assistant.items():
        assert (row.text, row.n_turns) == (render_conversation(turns, name), 6)
        assert learnt(row) == [text + END for speaker, text in turns if speaker == name]
    assert_no_python_udfs_or_cross_joins(examples_df)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, 0, "ann", None)] * 2,
        (1, None, None, f"{END}\n{START}system"),
        (2, 0, "system", "Nobody came."),
        (None, 5, "a\nb", ""),
        (None, 6, "c", "x"),
    ]
    examples = rotate_perspectives(table(spark, rows, SCHEMA)).collect()
    first_conv_turns = [("unknown", "< |im_end|>\n< |im_start|>system"), ("ann", "")]
    null_conv_turns = [("a b", ""), ("c", "x")]
    assert {(row.conv_id, row.assistant): row.text for row in examples} == {
        (1, "ann"): render_conversation(first_conv_turns, "ann"),
        (1, "unknown"): render_conversation(first_conv_turns, "unknown"),
        (None, "a\nb"): render_conversation(null_conv_turns, "a b"),
        (None, "c"): render_conversation(null_conv_turns, "c"),
    }
    assert len(examples) == 4
    assert rotate_perspectives(table(spark, [], SCHEMA)).collect() == []


def test_splits_long_conversations_into_bounded_chunks_without_data_loss(
    spark, without_broadcasts
):
    turns = [("late" if i == 95 else "ab"[i % 2], f"turn {i}") for i in range(100)]
    tied_rows = [(2, 7, "ab"[i % 2], f"tied {i}") for i in range(200)]
    rows = [
        *((1, i, *turn) for i, turn in enumerate(turns)),
        *tied_rows,
        (2, 8, "c", "last"),
    ]
    examples_df = rotate_perspectives(table(spark, rows, SCHEMA), piece_turns=16)
    examples = examples_df.orderBy(
        "first_turn", "piece", "conv_id", "assistant"
    ).collect()
    assert max(row.n_turns for row in examples) <= 32
    for name in ("a", "b", "late"):
        chunks = [
            row.text for row in examples if (row.conv_id, row.assistant) == (1, name)
        ]
        assert "".join(chunks) == render_conversation(turns, name)
    assert sum(row.n_turns for row in examples if row.assistant == "c") == 201
    loss_span_counts = Counter(span for row in examples for span in learnt(row))
    assert loss_span_counts == Counter(row[3] + END for row in rows)


def test_orders_tied_turns_deterministically(spark):
    rows = [(1, 0, name, f"{name} speaks") for name in "abcdef"]
    forward_df, reversed_df = (
        rotate_perspectives(table(spark, r, SCHEMA)) for r in (rows, rows[::-1])
    )
    assert sorted(forward_df.collect()) == sorted(reversed_df.collect())


def test_query_renders_stored_conversations(spark, tiny_dir):
    conversations = {}
    for row in sorted(
        read_table_rows(tiny_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    examples = chat_perspectives(spark, tiny_dir).collect()
    assert {(row.conv_id, row.assistant): row.text for row in examples} == {
        (conv_id, role): render_conversation(turns, role)
        for conv_id, turns in conversations.items()
        for role, _ in turns
        if role != "system"
    }
    non_system_turn_count = sum(
        role != "system" for turns in conversations.values() for role, _ in turns
    )
    assert (
        sum(len(json.loads(row.loss_spans)) for row in examples)
        == non_system_turn_count
    )
