"""Tests for chat event replay and rendering. All conversations are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyway.llm.chats import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_formatting,
    replay_events,
    format_chats,
    render_conversations,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq int, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_replays_deltas_edits_regenerations_and_deletes_in_any_input_order(
    spark, either_plan
):
    events = [
        (1, 0, 0, 1, "message", "user", "helo"),
        (1, 1, 1, 2, "delta", "assistant", "Wh"),
        (1, 1, 1, 3, "delta", None, "at?"),
        (1, 0, 0, 4, "edit", None, "hello"),
        (1, 1, 1, 5, "regenerate", None, None),
        (1, 1, 1, 6, "delta", None, "Ho"),
        (1, 1, 1, 7, "delta", None, "Ho"),
        (1, 1, 1, 8, "typing", None, "ignored"),
        (1, 1, 1, 8, None, None, "ignored"),
        (1, 2, 2, 9, "message", "user", "oops"),
        (1, 2, 2, 10, "delete", None, None),
        (1, 2, 2, 11, "delta", None, "too late"),
        (2, 0, 0, 1, "delete", "user", None),
        (2, 0, 0, 2, "edit", "tool", "back"),
        (None, None, None, None, "delta", None, "lost"),
        (None, None, None, 1, "delta", None, "c"),
        (None, None, None, 1, "delta", None, "b"),
        (None, None, None, 1, "message", None, "z"),
    ] * 2
    Random(0).shuffle(events)
    messages = replay_events(
        with_conflicting_columns(
            create_df(spark, EVENT_SCHEMA, events), "appends", "deleted"
        )
    )
    expected = [
        (None, None, None, "zbc"),
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "HoHo"),
        (2, 0, "tool", "back"),
    ]
    assert collect_sorted_rows(messages) == expected


def test_renders_chats_with_assistant_loss_spans_without_python_udfs(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "😀</s>"),
        (1, 1, 1, 1, "delta", "assistant", r"[INST] a\b"),
    ]
    chats = format_chats(create_df(spark, EVENT_SCHEMA, events))
    (row,) = chats.collect()
    assert (
        row.formatted
        == r"<|turn|>user<|text|>😀<\/s></s><|turn|>assistant<|text|>[\INST] a\b</s>"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        r"[\INST] a\b"
    ]
    assert not re.search("Python|Arrow", get_physical_plan(chats))


def test_format_and_audit_shuffle_unskewed_conversations_once(spark):
    events = [(conv_id, 0, 0, 0, "message", "user", "hi") for conv_id in range(9)]
    plan = get_physical_plan(
        audit_formatting(format_chats(create_df(spark, EVENT_SCHEMA, events)))
    )
    assert re.findall(r"\bExchange (\w+\(\w+)", plan) == ["hashpartitioning(conv_id"]


def test_renders_skewed_conversations_and_messages(spark, either_plan):
    events = [
        (1, turn, turn, turn, "message", "user", f"q{turn}") for turn in range(20)
    ]
    events += [
        (1, 20, 20, 20 + seq, "delta", "assistant", str(seq % 10)) for seq in range(30)
    ]
    events += [
        (2, 0, 0, 0, "message", "user", "alone"),
        (None, 0, 0, 0, "delta", "user", None),
    ]
    Random(3).shuffle(events)
    questions = "".join(f"<|turn|>user<|text|>q{turn}</s>" for turn in range(20))
    assert collect_sorted_rows(
        format_chats(create_df(spark, EVENT_SCHEMA, events)).select(
            "conv_id", "n_turns", "formatted"
        )
    ) == [
        (None, 1, "<|turn|>user<|text|></s>"),
        (1, 21, f"{questions}<|turn|>assistant<|text|>{'0123456789' * 3}</s>"),
        (2, 1, "<|turn|>user<|text|>alone</s>"),
    ]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = Random(1)
    fragments = [
        *DEFAULT_TEMPLATE.controls,
        *(control[1:] for control in DEFAULT_TEMPLATE.controls),
        *"<[\\\\$1\n",
    ]
    texts = create_df(
        spark,
        "text string",
        [("".join(rng.choices(fragments, k=8)),) for _ in range(3_000)],
    )
    escaped_col = DEFAULT_TEMPLATE.escape(F.col("text"))
    for text, escaped, restored in texts.select(
        "text", escaped_col, DEFAULT_TEMPLATE.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in DEFAULT_TEMPLATE.controls)


@pytest.mark.parametrize("reserved", ["<<SYS>>", "</s>>", "\\n", "#"])
def test_rejects_control_strings_that_break_round_trip(reserved):
    with pytest.raises(ValueError, match="reversibly"):
        ChatTemplate(reserved=(reserved,))


def test_edge_case_and_long_conversations_round_trip(spark, either_plan):
    conversations = {
        None: [(0, None, None), (1, "assistant", "")],
        1: [
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a<"),
            (None, "</s>", "<|turn|>\n"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"é{turn}</s>")
            for turn in range(60)
        ],
        3: [(0, "assistant", "long <s> " * 200_000)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    Random(2).shuffle(rows)
    parts = render_conversations(
        with_conflicting_columns(
            create_df(spark, MESSAGE_SCHEMA, rows), "part", "size"
        ),
        part_chars=300,
    )
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    assert collect_sorted_rows(
        audit_formatting(parts).drop("formatted_chars")
    ) == sort_rows(expected)
    assert parts.agg(F.max("n_turns")).first()[0] <= 10


def test_empty_event_log_returns_no_rows(spark):
    assert (
        audit_formatting(format_chats(create_df(spark, EVENT_SCHEMA, []))).count() == 0
    )
