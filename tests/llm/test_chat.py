"""Tests for resolving chat events into messages and rendering them. All data is synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from linkloom.llm.chat import ChatTemplate, resolve_message_states, format_chats
from tests.llm.made_up import with_clashing_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_by_key,
    executed_plan,
    frame,
    settings,
    collect_tuples,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TEMPLATE = ChatTemplate()
# Each case pairs a message's (seq, kind, text) events with its final text (None if deleted).
HISTORIES = [
    ([(2, "delta", "c"), (0, "message", "a"), (1, "delta", "b")], "abc"),
    (
        [
            (0, "message", ""),
            (1, "delta", "ha"),
            (1, "delta", "ha"),
            (2, "delta", "ha"),
        ],
        "haha",
    ),
    ([(0, "message", "typo"), (1, "delta", "s"), (2, "edit", "fixed")], "fixed"),
    (
        [
            (0, "message", "x"),
            (1, "delta", "y"),
            (2, "regenerate", None),
            (3, "delta", "z"),
        ],
        "z",
    ),
    ([(0, "message", "oops"), (1, "delete", None), (2, "delta", "late")], None),
    ([(0, "message", "oops"), (1, "delete", None), (2, "edit", "back")], "back"),
    ([(5, "delta", "no "), (6, "delta", None), (7, "delta", "start")], "no start"),
    (
        [(None, "message", "a"), (1, "rating", "5"), (2, None, "?"), (3, "delta", "b")],
        "ab",
    ),
    ([(1, "delta", "2"), (1, "edit", "b"), (1, "edit", "a"), (1, "delta", "1")], "b12"),
]


def make_event_log(spark, rows):
    return with_clashing_columns(frame(spark, rows, EVENTS_SCHEMA))


def test_resolves_events_to_final_message_states(spark):
    rows = [
        (1, turn, None, seq, kind, "user" if kind == "message" else None, text)
        for turn, (history, _) in enumerate(HISTORIES)
        for seq, kind, text in history
    ]
    resolved = collect_by_key(
        resolve_message_states(make_event_log(spark, rows)).drop("conv_id")
    )
    expected = {
        turn: text for turn, (_, text) in enumerate(HISTORIES) if text is not None
    }
    assert {turn: text for turn, (_, text) in resolved.items()} == expected
    assert (resolved[2][0], resolved[6][0]) == ("user", "")


def test_renders_conversation_with_one_shuffle_and_no_python_udfs(spark):
    messages = [("user", "[INST] a\\b"), ("assistant", "😀<|im_end|>")]
    rows = [
        (1, turn, 0, 0, "message", *message) for turn, message in enumerate(messages)
    ]
    result_df = format_chats(make_event_log(spark, rows))
    (row,) = result_df.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>[\\INST] a\\b<|im_end|>"
        "<|im_start|>assistant<|im_sep|>😀<\\|im_end|><|im_end|>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "😀<\\|im_end|>"
    ]
    plan = executed_plan(result_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "session_settings", [{}, LARGE_DATA_SETTINGS], ids=["plain", "hot"]
)
def test_adversarial_and_edge_case_rows_round_trip(spark, session_settings):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        *(control[1:] for control in TEMPLATE.controls),
        *"<[\\\\\n$😀 a",
    ]
    roles = ["user", "assistant", "assistant", None, "<|im_sep|>"]
    turn_numbers = [None, *range(40)]
    messages = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=8)),
        )
        for conv_id in [1] * 150 + [None] * 5 + list(range(2, 100))
    ]
    messages += [messages[0]] * 3 + [
        (1, 3, "assistant", None),
        (2, 0, "assistant", "ha " * 99_999),
    ]
    rows = [
        (*message[:2], i, 0, "message", *message[2:])
        for i, message in enumerate(messages)
    ]
    with settings(spark, session_settings):
        parts = format_chats(
            make_event_log(spark, rows), TEMPLATE, part_chars=1_000
        ).withColumns(
            {
                "turns": TEMPLATE.read_turns(col("text")),
                "losses": TEMPLATE.read_spans(col("text"), col("loss_spans")),
            }
        )
        parts = parts.orderBy("part").collect()

    expected = defaultdict(list)
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    for conv_id, turn, role, text in messages:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for part in parts:
        turns[part.conv_id] += map(tuple, part.turns)
        loss_texts[part.conv_id] += part.losses
        assert sum(map(part.text.count, TEMPLATE.controls)) == 3 * len(part.turns)
        assert len(part.text) < 1_200 or part.conv_id == 2
    for conv_id, conv_messages in expected.items():
        assert turns[conv_id] == [message[2:] for message in sorted(conv_messages)]
        assert loss_texts[conv_id] == [
            text for role, text in turns[conv_id] if role == "assistant"
        ]


def test_empty_log_returns_no_rows(spark):
    assert collect_tuples(format_chats(make_event_log(spark, []))) == []


@pytest.mark.parametrize("control", ["\n", "<<SYS>>", "\\end"])
def test_rejects_control_strings_that_could_overlap(control):
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(reserved=(control,))
