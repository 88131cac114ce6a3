"""Test chat formatting against a pure-Python event replay. All conversations are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from runlens.llm.chat import ChatTemplate, events_from_turns, format_conversations
from tests.llm.samples import table, uses_python

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
FRAGMENTS = [
    "<turn>",
    "</turn>",
    "</tu",
    "rn>\n",
    "\\",
    "\\1",
    "0",
    "\n",
    "😀",
    "ok ",
    "",
    None,
]


def replay(events: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    chats = defaultdict(dict)
    for conv_id, _, turn, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        chat = chats[conv_id]
        chat[turn] = role, (chat[turn][1] if kind == "delta" else "") + (text or "")
        if kind == "regenerate":
            chats[conv_id] = {
                index: message for index, message in chat.items() if index <= turn
            }
    return {
        conv_id: [chat[turn] for turn in sorted(chat)]
        for conv_id, chat in chats.items()
    }


def generate_chat_events() -> list[tuple]:
    rng, events = random.Random(4), []
    for conv_id, num_events in [
        (None, 8),
        (0, 500),
        *((conv_id, 10) for conv_id in range(1, 20)),
    ]:
        num_turns = 0
        for seq in range(num_events):
            kinds = ["message", "delta", "edit", "regenerate"]
            kind = rng.choices(kinds, [4, 5, 1, 1])[0] if num_turns else "message"
            turn = (
                num_turns
                if kind == "message"
                else rng.randrange(max(num_turns - 3, 0), num_turns)
            )
            num_turns = turn + 1 if kind in ("message", "regenerate") else num_turns
            role = ["user", "assistant", "odd\n</turn>\\"][turn % 3]
            events.append((conv_id, seq, turn, kind, role, rng.choice(FRAGMENTS)))
    return rng.sample(events + events[::7], len(events) + len(events[::7]))


def test_parsed_output_matches_replayed_messages(spark, any_task_size):
    events = generate_chat_events()
    template = ChatTemplate()
    parts_df = format_conversations(
        table(spark, events, EVENT_SCHEMA), template, part_chars=300
    )
    assert not uses_python(parts_df)
    text, spans = F.col("text"), F.col("loss_spans")
    parsed_df = parts_df.select(
        "conv_id", template.parse(text), template.masked_text(text, spans), text
    )
    turns = defaultdict(list)
    masked_texts = defaultdict(str)
    for conv_id, parsed, loss_text, formatted in parsed_df.orderBy("part").collect():
        turns[conv_id] += map(tuple, parsed)
        masked_texts[conv_id] += loss_text
        assert formatted.count("<turn>") == formatted.count("</turn>") == len(parsed)
        assert len(formatted) < 400
    assert turns == replay(events)
    assert masked_texts == {
        conv_id: "".join(text for role, text in chat if role == "assistant")
        for conv_id, chat in turns.items()
    }


def test_formatting_matches_hand_computed_example(spark):
    events = [
        (1, None, None, "message", "system", "Be brief."),
        (1, 1, 0, "message", "user", "Hi"),
        (1, 2, 1, "message", "assistant", "Go away"),
        (1, 3, 2, "message", "user", "Rude!"),
        (1, 4, 0, "edit", None, "Hi </turn>"),
        (1, 5, 1, "delta", None, "Hel"),
        (1, 5, 1, "regenerate", None, None),
        (1, 6, 1, "delta", None, "lo"),
        (1, 7, 1, "typing", None, "..."),
        (1, 8, 1, None, None, "..."),
        (2, 1, 0, "delta", None, "x" * 300_000),
    ]
    expected_text = "<turn>system\nBe brief.</turn>\n<turn>user\nHi \\2</turn>\n"
    expected_text += "<turn>assistant\nHello</turn>\n"
    assert sorted(
        format_conversations(table(spark, events, EVENT_SCHEMA)).collect()
    ) == [
        (1, 0, expected_text, [(expected_text.index("Hello"), 5)]),
        (2, 0, f"<turn>\n{'x' * 300_000}</turn>\n", []),
    ]
    assert format_conversations(table(spark, [], EVENT_SCHEMA)).count() == 0


def test_events_from_turns_emits_one_message_per_row(spark):
    turns = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
    ]
    schema = "conv_id long, turn long, role string, text string"
    events_df = events_from_turns(table(spark, turns, schema))
    assert sorted(events_df.select("turn", "role", "text").collect()) == [
        (1, "", ""),
        (2, "user", "b"),
        (3, "user", "b"),
        (4, "user", "z"),
    ]


@pytest.mark.parametrize(
    "markers", [("##", "</t>"), ("<t>", "<t>>"), ("1t", "</t>"), ("\\", "x")]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(*markers)
