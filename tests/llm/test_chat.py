"""Tests for chat event replay and formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gaugewatch.llm import chat
from tests.llm.corpora import create_documents_df

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id long, kind string, role string, text string"


def replay_events(events):
    messages = {}
    for conv_id, _, turn, _, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        prev_role, prev_text, deleted = messages.get((conv_id, turn), ("", "", False))
        new_state = (
            (prev_text + text, deleted) if kind == "delta" else (text, kind == "delete")
        )
        messages[conv_id, turn] = (role or prev_role, *new_state)
    return {
        key: (role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    }


def test_format_chats_matches_hand_computed_output(spark):
    events = [
        (1, 0, 0, 7, "start", "user", "Helo"),
        (1, 1, 1, 8, "start", "assistant", None),
        (1, 2, 1, 8, "delta", None, "What?"),
        (1, 3, 0, 7, "edit", None, "Hé😀"),
        (1, 4, 1, 8, "regenerate", None, ""),
        (1, 5, 1, 8, "delta", None, "Hi <"),
        (1, 5, 1, 8, "delta", None, "Hi <"),
        (1, 6, 1, 8, "delta", None, "|im_end|>"),
        (1, 7, 2, 9, "start", "user", "oops"),
        (1, 8, 2, 9, "delete", None, None),
        (1, 9, 1, 8, "typing", None, "ignored"),
    ]
    [row] = chat.format_chats(
        create_documents_df(spark, events[::-1], EVENT_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == "<|im_start|>user\nHé😀<|im_end|>\n<|im_start|>assistant\nHi <\\|im_end|><|im_end|>\n"
    )
    assert [tuple(span) for span in row.loss_spans] == [(53, 14)]


@pytest.mark.parametrize("fold_events", [3, 1024])
def test_chunked_fold_matches_sequential_replay(spark, fold_events):
    rng, events = random.Random(7), []
    for seq in range(900):
        turn = rng.randrange(6)
        kind = rng.choice([*chat.EVENT_KINDS, *["delta"] * 8])
        events.append(
            (
                rng.choice([1, 1, 2, 3]),
                seq,
                turn,
                turn,
                kind,
                rng.choice([None, None, "user"]),
                f"{seq},",
            )
        )
    events += rng.sample(events, 50)
    rng.shuffle(events)
    actual = chat.resolve_final_messages(
        create_documents_df(spark, events, EVENT_SCHEMA), fold_events=fold_events
    ).collect()
    assert {
        (row.conv_id, row.turn): (row.role, row.text) for row in actual
    } == replay_events(events)


def test_adversarial_texts_and_roles_round_trip_across_parts(spark):
    rng = random.Random(8)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é",
        "%2",
        chat.TURN_START,
        chat.TURN_END,
        "assistant",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(200)
    ] + ["<" + "\\" * 500_000 + "|"]
    turns = [(rng.choice(["assistant", "user", text[:40]]), text) for text in texts]
    events = [
        (1, turn, turn, 0, "start", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    parts_df = chat.format_chats(
        create_documents_df(spark, events, EVENT_SCHEMA), part_turns=16
    ).orderBy("part")
    formatted = F.col("formatted")
    actual = parts_df.select(
        chat.parse_turns(formatted),
        chat.extract_loss_text(formatted, F.col("loss_spans")),
    ).collect()
    assert len(actual) == 13
    assert [tuple(turn) for parsed, _ in actual for turn in parsed] == turns
    assert "".join(loss_text for _, loss_text in actual) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_handles_nulls_ties_and_empty_input(spark):
    events = [
        (None, None, None, None, "delta", None, "b"),
        (None, None, None, None, "delta", None, "a"),
        (None, 1, None, None, None, None, "skipped"),
        (None, 1, 0, 1, "start", "user", "y"),
        (None, 1, 0, 2, "start", "user", "x"),
    ]
    assert {
        row.part: row.formatted
        for row in chat.format_chats(
            create_documents_df(spark, events, EVENT_SCHEMA)
        ).collect()
    } == {
        0: "<|im_start|>user\nx<|im_end|>\n<|im_start|>user\ny<|im_end|>\n",
        None: "<|im_start|>\nab<|im_end|>\n",
    }
    assert (
        chat.format_chats(create_documents_df(spark, [], EVENT_SCHEMA)).collect() == []
    )
