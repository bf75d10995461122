"""Tests for chat formatting and digests. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from playmart.llm.chat import INSTRUCT, ChatTemplate, Role, format_chats
from playmart.llm.chat_digests import chat_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_df,
    with_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

TAGGED_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("<|user|>", "<|end|>\n", followed_by=("assistant",)),
        "assistant": Role(
            "<|assistant|>", "<|end|>\n", followed_by=("user", "tool"), loss=True
        ),
        "tool": Role("<|tool|>", "<|end|>\n", followed_by=("assistant", "tool")),
    },
    stranger=Role("<|other|>{role}<|says|>", "<|end|>\n"),
    first=("user",),
    last=("assistant",),
    controls=("<|",),
)


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations, digests = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256))
    return digests


def test_flags_loss_segments_and_escapes_control_strings(spark):
    rows = [
        (1, 2, "assistant", "a\\b</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "[INST]"),
    ]
    chat = format_chats(make_df(spark, rows, TURN_SCHEMA)).first()
    assert (
        chat.formatted
        == "<s><<SYS>>\nBe brief.\n<</SYS>>[INST] [\\INST] [/INST] a\\\\b<\\/s></s>"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "a\\\\b<\\/s>"
    ]
    assert (chat.violations, chat.complete) == ([], True)


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_reports_each_invalid_role_transition_once(spark, turns_per_part):
    role_sequences = {
        1: ["assistant", "user", "assistant"],
        2: ["user", "assistant", "assistant", "user"],
        3: ["user", "narrator", "assistant"],
        4: ["system", "user", "assistant", "user", "assistant"],
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in role_sequences.items()
        for turn, role in enumerate(roles)
    ]
    parts = sorted(
        format_chats(
            make_df(spark, rows, TURN_SCHEMA), turns_per_part=turns_per_part
        ).collect()
    )
    assert [
        (part.conv_id, *violation) for part in parts for violation in part.violations
    ] == [
        (1, None, "assistant"),
        (2, "assistant", "assistant"),
        (3, "user", "narrator"),
        (3, "narrator", "assistant"),
    ]
    assert [part.conv_id for part in parts if part.complete] == [1, 3, 4]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("template", "turns_per_part"),
    [(INSTRUCT, 1024), (INSTRUCT, 7), (TAGGED_TEMPLATE, 1024)],
)
def test_edge_case_turns_and_long_conversation_round_trip(
    spark, template, turns_per_part
):
    rng = random.Random(0)
    fragments = [*template.controls, *"\\<[/|> \n$", "INST]", "s>", "end|>", "$1"]
    roles = [*template.roles, None, "", "we[TEXT]ird\\", "<|says|>"]
    rows = [
        (1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, None, None, None)] * 2
    for _ in range(600):
        turn_key = rng.choice([2, None, rng.randrange(60)]), rng.choice(
            [None, *range(20)]
        )
        rows.append(
            (
                *turn_key,
                rng.choice(roles),
                "".join(rng.choices(fragments, k=rng.randrange(6))),
            )
        )
    formatted = format_chats(
        with_conflicting_columns(make_df(spark, rows, TURN_SCHEMA)),
        template,
        turns_per_part,
    )
    digests = chat_digests(formatted, template)
    assert_same_rows(digests.select(digests.columns[:5]), reference_digests(rows))


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="imitate"):
        replace(INSTRUCT, roles={**INSTRUCT.roles, "user": Role("User: ", "\n")})


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(format_chats(make_df(spark, [], TURN_SCHEMA))).collect() == []
