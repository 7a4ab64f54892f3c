"""Test chat formatting and round-trip parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from monthwise.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from monthwise.llm.queries import chat_digests
from tests.support import get_single_row, get_physical_plan, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_rendered_chats(chats_df, template=DEFAULT_TEMPLATE):
    formatted_col = col("formatted")
    columns = parse_turns(formatted_col, template), extract_loss_texts(
        formatted_col, col("loss_spans"), template
    )
    parsed = rows(chats_df.select("conv_id", "part", *columns))
    return [
        (conv_id, part, list(map(tuple, turns)), loss_texts)
        for conv_id, part, turns, loss_texts in parsed
    ]


def test_merges_consecutive_turns_with_same_role(frame):
    turns = [
        (1, 3, "assistant", "</s>"),
        (1, 0, "user", "😀 \\x"),
        (1, 2, "assistant", "Hi"),
        (1, 10, "user", "Bye"),
    ]
    row = get_single_row(format_chats(frame(TURNS_SCHEMA, *turns)))
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|>😀 \\x<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Hi<|im_next|><\\/s><|im_end|>"
        "<|im_start|>user<|im_sep|>Bye<|im_end|>"
    )
    assert [
        row["formatted"][start : start + length] for start, length in row["loss_spans"]
    ] == ["Hi", "<\\/s>"]


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("[INST] ", "[/INST]", "^+", "</s>\n", ("$1",))],
)
def test_adversarial_texts_and_roles_round_trip_without_token_injection(
    frame, template
):
    rng = random.Random(0)
    tokens = [
        template.start,
        template.body,
        template.joint,
        template.end,
        *template.reserved,
    ]
    fragments = [
        *tokens,
        *(t[0] for t in tokens),
        *(t[1:] for t in tokens),
        "\\",
        "\\",
        "\\",
        "\n",
        "é😀",
    ]
    roles = ["user", "assistant", "assistant", f"x{template.body}"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(12))))
            for _ in range(rng.randint(1, 8))
        ]
        for _ in range(150)
    ]
    turns_df = frame(
        TURNS_SCHEMA,
        *((n, i, *turn) for n, chat in enumerate(chats) for i, turn in enumerate(chat)),
    )
    formatted_df = format_chats(turns_df, template)
    assert parse_rendered_chats(formatted_df, template) == [
        (n, 0, chat, [text for role, text in chat if role == "assistant"])
        for n, chat in enumerate(chats)
    ]
    for conv_id, text in rows(formatted_df, "conv_id", "formatted"):
        assert text.count(template.end) + text.count(template.joint) == len(
            chats[conv_id]
        )
        assert not any(token in text for token in template.reserved)


def test_handles_null_duplicate_long_and_empty_inputs(frame):
    long_text = "long </s> " * 100_000
    edge_cases = [
        (1, None, "assistant", long_text),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    edge_cases += [
        (1, 0, None, None),
        (None, 1, "assistant", None),
        (None, 0, "user", ""),
    ]
    schema = f"{TURNS_SCHEMA}, part int, position int, messages int"
    assert parse_rendered_chats(
        format_chats(frame(schema, *((*row, 0, 0, 0) for row in edge_cases)))
    ) == [
        (None, 0, [("user", ""), ("assistant", "")], [""]),
        (
            1,
            0,
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", long_text),
            ],
            [long_text],
        ),
    ]
    assert format_chats(frame(schema)).count() == 0


@pytest.mark.parametrize("conv_id", [5, None])
def test_splits_long_conversation_into_parts(frame, conv_id):
    turns = [("assistant" if n % 3 else "user", str(n)) for n in range(250)]
    turns_df = frame(
        TURNS_SCHEMA,
        *((conv_id, 7 * n, *turn) for n, turn in reversed(list(enumerate(turns)))),
    )
    parsed = parse_rendered_chats(format_chats(turns_df, turns_per_part=100))
    assert [row[:3] for row in parsed] == [
        (conv_id, part, turns[100 * part : 100 * part + 100]) for part in range(3)
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(frame):
    plan = get_physical_plan(
        chat_digests(frame(TURNS_SCHEMA, (1, 0, "user", "a"), (2, 0, "user", "b")))
    )
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize(
    "marks", [{"start": "<<"}, {"end": "<\\n"}, {"joint": "<s"}, {"body": ":"}]
)
def test_rejects_control_tokens_vulnerable_to_injection(marks):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(**marks)
