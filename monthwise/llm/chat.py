"""Format conversation turns as training texts with a loss mask, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from monthwise.operators.ordering import add_row_number

TURNS_PER_PART = 1_024


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``start`` role ``body`` text ``end``, with ``joint`` separating consecutive same-role turns.

    Texts and roles are escaped so they cannot be mistaken for these delimiters or for a ``reserved`` special token.
    Escaping inserts a backslash after the token's first character: ``</s>`` becomes ``<\\/s>``, and ``<\\/s>``
    becomes ``<\\\\/s>``. It is fully reversible and leaves all other text, including backslashes, unchanged.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        tokens = self._controls()
        forbidden_chars = {"\\", *(token[:1] for token in tokens)}
        if any(
            len(token) < 2 or token[0] == "\\" or forbidden_chars & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "Control strings must begin with a character that none holds later, and have no backslash"
            )
        if any(
            sum(other.startswith(token) for other in tokens) > 1 for token in tokens
        ):
            raise ValueError("No control string may be the beginning of another")

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._openings(r"\\++") + r"\\", "$1")

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.joint, self.end, *self.reserved

    def _openings(self, backslashes: str) -> str:
        """Matches the first character of a control string whose rest follows after some ``backslashes``."""
        suffixes = {}
        for token in self._controls():
            suffixes.setdefault(re.escape(token[0]), []).append(re.escape(token[1:]))
        lookarounds = (
            f"(?<={first})(?={backslashes}(?:{'|'.join(group)}))"
            for first, group in suffixes.items()
        )
        return f"([{''.join(suffixes)}])(?:{'|'.join(lookarounds)})"


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    *,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part`` and ``formatted``.

    ``loss_spans`` contains the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` text.
    Conversations longer than ``turns_per_part`` turns continue in parts 1, 2 and so on, so no task has to collect an
    entire one. Null texts and roles become empty strings, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept. Empty input
    produces empty output.
    """
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    order_by = [asc_nulls_last("turn"), "role", "text"]
    numbered = add_row_number(
        turns.select("conv_id", "turn", *filled_cols), ["conv_id"], order_by
    )
    escaped_cols = (template.escape(col(name)).alias(name) for name in ("role", "text"))
    part = floor((col("position") - 1) / turns_per_part).alias("part")
    parts = (
        numbered.select(
            "conv_id", part, struct("position", *escaped_cols).alias("turn")
        )
        .groupBy("conv_id", "part")
        .agg(_merge_adjacent_turns(sort_array(collect_list("turn"))).alias("messages"))
    )

    def render_message(message: Column) -> Column:
        texts = array_join(message["texts"], template.joint)
        return concat(
            lit(template.start),
            message["role"],
            lit(template.body),
            texts,
            lit(template.end),
        )

    formatted = array_join(transform("messages", render_message), "")
    spans = _loss_spans(col("messages"), template, trained_role)
    return parts.select(
        "conv_id", "part", formatted.alias("formatted"), spans.alias("loss_spans")
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse a formatted text back into its original turns, as an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(substring_index(message, template.body, 1))
        texts = substring_index(
            substring_index(message, template.body, -1), template.end, 1
        )
        return transform(
            split(texts, re.escape(template.joint)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    return flatten(
        transform(
            array_remove(split(formatted, re.escape(template.start)), ""), parse_message
        )
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return transform(
        spans,
        lambda span: template.unescape(
            formatted.substr(span["start"] + 1, span["length"])
        ),
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of an ordered array into messages, each with a ``role`` and its ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        def append_message(previous: Column, texts: Column) -> Column:
            return concat(
                previous,
                array(struct(turn["role"].alias("role"), texts.alias("texts"))),
            )

        last = try_element_at(messages, lit(-1))
        merged = append_message(
            F.slice(messages, 1, size(messages) - 1),
            array_append(last["texts"], turn["text"]),
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            append_message(messages, array(turn["text"]))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _loss_spans(messages: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Compute the start offset and length, in code points, of each ``trained_role`` text in the formatted output."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("offset"), spans.alias("spans"))

    def add_message(state: Column, message: Column) -> Column:
        def add_text(acc: Column, text: Column) -> Column:
            span = struct(acc["offset"].alias("start"), length(text).alias("length"))
            spans = when(
                message["role"] == trained_role, concat(acc["spans"], array(span))
            ).otherwise(acc["spans"])
            return make_state(acc["offset"] + length(text) + len(template.joint), spans)

        def finish(acc: Column) -> Column:
            return make_state(
                acc["offset"] - len(template.joint) + len(template.end), acc["spans"]
            )

        header_len = len(template.start) + length(message["role"]) + len(template.body)
        return aggregate(
            message["texts"],
            make_state(state["offset"] + header_len, state["spans"]),
            add_text,
            finish,
        )

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, length: int>>")
    )
    return aggregate(messages, initial_state, add_message)["spans"]
