"""Formatting conversations for training, and finding each turn in the result.

A template is any function from a list of messages to a string.  Nothing is
known about its marks: it is called with one more turn each time, and what a
turn adds to the output is where that turn lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.rows import add_text_columns, quoted

Message = dict[str, str]
Template = Callable[[list[Message]], str]

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL_STRINGS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
#: Put into a control string of a text it makes that string harmless; an own one is doubled.
_ESCAPE = "␛"
_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")(.)", re.DOTALL)
_WRITTEN_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
#: A private-use character whose place in the output shows where a text goes.
_PROBE = "\ue000"
#: Turns whose prefixes are rendered from one common start.
WINDOW_TURNS = 64


def escape(text: str) -> str:
    """``text`` without any control string, reversibly."""
    return _CONTROL.sub(rf"\1{_ESCAPE}1", text.replace(_ESCAPE, f"{_ESCAPE}0"))


def unescape(text: str) -> str:
    return text.replace(f"{_ESCAPE}1", "").replace(f"{_ESCAPE}0", _ESCAPE)


def marked_turns(messages: list[Message]) -> str:
    """The library's own template: every turn between marks that no text can contain."""
    return "".join(f"{TURN}{escape(m['role'])}{TEXT}{escape(m['content'])}{END}" for m in messages)


def read_marked_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _WRITTEN_TURN.findall(formatted)]


@dataclass(frozen=True)
class Rendered:
    """A formatted conversation; spans are (start, end) in code points, one for each turn."""

    formatted: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewrites_history: bool


def _added(template: Template, messages: list[Message], window: int) -> list[tuple[str, int, int]] | None:
    """What each turn adds to the output, with the place of its text; None if earlier output changes."""
    found = []
    for first in range(0, len(messages), window):
        # The turn before the window keeps what a template does at its very start out of the window.
        context = messages[max(0, first - 1) : first]
        before = template(context) if context else ""
        for message in messages[first : first + window]:
            after = template([*context, message])
            probe = template([*context, message | {"content": _PROBE}])
            at = probe.find(_PROBE, len(before))
            if not after.startswith(before) or not probe.startswith(before):
                return None
            if at < 0:  # the template leaves this turn's text out
                at = end = len(after)
            else:
                end = len(after) - (len(probe) - at - 1)
            if end < at or after[:at] != probe[:at]:
                return None
            found.append((after[len(before) :], at - len(before), end - len(before)))
            context, before = [*context, message], after
    return found


def render_turns(template: Template, messages: list[Message]) -> Rendered:
    """Format a conversation and locate every turn and its text.

    Successive prefixes are rendered and consecutive outputs compared.  In a
    long conversation prefixes start at the current window of turns; the parts
    must then add up to the whole output, or all prefixes are rendered in full.
    A template that changes what it wrote for earlier turns is reported by
    ``rewrites_history``, without spans.
    """
    formatted = template(messages) if messages else ""
    for window in dict.fromkeys((WINDOW_TURNS, max(1, len(messages)))):
        parts = _added(template, messages, window)
        if parts is not None and "".join(part for part, _, _ in parts) == formatted:
            turns, texts, at = [], [], 0
            for part, start, end in parts:
                turns.append((at, at + len(part)))
                texts.append((at + start, at + end))
                at += len(part)
            return Rendered(formatted, turns, texts, False)
    return Rendered(formatted, [], [], True)


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``turns``, ``loss_spans``, ``rewrites_history``.

    ``turns`` holds the span of each turn, ``loss_spans`` that of each text by
    one of ``trained_roles``, as arrays of start and end in code points.  Rows
    are ordered by turn, then role and text; repeated rows are turns of their
    own.  Null roles and texts count as empty, rows without a conversation id
    form one conversation.  A conversation is one record of the output and so
    is put together in one task.
    """
    message = F.struct(
        F.col(quoted(turn_col)).alias("turn"),
        F.coalesce(F.col(quoted(role_col)), F.lit("")).alias("role"),
        F.coalesce(F.col(quoted(text_col)), F.lit("")).alias("content"),
    )
    grouped = turns.groupBy(F.col(quoted(conversation_col)).alias(conversation_col)).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )

    def render(messages: list[dict]) -> tuple:
        result = render_turns(template, [{"role": m["role"], "content": m["content"]} for m in messages])
        loss = [span for span, m in zip(result.texts, messages) if m["role"] in trained_roles]
        return result.formatted, result.turns, loss, result.rewrites_history

    fields = "formatted string, turns array<array<int>>, loss_spans array<array<int>>, rewrites_history boolean"
    return add_text_columns(grouped, "messages", fields, lambda: lambda rows: map(render, rows)).drop("messages")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the output of ``format_conversations`` with ``marked_turns`` says.

    ``n_turns`` and ``turns_sha256`` (role and text of each turn, each followed
    by a line feed) come from the marks, ``loss_chars`` and ``loss_sha256`` from
    the text under the loss spans, ``formatted_chars`` is the output's length.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def read(row: dict) -> tuple:
        text = row["formatted"]
        found = read_marked_turns(text)
        loss = "".join(unescape(text[start:end]) for start, end in row["loss_spans"])
        return len(found), digest("".join(f"{r}\n{t}\n" for r, t in found)), len(loss), digest(loss), len(text)

    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = formatted.withColumn("output", F.struct("formatted", "loss_spans")).drop("formatted", "turns", "loss_spans", "rewrites_history")
    return add_text_columns(rows, "output", fields, lambda: lambda found: map(read, found)).drop("output")
