"""Writing conversations as training text, and reading them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which role may follow which, and whose text is learnt.

    ``turns`` is a finite-state machine: from the state on the left, the roles
    on the right may speak, and each leads to the state of its name. ``last`` are the
    states a conversation may end in. ``begin`` and ``end`` may be any two marks of
    two or more characters without line feeds, whose first two characters are no backslashes.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    turns: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)
    learnt: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for mark in self.marks:
            if len(mark) < 2 or "\n" in mark or "\\" in mark[:2]:
                raise ValueError(f"{mark!r} can't mark turns")

    @property
    def marks(self) -> tuple[str, str]:
        return self.begin, self.end

    def segments(self, role: str, text: str) -> list[dict]:
        """The pieces of one turn in order; only the text itself can count for the loss."""
        return [{"text": f"{self.begin}{escape_role(role, self.marks)}\n", "loss": False}, {"text": escape(text, self.marks), "loss": role in self.learnt},
                {"text": f"{self.end}\n", "loss": False}]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn in formatted text."""
        pattern = re.compile(f"{re.escape(self.begin)}([^\n]*)\n(.*?){re.escape(self.end)}\n", re.DOTALL)
        at = 0
        while at < len(formatted):
            turn = pattern.match(formatted, at)
            if not turn:
                raise ValueError(f"no turn starts at character {at}")
            yield unescape_role(turn[1], self.marks), unescape(turn[2], self.marks)
            at = turn.end()


MARKS = (ChatTemplate.begin, ChatTemplate.end)


@cache
def mark_patterns(marks: tuple[str, ...]) -> tuple[re.Pattern, re.Pattern]:
    """Find the first characters of possible marks, and the backslashes that escaping puts after them."""
    pairs = sorted({(re.escape(m[0]), re.escape(m[1])) for m in marks})
    return (re.compile("|".join(rf"{a}(?=\\*{b})" for a, b in pairs)),
            re.compile(r"\\(?:" + "|".join(rf"(?<={a}\\)(?=\\*{b})" for a, b in pairs) + ")"))


def escape(text: str, marks: tuple[str, ...] = MARKS) -> str:
    """Put a backslash between the first two characters of every mark, and one more where there are some already, so no mark can appear."""
    return mark_patterns(marks)[0].sub(r"\g<0>\\", text)


def unescape(text: str, marks: tuple[str, ...] = MARKS) -> str:
    return mark_patterns(marks)[1].sub("", text)


def escape_role(role: str, marks: tuple[str, ...] = MARKS) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"), marks)


def unescape_role(role: str, marks: tuple[str, ...] = MARKS) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role, marks))


def format_chats(conversations: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format each turn, in the order of ``turn`` within ``conv_id``.

    Returns per row of ``conversations``: ``conv_id``, ``turn``, ``segments`` (pieces
    of text, each with its ``loss`` flag) and ``in_order``, whether the
    role may speak there; after a turn out of order, the next is judged from
    the role that spoke. Joining all pieces of a conversation gives
    its training text. Null texts and roles are empty, null turns come first,
    rows with the same turn go by role and text, and rows without a ``conv_id`` form one
    conversation. Both may be of any type that can be sorted. Further columns are ignored.

    Tasks read sorted rows one after the other, so a conversation may be
    longer than memory.
    """
    template = template or ChatTemplate()

    def run(batches):
        conversation, state = object(), ""
        for batch in batches:
            segments, in_order = [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv != conversation:
                    conversation, state = conv, ""
                role = role or ""
                in_order.append(role in template.turns.get(state, ()))
                segments.append(template.segments(role, text or ""))
                state = role
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(segments, pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()}))),
                 pa.array(in_order)], ["conv_id", "turn", "segments", "in_order"])
    rows = conversations.select("conv_id", "turn", "role", "text")
    kinds = dict(rows.dtypes)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, segments array<struct<text: string, loss: boolean>>, in_order boolean"))


def summarize_chats(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Read formatted conversations back and describe each in one row.

    ``formatted`` is the result of ``format_chats``, whose order is used as it
    is. Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text,
    line feed for each turn), ``loss_chars`` and ``loss_sha256`` (of all text that counts for
    the loss), ``formatted_chars``, and ``valid``, whether the turns follow the template's order to an allowed end.
    """
    template = template or ChatTemplate()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

    def run(batches):
        conversation, started = None, False
        turns = loss = None
        n = loss_chars = chars = 0
        valid, role = True, ""

        def row():
            return (conversation, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid and role in template.last)
        for batch in batches:
            rows = []
            for conv, segments, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order")), strict=True):
                if not started or conv != conversation:
                    if started:
                        rows.append(row())
                    conversation, started, valid = conv, True, True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    n = loss_chars = chars = 0
                whole = "".join(s["text"] for s in segments)
                chars += len(whole)
                for role, text in template.read(whole):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                learnt = unescape("".join(s["text"] for s in segments if s["loss"]), template.marks)
                loss.update(learnt.encode())
                loss_chars += len(learnt)
                valid = valid and in_order
            yield batch_of(rows, batch.schema.field("conv_id").type)
        if started:
            yield batch_of([row()], batch.schema.field("conv_id").type)

    def batch_of(rows, id_type):
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
    return formatted.mapInArrow(run, f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                     "formatted_chars long, valid boolean")
