"""Chat transcripts as training text with a loss mask.

A finite-state machine over the roles checks the order of turns, and a
declarative template turns each of them into text segments, each flagged as
counting towards the loss or not. Marker strings that occur inside a message
are broken up by an escape character and can be restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\x1b"


class ChatTemplate(NamedTuple):
    """``opens`` maps a role to the marker before its text, ``close`` ends every
    turn and ``learned`` names the roles whose texts count towards the loss.
    Other roles are spelled out between ``role`` and ``text``. ``follows`` maps
    a state (the last role, or ``""`` at the start) to the roles that may come
    next. The first character of a marker occurs nowhere else in a marker.
    """

    opens: dict[str, str]
    close: str
    role: str
    text: str
    learned: frozenset[str]
    follows: dict[str, frozenset[str]]

    @property
    def markers(self) -> list[str]:
        return [*self.opens.values(), self.close, self.role, self.text]


INSTRUCT = ChatTemplate(
    opens={"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"},
    close="</s>", role="[ROLE]", text="[TEXT]", learned=frozenset({"assistant"}),
    follows={"": frozenset({"system", "user"}), "system": frozenset({"user"}),
             "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})


def escape(text: str, template: ChatTemplate) -> str:
    text = text.replace(ESCAPE, ESCAPE + "0")
    for marker in template.markers:
        text = text.replace(marker, marker[0] + ESCAPE + "1" + marker[1:])
    return text


def unescape(text: str) -> str:
    return text.replace(ESCAPE + "1", "").replace(ESCAPE + "0", ESCAPE)


def turn_segments(role: str, text: str, template: ChatTemplate) -> list[tuple[str, bool]]:
    """The text segments of one turn, each with its loss flag."""
    opening = template.opens.get(role) or (
        template.role + escape(role, template) + template.text)
    return [(opening, False), (escape(text, template), role in template.learned),
            (template.close, False)]


def format_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """``conv_id, position, segment, loss, in_order`` of every conversation.

    ``turns`` has ``conv_id, turn, role, text``, a row per turn. Turns are taken
    by ``turn``, then role and text, NULLs first; NULL roles and texts are empty
    strings, repeated rows are turns of their own, and a NULL ``conv_id`` is one
    conversation. ``in_order`` is false on turns that the template's role order
    does not allow; they are formatted all the same. A conversation's segments
    stay together in ``position`` order. Rows stream through a task, so a
    conversation of any length needs no more memory than one batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), "", 0
        for batch in batches:
            out: list[tuple] = []
            for conv, role, text in zip(*(batch.column(c).to_pylist()
                                          for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, state, position = conv, "", 0
                in_order = role in template.follows.get(state, frozenset())
                for segment, loss in turn_segments(role, text, template):
                    out.append((conv, position, segment, loss, in_order))
                    position += 1
                state = role
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                names=["conv_id", "position", "segment", "loss", "in_order"])

    rows = turns.select(F.col("conv_id").cast("long"), "turn",
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                          for c in ("role", "text")])
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, "conv_id long, position long, segment string, loss boolean, "
                             "in_order boolean"))


class _Reader:
    """Reads turns and the text under the loss mask back from formatted segments."""

    def __init__(self, conv: int | None, template: ChatTemplate):
        self.conv, self.template = conv, template
        self.roles = {marker: role for role, marker in template.opens.items()}
        self.opening = re.compile("|".join(map(re.escape, [*self.roles, template.role])))
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.in_order, self.rest = True, ""

    def add(self, segment: str, loss: bool, in_order: bool) -> None:
        self.chars += len(segment)
        self.in_order &= in_order
        if loss:
            plain = unescape(segment)
            self.loss_chars += len(plain)
            self.learned.update(plain.encode())
        self.rest += segment
        while self.template.close in self.rest:
            turn, self.rest = self.rest.split(self.template.close, 1)
            marker = self.opening.match(turn)[0]
            role, text = self.roles.get(marker), turn[len(marker):]
            if role is None:
                role, text = text.split(self.template.text, 1)
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.n_turns += 1

    def row(self) -> tuple:
        return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.learned.hexdigest(), self.chars, self.in_order)


def chat_digests(segments: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """A row per conversation of ``format_chats`` output, from reading that text back.

    ``turns_sha256`` covers role, newline, text, newline of each turn, and
    ``loss_sha256`` the text under the loss mask, both after unescaping."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, done = None, []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 7
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                    pa.bool_()))],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                       "formatted_chars", "in_order"])

        for batch in batches:
            for conv, segment, loss, in_order in zip(*(
                    batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss", "in_order"))):
                if reader is None or conv != reader.conv:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(conv, template)
                reader.add(segment, loss, in_order)
            yield rows()
        if reader:
            done.append(reader.row())
            yield rows()

    return segments.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, "
                                    "loss_chars long, loss_sha256 string, formatted_chars long, "
                                    "in_order boolean")
