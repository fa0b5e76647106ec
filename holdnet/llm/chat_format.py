"""Conversations as training text that can be read back exactly.

A turn is written as::

    ### role: text
    </turn>

The marks ``###`` and ``</turn>`` may also stand in a text. There they get a
backslash, and one more if backslashes precede them already, so that reading is
the exact inverse of writing. Every turn is read back right after it is
written; it is written plainly if that gives the turn, and with its marks
escaped otherwise.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdnet.llm.scratch import in_parts, save

TRAINED_ROLE = "assistant"
CLOSE = "\n</turn>\n"
# Each starts at the first backslash of a run, so that a long run is read once.
MARK = re.compile(r"(?<!\\)(\\*)(#{3,}|</turn>)")
ESCAPED = re.compile(r"(?<!\\)\\(\\*)(#{3,}|</turn>)")
PLAIN_MARK = re.compile(r"(?<![\\#])###|(?<!\\)</turn>")
# A role may hold anything too; what could end it is written as its code point.
ROLE_BREAK = re.compile(r"[\\:\n#<]")
ROLE_CODE = re.compile(r"\\(\d+);")
HEAD = re.compile(r"### ((?:[^\\:\n#<]|\\\d+;)*): ")


def escape(text: str) -> str:
    return MARK.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def read_turns(text: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and start and end of the written text, of every turn; None if the text breaks the grammar."""
    turns, at = [], 0
    while at < len(text):
        head = HEAD.match(text, at)
        mark = head and PLAIN_MARK.search(text, head.end())
        if not mark or mark.start() <= head.end() or text[mark.start() - 1 : mark.end() + 1] != CLOSE:
            return None
        role = ROLE_CODE.sub(lambda code: chr(int(code[1])), head[1])
        start, end = head.end(), mark.start() - 1
        turns.append((role, unescape(text[start:end]), start, end))
        at = mark.end() + 1
    return turns


def write_turn(role: str | None, text: str | None) -> str:
    """One turn in the format; null roles and texts are empty."""
    role, text = role or "", text or ""
    head = "### " + ROLE_BREAK.sub(lambda c: f"\\{ord(c[0])};", role) + ": "
    for body in (text, escape(text)):
        turns = read_turns(head + body + CLOSE)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return head + body + CLOSE
    raise ValueError(f"a turn of {role!r} can't be read back")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write conversations ``(conv_id, turn, role, text)`` turn by turn.

    Returns ``conv_id, turn, formatted, mask_start, mask_end``. In order of
    ``turn``, then of ``formatted``, a conversation's rows make up its text. The
    mask marks the characters of ``formatted`` that a model is trained on, and is
    null in turns of other roles. Repeated rows are all written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            written = [write_turn(*x) for x in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            spans = [x[2:] if x[0] == TRAINED_ROLE else (None, None) for (x,) in map(read_turns, written)]
            masks = [pa.array([s[i] for s in spans], pa.int32()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(written, pa.string()), *masks], ["conv_id", "turn", "formatted", "mask_start", "mask_end"]
            )

    fields = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    return fields.mapInArrow(run, "conv_id bigint, turn bigint, formatted string, mask_start int, mask_end int")


class Digest:
    """What a conversation's written turns say, taken up one by one."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text, _, _ in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if start is not None:
            trained = unescape(formatted[start:end])
            self.loss.update(trained.encode())
            self.loss_chars += len(trained)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Read written conversations and summarise what each one says.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, line break, text, line
    break of every turn), ``loss_chars`` and ``loss_sha256`` (of the text under
    the loss mask, unescaped), and ``formatted_chars``. A task holds one turn at
    a time, so a conversation may be of any length. Rows without a ``conv_id``
    are one conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in in_parts(batches, "formatted"):
            done = []
            for conv_id, _, *written in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Digest(conv_id)
                current.add(*written)
            yield batch_of(done)
        if current:
            yield batch_of([current.row()])

    in_order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return in_order.mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def write_and_read_back(conversations: DataFrame) -> DataFrame:
    """Format conversations into a table and return what ``read_back`` finds in it."""
    written, _ = save(format_conversations(conversations), "formatted-conversations")
    return read_back(written)
