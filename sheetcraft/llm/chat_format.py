"""Format conversations for training, and read formatted ones back.

A turn's content is a list of typed parts.  A visitor turns them into text:
text parts are escaped, and each image, audio clip or document becomes a
placeholder in its place, with its reference and the number of tokens it will
take recorded beside the text.  Marks such as ``<|im_start|>`` frame the turns.

Control strings inside texts cannot be taken for marks: every ``<`` followed
by pipes gets one more pipe, which reading back takes away.  Each turn is one
row, and a conversation is its rows in order, so no task holds a whole one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
LOSS_ROLE = "assistant"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")
PARTS = "array<struct<kind: string, text: string, ref: string, size: long>>"


def escape(text: str) -> str:
    return re.sub(r"<(\|+)", r"<|\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn; a part of another kind is an error."""

    text: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    #: Pixels, milliseconds and pages that take one token, and tokens one of them takes.
    RATES = {"image": (784, 1), "audio": (40, 1), "document": (1, 768)}

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}")(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def _attach(self, part: dict) -> None:
        per, each = self.RATES[part["kind"]]
        self.text.append(f"<|{part['kind']}|>")
        self.attachments.append({"kind": part["kind"], "ref": part["ref"],
                                 "tokens": -(-(part["size"] or 0) // per) * each})

    visit_image = visit_audio = visit_document = _attach


def format_turn(role: str | None, parts: list[dict] | None) -> tuple[str, list[dict]]:
    """The turn's text and its attachments in order; a null role or null content is empty."""
    visitor = PartVisitor()
    for part in parts or []:
        visitor.visit(part)
    name = escape(role or "").replace("\n", LINE)
    return f"{START}{name}\n{''.join(visitor.text)}{END}\n", visitor.attachments


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in formatted text, without placeholders."""
    for role, text in TURN.findall(formatted):
        yield unescape(role.replace(LINE, "\n")), unescape(PLACEHOLDER.sub("", text))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, attachments)`` for rows ``(conv_id, turn, role, parts)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [format_turn(role, parts) for role, parts in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            kept = pa.array([attached for _, attached in found], pa.list_(
                pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([text for text, _ in found], pa.string()), kept],
                ["conv_id", "turn", "formatted", "attachments"])

    kinds = [turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")]
    return turns.select("conv_id", "turn", "role", F.col("parts").cast(PARTS)).mapInArrow(
        run, f"conv_id {kinds[0]}, turn {kinds[1]}, formatted string, "
             "attachments array<struct<kind: string, ref: string, tokens: long>>")


class Digest:
    """Running sums of one conversation as read back from its formatted turns."""

    def __init__(self, conversation: object):
        self.conversation = conversation
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.formatted_chars += len(formatted)
        for role, text in read_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == LOSS_ROLE:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> dict:
        return {"conv_id": self.conversation, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation with what reading its turns back gives.

    Turns come in order; equal turn numbers are ordered by their text.  A
    task streams through its conversations and holds one turn at a time, so
    even a conversation with a third of all turns needs little memory.
    """
    fields = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = None
        for batch in batches:
            done = []
            for conversation, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or digest.conversation != conversation:
                    if digest:
                        done.append(digest.row())
                    digest = Digest(conversation)
                digest.add(text.as_py())
            yield pa.RecordBatch.from_pylist(done, fields)
        if digest:
            yield pa.RecordBatch.from_pylist([digest.row()], fields)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select(F.col("conv_id").cast("long"), "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def text_turns(conversations: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` with the text as the turn's only part."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"),
                    F.lit(None).cast("long").alias("size"))
    return conversations.select("conv_id", "turn", "role", F.array(part).alias("parts"))
