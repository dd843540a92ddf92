"""Chat formatting: turns made of typed parts, as training text with a loss mask.

A turn's content is a list of parts: text, images, audio and documents.  A
visitor flattens them in order.  Text is written out; every other part becomes
a placeholder, and its reference, its place and the number of tokens that it
takes once a model reads it are recorded beside the text.

A formatted turn reads ``<|start|>role<|says|>content<|end|>``.  In roles and
texts every ``<`` is followed by a backslash that is not part of the text, so
none of them can hold a mark, whatever stands beside it; taking those
backslashes out gives the text back.

Turns are formatted one by one and stay rows of their own, so a conversation
may be of any length.  Its text is that of its turns in order.

Defined results: a null role, text, part or list of parts is empty; a part of an
unknown kind becomes ``<|attachment|>`` with an unknown number of tokens; turns
with the same number follow each other by role, then by text; rows that repeat
are turns that repeat; turns without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SAYS, END = "<|start|>", "<|says|>", "<|end|>"
PLACEHOLDER = re.compile(r"<\|[a-z]+\|>")

#: ``size`` is the pixels of an image, the milliseconds of a recording or the pages of a document.
PARTS = "array<struct<type: string, text: string, ref: string, size: bigint>>"
PIXELS_PER_TOKEN = 28 * 28
MILLISECONDS_PER_TOKEN = 40
TOKENS_PER_PAGE = 512

READ_BACK = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<"), F.lit("<\\"))


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


class PartVisitor:
    """What a part of each kind becomes: its piece of text and, but for text, its tokens once expanded."""

    kinds = ("text", "image", "audio", "document")

    def text(self, part: Column) -> Column:
        return self._piece(escape(part["text"]), F.lit(0))

    def image(self, part: Column) -> Column:
        return self._piece(F.lit("<|image|>"), F.ceil(part["size"] / PIXELS_PER_TOKEN))

    def audio(self, part: Column) -> Column:
        return self._piece(F.lit("<|audio|>"), F.ceil(part["size"] / MILLISECONDS_PER_TOKEN))

    def document(self, part: Column) -> Column:
        return self._piece(F.lit("<|document|>"), part["size"] * TOKENS_PER_PAGE)

    def other(self, part: Column) -> Column:
        return self._piece(F.lit("<|attachment|>"), F.lit(None))

    def visit(self, part: Column) -> Column:
        visited = self.other(part)
        for kind in self.kinds:
            visited = F.when(part["type"] == kind, getattr(self, kind)(part)).otherwise(visited)
        return visited

    @staticmethod
    def _piece(text: Column, tokens: Column) -> Column:
        return F.struct(text.alias("piece"), tokens.cast("bigint").alias("tokens"))


def text_part(text: Column) -> Column:
    """The content of a turn that is one text."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None))).cast(PARTS)


def format_turns(turns: DataFrame, trained_role: str = "assistant", visitor: PartVisitor | None = None) -> DataFrame:
    """``conv_id, turn, role, formatted, loss, attachments`` of each row of ``conv_id, turn, role, content``.

    ``content`` holds parts as :data:`PARTS` describes (see :func:`text_part` for plain texts).
    ``loss`` lists the stretches (``start``, ``length``, in characters of
    ``formatted``) that a model is trained on: the texts of ``trained_role``.
    ``attachments`` lists ``kind, ref, start, tokens`` of all other parts.
    """
    visitor = visitor or PartVisitor()
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SAYS))
    pieces = F.coalesce(
        F.transform(
            F.filter("content", lambda part: part.isNotNull()),
            lambda part: F.struct(part["type"].alias("kind"), part["ref"].alias("ref"), visitor.visit(part).alias("as")),
        ),
        F.array(),
    )
    visited = turns.select("conv_id", "turn", "role", head.alias("head"), pieces.alias("pieces"))
    lengths = F.transform("pieces", lambda p: F.length(p["as"]["piece"]))

    def start(index: Column) -> Column:
        return F.length("head") + F.aggregate(F.slice(lengths, F.lit(1), index), F.lit(0), lambda a, n: a + n)

    placed = F.transform(
        "pieces",
        lambda p, i: F.struct(
            p["kind"].alias("kind"),
            p["ref"].alias("ref"),
            start(i).alias("start"),
            F.length(p["as"]["piece"]).alias("length"),
            p["as"]["tokens"].alias("tokens"),
        ),
    )

    def is_text(p: Column) -> Column:
        return F.coalesce(p["kind"] == "text", F.lit(False))

    loss = F.transform(F.filter("placed", is_text), lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length")))
    return visited.withColumn("placed", placed).select(
        "conv_id",
        "turn",
        "role",
        F.concat("head", F.array_join(F.transform("pieces", lambda p: p["as"]["piece"]), ""), F.lit(END)).alias("formatted"),
        F.when(F.col("role") == trained_role, loss).otherwise(F.array()).alias("loss"),
        F.transform(
            F.filter("placed", lambda p: ~is_text(p)),
            lambda p: F.struct(*[p[c].alias(c) for c in ("kind", "ref", "start", "tokens")]),
        ).alias("attachments"),
    )


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its placeholders."""
    role, content = formatted[len(START) : -len(END)].split(SAYS, 1)
    return unescape(role), unescape(PLACEHOLDER.sub("", content))


class _Reader:
    """Sums and digests of one conversation, fed turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss: list[dict]) -> None:
        role, text = read_turn(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        for span in loss:
            trained = unescape(formatted[span["start"] : span["start"] + span["length"]])
            self.loss.update(trained.encode())
            self.loss_chars += len(trained)
        self.turns += 1
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Checks of formatted conversations, taken from the output of :func:`format_turns` alone.

    For each ``conv_id``: the number of turns, a digest of all roles and texts,
    length and digest of the text under the loss mask, and the formatted length.
    A digest runs through a conversation in order, so its turns pass one task,
    a batch at a time; no more than a batch is ever held.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in READ_BACK.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        reader = None
        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                if reader is None or turn["conv_id"] != reader.conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(turn["conv_id"])
                reader.add(turn["formatted"], turn["loss"])
            yield rows(done)
        if reader:
            yield rows([reader.row()])

    in_order = (
        formatted.select(F.col("conv_id").cast("bigint"), "turn", "role", "formatted", "loss")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "formatted")
        .select("conv_id", "formatted", "loss")
    )
    return in_order.mapInArrow(read, READ_BACK)
