"""Conversations of typed content parts as training text with a loss mask.

A visitor turns each part of a turn into text: text is escaped, and an image,
an audio clip or a document becomes a placeholder whose reference and expanded
number of tokens are recorded.  Control strings inside texts are escaped so
that the formatted text reads back into exactly the same turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.tables import ship_code

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
#: Control strings of common chat templates, which texts must not bring into a training text either.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
CONTROL = (TURN, BODY, END, *PLACEHOLDERS.values(), *FOREIGN)

# A control string is escaped by a backslash after its first character; one more is added where there are some already.
_FOLLOWS = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in sorted({c[0] for c in CONTROL})}
_RAW = re.compile("|".join(rf"{re.escape(first)}(?=\\*(?:{rest}))" for first, rest in _FOLLOWS.items()))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(first)})\\(?=\\*(?:{rest}))" for first, rest in _FOLLOWS.items()))

PART = "struct<type:string,text:string,ref:string,units:int>"
FORMATTED = ("formatted string, loss array<struct<start:int,end:int>>, "
             "attachments array<struct<turn:int,type:string,ref:string,position:int,tokens:int>>, attachment_tokens long")


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` gives it back."""
    return _RAW.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub("", text) if "\\" in text else text


def text_part(text: Column) -> Column:
    """Plain text as a list of one content part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units")))


class Formatter:
    """Visits the parts of one conversation in order and gathers its text, loss mask and attachments."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, turn: int, part: dict) -> None:
        kind = part["type"]
        if kind in PLACEHOLDERS:
            units = part["units"]
            self.attachments.append({"turn": turn, "type": kind, "ref": part["ref"], "position": self.length,
                                     "tokens": TOKENS_PER_UNIT[kind] * (1 if units is None else int(units))})
            self.write(PLACEHOLDERS[kind])
        else:
            self.write(escape(part["text"] or ""))

    def turn(self, number: int, role: str | None, parts: list[dict] | None) -> None:
        self.write(TURN + escape(role or "") + BODY)
        start = self.length
        for kind, near in groupby([] if parts is None else parts, key=lambda p: p["type"] if p["type"] in PLACEHOLDERS else "text"):
            if kind == "text":  # escaped as one, since a control string may be spread over several parts
                near = [{"type": kind, "text": "".join(part["text"] or "" for part in near)}]
            for part in near:
                self.visit(number, part)
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self.write(END)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, a list of
    ``PART``.  Turns are ordered by ``turn``, then role and parts; repeated
    rows are turns of their own, a null role or text is empty, and a part of
    an unknown type counts as text.  Returns ``conv_id`` and ``FORMATTED``:
    ``loss`` marks the assistant's words in code points of ``formatted``, and
    ``attachments`` the placeholders with what they stand for.  A conversation
    is put together in one task, as it becomes one row.
    """
    ship_code()
    whole = turns.select("conv_id", F.struct("turn", "role", "parts").alias("t")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("t")).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for found in frame["turns"]:
                out = Formatter()
                for number, t in enumerate(found):
                    out.turn(number, t["role"], t["parts"])
                rows.append(("".join(out.pieces), out.loss, out.attachments, sum(a["tokens"] for a in out.attachments)))
            made = pd.DataFrame(rows, columns=["formatted", "loss", "attachments", "attachment_tokens"])
            yield pd.concat([frame[["conv_id"]].reset_index(drop=True), made], axis=1)

    return whole.mapInPandas(run, f"conv_id long, {FORMATTED}")


def read_back(formatted: str, loss: list) -> tuple[list[tuple[str, str]], list[str]]:
    """The (role, text) turns of a formatted conversation, and the texts under its loss mask."""
    parts = [turn.removeprefix(TURN).partition(BODY) for turn in formatted.split(END)[:-1]]
    turns = [(unescape(role), unescape(body)) for role, _, body in parts]
    return turns, [unescape(formatted[span["start"]:span["end"]]) for span in loss]
