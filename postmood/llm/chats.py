"""Format conversations as text for training, so that it reads back exactly.

The text follows a small grammar: a turn is START, its role, a line break, its
text, END and a line break. `parse` reads it deterministically. A turn is first
written as it is and parsed again. If the roles and texts that come back are not
those that went in, because a text holds a control string or a role a line
break, the conflicting content is escaped, and again until they are identical.
A conversation parses as its turns do, one after the other, so each turn is
settled alone, before anything is shuffled.

The turns are then joined in order into pieces of about PIECE_CHARS characters.
Almost every conversation is one piece. A task holds a piece at a time, never a
whole long conversation. Each piece lists the stretches that count for the loss:
the texts of the assistant's turns.

Turns are ordered by number, those without one first, and equal numbers by role
and formatted text. Null roles and texts count as empty ones. Repeated rows are turns of
their own. Rows without a conversation id form one conversation. Other columns
are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: Strings that mean something to a model; no text may hold one unescaped.
CONTROL = re.compile(r"<\|(?:im_start|im_end|endoftext)\|>")

#: The role whose texts count for the loss.
LEARNED = "assistant"

PIECE_CHARS = 1 << 20

#: Characters and rows that a task returns at once.
_BATCH_CHARS, _BATCH_ROWS = 4 << 20, 4096

_PIECES = "piece bigint, formatted string, loss array<struct<start: bigint, end: bigint>>"
_DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escaped(text: str) -> str:
    """The text with one more backslash in each `<|`, `<\\|`, `<\\\\|` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text with one backslash less in each `<\\|`, `<\\\\|` and so on."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(text: str) -> list[tuple[str, int, int]]:
    """The role of each turn, and where its text starts and ends, still escaped.
    Raises ValueError where the text breaks the grammar."""
    turns, at = [], 0
    while at < len(text):
        begin = text.find("\n", at) + 1
        end = text.find(END, begin)
        if not text.startswith(START, at) or not begin or not text.startswith("\n", end + len(END)):
            raise ValueError(f"no turn at {at}")
        if end < 0 or CONTROL.search(text, at + len(START), end):
            raise ValueError(f"misplaced control string in the turn at {at}")
        turns.append((unquote(text[at + len(START) : begin - 1]), begin, end))
        at = end + len(END) + 1
    return turns


def rendered(role: str, text: str) -> tuple[str, int, int]:
    """One turn, escaped as far as it must be to read back identical, and where
    its text starts and ends."""
    for header, body in ((role, text), (role, escaped(text)), (quote(role), escaped(text))):
        piece = f"{START}{header}\n{body}{END}\n"
        try:
            turns = parse(piece)
        except ValueError:
            continue
        if [(name, unescaped(piece[begin:end])) for name, begin, end in turns] == [(role, text)]:
            return piece, turns[0][1], turns[0][2]
    raise AssertionError("a fully escaped turn must read back identical")


def _rows(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, chars: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of limited size."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += chars(row)
        if size >= _BATCH_CHARS or len(waiting) >= _BATCH_ROWS:
            yield pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*waiting), schema)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.record_batch([pa.array(x, field.type) for x, field in zip(zip(*waiting), schema)], schema=schema)


def _mapped(frame: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], kinds: str, chars: Callable[[tuple], int]) -> DataFrame:
    """The frame's batches mapped to rows with the columns `kinds`."""
    schema = frame.sparkSession.createDataFrame([], kinds).toArrow().schema
    return frame.mapInArrow(lambda batches: _in_batches(rows(batches), schema, chars), kinds)


def _rendered_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, turn, role, text in _rows(batches, "conv_id", "turn", "role", "text"):
        yield conv_id, turn, role or "", *rendered(role or "", text or "")


def _pieces(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """Turns in order, joined to pieces that end with the turn that fills them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = _rows(batches, "conv_id", "role", "rendered", "start", "end")
        for conv_id, turns in groupby(rows, itemgetter(0)):
            piece, size, parts, loss = 0, 0, [], []
            for _, role, text, start, end in turns:
                if size >= limit:
                    yield conv_id, piece, "".join(parts), loss
                    piece, size, parts, loss = piece + 1, 0, [], []
                if role == LEARNED:
                    loss.append({"start": size + start, "end": size + end})
                parts.append(text)
                size += len(text)
            yield conv_id, piece, "".join(parts), loss

    return join


def format_chats(conversations: DataFrame, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Conversations as text: conv_id, piece (0 for the first one of each
    conversation), formatted, and loss (start and end in characters, end
    exclusive). All pieces of a conversation stand in one partition, in order."""
    turns = conversations.select("conv_id", "turn", "role", "text")
    conv_id, turn = (f"{name} {turns.schema[name].dataType.simpleString()}" for name in ("conv_id", "turn"))
    kinds = f"{conv_id}, {turn}, role string, rendered string, start bigint, end bigint"
    dealt = (
        _mapped(turns, _rendered_turns, kinds, lambda row: len(row[3]))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "rendered")
    )
    return _mapped(dealt, _pieces(piece_chars), f"{conv_id}, {_PIECES}", lambda row: len(row[2]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = _rows(batches, "conv_id", "formatted", "loss")
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss in pieces:
            formatted_chars += len(text)
            for role, start, end in parse(text):
                n_turns += 1
                turns.update(f"{role}\n{unescaped(text[start:end])}\n".encode())
            for span in loss:
                part = unescaped(text[span["start"] : span["end"]])
                loss_chars += len(part)
                learned.update(part.encode())
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), formatted_chars


def read_digests(formatted: DataFrame) -> DataFrame:
    """What the output of `format_chats` says, read back from it: per
    conversation the number of turns, a digest of all roles and texts (each
    followed by a line break), characters and digest of all text that counts for
    the loss, and the length of the formatted text."""
    conv_id = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}"
    return _mapped(formatted, _read, f"{conv_id}, {_DIGESTS}", lambda row: 200)
