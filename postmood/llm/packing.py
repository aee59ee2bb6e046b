"""Pack documents into sequences of equal length, with hardly any padding.

Each task packs its documents online by the sum-of-squares rule. Its state is
the level array: how many windows stand open at each fill level. A document
goes to the level that leaves the smallest sum of the squared counts, which
keeps the levels even, so that a gap of almost any size is at hand. A document
longer than a window fills whole ones first and its rest is placed. At the end,
or when many windows are open, the emptiest are cut up to fill the fullest, so a
task leaves one padded sequence at most.

A null text counts as an empty one and has the end id alone. Repeated rows are
packed each by itself. Other columns are left out.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from postmood.llm.text_arrays import Texts, chunks
from postmood.llm.tokens import encoder, tokenizer_file

LENGTH = 4096
END_ID = 2

#: Windows that a task holds open at once.
OPEN = 1024

Piece = tuple[object, int, int, np.ndarray]  # document, its ids in all, ids before the piece, ids


class Packer:
    """Packs pieces into windows; `full` gets each window that is done."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open = length, most_open
        self.levels = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.full: list[list[Piece]] = []

    def add(self, document: object, ids: np.ndarray) -> None:
        whole = len(ids) // self.length * self.length
        for at in range(0, whole, self.length):
            self.full.append([(document, len(ids), at, ids[at : at + self.length])])
        if whole < len(ids):
            self._place((document, len(ids), whole, ids[whole:]))
        if self.levels.sum() > self.most_open:
            self.settle()

    def best_level(self, size: int) -> int:
        """The fill level, 0 for a new window, at which `size` more ids leave
        the smallest sum of squared counts; the fullest of equals."""
        after = 2 * self.levels[size:] + 1  # one window more at the level reached
        after[-1] = 0  # a full window is closed
        before = self.levels[: len(after)]
        change = after - np.where(before > 0, 2 * before - 1, 0)
        allowed = np.append(0, np.flatnonzero(before[1:]) + 1)
        return int(allowed[::-1][np.argmin(change[allowed][::-1])])

    def _place(self, piece: Piece) -> None:
        size = len(piece[3])
        level = self.best_level(size)
        window: list[Piece] = []
        if level:
            window = self.open[level].pop()
            self.levels[level] -= 1
        window.append(piece)
        if level + size == self.length:
            self.full.append(window)
        else:
            self.open.setdefault(level + size, []).append(window)
            self.levels[level + size] += 1

    def settle(self) -> None:
        """Fill the fullest open windows with what the emptiest hold, cutting
        pieces where a gap ends; one window at most stays open."""
        windows = [(level, window) for level in sorted(self.open, reverse=True) for window in self.open[level]]
        self.open, self.levels[:] = {}, 0
        spare: list[Piece] = []
        first, last = 0, len(windows) - 1
        while first <= last:
            level, window = windows[first]
            while level < self.length and (spare or last > first):
                if not spare:
                    spare = windows[last][1]
                    last -= 1
                document, total, start, ids = spare.pop()
                room = self.length - level
                if len(ids) > room:
                    spare.append((document, total, start + room, ids[room:]))
                    ids = ids[:room]
                window.append((document, total, start, ids))
                level += len(ids)
            if level == self.length:
                self.full.append(window)
            else:
                self.open[level] = [window]
                self.levels[level] = 1
            first += 1
        if spare:
            level = sum(len(piece[3]) for piece in spare)
            self.open[level] = [spare]
            self.levels[level] = 1

    def finish(self) -> None:
        self.settle()
        self.full += [window for windows in self.open.values() for window in windows]


def _pack(tokenizer: str, end_id: int, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, kind = encoder(tokenizer), Packer(length), None
        sequence = TaskContext.get().partitionId() << 33
        for batch in chunks(batches):
            kind = batch.schema.field("doc_id").type
            ids, counts = encode.encode(Texts(batch["text"]))
            ends = np.cumsum(counts)
            for document, own in zip(batch["doc_id"].to_pylist(), np.split(ids, ends[:-1])):
                packer.add(document, np.append(own, np.uint32(end_id)))
            yield _rows(packer.full, sequence, kind)
            sequence += len(packer.full)
            packer.full = []
        packer.finish()
        if packer.full:
            yield _rows(packer.full, sequence, kind)

    return pack


def _rows(windows: list[list[Piece]], sequence: int, kind: pa.DataType) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    sizes = [len(piece[3]) for piece in pieces]
    offsets = [int(x) for window in windows for x in np.cumsum([0, *(len(piece[3]) for piece in window[:-1])])]
    return pa.record_batch(
        {
            "doc_id": pa.array([piece[0] for piece in pieces], kind),
            "start": pa.array([piece[2] for piece in pieces], pa.int64()),
            "length": pa.array(sizes, pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(piece[3].astype("<u4")) for piece in pieces], pa.int64()),
            "doc_tokens": pa.array([piece[1] for piece in pieces], pa.int64()),
            "sequence_id": pa.array([sequence + at for at, window in enumerate(windows) for _ in window], pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
            "ids": pa.array([piece[3].astype("<u4").tobytes() for piece in pieces], pa.binary()),
        }
    )


def pack(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: where it begins in the document,
    where it lies in which sequence, and its ids (little-endian, four bytes
    each). `tokenizer` holds the contents of a tokenizer's file."""
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        _pack(tokenizer, end_id, length),
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents; the ids are given as checksums."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    return pack(documents, tokenizer_file("word_bpe_49k.json")).drop("ids")
