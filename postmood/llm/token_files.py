"""Token ids in Arrow files that allow random access without copying.

Each file holds record batches of BATCH equal-length sequences: `ids`, a list
of `sequence` token ids, and `mask`, true where an id is not padding. Documents
follow one another in ascending order of their ids, cut wherever a sequence is
full; only a file's last sequence is padded. The index beside the files, a
Parquet table, says where each document lies, so a reader maps a file and takes
the batches it needs.

A null text counts as an empty one and has the end id alone. Repeated ids are
ordered by text. Documents without an id come first. Other columns are left out.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from postmood.llm.text_arrays import Texts, chunks
from postmood.llm.tokens import encoder, tokenizer_file
from postmood.storage import run_folder

SEQUENCE = 2048
BATCH = 128
END_ID = 2


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, which each executor reaches itself."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else os.path.abspath(folder))


class SequenceWriter:
    """Writes ids one after the other as equal-length sequences."""

    def __init__(self, sink: pa.NativeFile, sequence: int, kind: pa.DataType):
        self.sequence, self.kind = sequence, kind
        self.schema = pa.schema([("ids", pa.list_(kind, sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        full = self.sequence * BATCH
        if self.held >= full:
            ids = np.concatenate(self.waiting)
            for at in range(0, len(ids) - full + 1, full):
                self._write(ids[at : at + full])
            self.waiting = [ids[len(ids) // full * full :]]
            self.held = len(self.waiting[0])

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.sequence)
        padded = np.zeros(rows * self.sequence, self.kind.to_pandas_dtype())
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (padded, mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        self.writer.close()


def _write(folder: str, tokenizer: str, end_id: int, sequence: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = pa.uint16() if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        part = TaskContext.get().partitionId()
        name = f"part-{part:07d}.arrow"
        files, base = _open(folder)
        # A repeated attempt writes beside the first; a finished file appears whole.
        draft = f"{base}/.{name}-{uuid.uuid4().hex}"
        offset = 0
        with files.open_output_stream(draft) as sink:
            writer = SequenceWriter(sink, sequence, kind)
            for batch in chunks(batches):
                ids, counts = encode.encode(Texts(batch["text"]))
                ends = np.cumsum(counts)
                ids, counts = np.insert(ids, ends, end_id), counts + 1
                writer.add(ids)
                starts = offset + np.cumsum(counts) - counts
                offset += len(ids)
                yield pa.record_batch(
                    {
                        "file": pa.array([name] * batch.num_rows),
                        "doc_id": batch["doc_id"],
                        "place": pa.array(starts, pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()),
                    }
                )
            writer.close()
        if offset:
            files.move(draft, f"{base}/{name}")
        else:
            files.delete_file(draft)

    return write


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, sequence: int = SEQUENCE
) -> None:
    """Write the ids of every document, in ascending order of doc_id, below a
    new shared folder, and their index. `tokenizer` holds the contents of a
    tokenizer's file."""
    files, base = _open(f"{folder}/ids")
    files.create_dir(base)
    kind = documents.schema["doc_id"].dataType.simpleString()
    (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_write(f"{folder}/ids", tokenizer, end_id, sequence), f"file string, doc_id {kind}, place bigint, n_tokens bigint")
        .write.parquet(f"{folder}/index")
    )


class SequenceReader:
    """Reads stretches of ids from one file; only the batches that hold them
    are touched."""

    def __init__(self, folder: str, name: str):
        files, base = _open(folder)
        local = isinstance(files, fs.LocalFileSystem)
        self.source = pa.memory_map(f"{base}/{name}") if local else files.open_input_file(f"{base}/{name}")
        self.reader = pa.ipc.open_file(self.source)
        self.size = self.reader.schema.field("ids").type.list_size * BATCH
        self.at, self.ids = -1, np.zeros(0)

    def read(self, start: int, length: int) -> np.ndarray:
        parts = []
        for batch in range(start // self.size, (start + length - 1) // self.size + 1):
            if batch != self.at:
                self.at, self.ids = batch, self.reader.get_batch(batch)["ids"].flatten().to_numpy()
            low = batch * self.size
            parts.append(self.ids[max(0, start - low) : start + length - low])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                checks = []
                for file, place, size in zip(*(rows[x].to_pylist() for x in ("file", "place", "n_tokens"))):
                    if file != name:
                        name, reader = file, SequenceReader(folder, file)
                    checks.append(zlib.crc32(reader.read(place, size).astype("<u4")))
                yield pa.record_batch([*rows.columns, pa.array(checks, pa.int64())], [*rows.schema.names, "ids_crc32"])

    return read


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document's ids back from the files: doc_id, start (the ids of
    all documents before it), n_tokens and ids_crc32."""
    index = spark.read.parquet(f"{folder}/index")
    # One row a file: where its first id stands among all.
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    found = index.mapInArrow(_read(f"{folder}/ids"), ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in index.schema) + ", ids_crc32 bigint")
    return found.join(before, "file").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    folder = run_folder(spark, "token_files")
    write_token_files(spark.read.parquet(os.path.join(tables, "documents.parquet")), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_checksums(spark, folder)
