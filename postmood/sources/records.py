"""Read the records of CSV files whose quoted fields may hold line breaks, with
several tasks for each large file.

Spark's text reader cuts files at line breaks, and whether a line starts inside a
quoted field depends on all lines before it. So each part of a file is read for how
it ends, if it starts inside a field and if it doesn't. That settles how each part
starts. Then lines are joined to records. A record that parts share is joined from its
pieces, of which a part has two at most. Lines are checkpointed first: read anew, the
files could be cut at other places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.storage import shared_folder

#: The rest of a quoted field, and whole fields up to the end of the line. As in
#: Spark's reader, a quote within an unquoted field is text, and so is what stands
#: between a closing quote and the next comma.
_CLOSED = '(?:[^"]|"")*"(?:[^",][^,]*)?'
_FIELD = f'(?:"{_CLOSED}|[^",][^,]*|)'
_FROM_OUTSIDE, _FROM_INSIDE = f"^{_FIELD}(?:,{_FIELD})*$", f"^{_CLOSED}(?:,{_FIELD})*$"


def _inside(lines: pa.Array, before: bool) -> np.ndarray:
    """Whether each line ends inside a quoted field, if the first one starts there or not."""
    out, within = (~pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False) for pattern in (_FROM_OUTSIDE, _FROM_INSIDE))
    # Some lines end in one way however they start; others keep or turn what was before.
    settled = out == within
    last = np.maximum.accumulate(np.where(settled, np.arange(len(out)), -1))
    turns = np.cumsum(~settled & out)
    known = last >= 0
    return np.where(known, out[last], before) ^ ((turns - np.where(known, turns[last], 0)) % 2 == 1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """The lines of each batch, apart for each part of a file."""
    for batch in batches:
        file, start = batch["file"].to_numpy(), batch["start"].to_numpy()
        edges = np.flatnonzero((start[1:] != start[:-1]) | (file[1:] != file[:-1])) + 1
        for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            if end > begin:
                yield (int(file[begin]), int(start[begin])), batch["line"].slice(begin, end - begin)


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[int, int], tuple[bool, bool]] = {}
    for part, lines in _parts(batches):
        found[part] = tuple(bool(_inside(lines, before)[-1]) for before in found.get(part, (False, True)))
    yield pa.RecordBatch.from_pylist(
        [{"file": file, "start": start, "from_outside": out, "from_inside": within} for (file, start), (out, within) in found.items()],
        pa.schema({"file": pa.int64(), "start": pa.int64(), "from_outside": pa.bool_(), "from_inside": pa.bool_()}),
    )


def _joined(batches: Iterator[pa.RecordBatch], starts_inside: set[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Whole records, and the pieces of others: `opens` is true for the first piece
    of a record, false for a later one and null for a whole record."""

    def found(records: pa.Array, opens: list[bool | None]) -> pa.RecordBatch:
        file, start = (pa.array(np.full(len(records), value)) for value in part)
        return pa.record_batch({"file": file, "start": start, "opens": pa.array(opens, pa.bool_()), "record": records})

    def join(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), b"\n")

    part, waiting, later, inside = None, pa.array([], pa.binary()), False, False
    for own, lines in _parts(batches):
        if own != part:
            if len(waiting):
                yield found(join(waiting, np.array([0, len(waiting)])), [not later])
            part, waiting = own, waiting.slice(0, 0)
            later = inside = own in starts_inside
        ends = _inside(lines, inside)
        bounds = np.append(0, np.flatnonzero(~ends) + 1 + len(waiting))
        inside = bool(ends[-1])
        lines = pa.concat_arrays([waiting, lines])
        if len(bounds) > 1:
            yield found(join(lines, bounds), [False if later else None, *[None] * (len(bounds) - 2)])
            later = False
        waiting = lines.slice(int(bounds[-1]))
    if len(waiting):
        yield found(join(waiting, np.array([0, len(waiting)])), [not later])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of each record (`record`) of the CSV files at ``path``; empty lines
    between records are left out."""
    shared_folder(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").cast("binary").alias("line"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    ).checkpoint()
    ends = lines.mapInArrow(_ends, "file bigint, start bigint, from_outside boolean, from_inside boolean").collect()  # a row for each part
    starts_inside, file, inside, shared = set(), None, False, False
    for row in sorted(ends):
        inside = inside and row["file"] == file
        file = row["file"]
        if inside:
            starts_inside.add((file, row["start"]))
        inside = row["from_inside"] if inside else row["from_outside"]
        shared = shared or inside
    joined = lines.mapInArrow(lambda batches: _joined(batches, starts_inside), "file bigint, start bigint, opens boolean, record binary")
    records = joined.where("opens IS NULL").select("record")
    if shared:
        order = Window.partitionBy("file").orderBy("start", "opens")
        pieces = joined.where("opens IS NOT NULL").withColumn("number", F.count_if("opens").over(order))
        whole = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "opens", F.col("record").cast("string").alias("text")))).alias("x"))
        records = records.union(whole.select(F.array_join("x.text", "\n").cast("binary")))
    return records.select(F.col("record").cast("string").alias("record")).where("record != ''")
