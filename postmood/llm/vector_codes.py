"""Compress vectors to a few small codes by product quantisation, exactly.

Each component becomes the integer floor(SCALE * x), and each vector is cut into
PARTS equal parts. Every part position has a codebook of at most ENTRIES
entries, which ROUNDS rounds of k-means fit to the whole table. All arithmetic
is in whole numbers, so results depend neither on partitions nor on the order
of rows.

Vectors are stored once, in chunks. A chunk holds the parts of each position
sorted along a Hilbert curve, so that neighbours are alike, and cut into flat
blocks of equal size. Of each block it also keeps the smallest box around the
parts, and their sums. A round compares the boxes with the codebook first: an
entry that is further from a whole box than some other entry is at most can't be
the nearest of any part in it. Where one entry is left, the block's sums say all
that the round needs. Only other blocks have their parts compared, and only with
the entries on their shortlists.

Rows whose vector is null or has null, infinite or NaN components are left out.
All vectors must have the length of the one with the smallest vec_id, and that
must be a multiple of PARTS; others are left out too. Components must be below
LIMIT, so that squared distances are exact; larger ones raise an error. Repeated
rows are coded alike and each counts; of rows that share an id but not a vector,
the smallest vector can begin an entry. Rows without an id count as one id after
all others. Fewer ids than ENTRIES give fewer entries. Other columns than
vec_id, embedding and label are left out.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.storage import run_folder

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
LIMIT = 1 << 12

#: Vectors of a chunk, and of a block.
CHUNK, BLOCK = 1 << 14, 32

_LAST = np.iinfo(np.int64).max


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each point (a row of whole numbers) on a Hilbert curve
    through the box around all of them. Of more than 64 coordinates the first 64
    count. The steps are those of Skilling (2004), for all points at once."""
    points = points[:, :64]
    width = points.shape[1]
    bits = min(64 // width, 16)
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    axes = ((points - low) * ((1 << bits) - 1) // span).astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = np.uint64((1 << bit) - 1)
        for axis in axes:
            up = (axis >> np.uint64(bit)) & np.uint64(1) > 0
            swap = np.where(up, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(up, below, swap)
            axis ^= swap
    for at in range(1, width):
        axes[at] ^= axes[at - 1]
    turn = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(bit)) & np.uint64(1) > 0, np.uint64((1 << bit) - 1), np.uint64(0))
    axes ^= turn
    keys = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << np.uint64(1) | (axis >> np.uint64(bit)) & np.uint64(1)
    return keys


class Blocks:
    """The parts of one position as blocks of points: `points` (block, place,
    axis), and the `low` and `high` corners and `sums` of each block. The last
    block is filled up with copies of its last point; `n` points are real."""

    def __init__(self, n: int, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray):
        self.n, self.points, self.low, self.high, self.sums = n, points, low, high, sums

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        spare = -len(points) % BLOCK
        cut = np.concatenate([points, np.repeat(points[-1:], spare, axis=0)]).reshape(-1, BLOCK, points.shape[1])
        sums = cut.sum(axis=1)
        sums[-1] -= spare * points[-1]
        return cls(len(points), cut, cut.min(axis=1), cut.max(axis=1), sums)

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry: whether the entry can be the nearest one of
        a point in the block's box."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, listed: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point in these blocks, the first of equals,
        and its squared distance; only entries on a block's list are compared."""
        points, listed = self.points[blocks], listed[blocks]
        code = np.zeros(points.shape[:2], np.int64)
        best = np.full(points.shape[:2], np.iinfo(np.int64).max)
        for at, entry in enumerate(entries):
            own = np.flatnonzero(listed[:, at])
            away = ((points[own] - entry) ** 2).sum(axis=2)
            closer = away < best[own]
            best[own] = np.where(closer, away, best[own])
            code[own] = np.where(closer, at, code[own])
        return code, best

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the number of points that are nearest to it, and their
        sums."""
        listed = self.shortlists(entries)
        settled = listed.sum(axis=1) == 1
        found = np.zeros((len(entries), 1 + self.points.shape[2]), np.int64)
        counts = np.minimum(BLOCK, self.n - BLOCK * np.arange(len(self.points)))
        np.add.at(found, listed[settled].argmax(axis=1), np.column_stack([counts, self.sums])[settled])
        left = np.flatnonzero(~settled)
        code, _ = self.nearest(entries, listed, left)
        real = np.arange(BLOCK) < counts[left, None]
        code, points = code[real], self.points[left][real]
        for at in np.unique(code).tolist():
            own = points[code == at]
            found[at] += np.append(len(own), own.sum(axis=0))
        return found


def _whole_numbers(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """The rows with a vector of finite numbers, all components of these vectors
    as whole numbers, and the length of each vector."""
    vectors = batch["embedding"]
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    wrong = np.append(0, np.cumsum(~np.isfinite(values)))
    ends = np.cumsum(sizes)
    good = (sizes > 0) & (wrong[ends] == wrong[ends - sizes])
    values = values[np.repeat(good, sizes)]
    if len(values) and np.abs(values).max() >= LIMIT:
        raise ValueError(f"vector components must be below {LIMIT}")
    return batch.filter(pa.array(good, pa.bool_())), np.floor(values * SCALE).astype(np.int64), sizes[good]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows gathered to chunks of vectors of one length."""
    waiting: dict[int, list[tuple[pa.RecordBatch, np.ndarray]]] = defaultdict(list)
    for batch in batches:
        rows, values, sizes = _whole_numbers(batch)
        for length in np.unique(sizes[sizes % PARTS == 0]).tolist():
            own = sizes == length
            waiting[length].append((rows.filter(pa.array(own)), values[np.repeat(own, sizes)].reshape(-1, length)))
            if sum(len(vectors) for _, vectors in waiting[length]) >= CHUNK:
                yield _chunk(waiting.pop(length))
    for parts in waiting.values():
        yield _chunk(parts)


def _chunk(parts: list[tuple[pa.RecordBatch, np.ndarray]]) -> pa.RecordBatch:
    """One row that holds a chunk: its vectors' ids and labels, the blocks of
    each part position, and the order of the vectors in them."""
    rows = pa.Table.from_batches([x for x, _ in parts]).combine_chunks()
    vectors = np.concatenate([x for _, x in parts])
    ids = pc.fill_null(rows["vec_id"].cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()
    first = [{"vec_id": x, "vector": min(vectors[ids == x].tolist())} for x in np.unique(ids)[:ENTRIES].tolist()]
    orders, blocks = [], []
    for part in np.split(vectors, PARTS, axis=1):
        orders.append(np.argsort(hilbert_keys(part), kind="stable"))
        blocks.append(Blocks.of(part[orders[-1]]))
    column = lambda name: pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), pa.concat_arrays(rows[name].chunks))
    packed = lambda values, kind: pa.array([np.stack(values).astype(kind).tobytes()], pa.binary())
    return pa.record_batch(
        {
            "length": pa.array([vectors.shape[1]], pa.int32()),
            "vec_ids": column("vec_id"),
            "labels": column("label"),
            "first": pa.array([first], pa.list_(pa.struct([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64()))]))),
            "orders": packed(orders, np.int32),
            "points": packed([x.points for x in blocks], np.int32),
            "lows": packed([x.low for x in blocks], np.int32),
            "highs": packed([x.high for x in blocks], np.int32),
            "sums": packed([x.sums for x in blocks], np.int64),
        }
    )


def _blocks(row: dict, n: int) -> list[Blocks]:
    """The blocks of each part position, as `_chunk` packed them."""
    width = row["length"] // PARTS
    read = lambda name, kind: np.frombuffer(row[name], kind).astype(np.int64)
    points = read("points", np.int32).reshape(PARTS, -1, BLOCK, width)
    corners = [read(name, kind).reshape(PARTS, -1, width) for name, kind in (("lows", np.int32), ("highs", np.int32), ("sums", np.int64))]
    return [Blocks(n, *part) for part in zip(points, *corners)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _totals(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts and sums for every entry, as one flat list of numbers."""
    found = np.zeros((*codebooks.shape[:2], 1 + codebooks.shape[2]), np.int64)
    for row in _rows(batches):
        for at, blocks in enumerate(_blocks(row, row["n"])):
            found[at] += blocks.totals(codebooks[at])
    yield pa.record_batch({"slot": pa.array(np.arange(found.size), pa.int32()), "total": pa.array(found.ravel())})


def _codes(codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            vec_ids, labels = row["vec_ids"].flatten(), row["labels"].flatten()
            packed = row.drop_columns(["vec_ids", "labels"]).to_pylist()[0]
            orders = np.frombuffer(packed["orders"], np.int32).reshape(PARTS, -1)
            codes, errors = np.zeros((len(vec_ids), PARTS), np.uint8), np.zeros(len(vec_ids), np.int64)
            for part, blocks in enumerate(_blocks(packed, len(vec_ids))):
                listed = blocks.shortlists(codebooks[part])
                code, away = blocks.nearest(codebooks[part], listed, np.arange(len(listed)))
                codes[orders[part], part] = code.ravel()[: blocks.n]
                errors[orders[part]] += away.ravel()[: blocks.n]
            binary = pa.array([x.tobytes() for x in codes], pa.binary())
            yield pa.record_batch({"vec_id": vec_ids, "label": labels, "code": binary, "error": pa.array(errors)})


def encode_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks (part position, entry, place
    in the part). The rows have vec_id, label, code (one byte for each part: the
    number of its entry) and error, the squared distance to the coded vector."""
    spark, rows = vectors.sparkSession, vectors.select("vec_id", "label", "embedding")
    vec_id, label = (rows.schema[name].dataType.simpleString() for name in ("vec_id", "label"))
    folder = run_folder(spark, "vectors")
    first = "first array<struct<vec_id: bigint, vector: array<bigint>>>"
    packed = "orders binary, points binary, lows binary, highs binary, sums binary"
    rows.mapInArrow(_chunks, f"length int, vec_ids array<{vec_id}>, labels array<{label}>, {first}, {packed}").write.parquet(folder)
    chunks = spark.read.parquet(folder)

    known = chunks.select("length", F.explode("first").alias("x")).select("length", "x.vec_id", "x.vector")
    least = known.orderBy("vec_id", "vector").first()
    length = least["length"] if least else PARTS
    chosen = known.where(F.col("length") == length).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(ENTRIES).collect()
    entries = np.array([row["vector"] for row in chosen], np.int64).reshape(len(chosen), length)
    codebooks = np.stack(np.split(entries, PARTS, axis=1))

    chunks = chunks.where(F.col("length") == length)
    numbered = chunks.select("length", F.size("vec_ids").alias("n"), "points", "lows", "highs", "sums")
    for _ in range(ROUNDS if len(chosen) else 0):
        totals = numbered.mapInArrow(partial(_totals, codebooks), "slot int, total bigint").groupBy("slot").agg(F.sum("total")).orderBy("slot").collect()
        found = np.array([total for _, total in totals], np.int64).reshape(*codebooks.shape[:2], -1)
        counts, sums = found[:, :, :1], found[:, :, 1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return chunks.drop("first").mapInArrow(partial(_codes, codebooks), f"vec_id {vec_id}, label {label}, code binary, error bigint"), codebooks


def run_vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code and error of every vector, the error of all vectors with its
    label, and a digest of the codebooks."""
    coded, codebooks = encode_vectors(spark.read.parquet(os.path.join(tables, "embeddings.parquet")))
    folder = run_folder(spark, "vector_codes")
    coded.write.parquet(folder)
    coded = spark.read.parquet(folder)
    errors = coded.groupBy(F.col("label").alias("own_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("own_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
