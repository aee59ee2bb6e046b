"""Find passages of evaluation items in training documents by winnowing.

Both sides are cut into runs of SHORT words. In every stretch of neighbouring
runs only the one with the smallest hash is kept as a fingerprint, so two texts
that share WINDOW consecutive words always share a fingerprint. Each fingerprint
carries the few words on either side that can belong to a shared window with it.
Documents meet the items in a join on fingerprints, and every hit is extended
through these words: no text of an item passes through the driver, and items that
share a phrase share its fingerprints, however many they are.

The documents are read once. A filter of at most FILTER_BITS bits, the same size
for any number of items, drops nearly all fingerprints that no item has before
anything is shuffled.

Words are runs of ASCII letters, digits and other non-ASCII characters; A-Z
count as a-z. An item shorter than WINDOW is one passage of its own length.
Texts that are null have no words. An item without an id still marks words but
is not listed. An item shorter than TELLING words marks the documents that use
its words, but drops none: so short a phrase is common in clean text. Repeated
rows give repeated results; other columns are left out.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.text_arrays import Texts, byte_table, chunks, hash_runs, hash_spans, hash_windows, mix, windows_within
from postmood.storage import run_folder

WINDOW = 10
SHORT = 5

#: Words that an item must have for documents to be dropped on its account.
TELLING = 5

#: Bits of the filter at most, as a power of two: 16 MB. It has a share of
#: FILTER_ROOM bits for each fingerprint as long as that fits.
FILTER_BITS, FILTER_ROOM = 27, 64
_PART_BITS = 19

_WORD = byte_table(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_FOUND = "array<struct<key: bigint, size: int, place: bigint, before: array<bigint>, after: array<bigint>>>"
_FOUND_TYPE = pa.list_(
    pa.struct([("key", pa.int64()), ("size", pa.int32()), ("place", pa.int64()), ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))])
)
_SPANS = "array<struct<start: bigint, end: bigint>>"


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and the number of words of each text."""
    data = _LOWER[texts.data]
    starts, ends = texts.runs(_WORD[data])
    return hash_spans(data, starts, ends), texts.counts(starts)


def fingerprints(words: np.ndarray, counts: np.ndarray, short: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs of `short` words that are the smallest,
    the first of equals, in any `window` consecutive words of one text."""
    runs = hash_windows(words, short)
    inside = np.flatnonzero(windows_within(counts, window))
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    best = np.lib.stride_tricks.sliding_window_view(runs, window - short + 1).argmin(axis=1)
    at = np.zeros(len(runs), bool)
    at[best[inside] + inside] = True
    at = np.flatnonzero(at)
    return at, runs[at]


def _marks(words: np.ndarray, counts: np.ndarray, sizes: list[int], known: np.ndarray | None = None) -> dict[int, list[dict]]:
    """The fingerprints of each text for passages of these sizes, with the words
    around them, nearest first. Those that the filter doesn't know are dropped."""
    ends = np.cumsum(counts)
    found = defaultdict(list)
    signed = words.view(np.int64)
    for size in sizes:
        short = min(size, SHORT) if size == WINDOW else size
        at, hashes = fingerprints(words, counts, short, size)
        keys = mix(hashes + np.uint64(size))
        if known is not None:
            bit = keys >> np.uint64(64 - (len(known) * 8).bit_length() + 1)
            some = (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            at, keys = at[some], keys[some]
        reach = size - short
        texts = np.searchsorted(ends, at, "right")
        for here, key, text in zip(at.tolist(), keys.view(np.int64).tolist(), texts.tolist()):
            low, high = int(ends[text] - counts[text]), int(ends[text])
            found[text].append(
                {
                    "key": key,
                    "size": size,
                    "place": here - low,
                    "before": signed[max(low, here - reach) : here][::-1].tolist(),
                    "after": signed[here + short : min(high, here + short + reach)].tolist(),
                }
            )
    return found


def _item_marks(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, counts = _words(Texts(batch["text"]))
        sizes = np.minimum(counts, WINDOW)
        found = _marks(words, counts, [x for x in np.unique(sizes).tolist() if x >= max(least, 1)])
        own = [[x for x in found.get(at, []) if x["size"] == size] for at, size in enumerate(sizes.tolist())]
        yield pa.record_batch({"item_id": batch["item_id"], "found": pa.array(own, _FOUND_TYPE)})


def _document_marks(sizes: list[int], known: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        copy, counts, words = _copies(batch)
        found = _marks(words, counts, sizes, known)
        new = [copy, pa.array(counts, pa.int64()), pa.array([found.get(at, []) for at in range(batch.num_rows)], _FOUND_TYPE)]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], [*batch.schema.names[1:], "copy", "n_words", "found"])


def _copies(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A number that is equal for texts of equal words, and all words."""
    words, counts = _words(Texts(batch["text"]))
    first = np.cumsum(counts) - counts
    return pa.array(hash_runs(words, first, first + counts).view(np.int64)), counts, words


def _filter_part(bits: int) -> Callable[[pa.Table], pa.Table]:
    """The bits of one part of the filter, all of whose places are given."""

    def part(rows: pa.Table) -> pa.Table:
        own = np.zeros(1 << min(bits, _PART_BITS), bool)
        places = rows["place"].to_numpy()
        own[places % len(own)] = True
        return pa.table({"part": pa.array([int(places[0]) >> _PART_BITS]), "bits": pa.array([np.packbits(own, bitorder="little").tobytes()])})

    return part


def _known_keys(items: DataFrame) -> np.ndarray:
    """A filter of limited size that knows the fingerprint of every item."""
    number = items.count()
    bits = min(FILTER_BITS, max(3, (number * FILTER_ROOM).bit_length()))
    places = items.select(F.expr(f"shiftrightunsigned(key, {64 - bits})").alias("place")).distinct()
    parts = places.groupBy(F.expr(f"place >> {_PART_BITS}")).applyInArrow(_filter_part(bits), "part bigint, bits binary")
    known = np.zeros(1 << (bits - 3), np.uint8)
    for part, own in parts.collect():  # at most 2^(FILTER_BITS - _PART_BITS) rows of 64 kB
        begin = part << (_PART_BITS - 3)
        known[begin : begin + len(own)] = np.frombuffer(own, np.uint8)
    return known


def _equal_words(one: Column, other: Column) -> Column:
    """How many words of two lists are equal before the first that differ."""
    same = lambda n: (F.size(one) >= n) & (F.size(other) >= n) & (F.slice(one, 1, n) == F.slice(other, 1, n))
    return reduce(Column.__add__, [same(n).cast("int") for n in range(1, WINDOW - SHORT + 1)])


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = [_merged([(x["start"], x["end"]) for x in own]) for own in batch["spans"].to_pylist()]
        yield pa.record_batch({"copy": batch["copy"], "spans": pa.array(spans, kind)})


def _hits(documents: DataFrame, benchmark: DataFrame, keep: tuple[str, ...], least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The columns `keep` (as kept_0, kept_1, ...), copy and n_words of every
    document; the hits by copy, each a span and the phrase it is due to; and the
    items by phrase."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "passages")
    benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        partial(_item_marks, least), f"item_id string, found {_FOUND}"
    ).select("item_id", F.explode("found").alias("x")).select(
        "item_id", "x.key", "x.size", "x.before", "x.after", F.xxhash64("x.key", "x.before", "x.after").alias("phrase")
    ).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    sizes = [row["size"] for row in items.select("size").distinct().collect()]  # WINDOW rows at most

    state = documents.select("text", *(F.col(name).alias(f"kept_{at}") for at, name in enumerate(keep)))
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in state.schema.fields[1:]]
    marks = state.mapInArrow(partial(_document_marks, sizes, _known_keys(items)), ", ".join([*kinds, "copy bigint", "n_words bigint", f"found {_FOUND}"]))
    marks.write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")

    phrases = items.drop("item_id").dropDuplicates(["phrase"]).withColumnsRenamed({"before": "own_before", "after": "own_after"})
    places = rows.where(F.size("found") > 0).select("copy", F.explode("found").alias("x")).select("copy", "x.*").distinct()
    left, right = _equal_words(F.col("before"), F.col("own_before")), _equal_words(F.col("after"), F.col("own_after"))
    met = places.join(phrases, ["key", "size"]).select("copy", "place", "size", "phrase", left.alias("left"), right.alias("right"))
    short = F.when(F.col("size") == WINDOW, SHORT).otherwise(F.col("size"))
    met = met.where(F.col("left") + short + F.col("right") >= F.col("size"))
    met.select("copy", "phrase", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + short + F.col("right")).alias("end")).write.parquet(
        f"{folder}/hits"
    )
    return rows.drop("found"), spark.read.parquet(f"{folder}/hits"), items.select("phrase", "item_id")


def find_passages(documents: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's passages of at least WINDOW words that an item holds
    too: the columns `keep`, `n_words`, `spans` (disjoint, in words, end
    exclusive) and `items` (their ids, sorted)."""
    rows, hits, items = _hits(documents, benchmark, keep, 1)
    spans = hits.groupBy("copy").agg(F.collect_set(F.struct("start", "end")).alias("spans")).mapInArrow(_merge, f"copy bigint, spans {_SPANS}")
    names = hits.select("copy", "phrase").distinct().join(items, "phrase").groupBy("copy").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    folder = run_folder(rows.sparkSession, "passages")
    spans.join(names, "copy").write.parquet(folder)
    found = rows.sparkSession.read.parquet(folder)
    return rows.join(found, "copy", "left").select(
        *(F.col(f"kept_{at}").alias(name) for at, name in enumerate(keep)),
        "n_words",
        F.coalesce("spans", F.expr(f"cast(array() as {_SPANS})")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def _with_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], _copies(batch)[0]], [*batch.schema.names[1:], "copy"])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with an item of TELLING words or
    more, with all columns. `find_passages` also tells which ones use the words
    of a shorter item."""
    _, hits, _ = _hits(documents, benchmark, (), TELLING)
    folder = run_folder(documents.sparkSession, "passages")
    hits.select("copy").distinct().write.parquet(folder)  # its size is known when the join is planned
    state = documents.select("text", *(F.col(name).alias(f"kept_{at}") for at, name in enumerate(documents.columns)))
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in state.schema.fields[1:]]
    copied = state.mapInArrow(_with_copies, ", ".join([*kinds, "copy bigint"]))
    kept = copied.join(documents.sparkSession.read.parquet(folder), "copy", "left_anti")
    return kept.select(*(F.col(f"kept_{at}").alias(name) for at, name in enumerate(documents.columns)))


def run_benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats evaluation items, and which ones."""
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["start"])
    return find_passages(read("documents"), read("benchmark")).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
        "items",
    )
