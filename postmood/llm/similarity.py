"""Find documents whose sets of SHINGLE-word runs are alike, by chosen paths.

1. Exact copies (equal words in equal order) count as one text from here on.
2. The join is repeated in independent runs. A run splits all texts by a sampled
   token: under a random order of all tokens, the first one of each set, which
   two sets share as often as they are alike. Buckets that are still large are
   split again by another sampled token. There are enough runs to meet a pair at
   the threshold with probability RECALL, however often its bucket is split.
3. Small buckets are searched by brute force over short sketches. What may be
   alike is joined into groups.
4. Splits and sketches can miss a pair, so what they left apart is searched without
   chance. Each set is dealt to more parts than two sets that are alike can differ
   in, so these have an equal part. Groups with such a part are joined unless counts
   of their tokens rule out that the two texts are alike.
5. Within each group the whole sets are compared, so every link is exact.

A bucket that no split makes small holds a great many texts that are much alike,
and so does a large group. Such texts are dealt to blocks, and every two blocks are
brought together, so no pair is left out. Memory is bounded by the size of a block
and tasks share the pairs of blocks, but their number grows with the square of the
number of different texts that are much alike. Copies don't add to it.

Words are separated by ASCII white space and compared unchanged. A text of
fewer than SHINGLE words is one run of its own. Null and wordless texts are like
no other and form classes of their own. Repeated rows are copies. Other columns
are left out.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.llm.text_arrays import NOT_SPACE, Texts, chunks, hash_runs, hash_spans, hash_windows, mix, windows_within
from postmood.storage import run_folder, shared_folder

SHINGLE = 5
#: Least similarity of two sets, as a fraction.
ALIKE = (4, 5)
RECALL = 0.999
#: How often a bucket is split at most, and the size from which it is.
SPLITS, LARGE = 4, 64
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - (ALIKE[0] / ALIKE[1]) ** SPLITS))
#: Sampled tokens in a sketch, and how many must agree for a closer look. Sets
#: at the threshold agree in 51 on average, with a standard deviation of 3.2.
SKETCH, AGREE = max(64, RUNS * SPLITS), 36 / 64
#: Texts in a block, of which two are compared at once: by sketches and in full.
SKETCH_BLOCK, BLOCK = 4000, 1000
#: Links that a task joins at once.
LINKS = 1 << 20
#: Parts travel in this many shards. A task holds one of them at a time.
SHARDS = 4096
#: Sets are dealt to equally many parts from each of these sizes to the next. The
#: steps are wider than sets that are alike can differ in size.
_SIZES = [1]
while _SIZES[-1] < 1 << 40:
    _SIZES.append(max(_SIZES[-1] + 1, _SIZES[-1] * 3 // 2))

_SEEDS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def _sets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each text's words in order, its number of words, and the
    hashes of its runs of words, with where each text's runs begin."""
    starts, ends = texts.runs(NOT_SPACE[texts.data])
    counts = texts.counts(starts)
    words = hash_spans(texts.data, starts, ends)
    first = np.cumsum(counts) - counts
    copy = hash_runs(words, first, first + counts)
    runs = hash_windows(words, SHINGLE)
    inside = np.flatnonzero(windows_within(counts, SHINGLE))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    place = np.concatenate([inside, first[short]])
    order = np.argsort(place, kind="stable")
    values = np.concatenate([runs[inside], copy[short]])[order]
    sizes = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    return copy, counts, values, np.cumsum(sizes) - sizes


def _distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's set, sorted: the text and the token of each member, and how many
    members each text has."""
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[new], values[new], np.bincount(owner[new], minlength=len(first))


def _cut(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binary values, `sizes` items long."""
    offsets = np.append(0, np.cumsum(sizes * data.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _tallies(owner: np.ndarray, token: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """How many tokens of each set fall into each of its bins, modulo 256. There is
    about one bin for four to eight tokens, and their number is a power of two."""
    bins = 1 << np.clip(np.ceil(np.log2(np.maximum(sizes, 1) / 8)), 3, 12).astype(np.int64)
    bin_of = token.astype(np.int64) & (bins[owner] - 1)
    return _cut(np.bincount((np.cumsum(bins) - bins)[owner] + bin_of, minlength=int(bins.sum())).astype(np.uint8), bins)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        copy, counts, values, first = _sets(Texts(batch["text"]))
        full = np.flatnonzero(counts > 0)
        tokens = np.zeros((batch.num_rows, SKETCH), np.uint64)
        if len(full):
            for at, seed in enumerate(_SEEDS):
                tokens[full, at] = np.minimum.reduceat(values * seed, first[full])
        tokens = mix(tokens)
        owner, token, sizes = _distinct(values, first)
        # A path is the tokens chosen so far in one run.
        steps = tokens[:, : RUNS * SPLITS].reshape(-1, RUNS, SPLITS)
        paths = np.empty_like(steps)
        paths[:, :, 0] = mix(steps[:, :, 0] + np.arange(1, RUNS + 1, dtype=np.uint64))
        for split in range(1, SPLITS):
            paths[:, :, split] = mix(paths[:, :, split - 1] * np.uint64(3) + steps[:, :, split])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "copy": pa.array(copy.view(np.int64)),
                "n_words": pa.array(counts, pa.int64()),
                "n_runs": pa.array(sizes, pa.int64()),
                "tally": _tallies(owner, token, sizes),
                "sketch": pa.array([row.tobytes() for row in tokens.astype(np.uint8)], pa.binary()),
                "paths": pa.FixedSizeListArray.from_arrays(pa.array(paths.view(np.int64).ravel()), RUNS * SPLITS).cast(pa.list_(pa.int64())),
            }
        )


def _parts(token: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parts of the texts' sets, as the text and a hash of each. Two sets that are
    alike have one in common: where they can differ in n tokens, both show the first
    n + 1 parts that hold anything. A set that fills fewer parts shows them all and
    is dealt anew."""
    top, bottom = ALIKE
    first = np.cumsum(sizes) - sizes
    largest = sizes * bottom // top  # that can be alike
    own, next_one = (np.searchsorted(_SIZES, n, "right") for n in (sizes, largest))
    texts, found = [], []
    for step, left in ((own, np.flatnonzero(sizes)), (next_one, np.flatnonzero(next_one != own))):
        most = np.take(_SIZES, step) - 1
        differ = (sizes + np.minimum(largest, most)) * (bottom - top) // (bottom + top)
        n_parts = most * (bottom - top) * 9 // (bottom + top) // 4 + 1
        deal = 0
        while len(left):
            deal += 1
            ends = np.cumsum(sizes[left])
            text = np.repeat(left, sizes[left])
            hashed = mix(token[np.arange(len(text)) + np.repeat(first[left] - ends + sizes[left], sizes[left])] + np.uint64(deal))
            place = (text << 36) + (hashed >> np.uint64(30)).astype(np.int64) % n_parts[text]
            order = np.argsort(place, kind="stable")
            place = place[order]
            begin = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            held = np.add.reduceat(mix(hashed)[order], begin)
            text, part = place[begin] >> 36, place[begin] & ((1 << 36) - 1)
            shown = np.arange(len(text)) - np.searchsorted(text, text) <= differ[text]
            name = mix((part * 64 + step[text]).astype(np.uint64)) + np.uint64(deal)
            texts.append(text[shown])
            found.append(mix(held + name)[shown])
            left = left[np.bincount(text, minlength=len(sizes))[left] <= differ[left]]
    return np.concatenate([np.zeros(0, np.int64), *texts]), np.concatenate([np.zeros(0, np.uint64), *found])


def _sharded_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of all sets by shard, each with half of the text's `copy`."""
    for batch in chunks(batches):
        copy, _, values, first = _sets(Texts(batch["text"]))
        _, token, sizes = _distinct(values, first)
        text, part = _parts(token, sizes)
        shard = (part % np.uint64(SHARDS)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        both = (part >> np.uint64(32) << np.uint64(32)) | (copy[text] & np.uint64(0xFFFFFFFF))
        shards, counts = np.unique(shard, return_counts=True)
        yield pa.record_batch({"shard": pa.array(shards), "parts": _cut(both[order], counts)})


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts that several texts have: `path`, `size` and `half` of each text's copy."""
    for rows in _whole(batches, "shard"):
        shard = rows["shard"].to_numpy()
        edges = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])).tolist()
        for begin, end in zip(edges, [*edges[1:], len(shard)]):
            both = np.unique(np.frombuffer(b"".join(rows["parts"].slice(begin, end - begin).to_pylist()), np.uint64))
            _, at, size = np.unique(both >> np.uint64(32), return_inverse=True, return_counts=True)
            both, size = both[size[at] > 1], size[at][size[at] > 1]
            path = (both >> np.uint64(32) << np.uint64(32)) + np.uint64(shard[begin])
            half = both & np.uint64(0xFFFFFFFF)
            yield pa.record_batch({"path": pa.array(path.view(np.int64)), "size": pa.array(size), "half": pa.array(half.view(np.int64))})


def _whole(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by a column, in pieces that hold all rows of each value."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[column].to_numpy()
        if waiting and waiting[-1][column][-1].as_py() != values[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        begin = int(np.searchsorted(values, values[-1]))
        if begin:
            yield pa.Table.from_batches([*waiting, batch.slice(0, begin)])
            waiting = []
        waiting.append(batch.slice(begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each member's connected part, for n members and
    the links between a and b."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _pairs(bucket: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs within each bucket of sorted rows: each row with the one that
    stands one place after it, then two places, and so on."""
    at, apart = np.arange(len(bucket)), 1
    while True:
        at = at[at + apart < len(bucket)]
        at = at[bucket[at] == bucket[at + apart]]
        if not len(at):
            return
        yield at, at + apart
        apart += 1


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Brute force over the sketches of each bucket: a link from each text to
    the first one of those that it hangs together with."""
    for rows in _whole(batches, "bucket"):
        bucket, copy = rows["bucket"].to_numpy(), rows["copy"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for one, other in _pairs(bucket):
            alike = (sketches[one] == sketches[other]).sum(axis=1) >= AGREE * SKETCH
            left.append(one[alike])
            right.append(other[alike])
        label = _labels(len(bucket), np.concatenate(left), np.concatenate(right))
        linked = label != np.arange(len(label))
        yield pa.record_batch({"a": pa.array(copy[linked]), "b": pa.array(copy[label[linked]])})


def _search_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different groups of a bucket with texts that may be alike. Sets
    differ in at least as many tokens as their tallies do, so none is missed."""
    top, bottom = ALIKE
    for rows in _whole(batches, "bucket"):
        bucket, group, n_runs = (rows[name].to_numpy() for name in ("bucket", "group", "n_runs"))
        tallies = [np.frombuffer(tally, np.uint8) for tally in rows["tally"].to_pylist()]
        bins = np.array([len(tally) for tally in tallies])
        place, folded = {}, {}
        for n in np.unique(bins).tolist():  # sets that are alike have as many bins, or twice as many
            members = np.flatnonzero((bins == n) | (bins == 2 * n))
            place[n] = np.zeros(len(bins), np.int64)
            place[n][members] = np.arange(len(members))
            folded[n] = np.stack([tallies[at].reshape(-1, n).sum(axis=0, dtype=np.uint8) for at in members])
        found = [np.zeros((0, 2), np.int64)]
        for one, other in _pairs(bucket):
            differ = (n_runs[one] + n_runs[other]) * (bottom - top) // (bottom + top)
            near = (group[one] != group[other]) & (np.abs(n_runs[one] - n_runs[other]) <= differ)
            one, other, differ = one[near], other[near], differ[near]
            fewer = np.minimum(bins[one], bins[other])
            for n in np.unique(fewer).tolist():
                a, b = one[fewer == n], other[fewer == n]
                more = folded[n][place[n][a]] - folded[n][place[n][b]]
                alike = np.minimum(more, -more).sum(axis=1, dtype=np.int64) <= differ[fewer == n]
                found.append(np.stack([group[a[alike]], group[b[alike]]], axis=1))
        links = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        yield pa.record_batch({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare whole sets within each bucket: for each text the number of
    documents it is linked to there, and the first text it hangs together with.
    Texts of one block are compared with each other in their `home` bucket only."""
    for rows in _whole(batches, "bucket"):
        bucket = rows["bucket"].to_numpy()
        edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist()
        for begin, end in zip(edges, [*edges[1:], rows.num_rows]):
            yield _compared(rows.slice(begin, end - begin))


def _compared(rows: pa.Table) -> pa.RecordBatch:
    copy, copies = (rows[name].to_numpy() for name in ("copy", "n_copies"))
    owner, token = [], []
    done = 0
    for batch in chunks(rows.combine_chunks().to_batches()):
        _, _, values, first = _sets(Texts(batch["text"]))
        owner.append(np.repeat(np.arange(batch.num_rows), np.diff(np.append(first, len(values)))) + done)
        token.append(values)
        done += batch.num_rows
    _, token = np.unique(np.concatenate(token), return_inverse=True)
    pairs = np.unique(token * len(copy) + np.concatenate(owner))
    token, owner = pairs // len(copy), pairs % len(copy)
    sizes = np.bincount(owner, minlength=len(copy))
    common = np.bincount(token)[token] > 1
    column, owner = np.unique(token[common], return_inverse=True)[1], owner[common]
    shared = np.zeros((len(copy), len(copy)), np.float32)
    width = 2048
    bounds = np.searchsorted(column, np.arange(0, (int(column.max()) + 1 if len(column) else 0) + width, width))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        part = np.zeros((len(copy), width), np.float32)
        part[owner[low:high], column[low:high] % width] = 1
        shared += part @ part.T
    # shared / (all of both) >= top / bottom, in whole numbers
    top, bottom = ALIKE
    alike = (top + bottom) * shared.astype(np.int64) >= top * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(alike, False)
    block, home = rows["block"].to_numpy(), rows["home"].to_numpy()
    alike &= home[:, None] | (block[:, None] != block[None, :])
    label = _labels(len(copy), *np.nonzero(alike))
    return pa.record_batch({"copy": pa.array(copy), "links": pa.array(alike @ copies), "first": pa.array(copy[label])})


def _in_blocks(members: DataFrame, most: int) -> DataFrame:
    """`copy` and `bucket` for the members of each `path`, whose number is `size`.
    They are dealt to blocks of about `most`, and each two blocks share a bucket, so
    every two members meet. Members of one `block` meet in several buckets, of which
    one is their `home`."""
    blocks = F.ceil(F.col("size") / most)
    placed = members.select("copy", "path", blocks.alias("blocks"), F.pmod(F.xxhash64("copy"), blocks).alias("block"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    paired = placed.select("*", F.explode(others).alias("other"))
    next_one = F.when(F.col("block") == F.col("blocks") - 1, F.col("block") - 1).otherwise(F.col("block") + 1)
    home = (F.col("blocks") == 1) | (F.col("other") == next_one)
    return paired.select("copy", "block", home.alias("home"), F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other")).alias("bucket"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same nodes as those given: of up to LINKS at a time, each node
    is linked to the smallest one that it hangs together with."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        if sum(links.shape[1] for links in waiting) >= LINKS:
            yield _to_smallest(np.concatenate(waiting, axis=1))
            waiting = []
    if waiting:
        yield _to_smallest(np.concatenate(waiting, axis=1))


def _to_smallest(links: np.ndarray) -> pa.RecordBatch:
    nodes, at = np.unique(links, return_inverse=True)
    label = _labels(len(nodes), *at.reshape(links.shape))
    linked = label != np.arange(len(label))
    return pa.record_batch({"a": pa.array(nodes[linked]), "b": pa.array(nodes[label[linked]])})


def _least(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """`a` and `b` of links sorted by both, and the first `b` of each row's `a`."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        new = np.append(True, a[1:] != a[:-1])
        least = b[new]
        if last is not None and last[0] == a[0]:
            least[0] = last[1]
        last = a[-1], least[-1]
        yield a, b, least[np.cumsum(new) - 1]


def _link_smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node and its smaller neighbours to the smallest of these. Links are
    returned in both directions."""
    for a, b, least in _least(batches):
        larger = np.where(b == least, a, b)
        yield pa.record_batch({"a": pa.array(np.concatenate([larger, least])), "b": pa.array(np.concatenate([least, larger]))})


def _link_larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the larger neighbours of each node to the smallest of them all and itself."""
    for a, b, least in _least(batches):
        larger = b > a
        yield pa.record_batch({"a": pa.array(b[larger]), "b": pa.array(np.minimum(a, least)[larger])})


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (`label`) of the connected part of each `node` in links
    between `a` and `b`, for all nodes but that member. Links are drawn anew, towards
    ever smaller nodes, until each node has one link to a node that has none itself.
    Long chains take few rounds, and a round has no joins and few shuffles, as each
    of these costs memory on Spark's driver too."""
    shared_folder(links.sparkSession)
    kind = "a bigint, b bigint"
    by_node = lambda rows: rows.repartition("a").sortWithinPartitions("a", "b")
    while True:
        smaller = by_node(links.select("a", "b").mapInArrow(_joined, kind)).mapInArrow(_link_smaller, kind)
        links = by_node(smaller).mapInArrow(_link_larger, kind).checkpoint()
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to")), F.struct(F.col("b").alias("node"), F.lit(None).cast("bigint").alias("to")))).alias("x")).select("x.*")
        between = ends.groupBy("node").agg(F.min("to").alias("least"), F.max("to").alias("most"), F.bool_or(F.col("to").isNull()).alias("reached"))
        if between.where("least != most OR (reached AND least IS NOT NULL)").isEmpty():
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))


def _buckets(texts: DataFrame) -> DataFrame:
    """`copy`, `path` and `size` of every text, in each bucket of each run where it
    is not alone. Buckets of more than LARGE texts are split, SPLITS times at most."""
    runs = F.array(*(F.slice("paths", run * SPLITS + 1, SPLITS) for run in range(RUNS)))
    left, done = texts.select("copy", F.explode(runs).alias("steps")), []
    for split in range(SPLITS):
        left = left.select("copy", F.col("steps")[0].alias("path"), F.slice("steps", 2, SPLITS).alias("steps"))
        met = left.withColumn("size", F.count("*").over(Window.partitionBy("path"))).where("size > 1").checkpoint()
        stays = F.lit(split == SPLITS - 1) | (F.col("size") <= LARGE)
        done.append(met.where(stays).select("copy", "path", "size"))
        left = met.where(~stays).select("copy", "steps")
    return reduce(DataFrame.union, done)


def _left_apart(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links between groups that hold texts which may be alike. `groups` has the
    `copy` and `group` of every text, so it is never broadcast."""
    half = F.col("copy").bitwiseAND(F.lit(0xFFFFFFFF))
    shared = docs.mapInArrow(_sharded_parts, "shard bigint, parts binary").repartition("shard").sortWithinPartitions("shard").mapInArrow(_shared_parts, "path bigint, size bigint, half bigint")
    # Texts that agree in half of the hash count as one above, so they meet here.
    same_half = groups.groupBy(half.alias("half")).agg(F.count("*").alias("size")).where("size > 1").select(F.col("half").alias("path"), "size", "half")
    met = shared.union(same_half).join(groups.withColumn("half", half).hint("merge"), "half").select("copy", "path", "size", "group")
    path = Window.partitionBy("path")
    apart = met.select("copy", "path", "size", (F.min("group").over(path) != F.max("group").over(path)).alias("apart")).where("apart")
    dealt = _in_blocks(apart, SKETCH_BLOCK).select("copy", "bucket").join(texts.select("copy", "n_runs", "tally").hint("merge"), "copy").join(groups.hint("merge"), "copy")
    return dealt.select("bucket", "group", "n_runs", "tally").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_search_apart, "a bigint, b bigint")


def _copy_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for batch in chunks(batches):
        copy = _sets(Texts(batch["text"]))[0].view(np.int64)
        first = np.unique(copy, return_index=True)[1]
        new = np.sort(first[~np.isin(copy[first], seen)])
        seen = np.concatenate([seen, copy[new]])
        yield pa.record_batch({"copy": pa.array(copy[new]), "text": batch["text"].take(pa.array(new))})


def _classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id, copy (equal for equal texts) and n_words of every document; and
    for each text with words its copy, n_copies, least_id, links and label, which
    is equal within a class."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared_folder(spark)
    folder = run_folder(spark, "similar")
    docs.mapInArrow(_sketches, f"doc_id {kind}, copy bigint, n_words bigint, n_runs bigint, tally binary, sketch binary, paths array<bigint>").write.parquet(folder)
    rows = spark.read.parquet(folder)
    texts = rows.where("n_words > 0").groupBy("copy").agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("least_id"), *(F.any_value(name).alias(name) for name in ("n_runs", "tally", "sketch", "paths"))).checkpoint()

    dealt = _in_blocks(_buckets(texts), SKETCH_BLOCK).select("copy", "bucket").join(texts.select("copy", "sketch"), "copy")
    links = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_search, "a bigint, b bigint")
    linked = connected(links).withColumnRenamed("node", "copy")
    groups = texts.select("copy").join(linked.hint("merge"), "copy", "left").select("copy", F.coalesce("label", "copy").alias("group")).checkpoint()
    joined = connected(_left_apart(docs, texts, groups)).withColumnRenamed("node", "group")
    groups = groups.join(joined, "group", "left").select("copy", F.coalesce("label", "group").alias("group"))

    sizes = groups.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    members = groups.join(sizes, "group").join(texts.select("copy", "n_copies"), "copy").select("copy", "n_copies", F.col("group").alias("path"), "size").checkpoint()
    whole = docs.mapInArrow(_copy_texts, "copy bigint, text string").join(members.select("copy", "n_copies"), "copy").dropDuplicates(["copy"])
    compared = (
        whole.join(_in_blocks(members, BLOCK), "copy")
        .select("bucket", "copy", "n_copies", "block", "home", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare, "copy bigint, links bigint, first bigint")
        .checkpoint()
    )
    classes = connected(compared.select(F.col("copy").alias("a"), F.col("first").alias("b")))
    linked = compared.groupBy("copy").agg(F.sum("links").alias("links"))
    found = (
        texts.select("copy", "n_copies", "least_id")
        .join(linked, "copy", "left")
        .join(classes.withColumnRenamed("node", "copy"), "copy", "left")
        .select("copy", "n_copies", "least_id", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("label", "copy").alias("label"))
        .checkpoint()
    )
    return rows.select("doc_id", "copy", "n_words"), found


def similar(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id of all documents
    that links connect it to, itself included) and n_links (how many other
    documents are at least as similar as ALIKE, copies included)."""
    rows, found = _classes(documents.select("doc_id", "text"))
    least = found.groupBy("label").agg(F.min("least_id").alias("class_id"))
    by_text = found.join(least, "label").select("copy", "class_id", (F.col("n_copies") - 1 + F.col("links")).alias("n_links"))
    with_words = rows.where("n_words > 0").join(by_text, "copy").select("doc_id", "class_id", "n_links")
    without = rows.where("n_words = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return with_words.union(without)


def _with_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        copy, counts, _, _ = _sets(Texts(batch["text"]))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(copy.view(np.int64), mask=counts == 0)], [*batch.schema.names[1:], "copy"])


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each class, with all its columns: the one with the
    smallest id, those without an id last. Documents are told apart by id and
    text, so others that share the id are judged for themselves, and of rows equal
    in both one stays. Texts without words all stay."""
    rows, found = _classes(documents.select("doc_id", "text"))
    first = found.groupBy("label").agg(F.min(F.struct(F.col("least_id").isNull().alias("none"), "least_id", "copy")).alias("x")).select("x.*")
    repeated = rows.where("n_words > 0").groupBy("copy", "doc_id").agg(F.count("*").alias("n"))
    same = (first["copy"] == repeated["copy"]) & first["least_id"].eqNullSafe(repeated["doc_id"])
    chosen = first.join(repeated, same).select(first["copy"].alias("own_copy"), "least_id", (F.col("n") > 1).alias("again")).checkpoint()

    names = documents.columns
    kept = [F.col(name).alias(f"kept_{at}") for at, name in enumerate(names)]
    state = documents.select("text", *kept)
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in state.schema.fields[1:])
    copied = state.mapInArrow(_with_copies, f"{kinds}, copy bigint")
    own_id = f"kept_{names.index('doc_id')}"
    left = copied.join(chosen, (F.col("copy") == F.col("own_copy")) & F.col(own_id).eqNullSafe(F.col("least_id")))
    once, again = left.where(~F.col("again")), left.where("again").dropDuplicates(["copy", own_id])
    columns = [F.col(f"kept_{at}").alias(name) for at, name in enumerate(names)]
    return copied.where("copy IS NULL").select(columns).union(once.select(columns)).union(again.select(columns))


def run_similar(spark: SparkSession, tables: str) -> DataFrame:
    """The class and the number of links of every document."""
    return similar(spark.read.parquet(os.path.join(tables, "documents.parquet")))
