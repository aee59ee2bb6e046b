"""Remove passages that occur more than once in a corpus, the first included.

A window is a run of WINDOW words. Its anchor is the phrase in it, a quarter as
long, with the smallest hash; equal windows have equal anchors.

1. Documents are dealt into shards. Each shard sends the hashes of its anchors,
   about one in fourteen words, to the tasks that own their ranges, and learns
   which of them occur elsewhere too. At most two copies of a hash leave a shard,
   so a passage in a third of all documents costs one or two entries a shard.
2. Only windows with such an anchor can occur twice. Their hashes are sent and
   confirmed in the same way, each together with its anchor's.
3. Each shard compiles the anchors of its confirmed windows into an Aho-Corasick
   automaton and streams all its documents through it. The words of a confirmed
   window go where the automaton finds a phrase in it.

The shards' number follows the corpus, so an automaton's size does not.

Words are separated by ASCII white space and compared unchanged. A null text
has no words and an empty result. Repeated rows repeat each other's windows, so
both lose them. Other columns are left out.
"""

from __future__ import annotations

import os

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.text_arrays import NOT_SPACE, Texts, chunks, covered, hash_spans, hash_windows, windows_within

WINDOW = 35

#: Text bytes of a shard, on average.
SHARD_BYTES = 8 << 20


def _extremes(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each run of `size` consecutive values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def phrase_words(size: int) -> int:
    """The length of the phrases in windows of `size` words."""
    return max(1, size // 4)


class Windows:
    """All windows of a batch, by their first word: `hashes`, the hashes of their
    `anchors`, and whether each lies `inside` one text; `counts` has the words of
    each text, and `phrases` the hash of every phrase."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        texts = Texts(batch["text"])
        self.data = texts.data
        self.starts, self.ends = texts.runs(NOT_SPACE[texts.data])
        self.counts = texts.counts(self.starts)
        words = hash_spans(texts.data, self.starts, self.ends)
        self.length = phrase_words(size)
        self.span = size - self.length + 1
        self.phrases = hash_windows(words, self.length)
        self.hashes = hash_windows(words, size)
        self.anchors = _extremes(self.phrases, self.span, np.minimum)
        self.inside = windows_within(self.counts, size)

    def among(self, values: np.ndarray, known: np.ndarray) -> np.ndarray:
        """The windows inside one text whose value is known."""
        at = np.flatnonzero(self.inside)
        return at[_among(values[at], known)]

    def anchor_places(self) -> np.ndarray:
        """The first words of the phrases that are the anchor of any window. A
        phrase is one if no anchor around it is smaller in every window."""
        if not self.inside.any():
            return np.zeros(0, np.int64)
        around = np.zeros(self.span - 1, np.uint64)
        greatest = _extremes(np.concatenate([around, self.anchors * self.inside, around]), self.span, np.maximum)
        return np.flatnonzero(greatest == self.phrases)

    def anchor_texts(self, windows: np.ndarray) -> list[str]:
        """The anchors of some windows, each once and between spaces."""
        places = self.anchor_places()
        places = places[_among(self.phrases[places], np.unique(self.anchors[windows]))]
        places = places[np.unique(self.phrases[places], return_index=True)[1]]
        spans = zip(self.starts[places].tolist(), self.ends[places + self.length - 1].tolist())
        return [(b" %s " % b" ".join(self.data[start:end].tobytes().split())).decode() for start, end in spans]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _known(rows: pa.Table) -> np.ndarray:
    """All hashes that the ranges reported to a shard, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist())]))


def _at_most_twice(values: np.ndarray) -> np.ndarray:
    """The rows of hashes in order, of which none is kept more than twice."""
    values = values[np.lexsort(values.T[::-1])]
    keep = np.ones(len(values), bool)
    keep[2:] = (values[2:] != values[:-2]).any(axis=1)
    return values[keep]


def _by_range(values: np.ndarray, ranges: int) -> list[tuple[int, np.ndarray]]:
    """Sorted rows of hashes cut into equal ranges of the first one's upper 32
    bits: the number of each range that has any, and its rows. Empty ranges cost
    nothing, however many there are."""
    own = (values[:, 0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    begins = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
    return list(zip(own[begins].tolist(), np.split(values, begins[1:])))


def _sent(shard: int, found: list[np.ndarray], ranges: int) -> pa.Table:
    """What a shard sends to each range."""
    parts = _by_range(_at_most_twice(np.concatenate(found)), ranges) if found else []
    return pa.table(
        {
            "range": pa.array([at for at, _ in parts], pa.int64()),
            "shard": pa.array([shard] * len(parts), pa.int64()),
            "hashes": pa.array([part.tobytes() for _, part in parts], pa.binary()),
        }
    )


def _send_anchors(size: int, ranges: int):
    def send(shard: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
        pieces = (Windows(batch, size) for batch in chunks(docs.to_batches()))
        return _sent(shard[0].as_py(), [x.phrases[x.anchor_places()][:, None] for x in pieces], ranges)

    return send


def _send_windows(size: int, ranges: int):
    def send(shard: tuple[pa.Scalar], docs: pa.Table, anchors: pa.Table) -> pa.Table:
        known, found = _known(anchors), []
        for batch in chunks(docs.to_batches()) if len(known) else ():
            windows = Windows(batch, size)
            at = windows.among(windows.anchors, known)
            found.append(np.column_stack([windows.hashes[at], windows.anchors[at]]))
        return _sent(shard[0].as_py(), found, ranges)

    return send


def _confirm(width: int):
    """Of each shard's rows of `width` hashes in one range, those that occur twice
    or more; their first hash is reported."""

    def confirm(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64).reshape(-1, width) for x in rows["hashes"].to_pylist()]
        values = np.concatenate(parts)
        order = np.lexsort(values.T[::-1])
        same = (values[order[1:]] == values[order[:-1]]).all(axis=1)
        twice = np.zeros(len(values), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        shards, found = [], []
        for shard, part, common in zip(rows["shard"].to_pylist(), parts, np.split(twice, np.cumsum([len(x) for x in parts])[:-1])):
            if common.any():
                shards.append(shard)
                found.append(np.unique(part[common, 0]).tobytes())
        return pa.table({"shard": pa.array(shards, pa.int64()), "hashes": pa.array(found, pa.binary())})

    return confirm


def _remove(size: int):
    def remove(docs: pa.Table, confirmed: pa.Table) -> pa.Table:
        known = _known(confirmed)
        automaton = ahocorasick.Automaton()
        repeated: list[np.ndarray] = []
        for batch in chunks(docs.to_batches()):
            windows = Windows(batch, size)
            at = windows.among(windows.hashes, known)
            ends = np.cumsum(windows.counts)
            own = np.split(at, np.searchsorted(at, ends[:-1]))
            repeated += [x - first for x, first in zip(own, (ends - windows.counts).tolist())]
            for phrase in windows.anchor_texts(at) if len(at) else ():
                automaton.add_word(phrase, True)
        if len(automaton):
            automaton.make_automaton()
        n_words, n_removed, kept = [], [], []
        texts = (text for batch in chunks(docs.to_batches()) for text in batch["text"].to_pylist())
        for text, own in zip(texts, repeated):
            words = (text or "").encode().split()
            gone = covered(_located(automaton, words, own, size), size, len(words))
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, x in zip(words, gone.tolist()) if not x] if n_removed[-1] else words).decode())
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept": pa.array(kept, pa.string()),
            }
        )

    return remove


def _located(automaton: ahocorasick.Automaton, words: list[bytes], windows: np.ndarray, size: int) -> np.ndarray:
    """Those of a text's windows in which the automaton finds a phrase."""
    text = " %s " % b" ".join(words).decode()
    last = [end for end, _ in automaton.iter(text)] if len(automaton) else []
    if not last:
        return windows[:0]
    # The space that ends a phrase also tells which word comes before it.
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    length = phrase_words(size)
    phrases = np.searchsorted(spaces, last) - length
    after = np.searchsorted(phrases, windows)
    return windows[np.append(phrases, len(words))[after] <= windows + size - length]


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of any run of `window` words that also
    starts elsewhere: doc_id, n_words, n_removed and `kept`, the words that
    are left, joined by single spaces."""
    docs = documents.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))).repartition("shard")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sent, reported = "range bigint, shard bigint, hashes binary", "shard bigint, hashes binary"
    anchors = dealt.groupBy("shard").applyInArrow(_send_anchors(window, shards), sent).groupBy("range").applyInArrow(_confirm(1), reported)
    candidates = dealt.groupBy("shard").cogroup(anchors.groupBy("shard")).applyInArrow(_send_windows(window, shards), sent)
    confirmed = candidates.groupBy("range").applyInArrow(_confirm(2), reported)
    return (
        dealt.groupBy("shard")
        .cogroup(confirmed.groupBy("shard"))
        .applyInArrow(_remove(window), f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
    )


def run_remove_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without its repeated passages, as counts and a digest of
    the words that are left."""
    found = remove_repeats(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
