"""Quality scores from Naive Bayes features and a support vector machine.

A text is a set of n-grams: its words, and runs of one to three word forms. A
word's form is how it is written (capitals, last character, length) and whether
it repeats the word before, which tells broken text in any language. Each n-gram
weighs the log ratio of how often good and bad texts have it. Over these
weighted indicators a linear model with hinge loss is fitted by dual coordinate
descent.

Null, empty and wordless texts have no n-gram and get the score of the model's
offset. Repeated rows get equal scores.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.labelled import accepted, calibrate, remainder, sample, score, sigmoid, slices
from postmood.llm.text_arrays import NOT_SPACE, Texts, hash_spans, hash_windows, mix, windows_within

BUCKETS = 1 << 18
FORM_RUNS = (1, 2, 3)
HELD_OUT_PARTS, HELD_OUT = 5, 0
THRESHOLD = 0.3

#: Classes of bytes: 1 capitals, 2 small letters and all beyond ASCII, 3 digits,
#: then each mark by itself.
_CLASS = np.arange(256, dtype=np.uint64) + np.uint64(4)
_CLASS[65:91], _CLASS[97:123], _CLASS[128:], _CLASS[48:58] = 1, 2, 2, 3


def indicators(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: texts in order, and buckets."""
    data = texts.data
    starts, ends = texts.runs(NOT_SPACE[data])
    counts = texts.counts(starts)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = hash_spans(data, starts, ends)
    text = np.repeat(np.arange(len(counts)), counts)
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    size = np.minimum(ends - starts, 15).astype(np.uint64) // np.uint64(4)
    middle = starts + np.minimum(1, ends - starts - 1)
    form = mix((((_CLASS[data[starts]] << np.uint64(10) | _CLASS[data[middle]]) << np.uint64(10) | _CLASS[data[ends - 1]]) << np.uint64(4) | size << np.uint64(1) | again) + np.uint64(1))
    owners, grams = [text], [words]
    for n in FORM_RUNS:
        inside = windows_within(counts, n)
        owners.append(text[: len(inside)][inside])
        grams.append(mix(hash_windows(form, n)[inside] + np.uint64(n)))
    keys = np.unique(np.concatenate(owners) * BUCKETS + (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64))
    return keys // BUCKETS, keys % BUCKETS


class Model:
    """A weight for each bucket, and how a text's mean weight becomes a score."""

    def __init__(self, values: np.ndarray, slope: float = 1.0, offset: float = 0.0):
        self.values, self.slope, self.offset = values, slope, offset

    def margins(self, texts: Texts) -> np.ndarray:
        text, bucket = indicators(texts)
        size = np.bincount(text, minlength=len(texts))
        return np.bincount(text, self.values[bucket], len(texts)) / np.sqrt(np.maximum(size, 1))

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.offset)


def log_ratios(text: np.ndarray, bucket: np.ndarray, labels: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """For each bucket the log of how much more often texts of label 1 have it
    than texts of label 0; 0 where no text has it."""
    good, bad = (np.bincount(bucket, labels[text] == x, BUCKETS) for x in (1, 0))
    ratio = np.log((good + alpha) / (good + alpha).sum()) - np.log((bad + alpha) / (bad + alpha).sum())
    return np.where(good + bad > 0, ratio, 0)


def hinge_weights(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: np.ndarray, passes: int = 15, seed: int = 7) -> np.ndarray:
    """Dual coordinate descent for a linear model with squared norm and hinge
    loss. Each row is its columns and their values; `cost` bounds a row's dual."""
    random, weights, dual = np.random.default_rng(seed), np.zeros(size), np.zeros(len(rows))
    squares = np.array([values @ values for _, values in rows]) + 1e-12
    for _ in range(passes):
        for row in random.permutation(len(rows)).tolist():
            columns, values = rows[row]
            slope = signs[row] * (weights[columns] @ values) - 1
            new = min(max(dual[row] - slope / squares[row], 0.0), cost[row])
            if new != dual[row]:
                weights[columns] += (new - dual[row]) * signs[row] * values
                dual[row] = new
    return weights


def train(texts: pa.Array, labels: np.ndarray, share: float, cost: float = 1.0) -> Model:
    """Fit the weights to labelled texts. Every fourth text only serves to turn
    margins into probabilities; `share` is how many of all texts have label 1."""
    fitting = np.arange(len(labels)) % 4 > 0
    if not all((labels[some] == x).any() for some in (fitting, ~fitting) for x in (0, 1)):  # nothing to tell apart
        return Model(np.zeros(BUCKETS), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    parts = []
    for begin, slice_of in slices(texts):
        text, bucket = indicators(slice_of)
        parts.append(((text + begin).astype(np.int32), bucket.astype(np.int32)))
    text, bucket = (np.concatenate(x) for x in zip(*parts))
    some = fitting[text]
    ratios = log_ratios(text[some], bucket[some], labels)
    bounds = np.searchsorted(text, np.arange(len(labels) + 1))
    rows = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        columns = bucket[low:high]
        rows.append((columns, (ratios[columns] / np.sqrt(max(high - low, 1))).astype(np.float32)))
    own = np.flatnonzero(fitting)
    weights = hinge_weights([rows[x] for x in own], 2.0 * labels[own] - 1, BUCKETS, np.full(len(own), cost))
    model = Model(weights * ratios)
    margins = np.concatenate([model.margins(some) for _, some in slices(texts)])
    model.slope, model.offset = calibrate(margins[~fitting], labels[~fitting], share)
    return model


def fitted(spark: SparkSession, tables: str) -> Model:
    """The model that the labelled documents outside the held-out share give."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    return train(*sample(documents, labels, "quality", remainder(HELD_OUT_PARTS) != HELD_OUT))


def run_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document. One share of the ids, `held_out`, never trains."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    return score(documents, ("doc_id",), fitted(spark, tables).scores).select(
        "doc_id",
        (remainder(HELD_OUT_PARTS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def keep_good(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The documents that the classifier does not reject, unchanged. Without
    labels of both kinds it can't tell good from bad, and all documents stay."""
    model = fitted(spark, tables)
    if not model.slope:
        return documents
    return accepted(documents, lambda texts: model.scores(texts) >= THRESHOLD)
