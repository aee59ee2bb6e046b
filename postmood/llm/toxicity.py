"""Toxicity scores from subword embeddings.

A word is a bag: itself and its character n-grams, all hashed into one table of
embeddings. A text is the average of its words, and a linear softmax over the
average gives the score. Table and softmax are trained together in numpy. An
unseen misspelling shares most n-grams, and so most of its vector, with the word
it hides.

Only a text's distinct words count, so that a word said a hundred times does
not decide alone. The softmax is linear in the average, so a trained model
reduces to one number for each bucket, and a text's score to the mean of its
words' numbers.

Null, empty and wordless texts get the score of an empty average. Repeated rows
get equal scores.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.labelled import calibrate, remainder, sample, score, sigmoid, slices
from postmood.llm.text_arrays import Texts, byte_table, hash_spans, mix

GRAMS = (3, 4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 4

#: An n-gram gets an embedding if so many training texts use it and if its use
#: differs between the labels by so many standard errors. The others would only
#: tell single texts apart.
LEAST_TEXTS = 8
CLEAR = 3.0
HELD_OUT_PARTS, HELD_OUT = 4, 2
THRESHOLD = 0.3

_WORD = byte_table(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a batch as bags: buckets and the word of each; then
    for every word in the texts which distinct word it is, and words by text."""
    data = _LOWER[texts.data]
    starts, ends = texts.runs(_WORD[data])
    counts = texts.counts(starts)
    hashes, first, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    # Each distinct word between two marks, so that n-grams know its edges.
    sizes = ends - starts + 2
    at = np.cumsum(sizes) - sizes
    inside = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(inside)) - at[inside]
    bare = (place > 0) & (place < sizes[inside] - 1)
    marked = np.full(len(inside), 32, np.uint8)
    marked[bare] = data[(starts[inside] + place - 1)[bare]]
    # n-grams are of characters: they start where one begins and end before one.
    begins = np.flatnonzero((marked & 0xC0) != 0x80)
    buckets, owners = [hashes], [np.arange(len(first))]
    edges = np.append(begins, len(marked))
    for n in GRAMS:
        last = max(0, len(begins) - n + 1)
        own = inside[begins[:last]] == inside[begins[n - 1 : n - 1 + last]]
        buckets.append(hash_spans(marked, begins[:last][own], edges[n : n + last][own]) ^ mix(np.array([n], np.uint64)))
        owners.append(inside[begins[:last][own]])
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners), word, counts


def distinct(word: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text: texts in order, and a word of each."""
    total = int(word.max()) + 1 if len(word) else 1
    pairs = np.unique(np.repeat(np.arange(len(counts)), counts) * total + word)
    return pairs // total, pairs % total


class Model:
    """One number for each bucket, and how a mean of them becomes a score."""

    def __init__(self, values: np.ndarray, slope: float = 1.0, offset: float = 0.0):
        self.values, self.slope, self.offset = values, slope, offset

    def margins(self, texts: Texts) -> np.ndarray:
        buckets, owners, word, counts = subwords(texts)
        text, own = distinct(word, counts)
        per_word = np.bincount(owners, self.values[buckets]) / np.bincount(owners) if len(word) else np.zeros(1)
        return np.bincount(text, per_word[own], len(counts)) / np.maximum(np.bincount(text, minlength=len(counts)), 1)

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.offset)


def _bag(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as sparse rows: text, bucket, and the bucket's share in the average."""
    buckets, owners, word, counts = subwords(texts)
    order = np.argsort(owners, kind="stable")
    buckets, size = buckets[order], np.bincount(owners)
    text, own = distinct(word, counts)
    sizes, firsts = size[own], (np.cumsum(size) - size)[own]
    entries = np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    weight = np.repeat(1 / (sizes * np.bincount(text)[text]), sizes)
    keys, place = np.unique(np.repeat(text, sizes) * BUCKETS + buckets[entries], return_inverse=True)
    return keys // BUCKETS, keys % BUCKETS, np.bincount(place, weight)


def _clear(texts: pa.Array, labels: np.ndarray, fitting: np.ndarray) -> np.ndarray:
    """The buckets whose use differs clearly between the labels."""
    uses, sums, squares = np.zeros(BUCKETS), np.zeros((2, BUCKETS)), np.zeros((2, BUCKETS))
    for begin, some in slices(texts):
        text, bucket, weight = _bag(some)
        for label in (0, 1):
            own = (fitting & (labels == label))[text + begin]
            uses += np.bincount(bucket[own], minlength=BUCKETS)
            sums[label] += np.bincount(bucket[own], weight[own], BUCKETS)
            squares[label] += np.bincount(bucket[own], weight[own] ** 2, BUCKETS)
    number = np.array([[(fitting & (labels == label)).sum()] for label in (0, 1)])
    mean = sums / number
    error = np.sqrt(((squares / number - mean**2) / number).sum(axis=0))
    return (uses >= LEAST_TEXTS) & (np.abs(mean[1] - mean[0]) >= CLEAR * error)


def train(
    texts: pa.Array, labels: np.ndarray, share: float, rounds: int = 60, rate: float = 0.1, decay: float = 1e-2, seed: int = 7
) -> Model:
    """Fit embeddings and softmax to labelled texts by Adam. Every fourth text
    only serves to turn margins into probabilities; `share` is how many of all
    texts have label 1."""
    fitting = np.arange(len(labels)) % 4 > 0
    if not all((labels[some] == x).any() for some in (fitting, ~fitting) for x in (0, 1)):  # nothing to tell apart
        return Model(np.zeros(BUCKETS), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    clear, parts = _clear(texts, labels, fitting), []
    for begin, slice_of in slices(texts):
        text, bucket, weight = _bag(slice_of)
        some = clear[bucket] & fitting[text + begin]
        parts.append((text[some] + begin, bucket[some], weight[some]))
    text, bucket, weight = (np.concatenate(x) for x in zip(*parts))
    used, bucket = np.unique(bucket, return_inverse=True)

    random = np.random.default_rng(seed)
    table = random.normal(0, 0.01, (DIMENSIONS, len(used)))
    softmax = random.normal(0, 1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (table, softmax, bias)]
    own = np.flatnonzero(fitting)
    for turn in range(1, rounds + 1):
        means = np.stack([np.bincount(text, row[bucket] * weight, len(labels)) for row in table], axis=1)[own]
        logits = means @ softmax + bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(own)), labels[own]] -= 1
        error /= len(own)
        back = np.zeros((DIMENSIONS, len(labels)))
        back[:, own] = softmax @ error.T
        to_table = np.stack([np.bincount(bucket, row[text] * weight, len(used)) for row in back])
        for x, slope, (first, second) in zip((table, softmax, bias), (to_table, means.T @ error, error.sum(axis=0)), moments):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            x -= rate * ((first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8) + decay * x)

    values = np.zeros(BUCKETS)
    values[used] = (softmax[:, 1] - softmax[:, 0]) @ table
    model = Model(values)
    margins = np.concatenate([model.margins(some) for _, some in slices(texts)])
    model.slope, model.offset = calibrate(margins[~fitting], labels[~fitting], share)
    return model


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document. One share of the ids, `held_out`, never trains."""
    documents = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    model = train(*sample(documents, labels, "toxic", remainder(HELD_OUT_PARTS) != HELD_OUT))
    return score(documents, ("doc_id",), model.scores).select(
        "doc_id",
        (remainder(HELD_OUT_PARTS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
