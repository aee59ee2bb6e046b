"""What the two text classifiers share: labelled samples, sparse features,
scoring in batches and calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.text_arrays import Texts, chunks

#: A classifier trains on so many labelled documents at most, none of them
#: longer than so many bytes. Documents of any length are scored, and whole.
SAMPLE_ROWS = 4_000
SAMPLE_TEXT_BYTES = 50_000


def remainder(parts: int) -> Column:
    """A document's place among `parts` equal shares, fixed by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def sample(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = SAMPLE_ROWS
) -> tuple[pa.Array, np.ndarray, float]:
    """Texts and 0/1 labels of at most `rows` usable labelled documents, half of
    them of each label if there are enough, and the share of label 1 among all
    usable ones. They are chosen by a hash of their ids, so that equal tables
    give equal samples."""
    known = (
        labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    share = known.agg(F.avg("label")).first()[0] or 0.0
    drawn = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for x in (0, 1)]
    found = (
        documents.select("doc_id", "text")
        .where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
        .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")  # `rows` rows at most
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
        .orderBy("doc_id")
        .toArrow()
        .combine_chunks()
    )
    chunked = found["text"].chunks
    texts = pa.concat_arrays(chunked) if chunked else pa.array([], pa.string())
    return texts, found["label"].to_numpy().astype(np.int64), share


def slices(texts: pa.Array, size: int = 100) -> Iterator[tuple[int, Texts]]:
    """Texts in small numbers, so that training needs little memory on the
    driver: where each slice begins, and its texts."""
    for begin in range(0, len(texts), size):
        yield begin, Texts(texts.slice(begin, size))


def score(documents: DataFrame, keep: tuple[str, ...], scorer: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The columns `keep` and `score`, a number from 0 to 1 for each document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = pa.array(scorer(Texts(batch["text"])), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], values], [*batch.schema.names[1:], "score"])

    state = documents.select("text", *(F.col(name).alias(f"kept_{at}") for at, name in enumerate(keep)))
    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in state.schema.fields[1:]]
    found = state.mapInArrow(scored, ", ".join([*kinds, "score double"]))
    return found.select(*(F.col(f"kept_{at}").alias(name) for at, name in enumerate(keep)), "score")


def accepted(documents: DataFrame, accept: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows whose text is accepted, with all their columns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(accept(Texts(batch["text"])), pa.bool_()))

    return documents.mapInArrow(rows, documents.schema)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(margins: np.ndarray, labels: np.ndarray, share: float, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities where a share of
    all texts has label 1: a logistic fit by Newton's method, with targets drawn
    in slightly from 0 and 1."""
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    weight = np.where(labels == 1, share / max(good, 1), (1 - share) / max(bad, 1)) * len(labels)
    scale = margins.std() + 1e-9
    x = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = sigmoid(x @ fit)
        slope = x.T @ (weight * (p - target)) + 1e-2 * fit
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(fit[0] / scale), float(fit[1])
