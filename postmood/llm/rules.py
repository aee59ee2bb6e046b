"""Quality rules kept in a ledger: each rule is evaluated once per document.

A document's ledger row holds what was measured and one bit for each rule that
it fails. A policy is a named, versioned set of rules. Applying or comparing
policies only reads the bits, so changing a policy never reads a text again.

Every text is measured whole. A null text counts as an empty one. Repeated rows
give repeated results, an empty table gives none, and other columns are left
out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm.text_arrays import NOT_SPACE, Texts, byte_table, chunks, hash_spans, hash_windows, mix, windows_within

REPEAT_WINDOW = 8
SYMBOLS = byte_table(b"#*$%&|<>")
CAPITALS = byte_table(bytes(range(65, 91)))
LETTERS = byte_table(bytes(range(65, 91)) + bytes(range(97, 123)))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals")

#: Each rule's SQL condition is true for a document that fails it. A rule's
#: place is its bit in the ledger: append new rules, never reorder them.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "mostly_capitals": "10 * n_capitals > 7 * n_letters AND n_letters > 100",
    "repeated_lines": "2 * n_dup_lines > n_lines AND n_lines > 4",
    "very_long_words": "word_chars > 40 * n_words",
}

#: The rules of each version of the policy.
POLICIES = {
    1: ("too_few_words", "repeated_windows"),
    2: ("too_few_words", "repeated_windows", "many_symbols", "mostly_capitals", "repeated_lines", "very_long_words"),
}


def _repeated(texts: Texts, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes that belong to texts (`counts` of each): whether each occurs
    twice or more in its text, and whether an equal one precedes it there."""
    own = values ^ mix(np.repeat(np.arange(len(texts), dtype=np.uint64), counts) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    same = np.zeros(len(own) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice, later = np.empty(len(own), bool), np.empty(len(own), bool)
    twice[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return twice, later


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    data = texts.data
    solid = NOT_SPACE[data]
    starts, ends = texts.runs(solid)
    n_words = texts.counts(starts)

    windows = hash_windows(hash_spans(data, starts, ends), REPEAT_WINDOW)
    first = np.flatnonzero(windows_within(n_words, REPEAT_WINDOW))
    twice, _ = _repeated(texts, windows[first], np.maximum(n_words - REPEAT_WINDOW + 1, 0))
    steps = np.zeros(len(starts) + 1, np.int64)
    steps[first[twice]] += 1
    steps[first[twice] + REPEAT_WINDOW] -= 1
    repeats = np.concatenate([[0], np.cumsum(np.cumsum(steps[:-1]) > 0)])
    bounds = np.concatenate([[0], np.cumsum(n_words)])

    # Lines are the runs between line breaks; only those with a word count.
    line_starts, line_ends = texts.runs(data != 10)
    words_before = np.concatenate([[0], np.cumsum(solid)])
    full = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[full], line_ends[full]
    n_lines = texts.counts(line_starts)
    _, later = _repeated(texts, hash_spans(data, line_starts, line_ends), n_lines)
    duplicates = np.concatenate([[0], np.cumsum(later)])

    return {
        "n_words": n_words,
        "word_chars": texts.sums(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.sums(SYMBOLS[data]),
        "n_lines": n_lines,
        "n_dup_lines": np.diff(duplicates[np.concatenate([[0], np.cumsum(n_lines)])]),
        "n_repeat_words": np.diff(repeats[bounds]),
        "n_letters": texts.sums(LETTERS[data]),
        "n_capitals": texts.sums(CAPITALS[data]),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found = _measure(Texts(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(found[name], pa.int64()) for name in MEASURES)], ["doc_id", *MEASURES]
        )


def bits(rules: tuple[str, ...]) -> int:
    """The mask that selects the given rules in a ledger."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: its measures, and `failed`, a bit for each rule
    of RULES that it fails."""
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.mapInArrow(_measured, f"doc_id {kind}, " + ", ".join(f"{name} bigint" for name in MEASURES))
    failed = sum(
        (F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())),
        F.lit(0),
    )
    return measured.withColumn("failed", failed.cast("bigint"))


def kept(version: int) -> Column:
    """Whether a ledger row passes the policy of that version."""
    return F.col("failed").bitwiseAND(F.lit(bits(POLICIES[version]))) == 0


def ablations(found: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many
    only this rule rejects, which are those that come back without it."""
    rules = POLICIES[version]
    groups = found.groupBy(F.col("failed").bitwiseAND(F.lit(bits(rules))).alias("failed")).count()
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).alias("bit")) for r in rules)))
    hit = F.col("failed").bitwiseAND(F.col("each.bit")) != 0
    return (
        groups.select("failed", "count", named.alias("each"))
        .groupBy("each.rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("each.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measure every document and apply the newest policy. `base_failed` is
    the first policy's verdict, whose two rules every later one includes."""
    found = ledger(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *measures, (~kept(1)).alias("base_failed"), kept(max(POLICIES)).alias("kept"), "failed")
