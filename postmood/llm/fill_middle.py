"""Rearrange documents so that a model learns to fill in a missing middle.

A text is a row of units: runs of ASCII letters, and every other character by
itself. regexp_count tells how many there are, and a hash of the document's id
picks two places among them. A pattern made for the row then counts off the
units of the prefix and of the middle. Its counted groups are possessive: they
never give back a unit, so the text is read once, in constant stack space, and a
single match captures prefix, middle and suffix.

The output marks the three parts. A share of the documents stays plain, and so
does every text that is empty or holds one of the marks itself, so `restored`
always finds the exact text.

A null text counts as an empty one. Documents without an id share one draw, and
so do rows that repeat an id. Other columns are left out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: One unit of a text.
UNIT = "[A-Za-z]+|[^A-Za-z]"

#: Percent of the documents that are rearranged, and percent of those whose
#: suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 for each document, fixed by its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * at, 8), 16, 10).cast("bigint") for at in range(4)]


def _cut(first: Column, second: Column) -> Column:
    """A pattern whose groups are the units before the first place, those up to
    the second place, and the rest."""
    units = f"((?:{UNIT.replace('+', '++')}){{"
    return F.concat(F.lit(rf"(?s)\A{units}"), first, F.lit("}+)" + units), second - first, F.lit(r"}+)(.*)\z"))


def fill_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: doc_id, n (units of its text), form ("plain", "psm"
    or "spm", by the order of the parts), prefix_chars and middle_chars (null if
    plain) and output."""
    one, two, three, four = _draws(seed)
    text = F.col("text")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    counted = documents.select(
        "doc_id", F.coalesce(text, F.lit("")).alias("text"), one.alias("one"), two.alias("two"), three.alias("three"), four.alias("four")
    ).withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("bigint"))
    first, second = F.col("one") % (F.col("n") + 1), F.col("two") % (F.col("n") + 1)
    placed = counted.select(
        "doc_id",
        "text",
        "n",
        F.when((text == "") | marked | (F.col("three") % 100 >= REARRANGED), "plain")
        .when(F.col("four") % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
        .alias("form"),
        _cut(F.least(first, second), F.greatest(first, second)).alias("cut"),
    )
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace("text", F.col("cut"), order))
    made = placed.select("doc_id", "n", "form", output.alias("output"))
    after = lambda mark: F.instr("output", mark) + len(mark)
    prefix_end = F.instr("output", F.when(F.col("form") == "psm", SUFFIX).otherwise(MIDDLE))
    split = F.col("form") != "plain"
    return made.select(
        "doc_id",
        "n",
        "form",
        F.when(split, prefix_end - after(PREFIX)).cast("bigint").alias("prefix_chars"),
        F.when(split, F.length("output") + 1 - after(MIDDLE)).cast("bigint").alias("middle_chars"),
        "output",
    )


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_middle` rearranged. No part holds a mark, so the
    first place of each mark is the right one."""
    psm = rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z"
    spm = rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z"
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1"))
        .otherwise(output)
    )


def run_fill_middle(spark: SparkSession, tables: str) -> DataFrame:
    """How every document was rearranged, with digests of its output and of the
    text rebuilt from that."""
    made = fill_middle(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
