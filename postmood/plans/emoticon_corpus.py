"""A fresh labelled corpus from archived posts, with emoticons as labels.

Authors who end a post with a smile or a frown label it themselves. That gives
new training rows, in the layout of the existing corpus, without anyone reading
posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import schemas, storage
from postmood.functions.text import clean_text
from postmood.operators import selection as sel
from postmood.sources import files

SMILES, FROWNS = (":)", ":-)"), (":(", ":-(")
POSITIVE, NEGATIVE = 4, 0


def _holds(text: str, marks: tuple[str, ...]) -> Column:
    return F.contains(F.col(text), F.lit(marks[0])) | F.contains(F.col(text), F.lit(marks[1]))


def emoticon_label(text: str) -> Column:
    """4 for a text with smiles only, 0 for one with frowns only, else null."""
    smiles, frowns = _holds(text, SMILES), _holds(text, FROWNS)
    return F.when(smiles & ~frowns, POSITIVE).when(frowns & ~smiles, NEGATIVE)


def _written(ts: str) -> Column:
    """A stored time in the corpus's own layout, ``Thu Mar 08 09:05:00 UTC 2018``,
    put together from its parts so that the session's time zone has no say."""
    stored, day = F.col(ts).cast("timestamp_ntz").cast("string"), F.to_date(ts)
    return F.concat_ws(
        " ", F.dayname(day), F.monthname(day), F.substring(stored, 9, 2), F.substring(stored, 12, 8), F.lit("UTC"), F.substring(stored, 1, 4)
    )


def build_emoticon_corpus(archive: DataFrame, lang: str = "en") -> DataFrame:
    """Training rows from the latest capture of each post in ``lang``.

    Of posts with equal cleaned text only the one with the smallest id stays, so
    that no text can land among both training and test rows. Copies are reduced
    before they are shuffled, however often a text was posted."""
    posts = sel.latest_capture(
        archive.select("id", "captured_at", "created_at", "lang", "text", F.col("user.screen_name").alias("username"))
    )
    labelled = posts.filter((F.col("lang") == lang) & F.col("created_at").isNotNull()).withColumn("sentiment", emoticon_label("text"))
    cleaned = sel.with_nonempty(labelled.filter("sentiment is not null"), "cleaned", clean_text("text"))
    kept = cleaned.groupBy("cleaned").agg(F.min_by(F.struct("sentiment", "id", "created_at", "username", "text"), "id").alias("post"))
    return kept.select("post.*").select(
        "sentiment",
        F.col("id").cast("string").alias("id"),
        _written("created_at").alias("created_at"),
        F.lit("NO_QUERY").alias("type"),
        "username",
        F.col("text").alias("tweet"),
    )


def run_build_emoticon_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus from ``post_archive``, written as headerless CSV to a folder of
    its own and read back as training reads it."""
    folder = storage.run_folder(spark, "emoticon_corpus")
    files.write_csv_headerless(build_emoticon_corpus(files.read_table(spark, tables_dir, "post_archive")), folder)
    return files.read_csv_headerless(spark, folder, schemas.RAW_TRAINING)
