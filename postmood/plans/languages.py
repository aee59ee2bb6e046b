"""Guessing the language of posts that lack a usable tag.

Captures by language miss posts without a tag. A naive Bayes model learns from
the tagged ones which words, letters and runs of three letters each language
uses; one pass over the posts fits it, and its size depends on the hash buckets
and tags alone.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import storage
from postmood.functions.text import fold_case
from postmood.operators import features as feat
from postmood.operators import sampling
from postmood.operators import selection as sel
from postmood.plans.publication import LINK_PATTERN, MENTION_PATTERN
from postmood.sources import files

LEARNED_SHARE, LEARNED_SEED = 0.9, 0
BUCKETS = 1 << 17


def is_untagged(lang: Column) -> Column:
    """Null, empty or ``und``, the tag for an undetermined language."""
    return F.coalesce(lang, F.lit("")).isin("", "und")


def language_marks(text: Column | str) -> Column:
    """The words, letters and runs of three letters of a text, its links and
    mentions left out. A space stands for what is between words."""
    plain = F.regexp_replace(F.regexp_replace(text, LINK_PATTERN, " "), MENTION_PATTERN, " ")
    words = F.regexp_extract_all(fold_case(plain), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    runs = F.regexp_extract_all(spaced, F.lit("(?=(...))"), F.lit(1))
    return F.concat(words, runs, F.regexp_extract_all(spaced, F.lit(r"\p{L}"), F.lit(0)))


def guess_missing_languages(posts: DataFrame) -> DataFrame:
    """``id``, ``lang`` and ``guessed_lang`` of each untagged post, and of the
    tenth of the tagged posts that is held out to judge the guesses by.

    ``posts`` has one row per ``id`` with ``lang`` and ``text`` and is read
    several times. A text without letters gets no guess, nor does any text when
    no post is tagged."""
    learned = ~is_untagged(F.col("lang")) & (sampling.draw(LEARNED_SEED, "id") < LEARNED_SHARE)
    asked, known = posts.filter(~learned), posts.filter(learned & F.col("text").isNotNull())
    if known.isEmpty():
        return asked.select("id", "lang", F.lit(None).cast("string").alias("guessed_lang"))
    marked = lambda df: feat.hashed(df.withColumn("marks", language_marks(F.coalesce("text", F.lit("")))), "marks", "features", BUCKETS)
    tags = StringIndexer(inputCol="lang", outputCol="label").fit(known)
    model = NaiveBayes().fit(tags.transform(marked(known)).select("label", "features"))
    names = F.array(*[F.lit(tag) for tag in tags.labelsArray[0]])
    guess = F.element_at(names, F.col("prediction").cast("int") + 1)
    return model.transform(marked(asked)).select("id", "lang", F.when(F.col("text").rlike(r"\p{L}"), guess).alias("guessed_lang"))


def with_guessed_languages(archive: DataFrame, guesses: DataFrame) -> DataFrame:
    """The archive with guessed tags in place of missing ones, for captures by
    language. ``guesses`` is a table of ``id`` and ``guessed_lang``."""
    found = archive.join(guesses.select("id", "guessed_lang"), "id", "left")
    lang = F.when(is_untagged(F.col("lang")), F.coalesce("guessed_lang", "lang")).otherwise(F.col("lang"))
    return found.withColumn("lang", lang).select(*archive.columns)


def run_guess_missing_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guess for ``post_archive`` and return all guesses, held-out posts included.
    Those for untagged posts are also written on their own, to the folder
    ``untagged`` of a new run folder, for captures to read."""
    folder = storage.run_folder(spark, "guessed_languages")
    archive = files.read_table(spark, tables_dir, "post_archive")
    sel.latest_capture(archive.select("id", "captured_at", "lang", "text")).write.parquet(f"{folder}/posts")
    guesses = guess_missing_languages(spark.read.parquet(f"{folder}/posts"))
    guesses.write.parquet(f"{folder}/all")
    everything = spark.read.parquet(f"{folder}/all")
    everything.filter(is_untagged(F.col("lang"))).write.parquet(f"{folder}/untagged")
    return everything
