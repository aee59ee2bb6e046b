"""Word features as tables: tokens, hashed term counts, document frequency,
inverse document frequency and the label index.

These are the same quantities the MLlib stages in :mod:`postmood.operators.model`
compute inside vectors, laid out as rows so they can be reported, joined and
checked. Per-row work (tokens, per-row bucket counts) is a narrow projection
using higher-order functions; only the per-bucket and per-label counts
shuffle, after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets of the term-frequency vectors, and the minimum number of rows
# a bucket must occur in to get a non-zero IDF weight.
NUM_FEATURES = 1 << 16
MIN_DOC_FREQ = 5


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at each white-space character, like MLlib's
    ``Tokenizer`` (single-spaced cleaned text gives its words in order)."""
    c = F.lower(F.col(c) if isinstance(c, str) else c)
    # Java's split drops trailing empty tokens; text of white space only
    # therefore has no tokens at all.
    return F.when(c.rlike(r"^\s+$"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r"\s+$", ""), r"\s")
    )


def words_of(c: Column | str) -> Column:
    """Words of cleaned text: split at spaces; empty or null text has none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(c, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(c, " ")
    )


def vector_entries(c: Column | str) -> Column:
    """The ``indices`` and ``values`` of a sparse MLlib vector column, as plain
    arrays."""
    return F.unwrap_udt(c)


def hashed(df: DataFrame, words_col: str = "words", out: str = "tf", num_features: int = NUM_FEATURES) -> DataFrame:
    """MLlib's ``HashingTF``: term counts by MurmurHash3 bucket, as a vector."""
    return HashingTF(numFeatures=num_features, inputCol=words_col, outputCol=out).transform(df)


def hashed_term_counts(df: DataFrame, words_col: str = "words", keep: list[str] | None = None) -> DataFrame:
    """One row per input row and bucket its words fall in: ``bucket`` and
    ``tf`` (the number of its words there, as a double). A narrow plan."""
    keep = keep or ["id"]
    tf = hashed(df.select(*keep, words_col), words_col, "_tf")
    e = vector_entries("_tf")
    pairs = F.arrays_zip(e["indices"].alias("bucket"), e["values"].alias("tf"))
    exploded = tf.select(*keep, F.explode(pairs).alias("_bt"))
    return exploded.select(*keep, F.col("_bt.bucket").alias("bucket"), F.col("_bt.tf").alias("tf"))


def document_frequency(df: DataFrame, words_col: str = "words") -> DataFrame:
    """``(bucket, doc_freq)``: rows with at least one word in each bucket.
    A bucket common to most rows is reduced map-side before the shuffle."""
    tf = hashed(df.select(words_col), words_col, "_tf")
    return (
        tf.select(F.explode(vector_entries("_tf")["indices"]).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )


def word_buckets(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Adds ``bucket``, the ``HashingTF`` bucket of each single word."""
    tf = hashed(words.withColumn("_one", F.array(word_col)), "_one", "_tf")
    return tf.withColumn("bucket", F.element_at(vector_entries("_tf")["indices"], 1)).drop("_one", "_tf")


def idf_weight(doc_freq: Column, n_docs: Column | int, min_doc_freq: int = MIN_DOC_FREQ) -> Column:
    """``ln((N + 1) / (df + 1))`` when ``df >= min_doc_freq``, else 0."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    w = F.log((n + F.lit(1.0)) / (doc_freq + F.lit(1.0)))
    return F.when(doc_freq >= min_doc_freq, w).otherwise(F.lit(0.0))


def tf_idf_table(df: DataFrame, words_col: str = "words", min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """``(bucket, doc_freq, idf)`` over the rows of ``df``. At most
    ``NUM_FEATURES`` rows, whatever the size of ``df``."""
    n_docs = df.count()
    return document_frequency(df, words_col).withColumn(
        "idf", idf_weight(F.col("doc_freq"), n_docs, min_doc_freq)
    )


def label_index(df: DataFrame, label_col: str = "cleaned_sentiment") -> DataFrame:
    """``(label, rows, label_index)``: labels numbered by descending
    frequency, ties by the label's decimal text, as MLlib's ``StringIndexer``
    numbers them. Null labels are not indexed. The ranking runs over the
    aggregated labels only (one row per distinct label)."""
    counts = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    w = Window.orderBy(F.col("rows").desc(), F.col("label").cast("string").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def bucket_vocabulary(df: DataFrame, words_col: str = "words") -> DataFrame:
    """``(bucket, words, doc_freq)`` for buckets holding two or more distinct
    words: the distinct words sorted by code point, and the rows with a word
    in the bucket."""
    distinct_words = df.select(F.explode(F.array_distinct(F.col(words_col))).alias("word")).distinct()
    per_bucket_words = (
        word_buckets(distinct_words)
        .select("bucket", "word")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.collect_list("word").alias("words"))
        .filter(F.col("_n") > 1)
    )
    freq = document_frequency(df, words_col)
    return per_bucket_words.join(freq, "bucket").select(
        "bucket", F.array_sort("words").alias("words"), "doc_freq"
    )
