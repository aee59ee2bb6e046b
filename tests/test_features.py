"""Hashed features, IDF weights and label numbering on small made-up rows."""

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from postmood.operators import features as feat


def test_known_buckets(spark):
    words = ["good", "bad", "health", "not", "love", "terrible"]
    df = spark.createDataFrame([("r1", words)], "id string, words array<string>")
    got = {r.bucket for r in feat.hashed_term_counts(df).collect()}
    assert got == {47896, 14308, 62245, 25085, 55408, 42844}


def test_term_counts_per_row(spark):
    df = spark.createDataFrame(
        [("a", ["x", "y", "x"]), ("a", ["x", "y", "x"]), ("b", [])], "id string, words array<string>"
    )
    rows = sorted((r.id, r.bucket, r.tf) for r in feat.hashed_term_counts(df).collect())
    htf = HashingTF(numFeatures=feat.NUM_FEATURES)
    bx, by = htf.indexOf("x"), htf.indexOf("y")
    assert rows == sorted([("a", bx, 2.0), ("a", by, 1.0)] * 2)


def test_word_buckets_match_mllib(spark):
    words = ["a", "ab", "abc", "abcd", "abcde", "café", "supercalifragilistic"]
    got = feat.word_buckets(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    htf = HashingTF(numFeatures=feat.NUM_FEATURES)
    assert {r.word: r.bucket for r in got} == {w: htf.indexOf(w) for w in words}


def test_idf_weights(spark):
    rows = []
    for i in range(10):
        ws = ["common"]
        if i < 5:
            ws.append("half")
        if i < 4:
            ws.append("rare")
        rows.append((ws,))
    df = spark.createDataFrame(rows, "words array<string>")
    table = {r.bucket: (r.doc_freq, r.idf) for r in feat.tf_idf_table(df).collect()}
    htf = HashingTF(numFeatures=feat.NUM_FEATURES)
    assert table[htf.indexOf("common")] == (10, 0.0)
    assert table[htf.indexOf("half")][0] == 5
    assert math.isclose(table[htf.indexOf("half")][1], math.log(11 / 6))
    assert table[htf.indexOf("rare")] == (4, 0.0)


def test_label_index_ties_and_majority(spark):
    df = spark.createDataFrame([(1,), (1,), (0,)], "cleaned_sentiment int")
    got = {r.label: r.label_index for r in feat.label_index(df).collect()}
    assert got == {1: 0.0, 0: 1.0}
    df = spark.createDataFrame([(1,), (0,)], "cleaned_sentiment int")
    got = {r.label: r.label_index for r in feat.label_index(df).collect()}
    assert got == {0: 0.0, 1: 1.0}


def test_tokenize_like_mllib(spark):
    df = spark.createDataFrame([("",), ("A  b ",)], "s string")
    got = [r[0] for r in df.select(feat.tokenize("s")).collect()]
    assert got == [[""], ["a", "", "b"]]


def test_words_of_empty(spark):
    df = spark.createDataFrame([("",), (None,), ("ab cd",)], "s string")
    got = [r[0] for r in df.select(feat.words_of(F.col("s"))).collect()]
    assert got == [[], [], ["ab", "cd"]]
