"""Training and scoring on small made-up corpora."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from postmood.operators import model as mdl

POS = ["love it great", "great day love", "happy great love", "so happy love", "great great happy"]
NEG = ["hate it awful", "awful day hate", "sad awful hate", "so sad hate", "awful awful sad"]


def _corpus(spark, positive_label_count=20, negative_count=20):
    rows = [(POS[i % 5], 1) for i in range(positive_label_count)] + [(NEG[i % 5], 0) for i in range(negative_count)]
    return spark.createDataFrame(rows, "cleaned_tweets string, cleaned_sentiment int")


@pytest.mark.parametrize("n_pos,n_neg", [(30, 20), (20, 30)])
def test_separable_set_is_learned_under_either_majority(spark, n_pos, n_neg):
    train = _corpus(spark, n_pos, n_neg)
    model = mdl.fit(train)
    scored = mdl.score(model, train)
    assert scored.filter(F.col("predicted_sentiment") != F.col("cleaned_sentiment")).count() == 0
    assert mdl.roc_auc(scored) == 1.0
    p = {r.cleaned_tweets: r.p_positive for r in scored.collect()}
    assert p["love it great"] > 0.5 > p["hate it awful"]


def test_reloaded_model_scores_the_same(spark):
    model = mdl.fit(_corpus(spark))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    mdl.save(model, path)
    again = mdl.load(spark, path)
    new = spark.createDataFrame([("love hate",), ("great",)], "cleaned_tweets string")
    a = [r.p_positive for r in mdl.score(model, new).orderBy("cleaned_tweets").collect()]
    b = [r.p_positive for r in mdl.score(again, new).orderBy("cleaned_tweets").collect()]
    assert a == b


def test_load_without_model_fails_clearly(spark):
    with pytest.raises(FileNotFoundError):
        mdl.load(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/nothing")


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "p_positive double, cleaned_sentiment int")
    assert mdl.roc_auc(df) == pytest.approx(0.875)
    assert mdl.roc_auc(df.filter("cleaned_sentiment = 1")) is None


@pytest.mark.parametrize("labels", [(0, 1), (0, 1, 2)])
def test_weights_table_explains_every_probability(spark, labels):
    texts = {0: NEG, 1: POS, 2: ["meeting at noon", "noon train late", "train at noon", "meeting late again", "late late noon"]}
    rows = [(texts[label][at % 5], label) for label in labels for at in range(20 + label)]
    train = spark.createDataFrame(rows, "cleaned_tweets string, cleaned_sentiment int")
    model = mdl.fit(train, max_iter=5)
    table = mdl.coefficients(spark, model).collect()
    weights = {(r.label, r.bucket): r.coefficient for r in table}
    assert len(weights) == len(table)
    order = mdl.Labels.of(model).values  # label 0 is the rarest
    assert {r.label for r in table} == ({order[1]} if len(labels) == 2 else set(labels))
    assert {r.label for r in table if r.bucket is None} == {r.label for r in table}

    _, hashing, idf, _, _ = model.stages
    for row in mdl.score(model, train.dropDuplicates()).collect():
        words = [hashing.indexOf(word) for word in row.cleaned_tweets.split()]
        margins = {x: weights.get((x, None), 0) + sum(weights.get((x, b), 0) * float(idf.idf[b]) for b in words) for x in labels}
        total = sum(math.exp(x) for x in margins.values())
        assert row.p_positive == pytest.approx(math.exp(margins[1]) / total)


def test_rows_are_scored_once_for_the_area_under_the_curve(spark):
    scored = spark.sparkContext.accumulator(0)

    def score(number):
        scored.add(1)
        return float(number)

    rows = spark.range(0, 40, numPartitions=3).select(F.udf(score, "double")("id").alias("p_positive"), F.expr("int(id >= 20)").alias("cleaned_sentiment"))
    assert mdl.roc_auc(rows) == 1.0 and scored.value == 40
