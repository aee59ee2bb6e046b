"""The sentiment model: hashed TF-IDF features and a logistic regression.

One MLlib ``PipelineModel`` holds every fitted piece -- tokenizer, hashing,
IDF weights, label index and classifier -- so it is saved, loaded and
broadcast as a unit. Its size is fixed by the number of hash buckets
(65,536), never by the data. Fitting aggregates document frequencies and
gradients with tree aggregates; scoring is a narrow, per-row projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import storage
from postmood.operators.features import MIN_DOC_FREQ, NUM_FEATURES

TEXT_COL = "cleaned_tweets"
LABEL_COL = "cleaned_sentiment"
MAX_ITER = 100


def feature_stages(
    text_col: str = TEXT_COL,
    label_col: str = LABEL_COL,
    num_features: int = NUM_FEATURES,
    min_doc_freq: int = MIN_DOC_FREQ,
):
    """Tokenizer, hashed term frequencies, IDF and the label index."""
    return [
        Tokenizer(inputCol=text_col, outputCol="words"),
        HashingTF(numFeatures=num_features, inputCol="words", outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        StringIndexer(inputCol=label_col, outputCol="label"),
    ]


def classifier(max_iter: int = MAX_ITER, reg_param: float = 0.0) -> LogisticRegression:
    """Logistic regression with an intercept; unregularised by default."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param)


def fit_features(train: DataFrame, **kw) -> PipelineModel:
    """Fit the feature stages (M1-M4) on the training rows."""
    return Pipeline(stages=feature_stages(**kw)).fit(train)


def fit(train: DataFrame, max_iter: int = MAX_ITER, reg_param: float = 0.0, **kw) -> PipelineModel:
    """Fit features and classifier on ``train`` (rows with non-empty text and
    a label). The rows are persisted for the fit's passes and released
    afterwards."""
    rows = train.select(kw.get("text_col", TEXT_COL), kw.get("label_col", LABEL_COL)).persist()
    try:
        return Pipeline(stages=feature_stages(**kw) + [classifier(max_iter, reg_param)]).fit(rows)
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class Labels:
    """The label values in index order, as the fitted model numbers them."""

    values: tuple[int, ...]

    @classmethod
    def of(cls, model: PipelineModel) -> "Labels":
        indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
        return cls(tuple(int(v) for v in indexer.labelsArray[0]))

    def index_of(self, value: int) -> int | None:
        return self.values.index(value) if value in self.values else None

    def decode(self, prediction):
        """The label value of a predicted index column."""
        arr = F.array(*[F.lit(v) for v in self.values])
        return F.element_at(arr, prediction.cast("int") + 1).cast("int")


def score(model: PipelineModel, df: DataFrame, text_col: str = TEXT_COL) -> DataFrame:
    """Add ``p_positive`` (probability of label 1), ``prediction`` (index of
    the most probable label) and ``predicted_sentiment`` (its label value) to
    ``df``, keeping all of ``df``'s columns. Feature weights are the ones
    fitted on the training rows, so a row's score depends only on its text.
    """
    labels = Labels.of(model)
    pos = labels.index_of(1)
    scoring = PipelineModel(
        stages=[s for s in model.stages if not hasattr(s, "labelsArray")]
    )
    if text_col != TEXT_COL:
        df = df.withColumnRenamed(text_col, TEXT_COL)
    scored = scoring.transform(df)
    p1 = (
        F.element_at(vector_to_array("probability"), pos + 1) if pos is not None else F.lit(None).cast("double")
    )
    out = scored.withColumn("p_positive", p1).withColumn(
        "predicted_sentiment", labels.decode(F.col("prediction"))
    )
    out = out.drop("words", "tf", "features", "rawPrediction", "probability")
    if text_col != TEXT_COL:
        out = out.withColumnRenamed(TEXT_COL, text_col)
    return out


def weighted_terms(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's own word features to ``df``: ``tf``, the count of words in
    each hash bucket, and ``features``, the same counts times the buckets' weights."""
    tokenizer, hashing, idf = model.stages[:3]
    return idf.transform(hashing.transform(tokenizer.transform(df)))


def score_with_batch_idf(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score with IDF weights refitted on the scored rows themselves, then
    the trained classifier. A row's result then depends on the other rows
    in the batch; kept to measure how much that matters."""
    labels = Labels.of(model)
    pos = labels.index_of(1)
    tok, htf, idf, _, lr = model.stages
    batch_idf = IDF(inputCol="tf", outputCol="features", minDocFreq=idf.getMinDocFreq())
    featurised = htf.transform(tok.transform(df))
    if not featurised.isEmpty():  # without rows there is nothing to refit, nor to score
        idf = batch_idf.fit(featurised)
    weighted = idf.transform(featurised)
    scored = lr.transform(weighted)
    p1 = (
        F.element_at(vector_to_array("probability"), pos + 1) if pos is not None else F.lit(None).cast("double")
    )
    out = scored.withColumn("p_positive", p1).withColumn(
        "predicted_sentiment", labels.decode(F.col("prediction"))
    )
    return out.drop("words", "tf", "features", "rawPrediction", "probability")


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The classifier's non-zero weights: ``(label, bucket, coefficient)`` with
    a null bucket for the intercept. With two labels the weights are those for
    the label with index 1 against the other; with more, each has its own."""
    lr, labels = model.stages[-1], Labels.of(model).values
    named = labels[1:] if lr.numClasses == 2 else labels
    rows = []
    for label, weights, intercept in zip(named, lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()):
        rows += [(label, int(i), float(weights[i])) for i in weights.nonzero()[0]]
        rows.append((label, None, float(intercept)))
    return spark.createDataFrame(rows, "label int, bucket int, coefficient double")


def log_odds_by_bucket(model: PipelineModel):
    """For each bucket, what one more word there adds to the log odds of label 1
    against label 0, as an array; None if the model lacks either label."""
    labels, lr, idf = Labels.of(model), model.stages[-1], model.stages[2]
    good, bad = labels.index_of(1), labels.index_of(0)
    if good is None or bad is None:
        return None
    weights = lr.coefficientMatrix.toArray()
    if lr.numClasses == 2:  # one row, for the label with index 1
        return (weights[0] if good == 1 else -weights[0]) * idf.idf.toArray()
    return (weights[good] - weights[bad]) * idf.idf.toArray()


def save(model: PipelineModel, path: str) -> None:
    """Save features, labels and classifier together at ``path``."""
    model.write().overwrite().save(path)


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model saved by :func:`save`; a clear error when none is there."""
    if not storage.exists(spark, f"{path.rstrip('/')}/metadata"):
        raise FileNotFoundError(f"no saved sentiment model at {path}")
    return PipelineModel.load(path)


def roc_auc(scored: DataFrame, score_col: str = "p_positive", label_col: str = LABEL_COL):
    """Exact area under the ROC curve of ``score_col`` over rows labelled 0
    or 1 (label 1 positive, tied scores counting half); None when either
    label is missing. Uses MLlib's distributed exact metric (no binning), which
    reads the scores several times; they are kept so that rows are scored once."""
    rows = scored.filter(F.col(label_col).isin(0, 1)).select(
        F.col(score_col).cast("double").alias("score"), F.col(label_col).cast("double").alias("y")
    ).persist()
    try:
        return _roc_auc(rows.filter(F.col("score").isNotNull()))
    finally:
        rows.unpersist()


def _roc_auc(rows: DataFrame) -> float | None:
    counts = rows.agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).alias("neg"),
    ).first()
    if not counts or not counts["pos"] or not counts["neg"]:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="y", metricName="areaUnderROC", numBins=0
    )
    return float(ev.evaluate(rows))
