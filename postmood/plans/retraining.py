"""Keeping the sentiment model current: retrain it and publish the better one,
choose its regularisation, and find corpus rows with doubtful labels.

All three work on the whole labelled corpus, cleaned once and stored. Rows are
dealt to the held-out share and to folds by their ids, so copies of a post never
stand on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import schemas, storage
from postmood.operators import model as mdl
from postmood.operators import sampling
from postmood.plans import training
from postmood.sources import files

HELD_OUT = 0.1
FOLDS, FOLD_SEED = 3, 1
STRENGTHS = (0.0, 0.01, 0.1)

RESULTS = "model string, train_rows bigint, holdout_rows bigint, auc double, published boolean"


def complete_corpus(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Every complete row of the corpus, cleaned, stored and read back."""
    folder = storage.run_folder(spark, "complete_corpus")
    training.complete_training_rows(training.prepare_training_data(raw, fraction=1.0)).write.parquet(folder)
    return spark.read.parquet(folder)


def labelled(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col(mdl.LABEL_COL).isin(0, 1))


# -- publishing ------------------------------------------------------------------


def _version(number: int) -> str:
    return f"v{number:06d}"


def published_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the models published to ``folder`` in full, oldest first. A
    publication that stopped half-way has no marker and doesn't count."""
    if not storage.exists(spark, folder):
        return []
    names = [name for name in storage.children(spark, folder) if name.startswith("v") and name[1:].isdigit()]
    return sorted(int(name[1:]) for name in names if storage.is_complete(spark, f"{folder}/{name}"))


def publish(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Save a model as the next version in ``folder``. It is published the moment
    its completion marker stands; until then readers find the version before."""
    number = max(published_versions(spark, folder), default=0) + 1
    path = f"{folder}/{_version(number)}"
    mdl.save(model, path)  # replaces what a stopped run left there
    storage.mark_complete(spark, path)
    return path


def published_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model published last; a clear error when there is none."""
    versions = published_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no published sentiment model in {folder}")
    return mdl.load(spark, f"{folder}/{_version(versions[-1])}")


def retrain_and_publish(spark: SparkSession, raw: DataFrame, saved: PipelineModel, saved_rows: int, folder: str) -> DataFrame:
    """Fit a model on nine tenths of the whole corpus, rank the rest with it and
    with the ``saved`` one, fitted on ``saved_rows`` rows, and publish the better
    of the two to ``folder``; the saved one if they are equal. One row per model
    with what it was judged by."""
    rows = complete_corpus(spark, raw)
    held_out = sampling.draw(0, "id") >= 1 - HELD_OUT
    train, test = rows.filter(~held_out), labelled(rows.filter(held_out))
    number, holdout = train.count(), test.count()
    retrained = mdl.fit(train) if number else None
    aucs = [mdl.roc_auc(mdl.score(model, test)) if model else None for model in (saved, retrained)]
    better = aucs[1] is not None and (aucs[0] is None or aucs[1] > aucs[0])
    publish(spark, retrained if better else saved, folder)
    found = [("saved", saved_rows, holdout, aucs[0], not better), ("retrained", number, holdout, aucs[1], better)]
    return spark.createDataFrame(found, RESULTS)


# -- cross-validation --------------------------------------------------------------


@dataclass(frozen=True)
class Fold:
    """One fold's rows, scored by a model that was fitted on the other folds."""

    number: int
    strength: float
    scored: DataFrame


def cross_validated(rows: DataFrame, strengths: tuple[float, ...]) -> Iterator[Fold]:
    """Score each fold with models fitted on the others, one for each strength of
    regularisation. Words are counted once for all folds and weighted once per fold,
    whose models are fitted side by side. A fold whose other folds lack label 0 or 1
    is passed over."""
    fold = F.floor(sampling.draw(FOLD_SEED, "id") * FOLDS)
    counts = labelled(rows).groupBy(fold.alias("fold"), mdl.LABEL_COL).count().collect()  # two rows a fold at most
    tokenizer, hashing, idf, indexer = mdl.feature_stages()
    counted = hashing.transform(tokenizer.transform(rows)).drop("words").persist()
    try:
        for number in range(FOLDS):
            if {r[mdl.LABEL_COL] for r in counts if r["fold"] != number} != {0, 1}:
                continue
            features = Pipeline(stages=[idf, indexer]).fit(counted.filter(fold != number))
            prepared = features.transform(counted.filter(fold != number)).select("features", "label").persist()
            try:
                fit = inheritable_thread_target(rows.sparkSession)(lambda strength: mdl.classifier(reg_param=strength).fit(prepared))
                with ThreadPool(len(strengths)) as pool:
                    models = pool.map(fit, strengths)
            finally:
                prepared.unpersist()
            for strength, fitted in zip(strengths, models):
                yield Fold(number, strength, mdl.score(PipelineModel([*features.stages, fitted]), counted.filter(fold == number)))
    finally:
        counted.unpersist()


def tune_regularisation(spark: SparkSession, raw: DataFrame, strengths: tuple[float, ...] = STRENGTHS) -> DataFrame:
    """For each strength the mean area under the ROC curve over the folds, null
    if a fold has none, and which strength is best: the smallest one of equals."""
    rows = complete_corpus(spark, raw)
    aucs = {strength: [] for strength in strengths}
    for fold in cross_validated(rows, strengths):
        aucs[fold.strength].append(mdl.roc_auc(fold.scored))
    means = {x: sum(found) / FOLDS if len(found) == FOLDS and None not in found else None for x, found in aucs.items()}
    best = min(strengths, key=lambda x: (-(means[x] or 0), x))
    number = labelled(rows).count()
    return spark.createDataFrame([(x, number, means[x], x == best) for x in strengths], "reg_param double, rows bigint, auc double, chosen boolean")


# -- doubtful labels -----------------------------------------------------------------

JUDGED = "id string, cleaned_tweets string, cleaned_sentiment int, p_positive double"


def find_mislabelled(spark: SparkSession, raw: DataFrame, folder: str, strength: float = 0.1) -> DataFrame:
    """Judge every labelled row by a model fitted on the other folds. A row is
    suspect if that model finds it at least as positive as the mean positive row
    though it is labelled negative, or the other way round. The corpus without
    the suspect rows is written to ``folder``, ready for training."""
    corpus = complete_corpus(spark, raw)
    rows, own = labelled(corpus), [name.split()[0] for name in JUDGED.split(", ")]
    judged_folder = storage.run_folder(spark, "judged_rows")
    keep = [*schemas.CLEAN_TRAINING.names, "p_positive"]
    numbers = []
    for fold in cross_validated(rows, (strength,)):
        fold.scored.select(*keep).write.parquet(f"{judged_folder}/fold={fold.number}")
        numbers.append(fold.number)
    fold = F.floor(sampling.draw(FOLD_SEED, "id") * FOLDS)
    judged = rows.filter(~fold.isin(numbers)).withColumn("p_positive", F.lit(None).cast("double")).select(*keep)
    for number in numbers:
        judged = judged.union(spark.read.parquet(f"{judged_folder}/fold={number}"))
    means = {r[mdl.LABEL_COL]: r["mean"] for r in judged.groupBy(mdl.LABEL_COL).agg(F.avg("p_positive").alias("mean")).collect()}
    label, p = F.col(mdl.LABEL_COL), F.col("p_positive")
    against = F.when(label == 0, p >= F.lit(means.get(1)).cast("double")).otherwise(p <= F.lit(means.get(0)).cast("double"))
    marked = judged.withColumn("suspect", F.coalesce(against, F.lit(False)))
    files.write_csv(marked.filter(~F.col("suspect")).select(*schemas.CLEAN_TRAINING.names), folder)
    return marked.select(*own, "suspect")


# -- over a folder of tables -----------------------------------------------------------


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "training_posts", schemas.RAW_TRAINING)


def run_retrain_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model of these tables against one retrained on the whole corpus."""
    saved, _ = training.model_for_tables(spark, tables_dir)
    train, _, _ = training.splits(training.prepared_training(spark, tables_dir))
    folder = storage.run_folder(spark, "published_model")
    return retrain_and_publish(spark, _corpus(spark, tables_dir), saved, train.count(), folder)


def run_tune_regularisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best strength of regularisation for the labelled corpus."""
    return tune_regularisation(spark, _corpus(spark, tables_dir))


def run_find_mislabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row of the corpus with the model's doubts about it."""
    return find_mislabelled(spark, _corpus(spark, tables_dir), storage.run_folder(spark, "corpus_without_suspects"))
