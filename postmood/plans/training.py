"""Training-data preparation, model fitting and scoring jobs.

Preparation is narrow: a keyed half sample (no shuffle), the native cleaner
and the label map. Fitting persists only the prepared train rows' text and
label, and the fitted model -- features, label index and classifier
together -- is saved apart from any results.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import schemas, storage
from postmood.functions.text import clean_text
from postmood.operators import model as mdl
from postmood.operators import sampling
from postmood.operators import selection as sel
from postmood.sources import files

log = logging.getLogger(__name__)


def remap_labels(c: Column | str) -> Column:
    """Corpus labels 0/4 to 0/1: 4 becomes 1, every other value (null
    included) passes through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == 4, F.lit(1)).otherwise(c).cast("int")


def with_placeholder_label(df: DataFrame, name: str = "cleaned_sentiment", value: int = 0) -> DataFrame:
    """A constant label column, so unlabelled rows fit through the stages."""
    return df.withColumn(name, F.lit(value).cast("int"))


def prepare_training_data(raw: DataFrame, fraction: float = 0.5, seed=0) -> DataFrame:
    """Keyed half sample of the corpus with ``cleaned_tweets`` and
    ``cleaned_sentiment``. Sampling runs before the costly cleaner."""
    sampled = sampling.sample_by_key(raw.select(*schemas.RAW_TRAINING_COLUMNS), fraction, seed, "id")
    # A generated column: later filters on it don't run the cleaner again.
    cleaned = sampled.select("*", F.explode(F.array(clean_text("tweet"))).alias("cleaned_tweets"))
    return cleaned.withColumn("cleaned_sentiment", remap_labels("sentiment"))


def run_prepare_training(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Entry point: read the headerless corpus (columns bound by position, an
    unparsable label read as null), prepare it and write the cleaned
    training folder as CSV, replacing the previous run."""
    raw = files.read_csv_headerless(spark, input_path, schemas.RAW_TRAINING)
    files.write_csv(prepare_training_data(raw), output_path)
    return files.read_csv_typed(spark, output_path, schemas.CLEAN_TRAINING)


def complete_training_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows with no null or empty field (cleaned text included)."""
    return sel.drop_incomplete(prepared, [f.name for f in schemas.CLEAN_TRAINING.fields])


def splits(prepared: DataFrame):
    """(train, validation, test) of the complete prepared rows, keyed by id."""
    return sampling.split_frames(complete_training_rows(prepared))


def train_model(prepared: DataFrame, model_path: str | None = None, **fit_kw) -> PipelineModel:
    """Fit the sentiment model on the train split; save it when a path is given."""
    train, _, _ = splits(prepared)
    model = mdl.fit(train, **fit_kw)
    if model_path:
        mdl.save(model, model_path)
        storage.mark_complete(train.sparkSession, model_path)
    return model


def score_split(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return mdl.score(model, rows).select("id", "cleaned_sentiment", "p_positive", "predicted_sentiment")


def train_sentiment_model(prepared: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the model; return it with the scored test rows."""
    _, _, test = splits(prepared)
    model = train_model(prepared, model_path)
    return model, score_split(model, test)


def prediction_report(scored: DataFrame) -> DataFrame:
    """The prediction report columns."""
    return scored.select(*schemas.PREDICTION_COLUMNS)


def train_and_score(prepared: DataFrame, cleaned_posts: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on the train split of ``prepared`` (features fitted once, never on
    the scored batch), save the model, and score every complete cleaned post."""
    model = train_model(prepared, model_path)
    posts = sel.drop_incomplete(cleaned_posts.select(*schemas.CLEAN_POST_COLUMNS))
    return prediction_report(mdl.score(model, posts))


def run_train_and_score(
    spark: SparkSession, training_folder: str, incoming_folder: str, model_path: str, output_path: str
) -> DataFrame:
    """Entry point: read both cleaned CSV folders with declared schemas, fit,
    save the model, and write the prediction CSV folder (replacing the
    previous run). Returns the written folder read back."""
    prepared = files.read_csv_typed(spark, training_folder, schemas.CLEAN_TRAINING)
    posts = files.read_csv_typed(spark, incoming_folder, schemas.CLEAN_POST)
    files.write_csv(train_and_score(prepared, posts, model_path), output_path)
    return files.read_csv_typed(spark, output_path, prediction_schema())


def prediction_schema():
    from pyspark.sql import types as T

    fields = [T.StructField(c, T.StringType()) for c in schemas.PREDICTION_COLUMNS[:-2]]
    return T.StructType(
        fields + [T.StructField("prediction", T.DoubleType()), T.StructField("predicted_sentiment", T.IntegerType())]
    )


def score_with_saved_model(spark: SparkSession, model_path: str, cleaned_posts: DataFrame) -> DataFrame:
    """Load a saved model (clear error when none is there) and score complete
    cleaned posts without refitting anything."""
    model = mdl.load(spark, model_path)
    posts = sel.drop_incomplete(cleaned_posts.select(*schemas.CLEAN_POST_COLUMNS))
    scored = mdl.score(model, posts)
    return scored.select(*schemas.PREDICTION_COLUMNS, "p_positive")


# -- the model of a set of tables --------------------------------------------

_MODELS: dict[tuple, str] = {}


def model_for_tables(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The sentiment model trained on ``training_posts`` of ``tables_dir``,
    fitted once per process and saved under the shared checkpoint folder;
    later queries load it instead of refitting while the table's files stay
    the same."""
    key = storage.version(spark, f"{tables_dir.rstrip('/')}/training_posts.parquet")
    path = _MODELS.get(key)
    if path and storage.is_complete(spark, path):
        return mdl.load(spark, path), path
    path = storage.run_folder(spark, "sentiment_model")
    model = train_model(prepared_training(spark, tables_dir), path)
    _MODELS[key] = path
    return model, path


def prepared_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = files.read_table(spark, tables_dir, "training_posts", schemas.RAW_TRAINING)
    return prepare_training_data(raw)


def landed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "landed_posts", schemas.RAW_POST)
