"""Single operators run over whole tables: each text step over every
archived post, each filter over the archive, and the sampling, labelling and
feature steps over the corpus and the landed posts.

These are the building blocks of the jobs, exposed on their own so each can
be run, inspected and checked at full scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import schemas, storage
from postmood.functions import text as tx
from postmood.operators import features as feat
from postmood.operators import model as mdl
from postmood.operators import sampling
from postmood.operators import selection as sel
from postmood.plans import cleaning, training
from postmood.sources import files


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "post_archive")


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "training_posts", schemas.RAW_TRAINING)


def text_step(archive: DataFrame, step) -> DataFrame:
    """``id, captured_at, out = step(text)`` for every archived row."""
    return archive.select("id", "captured_at", step(F.col("text")).alias("out"))


def _step_query(step):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return text_step(_archive(spark, tables_dir), step)

    run.__doc__ = f"``{step.__name__}`` applied to the text of every archived post."
    return run


run_strip_markup = _step_query(tx.strip_markup)
run_decode_entities = _step_query(tx.decode_entities)
run_repair_encoding = _step_query(tx.repair_encoding)
run_strip_mentions_and_urls = _step_query(tx.strip_mentions_and_urls)
run_strip_www = _step_query(tx.strip_www)
run_fold_case = _step_query(tx.fold_case)
run_letters_only = _step_query(tx.letters_only)
run_drop_short_words = _step_query(tx.drop_short_words)
run_clean_text = _step_query(tx.clean_text)


def _expand_folded(c: Column) -> Column:
    return tx.expand_negations(tx.fold_case(c))


_expand_folded.__name__ = "expand_negations"
run_expand_negations = _step_query(_expand_folded)


def run_filter_keyword(spark, tables_dir):
    return sel.filter_keyword(_archive(spark, tables_dir))


def run_filter_date_range(spark, tables_dir):
    return sel.filter_dates(_archive(spark, tables_dir))


def run_filter_radius(spark, tables_dir):
    return sel.filter_radius(_archive(spark, tables_dir))


def run_filter_language(spark, tables_dir):
    return sel.filter_language(_archive(spark, tables_dir))


def run_most_recent_posts(spark, tables_dir):
    return sel.most_recent(_archive(spark, tables_dir), 1000)


def run_flatten_posts(spark, tables_dir):
    return sel.flatten_posts(_archive(spark, tables_dir))


def run_drop_incomplete_posts(spark, tables_dir):
    return sel.drop_incomplete(training.landed_table(spark, tables_dir))


def run_sample_training_rows(spark, tables_dir):
    return sampling.sample_by_key(_corpus(spark, tables_dir))


def run_split_training_rows(spark, tables_dir):
    return sampling.split_by_key(_corpus(spark, tables_dir))


def run_remap_labels(spark, tables_dir):
    return _corpus(spark, tables_dir).withColumn("cleaned_sentiment", training.remap_labels("sentiment"))


def run_add_placeholder_label(spark, tables_dir):
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return training.with_placeholder_label(posts)


def run_tokenize_posts(spark, tables_dir):
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return posts.select("id", feat.tokenize("cleaned_tweets").alias("words"))


def run_hashed_term_counts(spark, tables_dir):
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return feat.hashed_term_counts(posts.select("id", feat.tokenize("cleaned_tweets").alias("words")))


def run_score_posts(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return mdl.score(model, posts).select("id", "cleaned_tweets", "p_positive", "prediction", "predicted_sentiment")


def run_score_posts_batch_idf(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return mdl.score_with_batch_idf(model, posts).select(
        "id", "cleaned_tweets", "p_positive", "prediction", "predicted_sentiment"
    )


def run_train_sentiment_model(spark, tables_dir):
    """Fit and save the model on the corpus; the scored test rows."""
    model, _ = training.model_for_tables(spark, tables_dir)
    _, _, test = training.splits(training.prepared_training(spark, tables_dir))
    return training.score_split(model, test)


def run_train_logistic_classifier(spark, tables_dir):
    """The fitted classifier's non-zero weights by bucket (null = intercept)."""
    model, _ = training.model_for_tables(spark, tables_dir)
    return mdl.coefficients(spark, model)


def run_train_and_score_posts(spark, tables_dir):
    """Write both cleaned folders, then train, score and write the predictions
    from those folders, all in a new run folder."""
    root = storage.run_folder(spark, "train_and_score_posts")
    files.write_csv(training.prepare_training_data(_corpus(spark, tables_dir)), f"{root}/training")
    files.write_csv(cleaning.clean_incoming_posts(training.landed_table(spark, tables_dir)), f"{root}/incoming")
    return training.run_train_and_score(spark, f"{root}/training", f"{root}/incoming", f"{root}/model", f"{root}/predictions")


def run_score_with_saved_model(spark, tables_dir):
    _, path = training.model_for_tables(spark, tables_dir)
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return training.score_with_saved_model(spark, path, posts)


def run_prepare_training_data(spark, tables_dir):
    """Prepare the corpus into a new CSV run folder; the folder read back."""
    out = storage.run_folder(spark, "prepare_training_data")
    files.write_csv(training.prepare_training_data(_corpus(spark, tables_dir)), out)
    return files.read_csv_typed(spark, out, schemas.CLEAN_TRAINING)


def run_csv_round_trip(spark, tables_dir):
    """Write ``landed_posts`` as a CSV folder and read it back unchanged."""
    out = storage.run_folder(spark, "csv_round_trip")
    files.write_csv(training.landed_table(spark, tables_dir), out)
    return files.read_csv_typed(spark, out, schemas.RAW_POST)
