"""Reports over the archive, the corpus and the model's scores.

Every report is one aggregate plan: Spark reduces each group map-side
(partial aggregation) before the shuffle, so a hot group -- an automated
account writing a tenth of all posts, a word in most posts -- costs one
partial row per task, not one task holding the whole group. Distinct counts
are planned as two aggregates keyed first on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.feature import IDF

from postmood import schemas, storage
from postmood.functions.text import clean_text
from postmood.operators import features as feat
from postmood.operators import model as mdl
from postmood.operators import sampling
from postmood.operators import selection as sel
from postmood.operators import validation as val
from postmood.operators.topk import top_k_per_group
from postmood.plans import capture, cleaning, training
from postmood.sources import files

TOP_TERMS = 100
TOP_AUTHORS = 20
RISING_TERMS = 20
AUTHORS_RSD = 0.02


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.read_table(spark, tables_dir, "post_archive")


# -- archive reports ------------------------------------------------------------


def keyword_volume_by_day(archive: DataFrame, keyword: str = sel.DEFAULT_KEYWORD) -> DataFrame:
    """Distinct posts mentioning ``keyword`` per day written and language."""
    hits = sel.filter_keyword(archive.filter(F.col("created_at").isNotNull()), keyword)
    return hits.groupBy(F.to_date("created_at").alias("day"), "lang").agg(
        F.countDistinct("id").alias("posts")
    )


def approx_distinct_authors_by_day(archive: DataFrame, rsd: float = AUTHORS_RSD) -> DataFrame:
    """Estimated distinct authors per day written (HyperLogLog++; mergeable
    sketches, so no exact distinct set is ever built)."""
    return (
        archive.filter(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.approx_count_distinct("user.id", rsd).alias("authors"))
    )


def term_document_frequency(archive: DataFrame) -> DataFrame:
    """For every cleaned word, the number of posts (one per id) using it."""
    posts = cleaning.clean_archive(archive)
    words = posts.select(F.explode(F.array_distinct(feat.words_of("cleaned_text"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("posts"))


def top_terms(archive: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """The ``n`` words used by the most posts, ties by word. Counts are exact
    (so within any stated error); the top-k is a distributed
    TakeOrderedAndProject over the per-word counts."""
    return term_document_frequency(archive).orderBy(F.col("posts").desc(), F.col("word")).limit(n)


def rising_terms_by_day(archive: DataFrame, n: int = RISING_TERMS) -> DataFrame:
    """The ``n`` words a day whose share of posts grew most against the seven days
    before, ties by word, to suggest new search terms. Days without any post in
    the week before give no rows."""
    words = F.array_distinct(feat.words_of("cleaned_text"))
    # The empty word stands for the post itself, so its count is that of all posts.
    used = F.explode(F.when(F.size(words) > 0, F.array_append(words, F.lit(""))))
    posts = cleaning.clean_archive(archive).filter(F.col("created_at").isNotNull())
    daily = posts.select(F.to_date("created_at").alias("written"), used.alias("word")).groupBy("written", "word").count()
    # A day's counts belong to that day, and to the week before each of the next seven.
    later = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("later"))
    counts = later.groupBy(F.date_add("written", F.col("later")).alias("day"), "word").agg(
        F.sum(F.when(F.col("later") == 0, F.col("count")).otherwise(0)).alias("posts"),
        F.sum(F.when(F.col("later") > 0, F.col("count")).otherwise(0)).alias("before"),
    )
    totals = counts.filter((F.col("word") == "") & (F.col("posts") > 0) & (F.col("before") > 0))
    totals = totals.select("day", F.col("posts").alias("all_posts"), F.col("before").alias("all_before"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    found = (
        counts.filter((F.col("word") != "") & (F.col("posts") > 0))
        .join(totals, "day")
        .withColumn("growth", exact("posts") * exact("all_before") - exact("before") * exact("all_posts"))
        .filter("growth > 0")
    )
    top = top_k_per_group(found, ["day"], [F.col("growth").desc(), F.col("word").asc()], n, salt_key=F.col("word"))
    rise = F.col("posts") / F.col("all_posts") - F.col("before") / F.col("all_before")
    return top.select("day", "word", "posts", "before", rise.alias("rise"))


def cleaning_loss_by_source(archive: DataFrame) -> DataFrame:
    """Per posting client: posts, posts emptied by cleaning, posts with no text."""
    posts = cleaning.clean_archive_with_source(archive)
    return posts.groupBy("source").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("cleaned_text") == "", 1)).alias("emptied"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
    )


def most_active_authors(archive: DataFrame, n: int = TOP_AUTHORS) -> DataFrame:
    """The ``n`` authors with the most distinct posts, ties by smaller id,
    with the screen name of their latest capture (ties by larger post id)."""
    per_author = archive.groupBy(F.col("user.id").alias("user_id")).agg(
        F.countDistinct("id").alias("posts"),
        F.max_by("user.screen_name", F.struct("captured_at", "id")).alias("screen_name"),
    )
    return per_author.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(n)


def late_arrival_profile(archive: DataFrame) -> DataFrame:
    """Per capture day: rows, rows captured over an hour after writing, and
    the largest lag in whole seconds (rounded down)."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("captured_at"))
    return archive.groupBy(F.to_date("captured_at").alias("capture_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us > F.lit(3_600_000_000), 1)).alias("late_rows"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )


def count_raw_rows(archive: DataFrame, landed: DataFrame, corpus: DataFrame) -> DataFrame:
    """Rows and distinct non-null ids of each raw input, before any drop."""

    def one(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("id").alias("distinct_ids"),
        )

    return (
        one(archive, "post_archive")
        .unionByName(one(landed, "landed_posts"))
        .unionByName(one(corpus, "training_posts"))
    )


def training_label_counts(corpus: DataFrame) -> DataFrame:
    """Rows and distinct ids per raw label, null as its own group."""
    return corpus.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids")
    )


# -- model reports --------------------------------------------------------------


def _cleaned_english(archive: DataFrame) -> DataFrame:
    """English posts with a time and non-empty cleaned text, one per id from
    its latest capture."""
    latest = sel.latest_capture(
        archive.filter((F.col("lang") == "en") & F.col("created_at").isNotNull()).select(
            "id", "captured_at", "created_at", "text", F.col("user.id").alias("user_id")
        )
    )
    return sel.with_nonempty(latest, "cleaned_tweets", clean_text("text"))


def _scored_english(archive: DataFrame, model) -> DataFrame:
    """The same posts, scored by the model."""
    return mdl.score(model, _cleaned_english(archive))


def _positive_share(scored: DataFrame, group) -> DataFrame:
    """Posts, those called positive and their share, for each group."""
    return (
        scored.groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("predicted_sentiment") == 1, 1)).alias("positive"),
        )
        .withColumn("share", F.col("positive") / F.col("posts"))
    )


def sentiment_share_by_day(archive: DataFrame, model) -> DataFrame:
    """Daily share of English posts that the model calls positive."""
    return _positive_share(_scored_english(archive, model), F.to_date("created_at").alias("day"))


def author_sentiment_profile(archive: DataFrame, model) -> DataFrame:
    """Share of each author's English posts that the model calls positive, to
    spot automated accounts that skew the daily shares."""
    return _positive_share(_scored_english(archive, model), F.col("user_id"))


def model_word_coverage_by_day(archive: DataFrame, model) -> DataFrame:
    """Per day, how many words of new English posts the model doesn't know, to
    tell when retraining is due.

    A word is unknown when its hash bucket has no weight, as too few training
    rows used it. ``blind_posts`` have no known word at all, so the model gives
    all of them the same score. Words are counted within each post's own
    vectors; only daily sums are shuffled."""
    weighted = mdl.weighted_terms(model, _cleaned_english(archive).select("created_at", "cleaned_tweets"))
    count, weight = (feat.vector_entries(name)["values"] for name in ("tf", "features"))
    total = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b).cast("bigint")
    posts = weighted.select(
        F.to_date("created_at").alias("day"),
        total(count).alias("words"),
        total(F.zip_with(count, weight, lambda n, w: F.when(w > 0, 0.0).otherwise(n))).alias("unknown"),
    )
    return (
        posts.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("words").alias("words"),
            F.sum("unknown").alias("unknown"),
            F.count_if(F.col("unknown") == F.col("words")).alias("blind_posts"),
        )
        .select("day", "posts", "words", "unknown", (F.col("unknown") / F.col("words")).alias("share"), "blind_posts")
    )


def capture_request_overlap(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """For each pair of saved searches that capture a post in common: how many
    they share and how many each captured, to prune redundant searches."""
    hits = capture.capture_all_requests(archive, requests).select("request_id", "id").checkpoint()
    sizes = hits.groupBy("request_id").agg(F.count(F.lit(1)).alias("posts"))
    side = lambda name: hits.select(F.col("request_id").alias(f"request_{name}"), "id")
    size = lambda name: sizes.select(F.col("request_id").alias(f"request_{name}"), F.col("posts").alias(f"posts_{name}"))
    shared = side("a").join(side("b"), "id").filter("request_a < request_b").groupBy("request_a", "request_b")
    found = shared.agg(F.count(F.lit(1)).alias("shared")).join(size("a"), "request_a").join(size("b"), "request_b")
    return found.select("request_a", "request_b", "shared", "posts_a", "posts_b")


def sentiment_by_request(archive: DataFrame, requests: DataFrame, model) -> DataFrame:
    """Per saved search: captured posts with non-empty cleaned text, those
    the model calls positive, and their share (null with no posts)."""
    captured = capture.capture_all_requests(archive, requests)
    posts = sel.with_nonempty(captured.select("request_id", "tweet"), "cleaned_tweets", clean_text("tweet"))
    scored = mdl.score(model, posts)
    counts = scored.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("predicted_sentiment") == 1, 1)).alias("positive"),
    )
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
            F.coalesce("positive", F.lit(0)).cast("bigint").alias("positive"),
        )
        .withColumn("share", F.when(F.col("posts") > 0, F.col("positive") / F.col("posts")))
    )


def idf_scope_disagreement(model, posts: DataFrame) -> DataFrame:
    """How many posts change predicted sentiment when IDF weights are
    refitted on the scored batch instead of the training rows. Both scores
    come from one featurisation of each row, so no join is needed."""
    tok, htf, idf, _, lr = model.stages
    labels = mdl.Labels.of(model)
    feats = htf.transform(tok.transform(posts))
    train_w = idf.transform(feats)
    if feats.isEmpty():  # no weights to refit
        batch_model = idf.copy().setOutputCol("features_batch")
    else:
        batch_model = IDF(inputCol="tf", outputCol="features_batch", minDocFreq=idf.getMinDocFreq()).fit(feats)
    both = batch_model.transform(train_w)
    first = lr.copy().setPredictionCol("pred_train").setProbabilityCol("prob_train").setRawPredictionCol("raw_train")
    second = (
        lr.copy()
        .setFeaturesCol("features_batch")
        .setPredictionCol("pred_batch")
        .setProbabilityCol("prob_batch")
        .setRawPredictionCol("raw_batch")
    )
    scored = second.transform(first.transform(both))
    changed = labels.decode(F.col("pred_train")) != labels.decode(F.col("pred_batch"))
    return scored.agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(changed, 1)).alias("changed")
    ).withColumn("share", F.when(F.col("posts") > 0, F.col("changed") / F.col("posts")))


def holdout_scores(prepared: DataFrame, model) -> DataFrame:
    """Validation and test rows scored by the model, with their split."""
    _, validation, test = training.splits(prepared)
    v = training.score_split(model, validation).withColumn("split", F.lit("validation"))
    t = training.score_split(model, test).withColumn("split", F.lit("test"))
    return v.unionByName(t)


def holdout_confusion_counts(prepared: DataFrame, model) -> DataFrame:
    """Validation and test rows by actual and predicted label."""
    return holdout_scores(prepared, model).groupBy(
        "split", F.col("cleaned_sentiment").alias("actual"), F.col("predicted_sentiment").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("rows"))


def evaluate_holdout(spark: SparkSession, prepared: DataFrame, model) -> DataFrame:
    """Per split: rows, exact ROC AUC of p_positive (null when a label is
    missing) and accuracy (null for an empty split)."""
    scored = holdout_scores(prepared, model).persist()
    try:
        stats = {
            r["split"]: r
            for r in scored.groupBy("split")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg((F.col("predicted_sentiment") == F.col("cleaned_sentiment")).cast("double")).alias(
                    "accuracy"
                ),
            )
            .collect()
        }
        rows = []
        for split in ("validation", "test"):
            part = scored.filter(F.col("split") == split)
            s = stats.get(split)
            rows.append(
                (
                    split,
                    int(s["rows"]) if s else 0,
                    mdl.roc_auc(part),
                    float(s["accuracy"]) if s and s["accuracy"] is not None else None,
                )
            )
    finally:
        scored.unpersist()
    return spark.createDataFrame(rows, "split string, rows bigint, auc double, accuracy double")


def word_sentiment_weights(prepared: DataFrame, model) -> DataFrame:
    """For each word of the train rows: how many rows use it, and by how much one
    more of it in a post changes the log odds of label 1 against label 0 (null if
    the model lacks either label). The weights are one number a bucket, so they
    are broadcast whatever the data size."""
    words = train_rows(prepared).select(F.explode(F.array_distinct(feat.words_of("cleaned_tweets"))).alias("word"))
    counts = feat.word_buckets(words.groupBy("word").agg(F.count(F.lit(1)).alias("train_rows")))
    weights = mdl.log_odds_by_bucket(model)
    if weights is None:
        return counts.select("word", "train_rows", F.lit(None).cast("double").alias("effect"))
    table = prepared.sparkSession.createDataFrame([(int(at), float(weights[at])) for at in weights.nonzero()[0]], "bucket int, effect double")
    return counts.join(F.broadcast(table), "bucket", "left").select("word", "train_rows", F.coalesce("effect", F.lit(0.0)).alias("effect"))


# -- feature reports ------------------------------------------------------------


def train_rows(prepared: DataFrame) -> DataFrame:
    train, _, _ = training.splits(prepared)
    return train


def tf_idf_features(prepared: DataFrame) -> DataFrame:
    """Per bucket over the train rows: doc_freq and idf."""
    rows = train_rows(prepared).select(feat.words_of("cleaned_tweets").alias("words"))
    return feat.tf_idf_table(rows)


def index_labels(prepared: DataFrame) -> DataFrame:
    """Train labels numbered by descending frequency."""
    return feat.label_index(train_rows(prepared)).select(
        F.col("label").cast("int"), "rows", "label_index"
    )


def fit_feature_stages(prepared: DataFrame) -> DataFrame:
    """Train and validation rows as weighted bucket lists with their label
    index. The rows are checkpointed once cleaned, as several passes read them.
    The IDF table has at most 65,536 rows (one per bucket), so it is broadcast
    whatever the data size."""
    storage.shared_folder(prepared.sparkSession)
    complete = training.complete_training_rows(prepared).checkpoint()
    labelled = sampling.split_by_key(complete).filter(F.col("split").isin("train", "validation"))
    labelled = labelled.withColumn("words", feat.words_of("cleaned_tweets"))
    train = labelled.filter(F.col("split") == "train")
    idf = feat.tf_idf_table(train.select("words")).select("bucket", "idf")
    labels = feat.label_index(train).select(
        F.col("label").alias("cleaned_sentiment"), F.col("label_index").alias("label")
    )
    counts = feat.hashed_term_counts(labelled, "words", keep=["id", "split", "cleaned_sentiment"])
    weighted = counts.join(F.broadcast(idf), "bucket", "left").withColumn(
        "weight", F.col("tf") * F.coalesce(F.col("idf"), F.lit(0.0))
    )
    return weighted.join(labels, "cleaned_sentiment", "left").select("id", "split", "bucket", "weight", "label")


def bucket_collisions(prepared: DataFrame) -> DataFrame:
    """Buckets that two or more distinct train words fall into."""
    rows = train_rows(prepared).select(feat.words_of("cleaned_tweets").alias("words"))
    return feat.bucket_vocabulary(rows)


# -- entry points over a tables folder -------------------------------------------


def run_keyword_volume_by_day(spark, tables_dir):
    return keyword_volume_by_day(_archive(spark, tables_dir))


def run_approx_distinct_authors_by_day(spark, tables_dir):
    return approx_distinct_authors_by_day(_archive(spark, tables_dir))


def run_term_document_frequency(spark, tables_dir):
    return term_document_frequency(_archive(spark, tables_dir))


def run_approx_top_terms(spark, tables_dir):
    return top_terms(_archive(spark, tables_dir))


def run_rising_terms_by_day(spark, tables_dir):
    return rising_terms_by_day(_archive(spark, tables_dir))


def run_word_sentiment_weights(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return word_sentiment_weights(training.prepared_training(spark, tables_dir), model)


def run_cleaning_loss_by_source(spark, tables_dir):
    return cleaning_loss_by_source(_archive(spark, tables_dir))


def run_most_active_authors(spark, tables_dir):
    return most_active_authors(_archive(spark, tables_dir))


def run_late_arrival_profile(spark, tables_dir):
    return late_arrival_profile(_archive(spark, tables_dir))


def run_count_raw_rows(spark, tables_dir):
    return count_raw_rows(
        _archive(spark, tables_dir),
        files.read_table(spark, tables_dir, "landed_posts"),
        files.read_table(spark, tables_dir, "training_posts"),
    )


def run_training_label_counts(spark, tables_dir):
    return training_label_counts(files.read_table(spark, tables_dir, "training_posts"))


def run_sentiment_share_by_day(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return sentiment_share_by_day(_archive(spark, tables_dir), model)


def run_author_sentiment_profile(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return author_sentiment_profile(_archive(spark, tables_dir), model)


def run_model_word_coverage_by_day(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return model_word_coverage_by_day(_archive(spark, tables_dir), model)


def run_capture_request_overlap(spark, tables_dir):
    storage.shared_folder(spark)
    return capture_request_overlap(_archive(spark, tables_dir), files.read_table(spark, tables_dir, "search_requests"))


def run_sentiment_by_request(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return sentiment_by_request(
        _archive(spark, tables_dir), files.read_table(spark, tables_dir, "search_requests"), model
    )


def run_idf_scope_disagreement(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    posts = cleaning.complete_cleaned_posts(training.landed_table(spark, tables_dir))
    return idf_scope_disagreement(model, posts)


def run_holdout_confusion_counts(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return holdout_confusion_counts(training.prepared_training(spark, tables_dir), model)


def run_evaluate_holdout(spark, tables_dir):
    model, _ = training.model_for_tables(spark, tables_dir)
    return evaluate_holdout(spark, training.prepared_training(spark, tables_dir), model)


def run_tf_idf_features(spark, tables_dir):
    return tf_idf_features(training.prepared_training(spark, tables_dir))


def run_index_labels(spark, tables_dir):
    return index_labels(training.prepared_training(spark, tables_dir))


def run_fit_feature_stages(spark, tables_dir):
    return fit_feature_stages(training.prepared_training(spark, tables_dir))


def run_bucket_collisions(spark, tables_dir):
    return bucket_collisions(training.prepared_training(spark, tables_dir))


def run_validate_landed_posts(spark, tables_dir):
    """Validate ``landed_posts``, writing accepted rows and quarantined rows
    (with their reason) to separate folders; returns all rows read back."""
    root = storage.run_folder(spark, "validate_landed_posts")
    validated = val.validate_landed(training.landed_table(spark, tables_dir))
    return val.write_validated(spark, validated, f"{root}/accepted", f"{root}/quarantine")


def run_validate_training_rows(spark, tables_dir):
    """Validate ``training_posts``, writing accepted rows and quarantined rows
    (with their reason) to separate folders; returns all rows read back."""
    root = storage.run_folder(spark, "validate_training_rows")
    corpus = files.read_table(spark, tables_dir, "training_posts", schemas.RAW_TRAINING)
    return val.write_validated(spark, val.validate_training(corpus), f"{root}/accepted", f"{root}/quarantine")

