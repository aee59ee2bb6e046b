"""Jobs, reports and streams over a small folder of tables. All posts, labelled
texts and searches are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postmood import schemas
from postmood.operators import features as feat
from postmood.operators import model as mdl
from postmood.operators import validation
from postmood.plans import reports, steps, training
from postmood.streaming import jobs

HOUR = dt.datetime(2018, 3, 14, 10)
DAY = dt.timedelta(days=1)


def post(number, text, created=HOUR, captured=HOUR, author=1, place="x"):
    return (number, created, captured, text, "web", "en", 43.67, -79.39, (author, "n", f"s{author}", place))


CAPTURES = [
    post(1, "Good great happy health"),
    post(1, "Good great happy health", captured=HOUR + DAY, place="y"),
    post(2, "bad awful sad", author=2),
    post(2, "bad awful sad", author=2),
    post(3, None, created=HOUR + DAY, captured=HOUR + DAY, author=2),
    post(4, "<b></b>", created=HOUR + DAY, captured=HOUR + DAY, author=3),
    post(5, "good day", created=None, captured=HOUR + DAY, author=3),
]
LANDED = [
    ("1", "2018-03-14 10:00:00", "good great happy", "web", "1", "n", "s", "x"),
    ("2", "2018-03-14 10:00:00", "bad awful sad", "web", "1", None, "s", "x"),
    ("3", "2018-03-14 10:00:00", "<b></b>", "web", "1", "n", "s", "x"),
]
SEARCHES = [
    (number, word, dt.date(2018, 3, 1), dt.date(2018, 4, 1), None, None, None, None, 10, 1)
    for number, word in enumerate(["health", "nothing"], 1)
]
TEXTS = {0: "bad awful sad", 4: "good great happy"}
CORPUS = [(label, str(at), "d", "q", "u", text) for at, (label, text) in enumerate(list(TEXTS.items()) * 600)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows, schema in [
        ("post_archive", CAPTURES, schemas.POST_ARCHIVE),
        ("landed_posts", LANDED, schemas.RAW_POST),
        ("search_requests", SEARCHES, schemas.SEARCH_REQUESTS),
        ("training_posts", CORPUS, schemas.RAW_TRAINING),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(frame, *columns):
    return sorted((tuple(r) for r in (frame.select(*columns) if columns else frame).collect()), key=repr)


def test_archive_reports(spark, tables):
    first, second = HOUR.date(), (HOUR + DAY).date()
    assert rows(reports.run_approx_distinct_authors_by_day(spark, tables)) == [(first, 2), (second, 2)]
    counts = dict(rows(reports.run_term_document_frequency(spark, tables)))
    assert counts == {"good": 2} | dict.fromkeys(["great", "happy", "health", "bad", "awful", "sad", "day"], 1)
    top = [tuple(r) for r in reports.run_approx_top_terms(spark, tables).collect()]
    assert top[:3] == [("good", 2), ("awful", 1), ("bad", 1)]
    assert rows(reports.run_cleaning_loss_by_source(spark, tables)) == [("web", 5, 1, 1)]


def test_model_reports(spark, tables):
    assert rows(reports.run_sentiment_share_by_day(spark, tables)) == [(HOUR.date(), 2, 1, 0.5)]
    assert rows(reports.run_author_sentiment_profile(spark, tables)) == [(1, 1, 1, 1.0), (2, 1, 0, 0.0)]
    assert rows(reports.run_sentiment_by_request(spark, tables)) == [(1, 1, 1, 1.0), (2, 0, 0, None)]
    assert rows(reports.run_idf_scope_disagreement(spark, tables), "posts") == [(1,)]


def test_rising_terms_are_measured_against_the_week_before(spark):
    texts = [(0, "aa bb"), (0, "aa cc"), (1, "bb bb"), (1, "dd bb"), (1, "1"), (9, "bb")]
    table = spark.createDataFrame([post(at, text, created=HOUR + days * DAY) for at, (days, text) in enumerate(texts)], schemas.POST_ARCHIVE)
    day = (HOUR + DAY).date()
    found = [tuple(r) for r in reports.rising_terms_by_day(table).orderBy("word").collect()]
    assert found == [(day, "bb", 2, 1, 0.5), (day, "dd", 1, 0, 0.5)]
    assert rows(reports.rising_terms_by_day(table, 1), "word") == [("bb",)]


def test_word_weights_add_up_to_the_log_odds(spark, tables):
    effects = {r["word"]: r["effect"] for r in reports.run_word_sentiment_weights(spark, tables).collect()}
    assert set(effects) == set(" ".join(TEXTS.values()).split()) and effects["good"] > 0 > effects["bad"]
    model, _ = training.model_for_tables(spark, tables)
    posts = spark.createDataFrame([("good",), ("bad good",), ("sad happy happy",)], "cleaned_tweets string")
    scored = mdl.score(model, posts).collect()
    rest = [math.log(r["p_positive"] / (1 - r["p_positive"])) - sum(effects[w] for w in r["cleaned_tweets"].split()) for r in scored]
    assert max(rest) - min(rest) < 1e-6


def test_held_out_rows_are_scored(spark, tables):
    _, validation_rows, test_rows = training.splits(training.prepared_training(spark, tables))
    sizes = {"validation": validation_rows.count(), "test": test_rows.count()}
    assert all(sizes.values())
    found = {r["split"]: tuple(r)[1:] for r in reports.run_evaluate_holdout(spark, tables).collect()}
    assert found == {split: (size, 1.0, 1.0) for split, size in sizes.items()}
    confusion = reports.run_holdout_confusion_counts(spark, tables).collect()
    assert all(r["actual"] == r["predicted"] for r in confusion) and sum(r["rows"] for r in confusion) == sum(sizes.values())
    scored = steps.run_train_sentiment_model(spark, tables).collect()
    assert len(scored) == sizes["test"] and all((r["p_positive"] > 0.5) == (r["cleaned_sentiment"] == 1) for r in scored)


def test_features_of_the_corpus(spark, tables):
    train, held_out, _ = training.splits(training.prepared_training(spark, tables))
    labels = [r[0] for r in train.select("cleaned_sentiment").collect()]
    weight = {label: round(math.log((len(labels) + 1) / (labels.count(label) + 1)), 9) for label in (0, 1)}
    found = reports.run_fit_feature_stages(spark, tables).collect()
    assert len(found) == 3 * (len(labels) + held_out.count())
    index = {r["cleaned_sentiment"]: r["label_index"] for r in feat.label_index(train).withColumnRenamed("label", "cleaned_sentiment").collect()}
    assert {(r["label"], round(r["weight"], 9)) for r in found} == {(index[label], weight[label]) for label in (0, 1)}


def test_words_that_share_a_bucket_are_listed(spark):
    words = spark.range(3000).select(F.concat(F.lit("w"), "id").alias("word"))
    together = {}
    for r in feat.word_buckets(words).collect():
        together.setdefault(r["bucket"], []).append(r["word"])
    expected = sorted((bucket, sorted(some), len(some)) for bucket, some in together.items() if len(some) > 1)
    assert expected and sorted(rows(feat.bucket_vocabulary(words.select(F.array("word").alias("words"))))) == expected


def test_rows_are_validated(spark, tables, tmp_path):
    assert rows(reports.run_validate_landed_posts(spark, tables), "id", "reason") == [("1", None), ("2", "missing"), ("3", None)]
    odd = [(None, "a", "t"), (2, "b", "t"), (4, "c", ""), (0, "d", "t"), (0, "d", "u"), (0, "e", "t"), (0, "e", "t")]
    table = spark.createDataFrame([(label, key, "d", "q", "u", text) for label, key, text in odd], schemas.RAW_TRAINING)
    found = validation.write_validated(spark, validation.validate_training(table), f"{tmp_path}/good", f"{tmp_path}/bad")
    reasons = ["missing_label", "bad_label", "missing_text", "conflicting_id", "conflicting_id", None, None]
    assert rows(found, "id", "reason") == sorted(zip("abcddee", reasons), key=repr)
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 5
    assert reports.run_validate_training_rows(spark, tables).where("status = 'ok'").count() == len(CORPUS)


def test_streams_go_on_after_a_stop(spark, tables, tmp_path):
    source = f"{tmp_path}/in"
    _, model = training.model_for_tables(spark, tables)

    def run():
        at = lambda name: (f"{tmp_path}/{name}", f"{tmp_path}/{name}_progress")
        return (
            rows(jobs.stream_clean_archive(spark, source, *at("clean")), "id", "cleaned_text"),
            rows(jobs.stream_dedupe_posts(spark, source, *at("once")), "id", "captured_at"),
            rows(jobs.stream_capture_posts(spark, source, *at("capture")), "id", "user_location"),
            rows(jobs.stream_score_posts(spark, source, *at("score"), model), "id", "predicted_sentiment"),
            rows(jobs.stream_sentiment_share_by_hour(spark, source, *at("share"), model)),
        )

    # The first capture of post 7 has no text, so the post is never a hit.
    spark.createDataFrame([CAPTURES[0], CAPTURES[2], post(7, None)], schemas.POST_ARCHIVE).write.mode("append").parquet(source)
    good, bad = "good great happy health", "bad awful sad"
    assert run() == ([(1, good), (2, bad), (7, None)], [(1, HOUR), (2, HOUR), (7, HOUR)], [("1", "x")], [(1, 1), (2, 0)], [(HOUR, 2, 1, 0.5)])
    again = [CAPTURES[1], CAPTURES[4], post(6, "sad health", captured=HOUR + DAY), post(7, "good health", captured=HOUR + DAY)]
    spark.createDataFrame(again, schemas.POST_ARCHIVE).write.mode("append").parquet(source)
    clean, once, captured, scored, shares = run()
    assert clean == [(1, good), (1, good), (2, bad), (3, None), (6, "sad health"), (7, "good health"), (7, None)]
    assert once == [(1, HOUR), (2, HOUR), (3, HOUR + DAY), (6, HOUR + DAY), (7, HOUR)]
    assert captured == [("1", "x"), ("6", "x")] and scored == [(1, 1), (2, 0), (6, 0)]
    assert shares == [(HOUR, 3, 1, 1 / 3)]  # a late post counts in its own hour
    assert run() == (clean, once, captured, scored, shares)


def test_a_batch_reads_only_the_days_of_its_posts(spark, tmp_path):
    source, out, progress = (f"{tmp_path}/{name}" for name in ("in", "out", "progress"))
    put = lambda *some: spark.createDataFrame(list(some), schemas.POST_ARCHIVE).write.mode("append").parquet(source)
    put(post(1, "a"), post(2, "b", created=HOUR + DAY), post(3, "c", created=None))
    jobs.stream_dedupe_posts(spark, source, out, progress)
    history = jobs._batches(spark, out, schemas.POST_ARCHIVE, by_day=True)
    batch = spark.createDataFrame([post(1, "a")], schemas.POST_ARCHIVE)
    assert rows(jobs._of_same_days(history, batch, "created_at"), "id") == [(1,)]
    assert "PartitionFilters: [isnotnull(created_day" in jobs._of_same_days(history, batch, "created_at")._jdf.queryExecution().toString()
    put(post(1, "a", captured=HOUR + DAY), post(3, "c", created=None, captured=HOUR + DAY), post(4, "d", created=HOUR + DAY))
    assert rows(jobs.stream_dedupe_posts(spark, source, out, progress), "id") == [(1,), (2,), (3,), (4,)]


def test_seen_posts_are_found_without_the_driver(spark, capsys):
    numbers = spark.range(9)  # small enough for a broadcast join
    jobs._unseen(numbers, numbers.where("id > 3")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert jobs._unseen(numbers, numbers.where("id > 3")).count() == 4
