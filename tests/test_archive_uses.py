"""Ranking accounts, publishing without personal details, emoticon labels and
language guesses. All posts, names and places are made up for the tests."""

import datetime as dt
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmood import schemas, storage
from postmood.operators import model as mdl
from postmood.operators import selection as sel
from postmood.plans import emoticon_corpus, influence, languages, publication, reports

HOUR = dt.datetime(2018, 3, 11, 2, 30, 5)


def post(number, text, author=1, name=None, lat=None, lon=None, lang="en", created=HOUR, captured=HOUR):
    return (number, created, captured, text, "web", lang, lat, lon, (author, "n", name or f"User{author}", "x"))


def archive(spark, rows):
    return spark.createDataFrame(rows, schemas.POST_ARCHIVE)


# -- ranks ------------------------------------------------------------------------


def ranks(posts):
    """The rank equation solved as a dense linear system."""
    links, handles = {}, set()
    for author, text in posts:
        named = {found.lower() for found in re.findall("@([A-Za-z0-9_]+)", text or "")}
        handles |= named | ({author.lower()} if author else set())
        if author:
            links.setdefault(author.lower(), set()).update(named - {author.lower()})
    order = sorted(handles)
    size = len(order)
    follow = np.full((size, size), 1 / size)
    for at, handle in enumerate(order):
        if links.get(handle):
            follow[:, at] = [(other in links[handle]) / len(links[handle]) for other in order]
    solved = np.linalg.solve(np.eye(size) - 0.85 * follow, np.full(size, 0.15 / size))
    return dict(zip(order, solved)), {b: sum(b in named for named in links.values()) for b in order}


def test_ranks_solve_the_equation(spark):
    pick = random.Random(2)
    texts = [" ".join(f"@user{pick.randrange(25)}," for _ in range(pick.randrange(4))) for _ in range(60)]
    posts = [(f"User{pick.randrange(18)}", text) for text in texts]
    posts += [("User1", None), ("User2", "@USER2 to myself"), ("lonely", ""), (None, "@user3 @only_mentioned"), ("User1", texts[0])]
    rows = [post(at, text)[:-1] + ((at, "n", author, "x"),) for at, (author, text) in enumerate(posts)]
    stale = post(0, "@nobody", captured=HOUR - dt.timedelta(days=1))
    found = influence.rank_mentioned_accounts(archive(spark, rows + rows[:9] + [stale]), storage.run_folder(spark, "t")).collect()
    rank, mentioned_by = ranks(posts)
    assert {r["handle"]: r["rank"] for r in found} == pytest.approx(rank, rel=1e-8)
    assert {r["handle"]: r["mentioned_by"] for r in found} == mentioned_by
    assert sum(r["posts"] for r in found) == len(posts) - 1 and sum(r["rank"] for r in found) == pytest.approx(1)


def test_steps_of_ranking_send_nothing_through_the_driver(spark, capsys):
    numbers = spark.range(9)  # small enough for a broadcast join
    links = numbers.selectExpr("string(id) AS handle", "string(id + 1) AS mentioned", "0.85D AS part")
    influence._passed_on(links, numbers.selectExpr("string(id) AS handle", "1D AS amount")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_ranks_without_posts_or_mentions(spark):
    rank = lambda rows: influence.rank_mentioned_accounts(archive(spark, rows), storage.run_folder(spark, "t")).collect()
    assert rank([]) == []
    assert [tuple(r) for r in rank([post(1, "alone")])] == [("user1", 1, 0, 1.0)]


# -- publication ------------------------------------------------------------------


def test_published_archive_hides_authors_links_and_rare_places(spark):
    rows = [post(at, f"see HTTPS://x.example/@a\n@b_{at}!", author=at, lat=43.9, lon=-79.1) for at in range(5)]
    rows += [post(10, None, author=0, lat=43.2, lon=None), post(11, "xwww.a b", author=0, lat=1.0, lon=1.0, created=None)]
    rows += [post(20 + at, "a@b", author=6 + at % 4, lat=-0.5, lon=0.5) for at in range(8)]  # four authors only
    folder = storage.run_folder(spark, "t")
    published = publication.publish_anonymised_archive(spark, archive(spark, rows + rows[:3]), f"{folder}-secret", folder)
    assert published.columns == ["author", "day", "lang", "text", "lat_cell", "lon_cell"]
    found = published.collect()
    day = HOUR.date()
    assert sorted((r["text"] or "", r["day"] or day, r["lat_cell"] or 0, r["lon_cell"] or 0) for r in found) == sorted(
        [("see [link]\n[user]!", day, 43, -80)] * 5 + [("", day, 0, 0), ("x[link] b", day, 0, 0)] + [("a[user]", day, 0, 0)] * 8
    )
    assert sum(r["lat_cell"] is None for r in found) == 10 and len({r["author"] for r in found}) == 9


def test_authors_keep_their_digest_with_the_same_secret(spark):
    folder = storage.run_folder(spark, "t")
    publish = lambda secret, to: publication.publish_anonymised_archive(
        spark, archive(spark, [post(1, "x")]), f"{folder}-{secret}", f"{folder}/{to}"
    ).first()["author"]
    assert publish("a", 1) == publish("a", 2) != publish("b", 3)
    with pytest.raises(ValueError):
        publication.publish_anonymised_archive(spark, archive(spark, []), f"{folder}/4/secret", f"{folder}/4")


def test_secret_stays_out_of_plans(spark):
    path = storage.run_folder(spark, "t")
    secret = publication.publication_secret(spark, path)
    plan = publication.anonymised_archive(archive(spark, [post(1, "x")]), secret)._jdf.queryExecution().toString()
    assert secret.first()[0] not in plan


# -- emoticon corpus --------------------------------------------------------------


def test_emoticons_label_posts(spark):
    rows = [
        post(5, "Great, day :)\n"),
        post(3, "great day :-("),  # same cleaned text, smaller id
        post(6, "both :) :("),
        post(7, "no sign"),
        post(8, ":)"),  # nothing left of it when cleaned
        post(9, "muy bien :)", lang="es"),
        post(10, "no time :)", created=None),
        post(11, 'say "hi" \\N :-)', created=dt.datetime(2018, 3, 8, 9, 5)),
        post(12, None),
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 2:30 on 11 March 2018 does not exist there
    try:
        found = sorted(tuple(r) for r in emoticon_corpus.build_emoticon_corpus(archive(spark, rows + rows[:2])).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [
        (0, "3", "Sun Mar 11 02:30:05 UTC 2018", "NO_QUERY", "User1", "great day :-("),
        (4, "11", "Thu Mar 08 09:05:00 UTC 2018", "NO_QUERY", "User1", 'say "hi" \\N :-)'),
    ]


def test_emoticon_corpus_reads_back_unchanged(spark, sf0001):
    written = emoticon_corpus.run_build_emoticon_corpus(spark, sf0001)
    made = emoticon_corpus.build_emoticon_corpus(spark.read.parquet(os.path.join(sf0001, "post_archive.parquet")))
    assert sorted(map(repr, written.collect())) == sorted(map(repr, made.collect()))


# -- languages --------------------------------------------------------------------


def test_guesses_agree_with_held_out_tags(spark, sf001):
    found = languages.run_guess_missing_languages(spark, sf001).toPandas()
    judged = found[~found["lang"].isin(["", "und"]) & found["lang"].notna() & found["guessed_lang"].notna()]
    right = judged["lang"] == judged["guessed_lang"]
    assert len(judged) > 500 and right.mean() >= 0.95
    assert right.groupby(judged["lang"]).mean().min() >= 0.9
    assert found["id"].is_unique


def test_guesses_for_odd_posts(spark):
    texts = [("en", "the weather is nice with you"), ("ja", "今日は天気がいいですね")]
    rows = [(at, *texts[at % 2]) for at in range(60)]
    rows += [(100, None, "今日は"), (101, "und", None), (102, "", "123 :)"), (103, None, "nice weather"), (104, "und", "nice weather")]
    posts = spark.createDataFrame(rows, "id long, lang string, text string")
    found = {r["id"]: r["guessed_lang"] for r in languages.guess_missing_languages(posts).collect()}
    assert [found[at] for at in range(100, 105)] == ["ja", None, None, "en", "en"]
    nothing = languages.guess_missing_languages(posts.filter("id >= 100")).collect()
    assert len(nothing) == 5 and all(r["guessed_lang"] is None for r in nothing)
    captures = archive(spark, [post(100, "今日は", lang=None), post(101, None, lang="und"), post(1, "x", lang="en"), post(7, "y", lang=None)])
    guesses = spark.createDataFrame(list(found.items()), "id long, guessed_lang string")
    filled = languages.with_guessed_languages(captures, guesses)
    assert {r["id"]: r["lang"] for r in filled.collect()} == {100: "ja", 101: "und", 1: "en", 7: None}


# -- word coverage ----------------------------------------------------------------


def test_words_without_weight_are_unknown(spark):
    corpus = [("good morning", 1), ("bad evening", 0)] * 5 + [("rare word", 1)]
    model = mdl.fit(spark.createDataFrame(corpus, "cleaned_tweets string, cleaned_sentiment int"), max_iter=2)
    rows = [post(1, "good good rare"), post(2, "word unheard"), post(3, "!"), post(4, "bad", created=HOUR + dt.timedelta(days=1)), post(5, "good", lang="es")]
    found = reports.model_word_coverage_by_day(archive(spark, rows + rows[:1]), model).orderBy("day").collect()
    assert [tuple(r)[1:] for r in found] == [(2, 5, 3, 0.6, 1), (1, 1, 0, 0.0, 0)]
