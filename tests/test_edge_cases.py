"""Rows that are easy to lose or to change: late captures, odd characters,
empty outputs and repeated runs. All posts are made up for the tests."""

import datetime as dt

import pytest

from postmood import schemas
from postmood.functions.text import clean_text, decode_entities
from postmood.operators import selection as sel
from postmood.operators import validation
from postmood.plans import  reports
from postmood.sources import files
from postmood.streaming import jobs

HOUR = dt.datetime(2018, 3, 14, 10)


def post(number, text="health news", created=HOUR, captured=HOUR, lang="en", lat=43.67, lon=-79.39):
    return (number, created, captured, text, "web", lang, lat, lon, (1, "n", "s", None))


def archive(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.POST_ARCHIVE)


def test_a_capture_counts_however_late(spark, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("in", "out", "progress"))
    archive(spark, post(1), post(1), post(2, "other")).write.mode("append").parquet(source)
    first = jobs.hourly_keyword_volume(spark, source, out, progress)
    assert [tuple(r) for r in first.collect()] == [(HOUR, 1)]
    newer, late = HOUR + dt.timedelta(days=40), HOUR + dt.timedelta(days=41)
    archive(spark, post(3, created=newer, captured=newer)).write.mode("append").parquet(source)
    jobs.hourly_keyword_volume(spark, source, out, progress)
    archive(spark, post(1, captured=late), post(4, created=HOUR + dt.timedelta(minutes=59), captured=late)).write.mode("append").parquet(source)
    last = jobs.hourly_keyword_volume(spark, source, out, progress)
    assert sorted(tuple(r) for r in last.collect()) == [(HOUR, 2), (newer, 1)]


def test_streams_without_results_return_no_rows(spark, tmp_path):
    source = str(tmp_path / "in")
    archive(spark, post(1, "nothing to find", lang="fr")).write.parquet(source)
    assert jobs.hourly_keyword_volume(spark, source, f"{tmp_path}/a", f"{tmp_path}/b").count() == 0
    assert jobs.stream_capture_posts(spark, source, f"{tmp_path}/c", f"{tmp_path}/d").count() == 0
    landed = str(tmp_path / "landed")
    good = [("1", "2018-03-14 10:00:00", "t", "s", "2", "n", "h", "l")]
    files.write_csv(spark.createDataFrame(good, schemas.RAW_POST), landed)
    found = jobs.stream_validate_landed(spark, landed, f"{tmp_path}/e", f"{tmp_path}/f").collect()
    assert [r["status"] for r in found] == ["ok"]


def test_a_final_newline_is_not_part_of_an_id_or_time(spark):
    rows = [("1\n", "2018-03-14 10:00:00"), ("1", "2018-03-14 10:00:00\n"), ("1", "2018-03-14 10:00:00")]
    table = spark.createDataFrame([(i, t, "t", "s", "2", "n", "h", "l") for i, t in rows], schemas.RAW_POST)
    assert [r["reason"] for r in validation.validate_landed(table).collect()] == ["bad_id", "bad_time", None]


def test_line_breaks_inside_fields_survive(spark, tmp_path):
    rows = [(0, "1", "d", "t", "u", "a\r\nb"), (4, "2", "d", "t", "u", "c\rd"), (4, "3", "d", "t", "u", "e\nf")]
    table = spark.createDataFrame(rows, schemas.RAW_TRAINING).coalesce(1)
    table.write.options(**files.CSV_WRITE, quoteAll="true").csv(str(tmp_path / "rows"))
    back = files.read_csv_headerless(spark, str(tmp_path / "rows"), schemas.RAW_TRAINING)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_lines_that_do_not_parse_are_set_aside(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"id": 1, "text": "a"}\nnot a post\n')
    posts = files.read_archive_lines(spark, str(tmp_path / "lines.json"), str(tmp_path / "rejected"))
    assert [r["id"] for r in posts.collect()] == [1]
    assert [r["value"] for r in spark.read.text(str(tmp_path / "rejected")).collect()] == ["not a post"]


def test_a_referenced_byte_order_mark_is_kept(spark):
    row = spark.createDataFrame([("a&#xFEFF;b &#65279;",)], "t string").select(decode_entities("t").alias("d"), clean_text("t").alias("c")).first()
    assert row["d"] == "a﻿b ﻿" and row["c"] == ""


def test_times_are_written_as_stored(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        rows = spark.sql("SELECT 1L id, timestamp_ntz'2018-03-11 02:30:00' created_at, 't' text, 's' source, named_struct('id', 1L, 'name', 'n', 'screen_name', 's', 'location', null) user")
        assert sel.flatten_posts(rows).first()["created_at"] == "2018-03-11 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_overlap_counts_shared_captures(spark):
    posts = archive(spark, post(1, "good health"), post(2, "good"), post(3, "else"))
    day = [dt.date(2018, 3, 1), dt.date(2018, 4, 1), None, None, None, None, 10, 1]
    requests = spark.createDataFrame(
        [(1, "good", *day), (2, "health", *day), (3, "else", *day)],
        "request_id bigint, keyword string, since date, until date, lat double, lon double, radius_km double, lang string, page_size int, pages int",
    )
    assert [tuple(r) for r in reports.capture_request_overlap(posts, requests).collect()] == [(1, 2, 1, 2, 1)]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = {0: "bad awful sad", 4: "good great happy", 2: "plain even middling"}
    rows = [(label, str(at), "d", "q", "u", f"{text} w{chr(97 + at % 7) * 2}") for at, (label, text) in enumerate(list(texts.items()) * 60)]
    return spark.createDataFrame(rows, schemas.RAW_TRAINING)
