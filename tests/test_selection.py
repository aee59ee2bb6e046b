"""Selection, de-duplication, top-k and capture against brute-force Python
versions over small made-up rows, including odd ones (nulls, repeats)."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from postmood import schemas
from postmood.operators import selection as sel

T0 = dt.datetime(2018, 3, 14, 12, 0, 0)


def _post(i, text, created, captured, lang="en", lat=43.7, lon=-79.4, loc="Town"):
    return (i, created, captured, text, "<a>app</a>", lang, lat, lon, (i % 3, "Name", f"u{i % 3}", loc))


def _archive(spark, rows):
    return spark.createDataFrame(rows, schemas.POST_ARCHIVE)


def test_latest_capture_keeps_last_copy(spark):
    rows = [
        _post(1, "health a", T0, T0 + dt.timedelta(hours=1), loc="old"),
        _post(1, "health a", T0, T0 + dt.timedelta(hours=5), loc="new"),
        _post(1, "health a", T0, T0 + dt.timedelta(hours=5), loc="new"),
        _post(2, None, None, T0, loc=None),
    ]
    got = {r.id: r.user.location for r in sel.latest_capture(_archive(spark, rows)).collect()}
    assert got == {1: "new", 2: None}


def test_radius_inclusive_and_null(spark):
    rows = [
        _post(1, "x", T0, T0, lat=43.672267, lon=-79.390415),
        _post(2, "x", T0, T0, lat=0.0, lon=0.0),
        _post(3, "x", T0, T0, lat=44.5, lon=None),
        _post(4, "x", T0, T0, lat=44.5, lon=-79.39),
    ]
    got = sorted(r.id for r in sel.filter_radius(_archive(spark, rows)).collect())

    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(43.672267)
        dp, dl = p2 - p1, math.radians(-79.390415 - a[1])
        return 2 * 6371.0088 * math.asin(math.sqrt(math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2))

    expect = [i for i, la, lo in [(1, 43.672267, -79.390415), (2, 0.0, 0.0), (4, 44.5, -79.39)] if hav((la, lo), None) <= 100]
    assert got == expect


def test_flatten_posts_formats(spark):
    rows = [_post(7, "t", T0, T0, loc=None), _post(8, "t", None, T0, loc="")]
    got = sorted(sel.flatten_posts(_archive(spark, rows)).collect(), key=lambda r: r.id)
    assert got[0] == Row(id="7", created_at="2018-03-14 12:00:00", tweet="t", source="<a>app</a>", user_id="1",
                         user_name="Name", user_screen_name="u1", user_location="None")
    assert got[1].created_at is None and got[1].user_location == ""


def test_conform_names_orders_and_casts_by_position(spark):
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "created_at", "cleaned_tweets")])
    rows = spark.createDataFrame([(7, dt.date(2018, 3, 14), None), (8, None, "x")], "`my id` bigint, created_at date, Cleaned_tweets string")
    got = sel.conform(rows, schema)
    assert got.schema == schema
    assert sorted(map(tuple, got.collect())) == [("7", "2018-03-14", None), ("8", None, "x")]
    with pytest.raises(ValueError, match="expected 3 columns, got 2"):
        sel.conform(rows.drop("created_at"), schema)
