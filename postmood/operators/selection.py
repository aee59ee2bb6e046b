"""Selecting, flattening and de-duplicating posts.

All filters are plain Column predicates, so Catalyst pushes the date and
language tests (and the latitude band of the radius test) into the Parquet
scan, and column pruning keeps scans to the fields a query uses.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood import schemas
from postmood.functions.text import mentions_keyword

EARTH_RADIUS_KM = 6371.0088

# The standard capture search: health posts in English, written 2018-03-14
# up to (not including) 2018-03-16, within 100 km of central Toronto.
DEFAULT_KEYWORD = "health"
DEFAULT_SINCE = dt.datetime(2018, 3, 14)
DEFAULT_UNTIL = dt.datetime(2018, 3, 16)
DEFAULT_LAT = 43.672267
DEFAULT_LON = -79.390415
DEFAULT_RADIUS_KM = 100.0
DEFAULT_LANG = "en"


def filter_keyword(df: DataFrame, keyword: str = DEFAULT_KEYWORD, text_col: str = "text") -> DataFrame:
    """Keep rows whose text mentions ``keyword`` as a whole word in any case,
    hashtags included (``#Health`` matches, ``healthy`` does not)."""
    return df.filter(mentions_keyword(text_col, keyword))


def ntz(value) -> Column:
    """A time-zone-free timestamp literal for a ``datetime`` or ``date``
    (compared with stored wall-clock times as they are)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def in_window(ts: Column, since, until) -> Column:
    """``since <= ts < until``; null never matches."""
    return (ts >= ntz(since)) & (ts < ntz(until))


def filter_dates(
    df: DataFrame, since=DEFAULT_SINCE, until=DEFAULT_UNTIL, ts_col: str = "created_at"
) -> DataFrame:
    """Keep rows written in the half-open window ``[since, until)``, compared
    as stored (no time-zone conversion)."""
    return df.filter(in_window(F.col(ts_col), since, until))


def haversine_km(lat1: Column, lon1: Column, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    lat2 = F.lit(lat2) if not isinstance(lat2, Column) else lat2
    lon2 = F.lit(lon2) if not isinstance(lon2, Column) else lon2
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlmb / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def within_radius(lat: Column, lon: Column, center_lat, center_lon, km) -> Column:
    """True when (lat, lon) is at most ``km`` from the centre. Null
    coordinates never match."""
    return lat.isNotNull() & lon.isNotNull() & (haversine_km(lat, lon, center_lat, center_lon) <= km)


def filter_radius(
    df: DataFrame,
    lat: float = DEFAULT_LAT,
    lon: float = DEFAULT_LON,
    km: float = DEFAULT_RADIUS_KM,
    lat_col: str = "lat",
    lon_col: str = "lon",
) -> DataFrame:
    """Keep geotagged rows within ``km`` of a centre (haversine, inclusive).

    A latitude band that no point outside the circle can violate is tested
    first: it is a simple range, so Parquet row groups outside it are skipped.
    """
    band = math.degrees(km / EARTH_RADIUS_KM) + 1e-9
    la, lo = F.col(lat_col), F.col(lon_col)
    return df.filter(la.between(lat - band, lat + band)).filter(within_radius(la, lo, lat, lon, km))


def filter_language(df: DataFrame, lang: str = DEFAULT_LANG, lang_col: str = "lang") -> DataFrame:
    """Keep rows whose stored language tag equals ``lang`` exactly."""
    return df.filter(F.col(lang_col) == lang)


def is_filled(c: Column) -> Column:
    """Neither null nor the empty string (white space counts as a value)."""
    return c.isNotNull() & (c != "")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or empty field among ``subset`` (default: all)."""
    cols = subset or df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        col = F.col(c)
        cond = cond & (is_filled(col) if types[c] == "string" else col.isNotNull())
    return df.filter(cond)


def latest_capture(df: DataFrame, key: str = "id", order: str = "captured_at") -> DataFrame:
    """One row per ``key``: the copy with the largest ``order``.

    Expressed as an aggregate (``max_by`` over a struct of the row) rather
    than a window, so Spark reduces copies map-side before the shuffle and a
    post captured many times never sends all its copies to one task.
    Copies equal in (key, order) are identical, so the pick is unique.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def first_capture(df: DataFrame, key: str = "id", order: str = "captured_at") -> DataFrame:
    """One row per ``key``: the copy with the smallest ``order``."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def most_recent(df: DataFrame, n: int = 1000, ts_col: str = "created_at") -> DataFrame:
    """The ``n`` rows with the latest ``ts_col``, ties by larger id then later
    capture; null times last. Planned as a distributed top-k
    (TakeOrderedAndProject): each task keeps ``n`` rows, then one merge."""
    order = [F.col(ts_col).desc_nulls_last(), F.col("id").desc_nulls_last()]
    if "captured_at" in df.columns:
        order.append(F.col("captured_at").desc_nulls_last())
    return df.orderBy(*order).limit(n)


def flat_columns(missing_location: str = "None") -> list[Column]:
    """The eight text columns of the landing format. ``created_at`` is written
    as stored, whatever the session's time zone."""
    return [
        F.col("id").cast("string").alias("id"),
        F.substring(F.col("created_at").cast("timestamp_ntz").cast("string"), 1, 19).alias("created_at"),
        F.col("text").alias("tweet"),
        F.col("source"),
        F.col("user.id").cast("string").alias("user_id"),
        F.col("user.name").alias("user_name"),
        F.col("user.screen_name").alias("user_screen_name"),
        F.coalesce(F.col("user.location"), F.lit(missing_location)).alias("user_location"),
    ]


def flatten_posts(df: DataFrame, missing_location: str = "None") -> DataFrame:
    """Flatten archived posts into the eight text columns of the landing
    format. A null author location is written as ``missing_location``."""
    return df.select(*flat_columns(missing_location))


def conform(df: DataFrame, schema=schemas.CLEAN_POST) -> DataFrame:
    """Re-apply an all-text schema by position: rename each column to the
    schema's name and cast it to the schema's type."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def row_count(df: DataFrame) -> int:
    """Number of rows, nulls and repeats included."""
    return df.count()


def with_nonempty(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``name = expr`` and keep only rows where it is neither null nor
    empty, evaluating ``expr`` once per row.

    A plain ``withColumn(...).filter(...)`` lets Catalyst push the filter
    below the projection, which evaluates a costly expression (the cleaner)
    twice; generating the value through ``explode`` keeps it to one pass.
    """
    kept = F.explode(F.filter(F.array(expr), lambda v: v.isNotNull() & (v != "")))
    return df.select("*", kept.alias(name))
