"""Structured Streaming jobs over arriving archive captures and landed files.

Every job records its progress in a checkpoint folder. Stateless jobs use
the Parquet file sink (exactly-once through its commit log). Jobs that
emit each post once use ``foreachBatch`` writers that write batch ``b`` into
its own partition ``batch_id=b`` with dynamic overwrite: a batch replayed
after a restart replaces its own earlier partial output, so no row is lost
or written twice.

"Each post once" is kept without unbounded per-key state: a batch's rows
are reduced to each id's earliest capture, and ids already seen are removed
with an anti-join against the first-arrivals folder. That is partitioned by the
date a post was written, which all its captures share, so a batch reads only the
dates that it holds posts of, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood import schemas, storage
from postmood.functions.text import clean_text, mentions_keyword
from postmood.operators import model as mdl
from postmood.operators import selection as sel
from postmood.operators import validation as val
from postmood.sources import files

BATCH_COL = "batch_id"
DAY_COL = "created_day"


def archive_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive captures arriving as Parquet files in ``input_dir``."""
    reader = spark.readStream.schema(schemas.POST_ARCHIVE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def _run(writer, checkpoint_dir: str) -> None:
    q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int, day_of: str | None = None) -> None:
    """Write a batch into partitions of its own, which a replay replaces;
    ``day_of`` also parts it by the date of that column."""
    parts = [BATCH_COL]
    df = df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
    if day_of:
        df, parts = df.withColumn(DAY_COL, F.col(day_of).cast("date")).hint("rebalance", DAY_COL), [DAY_COL, BATCH_COL]
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _batches(spark: SparkSession, path: str, schema, by_day: bool = False) -> DataFrame:
    """All batches written to ``path``, with their number. The schema is
    declared, so batches without rows, or none at all, can be read too."""
    declared = spark.createDataFrame([], schema).schema
    if by_day:
        declared = declared.add(DAY_COL, T.DateType())
    declared = declared.add(BATCH_COL, T.LongType())
    if not storage.exists(spark, path):
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).parquet(path)


def _of_same_days(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """The part of a history by day that can hold posts of a batch."""
    days = [row[0] for row in batch.select(F.col(column).cast("date")).distinct().collect()]  # one row a day
    known = [day for day in days if day is not None]
    same = F.col(DAY_COL).isin(known) if known else F.lit(False)
    return history.filter(same | F.col(DAY_COL).isNull() if None in days else same)


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    return _batches(spark, path, schema).drop(BATCH_COL)


# -- stateless: clean every capture -------------------------------------------


def stream_clean_archive(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append ``id, captured_at, cleaned_text`` for every arriving capture to
    a Parquet folder. Returns the folder read back."""
    cleaned = archive_stream(spark, input_dir, max_files_per_trigger).select(
        "id", "captured_at", clean_text("text").alias("cleaned_text")
    )
    _run(cleaned.writeStream.format("parquet").option("path", output_dir).outputMode("append"), checkpoint_dir)
    return spark.read.parquet(output_dir)


# -- each post once --------------------------------------------------------------


def _unseen(firsts: DataFrame, seen: DataFrame) -> DataFrame:
    """Posts whose ids no earlier batch held. Never a broadcast join: each batch
    would send the ids of whole days through the driver again."""
    return firsts.join(seen.select("id").hint("merge"), "id", "left_anti")


class FirstArrivals:
    """``foreachBatch`` handler that finds the posts first seen in a batch
    (each id's earliest capture, ids seen in earlier batches removed), writes
    them to ``firsts_dir`` and hands them to ``emit`` for a derived output.
    Captures that fail the test ``wanted`` are only remembered by id and times:
    all their other fields are null from the start."""

    def __init__(self, firsts_dir: str, emit=None, wanted: Column | None = None):
        self.firsts_dir = firsts_dir
        self.emit = emit
        self.wanted = F.lit(True) if wanted is None else wanted

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = ("id", "created_at", "captured_at")
        firsts = sel.first_capture(
            batch.select(*key, *(F.when(self.wanted, F.col(c)).alias(c) for c in schemas.POST_ARCHIVE.names if c not in key))
        )
        history = _batches(spark, self.firsts_dir, schemas.POST_ARCHIVE, by_day=True)
        seen = _of_same_days(history.filter(F.col(BATCH_COL) < batch_id), batch, "created_at")
        firsts = _unseen(firsts, seen)
        _write_batch(firsts, self.firsts_dir, batch_id, "created_at")
        if self.emit is not None:
            history = _batches(spark, self.firsts_dir, schemas.POST_ARCHIVE, by_day=True)
            written = _of_same_days(history.filter(F.col(BATCH_COL) == batch_id), batch, "created_at")
            self.emit(written.drop(BATCH_COL, DAY_COL), batch_id)


def _foreach_first_arrivals(spark, input_dir, checkpoint_dir, firsts_dir, emit, max_files_per_trigger, wanted=None):
    stream = archive_stream(spark, input_dir, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(FirstArrivals(firsts_dir, emit, wanted)), checkpoint_dir)


def stream_dedupe_posts(
    spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each post once, as its first-arriving capture (earliest
    captured_at). Returns all emitted rows."""
    _foreach_first_arrivals(spark, input_dir, checkpoint_dir, output_dir, None, max_files_per_trigger)
    return _batches(spark, output_dir, schemas.POST_ARCHIVE, by_day=True).select(*schemas.POST_ARCHIVE.names)


def stream_capture_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    keyword: str = sel.DEFAULT_KEYWORD,
    since: dt.datetime = sel.DEFAULT_SINCE,
    until: dt.datetime = sel.DEFAULT_UNTIL,
    lat: float = sel.DEFAULT_LAT,
    lon: float = sel.DEFAULT_LON,
    km: float = sel.DEFAULT_RADIUS_KM,
    lang: str = sel.DEFAULT_LANG,
) -> DataFrame:
    """Land each post once, from its first-arriving capture, when it passes
    the capture search's tests (no count cap), as flat text rows."""
    landed = f"{output_dir.rstrip('/')}/landed"

    def emit(firsts: DataFrame, batch_id: int) -> None:
        _write_batch(sel.flatten_posts(sel.filter_radius(firsts, lat, lon, km)), landed, batch_id)

    wanted = sel.in_window(F.col("created_at"), since, until) & (F.col("lang") == lang) & mentions_keyword("text", keyword)
    _foreach_first_arrivals(
        spark, input_dir, checkpoint_dir, f"{output_dir.rstrip('/')}/firsts", emit, max_files_per_trigger, wanted
    )
    return _read_batches(spark, landed, schemas.RAW_POST).select(*schemas.RAW_POST_COLUMNS)


def stream_score_posts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    model_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each arriving English post once (first-arriving capture, non-
    empty cleaned text) with the saved model, loaded once and never refitted."""
    model: PipelineModel = mdl.load(spark, model_path)
    scored_dir = f"{output_dir.rstrip('/')}/scored"

    def emit(firsts: DataFrame, batch_id: int) -> None:
        posts = sel.with_nonempty(firsts.select("id", "created_at", "text"), "cleaned_tweets", clean_text("text"))
        scored = mdl.score(model, posts).select("id", "created_at", "p_positive", "predicted_sentiment")
        _write_batch(scored, scored_dir, batch_id)

    _foreach_first_arrivals(
        spark, input_dir, checkpoint_dir, f"{output_dir.rstrip('/')}/firsts", emit, max_files_per_trigger, F.col("lang") == "en"
    )
    return _read_batches(
        spark, scored_dir, "id bigint, created_at timestamp_ntz, p_positive double, predicted_sentiment int"
    )


def stream_sentiment_share_by_hour(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    model_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The hourly share of English posts that the saved model calls positive, by
    when they were written, corrected by late posts.

    Every post is scored once, as its first-arriving capture, so each batch only
    adds its own posts to the totals of their hours; nothing is counted anew."""
    model: PipelineModel = mdl.load(spark, model_path)
    counts_dir = f"{output_dir.rstrip('/')}/counts"

    def emit(firsts: DataFrame, batch_id: int) -> None:
        posts = sel.with_nonempty(firsts.filter(F.col("created_at").isNotNull()).select("created_at", "text"), "cleaned_tweets", clean_text("text"))
        scored = mdl.score(model, posts).groupBy(_hour(F.col("created_at")).alias("window_start"))
        _write_batch(scored.agg(F.count("*").alias("posts"), F.count_if(F.col("predicted_sentiment") == 1).alias("positive")), counts_dir, batch_id)

    _foreach_first_arrivals(
        spark, input_dir, checkpoint_dir, f"{output_dir.rstrip('/')}/firsts", emit, max_files_per_trigger, F.col("lang") == "en"
    )
    return current_hourly_shares(spark, output_dir)


def current_hourly_shares(spark: SparkSession, output_dir: str) -> DataFrame:
    """The totals of each hour over all batches so far."""
    counts = _batches(spark, f"{output_dir.rstrip('/')}/counts", "window_start timestamp_ntz, posts bigint, positive bigint")
    totals = counts.groupBy("window_start").agg(F.sum("posts").alias("posts"), F.sum("positive").alias("positive"))
    return totals.withColumn("share", F.col("positive") / F.col("posts"))


# -- windowed counts kept current -----------------------------------------------


def hourly_keyword_volume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    keyword: str = sel.DEFAULT_KEYWORD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct posts mentioning ``keyword`` per hour written, updated as
    captures arrive, however late.

    Each batch adds the hour and id of its matching posts to ``<output>/hits``,
    kept by date, and then counts the hours that it touched anew, over all hits
    of their dates, into ``<output>/counts``. The current count of an hour is the one from its latest
    batch. No state expires, so no capture comes too late to be counted.
    """
    root = output_dir.rstrip("/")
    hits = archive_stream(spark, input_dir, max_files_per_trigger).filter(
        F.col("created_at").isNotNull() & mentions_keyword("text", keyword)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), f"{root}/hits", batch_id, "window_start")
        hits = _batches(batch.sparkSession, f"{root}/hits", HITS, by_day=True).filter(F.col(BATCH_COL) <= batch_id)
        known = _of_same_days(hits, batch, "window_start")
        touched = known.filter(F.col(BATCH_COL) == batch_id).select("window_start").distinct()
        counts = known.join(touched, "window_start", "left_semi").groupBy("window_start")
        _write_batch(counts.agg(F.countDistinct("id").alias("posts")), f"{root}/counts", batch_id)

    _run(hits.select(_hour(F.col("created_at")).alias("window_start"), "id").writeStream.foreachBatch(write), checkpoint_dir)
    return current_hourly_counts(spark, output_dir)


HITS = "window_start timestamp_ntz, id bigint"


def _hour(ntz):
    """The start of a wall-clock time's hour, whatever the session time zone."""
    return F.concat(F.substring(ntz.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")


def current_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest count of each hour across the batches."""
    counts = _batches(spark, f"{output_dir.rstrip('/')}/counts", "window_start timestamp_ntz, posts bigint")
    return counts.groupBy("window_start").agg(F.max_by("posts", BATCH_COL).alias("posts"))


# -- landed files ----------------------------------------------------------------


def stream_validate_landed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate landed CSV files as they arrive: accepted rows to
    ``<output>/accepted``, quarantined rows with their reason to
    ``<output>/quarantine``. Returns both read back, with reason and status."""
    reader = spark.readStream.options(**files.CSV_READ).schema(schemas.RAW_POST).option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(input_dir)
    accepted_dir = f"{output_dir.rstrip('/')}/accepted"
    quarantine_dir = f"{output_dir.rstrip('/')}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = val.validate_landed(batch).persist()
        try:
            _write_batch(val.accepted(checked), accepted_dir, batch_id)
            _write_batch(val.quarantined(checked), quarantine_dir, batch_id)
        finally:
            checked.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint_dir)
    ok = _read_batches(spark, accepted_dir, schemas.RAW_POST).select(*schemas.RAW_POST_COLUMNS)
    ok = ok.withColumn("reason", F.lit(None).cast("string")).withColumn("status", F.lit(val.OK))
    bad_schema = "id string, created_at string, tweet string, source string, user_id string, user_name string, user_screen_name string, user_location string, reason string, status string"
    return ok.unionByName(_read_batches(spark, quarantine_dir, bad_schema))
