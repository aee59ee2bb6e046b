"""Cleaning jobs: incoming landed posts and the whole archive.

Both are narrow plans (scan, filter, one projection) except the archive's
one-row-per-post step, which is a map-side-reduced aggregate on id.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from postmood import schemas, storage
from postmood.functions.text import clean_text
from postmood.operators import selection as sel
from postmood.sources import files

log = logging.getLogger(__name__)


def clean_incoming_posts(landed: DataFrame) -> DataFrame:
    """Drop landed rows with a null or empty field and append
    ``cleaned_tweets``. Rows whose text cleans to nothing stay."""
    complete = sel.drop_incomplete(landed.select(*schemas.RAW_POST_COLUMNS))
    return complete.withColumn("cleaned_tweets", clean_text("tweet"))


def run_clean_incoming(spark: SparkSession, input_path: str, output_path: str) -> tuple[int, DataFrame]:
    """Entry point: read a landed CSV folder with the declared all-text
    schema (never inferred), report its row count, clean it and write the
    cleaned folder as CSV with a header, replacing the previous run.

    Returns ``(input_rows, written folder read back)``."""
    landed = files.read_csv_typed(spark, input_path, schemas.RAW_POST)
    return _clean_and_write(spark, landed, output_path)


def _clean_and_write(spark: SparkSession, landed: DataFrame, output_path: str) -> tuple[int, DataFrame]:
    input_rows = landed.count()
    log.info("landed rows before dropping: %d", input_rows)
    files.write_csv(clean_incoming_posts(landed), output_path)
    return input_rows, files.read_csv_typed(spark, output_path, schemas.CLEAN_POST)


def clean_archive(archive: DataFrame) -> DataFrame:
    """One row per post (its latest capture): ``id, created_at, lang,
    cleaned_text``; null text gives null, no surviving word the empty string."""
    latest = sel.latest_capture(archive.select("id", "captured_at", "created_at", "lang", "text"))
    return latest.select("id", "created_at", "lang", clean_text("text").alias("cleaned_text"))


def clean_archive_with_source(archive: DataFrame) -> DataFrame:
    """Like :func:`clean_archive`, keeping ``text`` and ``source`` of the same copy."""
    latest = sel.latest_capture(archive.select("id", "captured_at", "created_at", "lang", "text", "source"))
    return latest.withColumn("cleaned_text", clean_text("text"))


def run_clean_archive_job(spark: SparkSession, archive_path: str, output_path: str) -> DataFrame:
    """Entry point: clean the archive and write Parquet, replacing the
    previous run. Returns the written rows read back."""
    archive = files.read_archive_parquet(spark, archive_path)
    clean_archive(archive).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def run_clean_incoming_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the ``landed_posts`` table (read with the all-text schema) into
    a new CSV run folder and return the folder read back."""
    landed = files.read_table(spark, tables_dir, "landed_posts", schemas.RAW_POST)
    _, cleaned = _clean_and_write(spark, landed, storage.run_folder(spark, "clean_incoming_posts"))
    return cleaned


def run_clean_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every archived post into a new Parquet run folder."""
    return run_clean_archive_job(
        spark, f"{tables_dir.rstrip('/')}/post_archive.parquet", storage.run_folder(spark, "clean_archive")
    )


def complete_cleaned_posts(landed: DataFrame) -> DataFrame:
    """Cleaned incoming posts with no null or empty field, cleaned text
    included: the rows that get scored."""
    complete = sel.drop_incomplete(landed.select(*schemas.RAW_POST_COLUMNS))
    return sel.with_nonempty(complete, "cleaned_tweets", clean_text("tweet"))
