"""Scans and sinks: the archive (Parquet or JSON lines) and the CSV folders
that jobs hand to each other.

CSV defaults lose data (a newline splits a record, padding is trimmed, the
empty string comes back as null), so the writers and readers here share a
lossless option set: quotes are doubled, null is written as ``\\N``, padding
is kept and readers accept quoted newlines. Schemas are always declared.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmood import schemas
from postmood.sources import records

log = logging.getLogger(__name__)

NULL_MARKER = "\\N"

# Options shared by writers and readers of the lossless CSV format.
CSV_COMMON = {"escape": '"', "nullValue": NULL_MARKER}
CSV_WRITE = {
    **CSV_COMMON,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {
    **CSV_COMMON,
    "multiLine": "true",
    # Else the first line break found decides, even one inside a quoted field.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CORRUPT_COLUMN = "_corrupt_record"
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` (with a declared
    schema when given)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_archive_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read archived posts stored as Parquet with the declared nested schema."""
    return spark.read.schema(schemas.POST_ARCHIVE).parquet(path)


def read_post_archive(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read archived posts from JSON-lines files with the declared nested
    schema (never inferred).

    Returns ``(posts, rejected)``: one post row per line that parses, and
    every line that does not (its raw text), set aside for inspection and
    counting. Lines are parsed with ``from_json`` so the rejected lines can
    be queried on their own.
    """
    schema = T.StructType(
        schemas.POST_ARCHIVE.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())]
    )
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
        "timestampNTZFormat": ARCHIVE_TIME_FORMAT,
    }
    lines = spark.read.text(path).filter(F.trim("value") != "")
    parsed = lines.select("value", F.from_json("value", schema, options).alias("p"))
    ok = F.col("p").isNotNull() & F.col(f"p.{CORRUPT_COLUMN}").isNull()
    posts = parsed.filter(ok).select(*[F.col(f"p.{n}").alias(n) for n in schemas.POST_ARCHIVE.names])
    rejected = parsed.filter(~ok).select(F.col("value").alias("line"))
    return posts, rejected


def read_archive_lines(spark: SparkSession, path: str, rejected_path: str) -> DataFrame:
    """Read archived posts from JSON-lines files; lines that do not parse are
    written to ``rejected_path`` as they are, and their number is logged."""
    posts, rejected = read_post_archive(spark, path)
    rejected.write.text(rejected_path)
    log.info("%d lines did not parse, see %s", spark.read.text(rejected_path).count(), rejected_path)
    return posts


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and types inferred from the values. Inference
    reads ``007`` as a number, so prefer a declared schema for ids."""
    return spark.read.options(**CSV_READ).csv(path, header=True, inferSchema=True)


def read_csv_headerless(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV without a header, binding ``schema`` by position. A field that
    does not parse as its declared type becomes null and the row is kept.

    Quoted fields may hold line breaks. Several tasks still share a large file,
    see :mod:`postmood.sources.records`."""
    parsed = F.from_csv("record", schema.simpleString(), CSV_READ)
    return records.read_records(spark, path).select(parsed.alias("row")).select("row.*")


def split_csv_headerless(spark: SparkSession, path: str, output_path: str, columns: int, parts: int) -> None:
    """Write headerless CSV anew as ``parts`` files of about equal size that
    tasks can read side by side. Every field is passed on as text, whether or
    not it parses as the type that a reader declares later."""
    text = T.StructType([T.StructField(f"_c{at}", T.StringType()) for at in range(columns)])
    write_csv_headerless(read_csv_headerless(spark, path, text).repartition(parts), output_path)


def write_csv_headerless(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder without headers; an existing folder is
    left alone and raises an error."""
    df.write.options(**CSV_WRITE).csv(path, header=False)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder or glob that has a header, with a declared schema."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path, header=True)


def spark_csv_reader(spark: SparkSession, schema: T.StructType):
    """A reader for lossless CSV folders with a header and ``schema``."""
    return spark.read.options(**CSV_READ).schema(schema).option("header", "true")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder with a header, replacing the folder by
    default. Spark removes the old folder first and marks the new one complete
    at the end, so a rerun after a stopped write replaces any partial output."""
    df.write.options(**CSV_WRITE).csv(path, header=True, mode=mode)
