"""A copy of the archive for outside research, without personal details.

Authors become keyed digests, links and mentions become placeholders, and places
become whole degrees that at least five authors share. Post ids and exact times
are left out, as both lead back to a post and so to its author.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import storage
from postmood.operators import selection as sel
from postmood.sources import files

LINK_PATTERN = r"(?i)(?:https?://|www\.)[^ \t\n\r]*"
MENTION_PATTERN = "@[A-Za-z0-9_]+"
LEAST_AUTHORS = 5


def publication_secret(spark: SparkSession, path: str) -> DataFrame:
    """The secret at ``path`` as a table of one row; made at first use. Whoever
    has it can tell which author an id belongs to, so keep it apart from what is
    published. It is read by Spark and never becomes part of a plan's text."""
    if not storage.exists(spark, path):
        storage.write_new_text(spark, path, secrets.token_hex(32))
    return spark.read.text(path)


def pseudonym(secret: Column, value: Column) -> Column:
    """A digest that is equal for equal values and can't be found by trying out
    values without the secret."""
    return F.sha2(F.concat_ws(":", secret, F.sha2(F.concat_ws(":", secret, value), 256)), 256)


def redact(text: Column | str) -> Column:
    """Replace each link by ``[link]``, then each mention by ``[user]``."""
    return F.regexp_replace(F.regexp_replace(text, LINK_PATTERN, "[link]"), MENTION_PATTERN, "[user]")


def _cells(posts: DataFrame) -> DataFrame:
    """Add whole degrees, both null where either coordinate is missing."""
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    cell = lambda name: F.when(known, F.floor(name).cast("int")).alias(f"{name}_cell")
    return posts.select("*", cell("lat"), cell("lon"))


def anonymised_archive(archive: DataFrame, secret: DataFrame, least_authors: int = LEAST_AUTHORS) -> DataFrame:
    """One row per archived post, from its latest capture. ``secret`` is a table
    of one text, see :func:`publication_secret`."""
    places = archive.select("id", "captured_at", "lat", "lon", F.col("user.id").alias("user_id"))
    shared = (
        _cells(sel.latest_capture(places))
        .filter("lat_cell is not null")
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count_distinct("user_id").alias("authors"))
        .filter(F.col("authors") >= least_authors)
        .select("lat_cell", "lon_cell", F.lit(True).alias("shared"))
    )
    posts = _cells(
        sel.latest_capture(archive.select("id", "captured_at", "created_at", "lang", "text", "lat", "lon", F.col("user.id").alias("user_id")))
    )
    # The globe has 181 x 361 whole degrees, so this side stays small.
    found = posts.join(F.broadcast(shared), ["lat_cell", "lon_cell"], "left")
    return found.select(
        pseudonym(secret.scalar(), F.col("user_id").cast("string")).alias("author"),
        F.to_date("created_at").alias("day"),
        "lang",
        redact("text").alias("text"),
        F.when(F.col("shared"), F.col("lat_cell")).alias("lat_cell"),
        F.when(F.col("shared"), F.col("lon_cell")).alias("lon_cell"),
    )


def publish_anonymised_archive(spark: SparkSession, archive: DataFrame, secret_path: str, output_path: str) -> DataFrame:
    """Write the anonymised archive as Parquet to a new folder and read it back.
    Runs with the same secret name an author alike."""
    inside = f"{secret_path.rstrip('/')}/".startswith(f"{output_path.rstrip('/')}/")
    if inside:
        raise ValueError("the secret must not lie in the published folder")
    anonymised_archive(archive, publication_secret(spark, secret_path)).write.parquet(output_path)
    return spark.read.parquet(output_path)


def run_publish_anonymised_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``post_archive`` to a new run folder. The secret stays in the
    shared folder, for later runs."""
    secret_path = f"{storage.shared_folder(spark)}/postmood-publication-secret"
    archive = files.read_table(spark, tables_dir, "post_archive")
    return publish_anonymised_archive(spark, archive, secret_path, storage.run_folder(spark, "anonymised_archive"))
