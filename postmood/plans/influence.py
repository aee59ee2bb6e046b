"""Ranking accounts by who mentions them, directly and through others.

The rank is that of a reader who follows mentions from account to account and,
with probability 0.15 or where an account mentions nobody, goes on at a random
one. Up to a common factor it is 1 plus what an account's mentioners pass on, so
each account's rank is a sum over ever longer chains of mentions. Only accounts
that mention others pass anything on; chains run over those alone, and all others
get theirs in one last step.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood import storage
from postmood.operators import selection as sel
from postmood.sources import files

FOLLOW = 0.85
MENTION_PATTERN = "@([A-Za-z0-9_]+)"

#: Chains are followed until what they still add is below this share of any rank.
TOLERANCE = 1e-10


def _handle(c: Column | str) -> Column:
    """Handles are compared without regard to the case of A-Z."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def _passed_on(links: DataFrame, held: DataFrame) -> DataFrame:
    """What each mentioned account gets of what its mentioners hold. Spark sums
    within each task first, so an account that everyone mentions costs a row per task.
    The join is never a broadcast one: each step would send all that is held through
    the driver again."""
    passed = links.join(held.hint("merge"), "handle").groupBy("mentioned").agg(F.sum(F.col("amount") * F.col("part")).alias("amount"))
    return passed.select(F.col("mentioned").alias("handle"), "amount")


def rank_mentioned_accounts(archive: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per account that wrote a post or is mentioned: ``handle``, its
    ``posts``, ``mentioned_by`` (how many others mention it) and ``rank``. Ranks
    add up to 1. Steps are written to ``folder``, a new one, so that a lost
    executor costs one step at most."""
    spark = archive.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    latest = sel.latest_capture(archive.select("id", "captured_at", "text", F.col("user.screen_name").alias("author")))
    mentions = F.array_distinct(F.regexp_extract_all(_handle("text"), F.lit(MENTION_PATTERN), F.lit(1)))
    posts = stored(latest.select(_handle("author").alias("handle"), mentions.alias("mentions")), "posts")

    wrote = posts.filter("handle is not null").groupBy("handle").agg(F.count(F.lit(1)).alias("posts"))
    pairs = posts.select("handle", F.explode("mentions").alias("mentioned")).distinct()
    others = pairs.filter("handle <> mentioned")
    parts = others.groupBy("handle").agg((F.lit(FOLLOW) / F.count(F.lit(1))).alias("part"))
    links = stored(others.join(parts, "handle"), "links")

    senders = links.select("handle").distinct()
    among_senders = stored(links.join(senders.select(F.col("handle").alias("mentioned")), "mentioned", "left_semi"), "links_among_senders")
    # If a step adds at most t to each account, all later ones add at most t times its total.
    step, added = 0, stored(senders.withColumn("amount", F.lit(1.0)), "chains/step=0")
    while (added.agg(F.max("amount")).first()[0] or 0.0) > tolerance:
        step += 1
        added = stored(_passed_on(among_senders, added), f"chains/step={step}")
    held = spark.read.parquet(f"{folder}/chains").groupBy("handle").agg(F.sum("amount").alias("amount"))

    mentioned_by = links.groupBy(F.col("mentioned").alias("handle")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    accounts = wrote.select("handle").union(pairs.select("mentioned")).distinct()
    totals = stored(
        accounts.join(wrote, "handle", "left")
        .join(mentioned_by, "handle", "left")
        .join(_passed_on(links, held), "handle", "left")
        .select(
            "handle",
            F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
            F.coalesce("mentioned_by", F.lit(0)).cast("bigint").alias("mentioned_by"),
            (F.coalesce("amount", F.lit(0.0)) + 1).alias("total"),
        ),
        "totals",
    )
    return totals.select("handle", "posts", "mentioned_by", (F.col("total") / totals.agg(F.sum("total")).scalar()).alias("rank"))


def run_rank_mentioned_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of all accounts in ``post_archive``."""
    return rank_mentioned_accounts(files.read_table(spark, tables_dir, "post_archive"), storage.run_folder(spark, "account_ranks"))
