"""Split a corpus into shards of limited size by extendible hashing.

A directory of hash prefixes says which shard a document belongs to. It starts
with about as many equal prefixes as the corpus needs shards. Wherever the
documents of a prefix exceed the limit, that prefix alone is split on one more
bit, until every shard fits. The directory is stored with the shards. When the
corpus has grown, only shards that overflow are split again; documents elsewhere
stay where they are.

Only a document larger than the limit has a shard above it, of its own. Repeats
of a row (equal id and text) are numbered, so that they can go to different
shards. A null text has no bytes.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postmood.storage import shared_folder

#: Text bytes of a shard at most.
SHARD_BYTES = 128 << 20

#: Where `write_shards` keeps the directory. Readers of the shards skip names
#: that begin with an underscore.
DIRECTORY = "_directory"


def _hash(number: Column) -> Column:
    """The hash of a document; repeats of a row differ in their number."""
    own = F.xxhash64("doc_id", "text")
    return F.when(number == 0, own).otherwise(F.xxhash64(own, number))


def _prefix() -> Column:
    """The first `depth` bits of `hash`."""
    return F.when(F.col("depth") == 0, F.lit(0).cast("bigint")).otherwise(F.expr("shiftrightunsigned(hash, 64 - depth)"))


def _placed(documents: DataFrame, limit: int, known: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """hash, bytes, depth and prefix of every document in fitting shards, and
    the directory: the depth and prefix of each split, and the first depth with
    the prefix -1. Splits that are `known` are made again."""
    shared_folder(documents.sparkSession)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    # Repeats of a row are alike, so it doesn't matter which one gets which number.
    rows = (
        documents.groupBy("doc_id", F.xxhash64("doc_id", "text").alias("own"), n_bytes.alias("n_bytes"))
        .agg(F.count("*").alias("n"))
        .select("doc_id", "own", "n_bytes", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("number"))
        .select("doc_id", F.when(F.col("number") == 0, F.col("own")).otherwise(F.xxhash64("own", "number")).alias("hash"), "n_bytes")
    )
    first = known.where("prefix = -1").first() if known is not None else None
    if first:
        depth = first["depth"]
    else:
        total = rows.agg(F.sum("n_bytes")).first()[0] or 0
        depth = max(0, math.floor(math.log2(max(total, 1) / limit)))
        known = documents.sparkSession.createDataFrame([(depth, -1)], "depth int, prefix bigint")
    rows = rows.withColumn("depth", F.lit(depth)).withColumn("prefix", _prefix()).checkpoint()
    splits = [known]
    while True:
        sizes = rows.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        full = (F.col("size") > limit) & (F.col("low") < F.col("high"))
        over = sizes.join(known.withColumn("again", F.lit(True)), ["depth", "prefix"], "left").where(full | F.col("again")).select("depth", "prefix").checkpoint()
        if over.isEmpty():
            return rows, reduce(DataFrame.union, splits).distinct()
        splits.append(over)
        rows = (
            rows.join(over.withColumn("more", F.lit(1)), ["depth", "prefix"], "left")
            .withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0)))
            .withColumn("prefix", _prefix())
            .select("doc_id", "hash", "n_bytes", "depth", "prefix")
            .checkpoint()
        )


def _named(rows: DataFrame) -> DataFrame:
    return rows.withColumn("shard", F.expr("CASE WHEN depth = 0 THEN 'all' ELSE lpad(bin(prefix), depth, '0') END"))


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document: doc_id, shard (the bits of its prefix, "all"
    if there is one shard), n_bytes, and shard_bytes of the whole shard."""
    rows = _named(_placed(documents, limit, None)[0])
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(sizes, "shard").select("doc_id", "shard", "n_bytes", "shard_bytes")


def write_shards(documents: DataFrame, folder: str, limit: int = SHARD_BYTES, earlier: str | None = None) -> None:
    """Write the documents as Parquet, one folder for each shard, and the
    directory beside them. With the folder of an `earlier` call, documents stay in
    the shards that they had there unless these overflow."""
    spark = documents.sparkSession
    known = spark.read.parquet(f"{earlier}/{DIRECTORY}") if earlier else None
    rows, splits = _placed(documents, limit, known)
    shards = _named(rows).select(F.col("hash").alias("own_hash"), "shard").distinct()

    names = documents.columns
    numbered = documents.select(F.struct(*names).alias("row"), F.xxhash64("doc_id", "text").alias("own"), "doc_id", "text")
    repeated = numbered.groupBy("own").agg(F.count("*").alias("n")).where("n > 1").select("own")
    once = numbered.join(repeated, "own", "left_anti").withColumn("number", F.lit(0))
    again = numbered.join(repeated, "own", "left_semi").withColumn("number", F.row_number().over(Window.partitionBy("own").orderBy("own")) - 1)
    hashed = once.unionByName(again).select("row", _hash(F.col("number").cast("bigint")).alias("hash"))
    joined = hashed.join(shards, hashed["hash"] == shards["own_hash"]).select("row.*", "shard")
    joined.repartition("shard").write.partitionBy("shard").parquet(folder)
    splits.write.parquet(f"{folder}/{DIRECTORY}")


def run_sharding(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(spark.read.parquet(os.path.join(tables, "documents.parquet")))
